"""Pregel-style message passing for iterative graph algorithms.

An edge (node, source, weight) means that the value of `node` depends on the value of `source`. Node ids are
numeric because every superstep joins and groups on them.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from footfall.operators.skew import ROWS_PER_SALT, skew_join
from footfall.runtime import (
    materialize,
    materialize_with_metrics,
    rebind_to_session,
    get_parallelism,
    clone_session,
)

_EDGES_PER_TASK = 20_000
_MIN_BYPASS_BUDGET = 1_000_000

# Data sizes are the same in every superstep, so AQE gains nothing and would break co-partitioning.
# Omitting stage ids from codegen class names also lets all supersteps reuse the same compiled code.
_SUPERSTEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}


def assign_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique `node` id to each row. The result is materialized so that recomputation cannot change the ids."""
    return materialize(df.withColumn("node", monotonically_increasing_id()), "nodes")


def encode_edges(edges: DataFrame, nodes: DataFrame, name_col: str) -> DataFrame:
    """Replace the names in `node` and `source` with node ids, dropping edges with an endpoint not in `nodes`."""
    named_edges = edges = materialize(edges, "named-edges")
    for endpoint, other_endpoint in (("node", "source"), ("source", "node")):
        node_ids = nodes.select(
            col(name_col).alias(endpoint), col("node").alias("_number")
        )
        edges = (
            skew_join(edges, node_ids, endpoint, other_endpoint, counted=named_edges)
            .withColumn(endpoint, col("_number"))
            .drop("_number")
        )
    return edges


def previous_node_value(column: str) -> Column:
    """Return an aggregate for `Graph.propagate` that yields a node's own value from the previous superstep."""
    return F.max(when(col("node") == col("source"), col(column)))


class Graph:
    """A cached edge list partitioned by source, so each superstep needs one shuffle of partially aggregated values.

    Every node gets a zero-weight self-loop, which keeps it in the result. The edges of a hub, such as the
    home page, are salted, and its value is replicated once per salt. Use as a context manager.
    """

    edges_per_salt = ROWS_PER_SALT

    def __init__(self, nodes: DataFrame, edges: DataFrame):
        self._nodes = nodes
        self._session = clone_session(nodes.sparkSession, _SUPERSTEP_SETTINGS)
        self._bypass_budget = max(self._load(edges), _MIN_BYPASS_BUDGET)

    def __enter__(self) -> Graph:
        return self

    def __exit__(self, *_: object) -> None:
        self._cache.unpersist()

    def propagate(
        self, values: DataFrame, num_steps: int, update: list[Column], **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Run `num_steps` supersteps, each replacing a node's values with the `update` aggregates over its sources.

        The result is materialized to truncate the lineage, and is returned with `metrics` computed over it.
        """
        for _ in range(num_steps):
            messages = values.withColumnRenamed("node", "source")
            if self._hubs is not None:
                salts = explode(sequence(lit(0), coalesce("salts", lit(1)) - 1))
                messages = messages.join(self._hubs, "source", "left").withColumn(
                    "salt", salts
                )
            values = (
                self._cache.join(messages.hint("shuffle_hash"), self._keys)
                .groupBy("node")
                .agg(*update)
            )
        values, metric_values = materialize_with_metrics(
            values, "node-values", nodes=count("*"), **metrics
        )
        return rebind_to_session(values, self._nodes.sparkSession), metric_values

    def bypass(
        self, slow_nodes: DataFrame, combined_weight: Column, parallel_weight: Column
    ) -> None:
        """Replace edges from `slow_nodes` with shortcut edges from their sources (pointer jumping).

        This halves the supersteps needed for long chains and short cycles, which are otherwise traversed one
        edge at a time. `combined_weight` combines the `weight` and `onward_weight` of two consecutive edges,
        and the aggregate `parallel_weight` merges parallel edges. Nodes whose in-degree would add too many
        edges are not bypassed; values still propagate through them, so the result is the same.
        """
        num_dependent_edges = self._edges.join(
            slow_nodes.select(col("node").alias("source")), "source", "left_semi"
        ).count()
        eligible_nodes = (
            self._edges.join(slow_nodes, "node", "left_semi")
            .groupBy("node")
            .count()
            .filter((col("count") - 1) * num_dependent_edges <= self._bypass_budget)
        )
        second_hop_edges = self._edges.join(eligible_nodes, "node", "left_semi").toDF(
            "source", "onward", "onward_weight"
        )
        weight = when(col("onward").isNull(), col("weight")).otherwise(combined_weight)
        self._cache.unpersist()
        self._load(
            self._edges.join(second_hop_edges, "source", "left")
            .select(
                "node",
                coalesce("onward", "source").alias("source"),
                weight.alias("weight"),
            )
            .groupBy("node", "source")
            .agg(parallel_weight.alias("weight"))
        )

    def _load(self, edges: DataFrame) -> int:
        """Materialize, salt and cache `edges`, and return the edge count."""
        self._edges, metrics = materialize_with_metrics(
            edges.select("node", "source", "weight"), "edges", size=count("*")
        )
        num_edges = metrics["size"]
        num_partitions = min(
            get_parallelism(self._nodes.sparkSession), num_edges // _EDGES_PER_TASK + 2
        )
        edges = self._edges.union(self._nodes.select("node", "node", lit(0)))

        self._hubs, self._keys = self._find_hubs(num_edges, num_partitions), ["source"]
        if self._hubs is not None:
            salt = pmod(xxhash64("node"), coalesce("salts", lit(1)))
            edges = (
                edges.join(self._hubs, "source", "left")
                .withColumn("salt", salt)
                .drop("salts")
            )
            self._keys.append("salt")

        self._session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        self._cache = (
            rebind_to_session(edges, self._session)
            .repartition(num_partitions, *self._keys)
            .persist()
        )
        return num_edges

    def _find_hubs(self, num_edges: int, num_partitions: int) -> DataFrame | None:
        """Return the sources whose out-degree exceeds the skew threshold, or None. Hubs are fewer than partitions."""
        skew_threshold = max(self.edges_per_salt, num_edges // num_partitions)
        if num_edges <= skew_threshold:
            return None
        salt_counts = self._edges.groupBy("source").agg(
            ceil(count("*") / skew_threshold).alias("salts")
        )
        hubs, metrics = materialize_with_metrics(
            salt_counts.filter(col("salts") > 1), "hubs", count=count("*")
        )
        return broadcast(hubs) if metrics["count"] else None
