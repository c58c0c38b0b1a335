"""Incremental connected components, updated as edges are confirmed.

A labels table maps each `node` to its `label`, the root of its component. Root nodes have no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from footfall.runtime import materialize, materialize_with_metrics


def with_component_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the component `label` for each row's `node`."""
    return df.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve parent pointers in `label` to roots by pointer jumping. Each iteration halves the tree depth."""
    parents = materialize(parents, "parents")
    while True:
        grandparents = parents.select(
            col("node").alias("label"), col("label").alias("above")
        )
        joined, metrics = materialize_with_metrics(
            parents.join(grandparents, "label", "left"), "parents", moved=count("above")
        )
        parents = joined.select("node", coalesce("above", "label").alias("label"))
        if not metrics["moved"]:
            return parents


def merge(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by `edges` (`node`, `other`) and return the updated labels.

    Each iteration drops intra-component edges and attaches every root to its smallest adjacent root, if smaller.
    """
    while True:
        for _ in range(2):
            edges = with_component_label(edges, labels).select(
                col("other").alias("node"), col("label").alias("other")
            )
        cross_edges = edges.filter(col("node") != col("other")).select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        edges, metrics = materialize_with_metrics(
            cross_edges.distinct(), "links", size=count("*")
        )
        if not metrics["size"]:
            return labels
        labels = resolve_roots(
            labels.unionByName(edges.groupBy("node").agg(F.min("other").alias("label")))
        )
