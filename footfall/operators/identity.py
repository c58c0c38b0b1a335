"""Identity resolution: cluster visitor ids linked by cookie resets, shared households or cookie-rotating crawlers."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    posexplode,
    xxhash64,
)

from footfall.operators.graph import Graph, encode_edges, assign_node_ids
from footfall.operators.skew import join_group_stats, skew_join
from footfall.runtime import materialize, materialize_with_metrics

_STEPS_PER_CONTRACTION = 10


def cluster_visitors(events: DataFrame) -> DataFrame:
    """Cluster visitors by shared sessions or IPs, returning each with its cluster's minimum `uid` and size.

    Visitors that share a session or IP are linked to the minimum `uid` among them rather than pairwise, so a
    gateway with a million visitors produces only a million edges.
    """
    identifiers = materialize(
        events.select("uid", posexplode(array("sid", "ip")).alias("kind", "shared"))
        .dropna()
        .distinct(),
        "uses",
    )
    anchors = identifiers.groupBy("kind", "shared").agg(
        F.min("uid").alias("anchor"), F.count("*").alias("visitors")
    )
    edges = join_group_stats(
        identifiers,
        anchors.filter(col("visitors") > 1),
        ["kind", "shared"],
        size="visitors",
    )

    visitors = assign_node_ids(identifiers.select("uid").distinct())
    encoded_edges = encode_edges(
        edges.selectExpr("uid AS node", "anchor AS source"), visitors, "uid"
    )
    components = materialize(
        find_connected_components(visitors, encoded_edges).drop("node"), "components"
    )
    cluster_stats = components.groupBy("label").agg(
        F.min("uid").alias("cluster_uid"), F.count("*").alias("cluster_size")
    )
    return join_group_stats(
        components, cluster_stats, ["label"], size="cluster_size"
    ).drop("label")


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `label` identifying each node's connected component, given a two-column DataFrame of `edges`.

    Each iteration propagates the label with the lowest hash, contracts nodes with equal labels and repeats on
    the smaller graph. Reseeding the hash in every iteration makes even long chains shrink geometrically.
    """
    contractions = []
    for iteration in count():
        edges, metrics = materialize_with_metrics(
            _symmetrize_edges(edges), "links", count=F.count("*")
        )
        if not metrics["count"]:
            break
        active_nodes = edges.select("node").distinct()
        with Graph(active_nodes, edges.withColumn("weight", lit(0))) as graph:
            min_hash_label = min_by("label", xxhash64("label", lit(iteration))).alias(
                "label"
            )
            labels, _ = graph.propagate(
                active_nodes.withColumn("label", col("node")),
                _STEPS_PER_CONTRACTION,
                [min_hash_label],
            )
        contractions.append(labels)
        labelled_edges = skew_join(edges, labels, "node", spread_by="source")
        edges = skew_join(
            labelled_edges,
            labels.toDF("source", "other"),
            "source",
            "node",
            counted=edges,
        )
        edges = edges.select("label", "other")

    # Later contractions are much smaller than earlier ones, so compose the label mappings in reverse order.
    label_mappings = [nodes.withColumn("label", col("node")), *contractions]
    resolved = label_mappings.pop()
    for mapping in reversed(label_mappings):
        relabelled = skew_join(
            mapping,
            resolved.selectExpr("node AS label", "label AS final"),
            "label",
            "node",
            "left",
        )
        resolved = relabelled.withColumn("label", coalesce("final", "label")).drop(
            "final"
        )
    return resolved


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = expr(
        "inline(array(named_struct('node', a, 'source', b), named_struct('node', b, 'source', a)))"
    )
    return edges.toDF("a", "b").filter("a != b").select(both_directions).distinct()
