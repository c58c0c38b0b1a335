"""Near-duplicate detection by Jaccard similarity of word shingle sets.

1. Documents with identical sets are collapsed into one node, so any number of copies costs one comparison.
2. Nodes that match on a band of their MinHash signatures share an LSH bucket. Each bucket forms a star graph around
   its most representative member, and each node is compared with its most frequent centre: one pair per node.
3. A bucket that still spans several components may contain edges that bypass its centre. Its nodes go through an
   exact prefix filter, whose buckets are also processed as stars. Here a node may have thousands of centres, so
   centres are packed into blocks, and the node's set is shuffled once per block instead of once per centre.

Every edge is verified on the two full sets. Intermediate results stay in shared scratch storage until the output is
written, so they survive executor loss. Both sides of each join are materialized, which lets Spark split skewed keys.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from footfall.llm import components, minhash
from footfall.llm.batches import binary_array, list_array, struct_array
from footfall.llm.cluster import slice_udf, create_join_session
from footfall.llm.columns import row_key, with_struct_fields, join_as_struct
from footfall.llm.overlaps import find_spanning_links
from footfall.operators.skew import with_row_number, sieve
from footfall.runtime import (
    materialize,
    materialize_with_metrics,
    materialize_and_clean_up,
    rebind_to_session,
)

# Each prefix filter bucket starts with one block's worth of centres; the count grows by this factor every round.
_GROWTH_FACTOR = 16

# Maximum centres and shingles per block, and the approximate number of probe node shingles per comparison group.
_BLOCK_CENTRES = 1 << 10
_BLOCK_SHINGLES = 1 << 19
_VISITING_SHINGLES = 1 << 21


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.

    With the default bands, the probability that a pair shares no LSH bucket is five in a million at the threshold,
    and less than one in ten billion at 85% similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4

    def sketch(self, spark: SparkSession) -> Column:
        """Return a struct column with the `size`, `fingerprint` and LSH `buckets` of the shingle set of `text`."""

        def compute_sketches(texts: pa.Array) -> pa.Array:
            hashes, offsets = minhash.shingle_sets(texts, self.shingle_words)
            band_keys = minhash.band_keys(
                minhash.signatures(hashes, offsets, self.bands * self.band_rows),
                self.bands,
            )
            row_indices = np.arange(len(offsets))
            return struct_array(
                size=np.diff(offsets),
                fingerprint=binary_array(
                    minhash.fingerprints(hashes, offsets).ravel(), 2 * row_indices
                ),
                buckets=list_array(
                    band_keys.view(np.int64).ravel(), self.bands * row_indices
                ),
            )

        return slice_udf(
            spark,
            "size long, fingerprint binary, buckets array<long>",
            compute_sketches,
        )("text")

    def shingles(self, spark: SparkSession) -> Column:
        """Return a column with the full shingle set of `text`, as 64-bit hashes."""

        def compute_shingles(texts: pa.Array) -> pa.Array:
            hashes, offsets = minhash.shingle_sets(texts, self.shingle_words)
            return list_array(hashes.view(np.int64), offsets)

        return slice_udf(spark, "array<long>", compute_shingles)("text")


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and the row `key` for each row of `docs`.

    `component_id` is the minimum id in the row's connected component, and `kept` is true if that is the row's own id.
    Words are split on ASCII whitespace, with A-Z lowercased; a text shorter than a shingle counts as one shingle.
    Null texts and texts without words match nothing. Each row is evaluated on its own text, even if ids repeat, and
    `component_id` is null only if the component has no non-null id. Only `doc_id` and `text` are read.
    """
    return rebind_to_session(
        materialize_and_clean_up(
            lambda: _assign_components(docs, similarity), "near-duplicates"
        ),
        docs.sparkSession,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per component, with all its columns: the one with the minimum id, even if it is repeated.

    Only rows that might be dropped are shuffled for the join, and only exact duplicate rows are sorted.
    """
    decisions = materialize(
        find_near_duplicates(docs, similarity).groupBy("key", "kept").count(),
        "verdicts",
    )
    duplicate_hashes = decisions.filter("NOT kept OR count > 1").select(
        xxhash64("key").alias("hash")
    )
    candidates, passthrough = sieve(docs, [xxhash64(row_key())], duplicate_hashes)
    joined, match_col = join_as_struct(
        candidates, row_key(), decisions.filter("kept"), "inner"
    )
    is_repeated = col(match_col)["count"] > 1
    row_number = F.row_number().over(
        Window.partitionBy(col(match_col)["key"]).orderBy("doc_id")
    )
    first_copies = (
        joined.filter(is_repeated)
        .withColumn(match_col, row_number)
        .filter(col(match_col) == 1)
    )
    return passthrough.union(joined.filter(~is_repeated).drop(match_col)).union(
        first_copies.drop(match_col)
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", row_key().alias("key"))
    join_session = create_join_session(spark)
    sketches = with_struct_fields(texts, similarity.sketch(spark)).drop("text")
    sketches = rebind_to_session(materialize(sketches, "sketches"), join_session)
    nodes = _distinct_shingle_sets(sketches)

    # Full shingle sets are larger than their texts, so compute them only for nodes that share a bucket.
    members = _find_candidate_buckets(nodes)
    candidates = rebind_to_session(
        _join_node_texts(
            nodes.join(members, "node", "left_semi"),
            rebind_to_session(texts, join_session),
        ),
        spark,
    )
    sets = candidates.select("node", similarity.shingles(spark).alias("shingles"))
    sets = rebind_to_session(materialize(sets, "shingles"), join_session)
    edges = _verify_edges(_star_edges(members), sets, similarity)
    labels = components.resolve_roots(edges.withColumnRenamed("other", "label"))

    unresolved = materialize(
        sets.join(_find_unresolved_nodes(members, labels), "node"), "unsettled"
    )
    labels = _merge_prefix_matches(
        _build_prefix_index(unresolved, similarity),
        labels,
        rebind_to_session(unresolved, spark),
        similarity,
    )

    component_id = coalesce("component_id", "doc_id")
    return sketches.join(_component_ids(nodes, labels), "fingerprint", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "key",
    )


def _distinct_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Assign a `node` id to each distinct non-empty set, with its minimum `doc_id` and a representative row `key`."""
    distinct = (
        sketches.filter(col("size") > 0)
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min("key").alias("key"),
            first("buckets").alias("buckets"),
        )
    )
    return materialize(
        distinct.withColumn("node", monotonically_increasing_id()), "sets"
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and the number of `others` in the bucket, for buckets with at least two nodes."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg((count("*") - 1).alias("others"))
        .filter(col("others") > 0)
    )
    return materialize(
        members.join(
            materialize(shared_buckets, "buckets").hint("shuffle_hash"), "bucket"
        ),
        "members",
    )


def _join_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each `node` to one representative `text` with that shingle set."""
    node_keys = materialize(nodes.select("node", "key"), "candidates")
    prefiltered, _ = sieve(
        texts, [xxhash64("key")], node_keys.select(xxhash64("key").alias("hash"))
    )
    matched = prefiltered.join(node_keys.hint("shuffle_hash"), "key")
    return materialize(
        matched.select("node", "text").dropDuplicates(["node"]), "candidate-texts"
    )


def _star_edges(members: DataFrame) -> DataFrame:
    """Pair each `node` with the `other` node that is most often the centre of its buckets.

    A bucket's centre is the member with the most collisions across all buckets, which in a cluster of edited copies
    is the one closest to the original. Edges only point to higher-priority centres, so they form a forest.
    """
    priority = struct(
        F.sum("others").over(Window.partitionBy("node")).alias("mates"), "node"
    )
    centres = (
        members.withColumn("standing", priority)
        .groupBy("bucket")
        .agg(F.max("standing").alias("centre"))
    )
    edges = (
        members.join(materialize(centres, "centres"), "bucket")
        .filter(col("node") != col("centre.node"))
        .repartition("node")
        .groupBy("node", "centre")
        .count()
        .groupBy("node")
        .agg(F.max(struct("count", "centre"))["centre"]["node"].alias("other"))
    )
    return materialize(edges, "star-edges")


def _verify_edges(
    edges: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the edges between `node` and `other` whose full shingle sets meet the Jaccard threshold."""
    other_sets = sets.select(
        col("node").alias("other"), col("shingles").alias("theirs")
    )
    overlap = F.size(array_intersect("shingles", "theirs")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("theirs")
    pairs = edges.join(sets, "node").join(other_sets, "other")
    return pairs.filter(
        (100 + similarity.percent) * overlap >= similarity.percent * total_size
    ).select("node", "other")


def _find_unresolved_nodes(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket with a node from another component."""
    is_mixed = (F.min("label") < F.max("label")).alias("mixed")
    buckets = (
        components.with_component_label(members, labels).groupBy("bucket").agg(is_mixed)
    )
    return (
        members.join(materialize(buckets.filter("mixed"), "mixed-buckets"), "bucket")
        .select("node")
        .distinct()
    )


def _build_prefix_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build the prefix filter index, with columns `shingle`, `node`, `size` and `reach`.

    A node's prefix contains every shingle that could be the rarest one it shares with a matching set. `reach` is the
    maximum size of that set if only this shingle and more frequent ones can be shared. A passage quoted by a third
    of the corpus therefore only generates candidate pairs among texts that contain little else.
    """
    postings = sets.select(
        "node",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shared_shingles = materialize(
        postings.groupBy("shingle").count().filter(col("count") > 1), "shared-shingles"
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    max_overlap = col("left")
    size = col("size")
    percent = similarity.percent
    return (
        postings.join(shared_shingles.hint("shuffle_hash"), "shingle")
        .withColumn("left", F.row_number().over(frequency_window).cast("long"))
        .filter(100 * max_overlap >= percent * size)
        .select(
            "shingle",
            "node",
            "size",
            (floor(max_overlap * (100 + percent) / percent) - size).alias("reach"),
        )
    )


def _merge_prefix_matches(
    prefixes: DataFrame,
    labels: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Update `labels` with all matches between nodes that share a prefix shingle.

    Each round samples some nodes of every shingle as star centres, compares them, and removes them from the index.
    Merged components need no further comparison, and the sample size grows until no shingle has centres left.
    """
    size = col("size")
    reach = col("reach")
    sample_size = _BLOCK_CENTRES
    while True:
        labelled = materialize(
            components.with_component_label(prefixes, labels), "prefixes"
        )
        mixed_shingles, metrics = materialize_with_metrics(
            _find_cross_component_shingles(labelled),
            "mixed-shingles",
            most=F.max("n_centres"),
        )
        if not metrics["most"]:
            return labels
        is_eligible = when(col("by_reach"), size <= reach).otherwise(
            col("label") != col("main_label")
        )
        is_sampled = (
            pmod(xxhash64("node"), lit(2**32)) / 2**32 * col("n_centres") < sample_size
        )
        active_prefixes = materialize(
            labelled.join(mixed_shingles, "shingle")
            .filter((reach >= col("least_size")) & (size <= col("most_reach")))
            .select(
                *labelled.columns,
                "n_nodes",
                (is_eligible & is_sampled).alias("is_centre"),
            ),
            "open-prefixes",
        )
        edges = _find_links_in_groups(
            _build_comparison_groups(active_prefixes), sets, similarity.percent
        )
        labels = components.merge(labels, rebind_to_session(edges, labels.sparkSession))
        if metrics["most"] <= sample_size:
            return labels
        prefixes = active_prefixes.filter("NOT is_centre").select(*prefixes.columns)
        sample_size = sample_size * _GROWTH_FACTOR


def _assign_centre_blocks(active_prefixes: DataFrame) -> DataFrame:
    """Return the `node`, `label` and `block` of every centre. Blocks of larger sets hold fewer centres.

    Centres are ordered by their most frequent shingle, so that those probed by the same nodes are co-located.
    """
    sets_per_block = F.pow(2, floor(log2(_BLOCK_SHINGLES / F.max("size")))).cast("long")
    centres = (
        active_prefixes.filter("is_centre")
        .groupBy("node", "label")
        .agg(
            greatest(least(sets_per_block, lit(_BLOCK_CENTRES)), lit(1)).alias(
                "capacity"
            ),
            F.max(struct("n_nodes", "shingle")).alias("crowd"),
        )
    )
    numbered = with_row_number(
        centres, [desc("capacity"), desc("crowd"), "node"], "place", first=0
    )
    return numbered.select(
        "node", "label", (col("place") - col("place") % col("capacity")).alias("block")
    )


def _build_comparison_groups(active_prefixes: DataFrame) -> DataFrame:
    """Group every `node` with the centres of its shingles, in bounded groups keyed by `block` and `part`.

    A block's probe nodes are hash-partitioned across its parts, and its centres are replicated to every part.
    """
    centres = _assign_centre_blocks(active_prefixes)
    prefix_blocks = materialize(
        active_prefixes.join(centres.drop("label"), "node", "left"), "placed-prefixes"
    )
    centre_stats = (
        prefix_blocks.filter("is_centre")
        .groupBy("shingle", col("block").alias("host"))
        .agg(
            when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
    )
    probes = materialize(
        prefix_blocks.join(materialize(centre_stats, "stars"), "shingle")
        .filter(
            "label IS DISTINCT FROM only_label AND size <= most_reach AND reach >= least_size"
        )
        .filter("NOT is_centre OR block <= host")
        .select("node", "label", "size", col("host").alias("block"))
        .distinct(),
        "visitors",
    )
    part_counts = probes.groupBy("block").agg(
        ceil(F.sum("size") / _VISITING_SHINGLES).alias("parts")
    )
    members = centres.withColumn("is_centre", lit(True)).unionByName(
        probes.drop("size").withColumn("is_centre", lit(False))
    )
    all_parts = sequence(lit(0), col("parts") - 1)
    hashed_part = array(pmod(xxhash64("node"), "parts"))
    part = explode(when(col("is_centre"), all_parts).otherwise(hashed_part))
    return materialize(
        members.join(broadcast(part_counts), "block")
        .withColumn("part", part)
        .drop("parts"),
        "meetings",
    )


def _find_links_in_groups(
    group_members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return edges that merge the components of all matching probes and centres. Runs in the session of `sets`."""

    def find_group_edges(group: pa.Table) -> pa.Table:
        is_centre = group["is_centre"].to_numpy()
        return find_spanning_links(
            group.filter(~is_centre), group.filter(is_centre), percent
        )

    groups = sets.join(group_members.hint("shuffle_hash"), "node").groupBy(
        "block", "part"
    )
    return materialize(
        groups.applyInArrow(find_group_edges, "node long, other long"), "confirmed"
    )


def _find_cross_component_shingles(labelled: DataFrame) -> DataFrame:
    """Find the shingles that can connect different components, and choose which of their nodes must be centres.

    A cross-component edge has an endpoint outside the shingle's largest component. Its smaller endpoint also has
    `size <= reach`. Using either kind of node as centres therefore finds every edge, so the rarer kind is chosen.
    """
    n_outside_largest = F.sum("n") - F.max("n")
    n_within_reach = F.sum("n_within_reach")
    return (
        labelled.groupBy("shingle", "label")
        .agg(
            count("*").alias("n"),
            count_if(col("size") <= col("reach")).alias("n_within_reach"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        .groupBy("shingle")
        .agg(
            F.sum("n").alias("n_nodes"),
            least(n_outside_largest, n_within_reach).alias("n_centres"),
            (n_within_reach < n_outside_largest).alias("by_reach"),
            max_by("label", "n").alias("main_label"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
        .filter(col("n_centres") > 0)
    )


def _component_ids(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Map each `fingerprint` to the minimum document id in its component."""
    labelled = materialize(
        components.with_component_label(
            nodes.select("node", "fingerprint", "first_id"), labels
        ),
        "labelled",
    )
    min_ids = materialize(
        labelled.groupBy("label").agg(F.min("first_id").alias("component_id")),
        "components",
    )
    return labelled.join(min_ids, "label").select("fingerprint", "component_id")
