"""Approximate nearest neighbour search by cosine similarity, using a k-means tree with distributed leaves.

The tree is fitted on a bounded sample, and every vector is then assigned to a leaf. A search first calibrates, against
brute force, how many leaves a query must probe to reach the target recall. It then routes each query to the shards
that hold its leaves. Shards are equal-sized ranges of the rows ordered by leaf, so a large leaf spans several shards,
and a shard that receives too many queries is replicated.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from footfall.llm.batches import lengths_to_offsets
from footfall.llm.cluster import ship_package
from footfall.llm.kmeans_tree import KMeansTree
from footfall.operators.skew import top_n_per_group
from footfall.runtime import materialize, get_parallelism

log = logging.getLogger(__name__)

_MATCH_SCHEMA = "query_id long, vec_id long, leaf int, score double"
_ROUTE_TYPE = pa.list_(
    pa.struct([("shard", pa.int64()), ("leaves", pa.list_(pa.int32()))])
)

# Number of floats a task holds in memory for each of: a shard's vectors, its queries, and one block of scores.
_TASK_NUMBERS = 1 << 22
_ROUNDING_TOLERANCE = 1e-9


class Calibration(NamedTuple):
    """The number of leaves to probe (`visits`) and the `recall` this achieves on the sampled queries."""

    visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """A k-means `tree`, the materialized `rows` (`vec_id`, `embedding`, `leaf`), and the row count of each node."""

    tree: KMeansTree
    rows: DataFrame
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_size: int = 32_768,
        branching: int = 16,
        leaf_size: int = 64,
    ) -> VectorIndex:
        """Index every valid row of `vec_id` and `embedding`; other columns are not read.

        The tree is fitted on at most `sample_size` rows, sampled by hash, with `leaf_size` of them per leaf. A row
        is invalid if its id or vector is null, or if the vector is zero, contains a null or non-finite value, or
        does not have the most common length. Rows with duplicate ids are all indexed.
        """
        ship_package(vectors.sparkSession)
        valid = _filter_valid_vectors(vectors)
        length_counts = valid.groupBy(size("embedding").alias("length")).count()
        dimensions, total = length_counts.orderBy(desc("count"), "length").first() or (
            1,
            0,
        )
        valid = valid.filter(size("embedding") == dimensions)

        # Downsample first so that each task does not return a full sample of its own.
        downsampled = valid.filter(
            pmod(xxhash64("vec_id"), lit(max(total, 1))) < 2 * sample_size
        )
        sample = _VectorBatch.of(_sample_by_hash(downsampled, sample_size), dimensions)
        tree = KMeansTree.fit(
            sample.values / sample.norms[:, None], branching, leaf_size
        )

        @arrow_udf("int")
        def assign_leaf(embeddings: pa.Array) -> pa.Array:
            return pa.array(tree.leaves_of(_to_scaled_matrix(embeddings, dimensions)))

        rows = materialize(
            valid.withColumn("leaf", assign_leaf("embedding")), "vector-index"
        )
        counts = dict(rows.groupBy("leaf").count().collect())
        return cls(
            tree,
            rows,
            np.array([counts.get(node, 0) for node in range(len(tree.children))]),
        )

    @property
    def dimensions(self) -> int:
        return self.tree.centres.shape[1]

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        recall: float = 0.97,
        sample_size: int = 200,
    ) -> DataFrame:
        """Return each query's `k` approximate nearest rows: `query_id`, `rank` (from 1), `vec_id` and cosine `score`.

        Ties are broken by the smaller id, and rows with the query's own id are excluded. A query returns fewer than
        `k` rows only if no more exist. Invalid queries are dropped, and duplicate query ids use the minimum vector.
        """
        valid = _filter_valid_vectors(queries).filter(
            size("embedding") == self.dimensions
        )
        queries = materialize(
            valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding")),
            "queries",
        )
        n_probes, measured_recall = self.calibrate(queries, k, recall, sample_size)
        log.info(
            "visiting %d of %d leaves for a recall of %.3f",
            n_probes,
            np.count_nonzero(self.sizes),
            measured_recall,
        )
        top_k = _top_k_per_query(self._visit(queries, k, n_probes), k)
        return top_k.select("query_id", col("rank_no").alias("rank"), "vec_id", "score")

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_size: int
    ) -> Calibration:
        """Increase the number of probed leaves until `recall` is reached on up to `sample_size` valid queries."""
        dimensions = self.dimensions
        sample = _VectorBatch.of(_sample_by_hash(queries, sample_size), dimensions)

        def brute_force_knn(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _exact_knn(
                    sample,
                    _VectorBatch.of(batch, dimensions),
                    batch["leaf"].to_numpy(),
                    k,
                )

        ground_truth = defaultdict(list)
        for match in _top_k_per_query(
            self.rows.mapInArrow(brute_force_knn, _MATCH_SCHEMA), k
        ).collect():
            ground_truth[match.query_id].append(match.leaf)
        traversals = [
            (self.tree.best_bins(query), ground_truth[query_id])
            for query_id, query in zip(sample.ids.tolist(), sample.values)
        ]
        n_expected = sum(map(len, ground_truth.values()))
        n_found = 0
        n_probes = 0
        while n_found < min(recall, 1.0) * n_expected:
            n_found += sum(
                leaves.count(next(traversal)) for traversal, leaves in traversals
            )
            n_probes += 1
        return Calibration(n_probes, n_found / n_expected if n_expected else 1.0)

    def _visit(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return the top `k` matches for each query from every shard that holds any of its probed leaves."""
        spark = self.rows.sparkSession
        tree = self.tree
        dimensions = self.dimensions
        sizes = self.sizes
        offsets = lengths_to_offsets(self.sizes)
        rows_per_task = max(_TASK_NUMBERS // dimensions, 1)
        rows_per_shard = min(
            rows_per_task, int(offsets[-1]) // get_parallelism(spark) + 1
        )

        def plan_probes(query: np.ndarray) -> list[tuple[int, list[int]]]:
            leaves_by_shard = defaultdict(list)
            n_candidates = 0
            for probe_index, leaf in enumerate(tree.best_bins(query)):
                if probe_index >= n_probes and n_candidates > k:
                    break
                n_candidates += sizes[leaf]
                for shard in range(
                    offsets[leaf] // rows_per_shard,
                    (offsets[leaf + 1] - 1) // rows_per_shard + 1,
                ):
                    leaves_by_shard[shard].append(leaf)
            return list(leaves_by_shard.items())

        @arrow_udf("array<struct<shard: long, leaves: array<int>>>")
        def route_queries(embeddings: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    pa.array([plan_probes(query)], _ROUTE_TYPE)
                    for query in _to_scaled_matrix(embeddings, dimensions)
                ]
            )

        @arrow_udf("long")
        def assign_shard(leaves: pa.Array, hashes: pa.Array) -> pa.Array:
            leaves = leaves.to_numpy()
            return pa.array(
                (offsets[leaves] + hashes.to_numpy() % sizes[leaves]) // rows_per_shard
            )

        repartitioned = queries.repartition(get_parallelism(spark))
        routed = materialize(
            repartitioned.withColumn("route", route_queries("embedding")), "routes"
        )
        probes = routed.select("vec_id", "embedding", inline("route"))
        replica_counts = materialize(
            probes.groupBy("shard").agg(
                ceil(F.count("*") / rows_per_task).alias("lanes")
            ),
            "lanes",
        )
        probes = (
            probes.join(replica_counts, "shard")
            .withColumn("lane", pmod(xxhash64("vec_id"), "lanes"))
            .drop("lanes")
        )
        shards = (
            self.rows.withColumn("shard", assign_shard("leaf", xxhash64("vec_id")))
            .join(replica_counts, "shard")
            .withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
            .drop("lanes")
        )
        cogrouped = probes.groupBy("shard", "lane").cogroup(
            shards.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(
            lambda shard_probes, shard: _search_shard(
                shard_probes, shard, dimensions, k
            ),
            _MATCH_SCHEMA,
        )


class _VectorBatch(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dimensions: int) -> _VectorBatch:
        values = _to_scaled_matrix(rows["embedding"], dimensions)
        return cls(
            rows["vec_id"].to_numpy(), values, np.sqrt((values * values).sum(axis=1))
        )

    def take(self, rows: np.ndarray | slice) -> _VectorBatch:
        return _VectorBatch(self.ids[rows], self.values[rows], self.norms[rows])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return vectors.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _sample_by_hash(vectors: DataFrame, count: int) -> pa.Table:
    return vectors.orderBy(xxhash64("vec_id", "embedding")).limit(count).toArrow()


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two to avoid overflow without changing cosines."""
    values = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _search_shard(
    probes: pa.Table, shard: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Score each leaf of one shard against the queries that probe it, and keep the top `k` matches per query."""
    queries = _VectorBatch.of(probes, dimensions)
    rows = _VectorBatch.of(shard, dimensions)
    leaves = shard["leaf"].to_numpy()
    leaf_lists = probes["leaves"].combine_chunks()
    probed_leaves = leaf_lists.flatten().to_numpy()
    query_indices = leaf_lists.value_parent_indices().to_numpy()
    matches = [_build_match_batch([], [], [], [])]
    for leaf in np.intersect1d(probed_leaves, leaves):
        in_leaf = leaves == leaf
        matches += _exact_knn(
            queries.take(query_indices[probed_leaves == leaf]),
            rows.take(in_leaf),
            leaves[in_leaf],
            k,
        )
        if sum(map(len, matches)) > 16 * k * len(probes):
            matches = [_top_k_in_batch(pa.concat_batches(matches), k)]
    return pa.Table.from_batches([_top_k_in_batch(pa.concat_batches(matches), k)])


def _exact_knn(
    queries: _VectorBatch, rows: _VectorBatch, leaves: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the exact top `k` of `rows` for each query, processing one block of queries at a time.

    The matrix product only selects candidates. Its rounding error depends on row position, which would break ties
    between identical vectors arbitrarily, so each candidate pair is rescored individually.
    """
    block_size = max(_TASK_NUMBERS // len(rows.ids), 1)
    for start in range(0, len(queries.ids), block_size):
        block = queries.take(slice(start, start + block_size))
        approx_scores = block.values @ rows.values.T / block.norms[:, None] / rows.norms
        approx_scores[block.ids[:, None] == rows.ids] = -np.inf
        kth = -min(k, len(rows.ids))
        threshold = (
            np.maximum(np.partition(approx_scores, kth, axis=1)[:, [kth]], -1.0)
            - _ROUNDING_TOLERANCE
        )
        pairs = np.argwhere(approx_scores >= threshold)
        for chunk in np.array_split(
            pairs, len(pairs) * block.values.shape[1] // _TASK_NUMBERS + 1
        ):
            left = block.take(chunk[:, 0])
            right = rows.take(chunk[:, 1])
            scores = (left.values * right.values).sum(axis=1) / (
                left.norms * right.norms
            )
            yield _top_k_in_batch(
                _build_match_batch(left.ids, right.ids, leaves[chunk[:, 1]], scores), k
            )


def _build_match_batch(*columns: np.ndarray | list) -> pa.RecordBatch:
    fields = {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "leaf": pa.int32(),
        "score": pa.float64(),
    }
    return pa.record_batch(list(columns), schema=pa.schema(fields))


def _top_k_in_batch(matches: pa.RecordBatch, k: int) -> pa.RecordBatch:
    ordered = matches.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    query_ids = ordered["query_id"].to_numpy()
    return ordered.filter(
        np.arange(len(ordered)) - np.searchsorted(query_ids, query_ids) < k
    )
