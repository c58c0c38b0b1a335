import math

import numpy as np
import pytest

from footfall.llm import neighbours, queries
from footfall.llm.kmeans_tree import KMeansTree
from footfall.llm.neighbours import VectorIndex
from tests.llm.support import read_table_rows, with_conflicting_columns
from tests.support import get_data_dir, create_df, collect_sorted_rows


def create_vectors_df(spark, rows):
    return create_df(spark, "vec_id bigint, embedding array<double>", rows)


def brute_force_knn(
    vectors: np.ndarray, query_ids, k: int = 5
) -> dict[tuple[int, int], float]:
    """Return each query's cosine similarity to its exact `k` nearest neighbours, nearest first. IDs are row indices."""
    norms, top_k = np.linalg.norm(vectors, axis=1), {}
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        top_k |= {(query_id, vec_id): scores[vec_id] for vec_id in ranked_ids[:k]}
    return top_k


def test_query_meets_target_recall_with_exact_scores(spark):
    data_dir = get_data_dir("sf0.1")
    embedding_rows = sorted(
        read_table_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in embedding_rows])
    ground_truth = brute_force_knn(vectors, range(0, len(vectors), 50))
    rows = collect_sorted_rows(queries.nearest_neighbours(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (query_id, rank)
        for query_id in range(0, len(vectors), 50)
        for rank in range(1, 6)
    ]
    true_positives = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in rows
        if (query_id, vec_id) in ground_truth
    }
    assert len(true_positives) >= 0.95 * len(ground_truth)
    assert true_positives == pytest.approx(
        {pair: ground_truth[pair] for pair in true_positives}, abs=1e-14
    )


def test_clustered_vectors_probe_few_leaves_and_recall_generalizes(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=4000)] + 0.3 * rng.normal(
        size=(4000, 16)
    )
    vectors_df = create_vectors_df(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(vectors_df, sample_size=1000, leaf_size=16)
    queries_df = vectors_df.filter("vec_id < 600")
    assert index.sizes.sum() == 4000
    assert (
        index.calibrate(queries_df, 5, 0.97, 100).visits
        < np.count_nonzero(index.sizes) / 8
    )
    retrieved = set(
        collect_sorted_rows(
            index.search(queries_df, sample_size=100), "query_id", "vec_id"
        )
    )
    assert len(retrieved & set(brute_force_knn(vectors, range(600)))) >= 0.93 * 3000


def test_search_is_exact_with_skewed_vectors_and_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_TASK_NUMBERS", 8 * 20)
    vectors = np.random.default_rng(1).normal(size=(300, 8))
    vectors[::3] = vectors[0]
    vectors_df = create_vectors_df(spark, enumerate(vectors.tolist()))
    result_df = VectorIndex.build(vectors_df, leaf_size=20).search(
        vectors_df.filter("vec_id < 90"), recall=1.0
    )
    assert [
        (query_id, vec_id) for query_id, _, vec_id, _ in collect_sorted_rows(result_df)
    ] == list(brute_force_knn(vectors, range(90)))


def test_handles_invalid_rows_duplicates_and_too_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (1, [1e200, 0.0]),
        (2, [0.0, 1e-200]),
        (3, [-1.0, 0.0]),
        (3, [-1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_vectors_df(
            spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
        ),
        "leaf",
        "score",
    )
    assert collect_sorted_rows(
        VectorIndex.build(vectors_df, leaf_size=1).search(vectors_df)
    ) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, -1.0),
        (1, 3, 3, -1.0),
        (2, 1, 1, 0.0),
        (2, 2, 3, 0.0),
        (2, 3, 3, 0.0),
        (3, 1, 2, 0.0),
        (3, 2, 1, -1.0),
    ]


def test_traversal_starts_at_assigned_leaf_and_visits_all_leaves():
    points = np.random.default_rng(2).normal(size=(500, 6))
    tree = KMeansTree.fit(
        points / np.linalg.norm(points, axis=1, keepdims=True),
        branching=3,
        leaf_size=10,
    )
    assert [next(tree.best_bins(point)) for point in points] == tree.leaves_of(
        points
    ).tolist()
    assert sorted(tree.best_bins(points[0])) == [
        node for node, children in enumerate(tree.children) if not children
    ]


def test_empty_table(spark, empty_corpus):
    assert queries.nearest_neighbours(spark, empty_corpus).collect() == []
