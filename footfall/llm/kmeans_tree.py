"""A hierarchical k-means tree over unit vectors, with best-bin-first search.

See Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data", 2014.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. Each node has a unit centroid and a range of child ids, empty for a leaf."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ) -> KMeansTree:
        """Recursively cluster the unit vectors in `sample` until each leaf has at most `leaf_size` distinct vectors."""
        rng = np.random.default_rng(seed)
        centres, children = [np.zeros(sample.shape[1])], [range(0)]
        stack = [(0, np.unique(sample, axis=0))]
        while stack:
            node, points = stack.pop()
            if len(points) <= leaf_size:
                continue
            centroids = _spherical_kmeans(
                points, min(branching, -(-len(points) // leaf_size)), rng
            )
            labels = (points @ centroids.T).argmax(axis=1)
            if len(cluster_ids := np.unique(labels)) > 1:
                children[node] = range(len(centres), len(centres) + len(cluster_ids))
                stack += [
                    (child, points[labels == cluster_id])
                    for child, cluster_id in zip(children[node], cluster_ids)
                ]
                centres += list(centroids[cluster_ids])
                children += [range(0)] * len(cluster_ids)
        return cls(np.array(centres), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        node_ids = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if child_ids := self.children[node]:
                node_ids[rows] = child_ids.start + (
                    vectors[rows] @ self.centres[child_ids.start : child_ids.stop].T
                ).argmax(axis=1)
                stack += [
                    (child, rows[node_ids[rows] == child])
                    for child in np.unique(node_ids[rows])
                ]
        return node_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves best-bin-first: descend to a leaf, queue unexplored branches, resume from the nearest."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while child_ids := self.children[node]:
                distances = (
                    -self.centres[child_ids.start : child_ids.stop] @ query
                ).tolist()
                (_, node), *unexplored = sorted(zip(distances, child_ids))
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield node


def _spherical_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(_LLOYD_STEPS):
        sums = (
            (points @ centroids.T).argmax(axis=1) == np.arange(n_clusters)[:, None]
        ) @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids
