"""Pivot clustering, used to shard a permutation index and route queries to its shards."""

import math
from dataclasses import dataclass

import numpy as np

from sievelab.llm.arrays import sizes_to_bounds, concat_ranges, mix64

_MAX_CELLS_PER_BATCH = 2**17
_CLUSTERING_ITERATIONS = 5


def smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the `k` smallest values in each row, in arbitrary order."""
    return np.argpartition(values, min(k, values.shape[1]) - 1, axis=1)[:, :k]


def find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's `k` nearest pivots, nearest first. Pivots must be unit length."""
    results = []
    for batch in np.array_split(
        vectors, math.ceil(len(vectors) * len(pivots) / _MAX_CELLS_PER_BATCH)
    ):
        distances = -(batch @ pivots.T)
        nearest = np.sort(smallest_k_indices(distances, k), axis=1)
        order = np.take_along_axis(distances, nearest, axis=1).argsort(
            axis=1, kind="stable"
        )
        results.append(np.take_along_axis(nearest, order, axis=1).astype(np.uint16))
    return np.concatenate(results)


def compute_cluster_centroids(pivots: np.ndarray, n_clusters: int) -> np.ndarray:
    """Cluster the pivots with spherical k-means and return up to `n_clusters` unit-length centroids."""
    centroids = pivots[np.random.default_rng(0).permutation(len(pivots))[:n_clusters]]
    for _ in range(_CLUSTERING_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, find_nearest_pivots(pivots, centroids, 1).ravel(), pivots)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


@dataclass(frozen=True)
class ShardLayout:
    """Assigns each vector to its nearest centroid's cluster, which is hash-partitioned by id into shards.

    `shard_counts` holds the number of shards per cluster. Shard ids are consecutive across clusters.
    """

    centres: np.ndarray
    shard_counts: np.ndarray

    def shards_of(self, ids: np.ndarray, cluster_ids: np.ndarray) -> np.ndarray:
        hashes = (mix64(ids.view(np.uint64)) >> 1).view(np.int64)
        return (
            sizes_to_bounds(self.shard_counts)[cluster_ids]
            + hashes % self.shard_counts[cluster_ids]
        )

    def visits(
        self, vectors: np.ndarray, n_probe: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (row index, shard id) pairs for all shards of each vector's `n_probe` nearest clusters."""
        nearest = np.sort(find_nearest_pivots(vectors, self.centres, n_probe), axis=1)
        counts = self.shard_counts[nearest]
        shards = concat_ranges(
            sizes_to_bounds(self.shard_counts)[nearest].ravel(), counts.ravel()
        )
        return np.arange(len(vectors)).repeat(counts.sum(axis=1)), shards

    def reach_needed(self, vector: np.ndarray, cluster_ids: list[int]) -> np.ndarray:
        """Return, for each of `cluster_ids`, the smallest `n_probe` guaranteed to route the vector to it."""
        similarities = self.centres @ vector
        return (similarities >= similarities[cluster_ids, None]).sum(axis=1)
