import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from sievelab.llm import jobs
from sievelab.llm.centroids import cluster_vectors
from sievelab.llm.vantage_tree import VantagePointTree
from sievelab.runtime import create_small_table
from tests.support import rows, read_stored_table


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_kmeans(
    ids: list[int], vectors: np.ndarray, k: int, iterations: int = 3
) -> tuple:
    points = np.floor(64 * vectors.astype(float)).astype(np.int64)
    centroids = points[sorted(range(len(ids)), key=lambda i: sha256(f"1:{ids[i]}"))[:k]]
    for _ in range(iterations):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        for cluster_id in set(assignments):
            centroids[cluster_id] = (
                points[assignments == cluster_id].sum(axis=0)
                // (assignments == cluster_id).sum()
            )
    sq_dists = squared_distances(points, centroids)
    return sq_dists.argmin(axis=1), sq_dists.min(axis=1), centroids


def table(spark, records):
    return create_small_table(spark, records, "key long, values array<double>")


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 70),
    st.integers(1, 5),
    st.sampled_from([1, 7, 10**8]),
    st.integers(2, 5),
)
def test_tree_matches_brute_force_search_with_ties(
    seed, num_centroids, dimensions, scale, leaf_size
):
    rng = np.random.default_rng(seed)
    centroids, points = (
        scale * rng.integers(-3, 4, (size, dimensions)) for size in (num_centroids, 60)
    )
    indices, sq_dists, _ = VantagePointTree(centroids, leaf_size).nearest(points)
    assert (
        indices.tolist() == squared_distances(points, centroids).argmin(axis=1).tolist()
    )
    assert (
        sq_dists.tolist() == squared_distances(points, centroids).min(axis=1).tolist()
    )


def test_tree_prunes_most_nodes_when_vectors_are_near_centroids():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-1000, 1000, (2048, 16))
    indices, _, visits = VantagePointTree(centroids).nearest(
        centroids + rng.integers(-20, 20, centroids.shape)
    )
    assert indices.tolist() == list(range(2048)) and visits.mean() < 25


def test_job_matches_reference_kmeans(spark, data):
    embeddings = read_stored_table(data, "embeddings")
    ids = embeddings.vec_id.tolist()
    assignments, sq_dists, centroids = reference_kmeans(
        ids, np.stack(embeddings.embedding), 16
    )
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids.tolist()]
    expected = [
        (
            vec_id,
            cluster_id,
            sq_dist,
            sq_dists[assignments == cluster_id].sum(),
            sq_dists.sum(),
            digests[cluster_id],
        )
        for vec_id, cluster_id, sq_dist in zip(ids, assignments, sq_dists)
    ]
    assert rows(jobs.embedding_clusters(spark, data)) == sorted(expected)


def test_empty_clusters_from_duplicate_vectors_keep_their_centroids(
    spark, like_a_cluster
):
    vectors = np.random.default_rng(2).integers(-2, 2, (600, 2)) / 50
    vectors[:300] = 5.0
    assignments, sq_dists, centroids = reference_kmeans(list(range(600)), vectors, 9)
    result = cluster_vectors(
        table(spark, enumerate(vectors.tolist())).repartition(7),
        "key",
        "values",
        2,
        k=9,
    )
    assert rows(result.assignments) == list(zip(range(600), assignments, sq_dists))
    cluster_sizes = np.bincount(assignments, minlength=9).tolist()
    assert rows(result.clusters.drop("cluster_inertia")) == list(
        zip(range(9), centroids.tolist(), cluster_sizes)
    )
    assert 0 in cluster_sizes


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 50_000,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    records = [
        *enumerate(invalid_vectors, 10),
        (1, [0.0, 0.0]),
        (1, [0.0, 0.0]),
        (None, [-0.001, 1.0]),
    ]
    vectors = table(spark, records).selectExpr(
        "*", *[f"'extra' AS {name}" for name in ("id", "vector", "cluster")]
    )
    result = cluster_vectors(vectors, "key", "values", 2)
    assert rows(result.assignments) == [(None, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert rows(result.clusters) == [
        (0, [0, 0], 2, 0),
        (1, [0, 0], 0, 0),
        (2, [-1, 64], 1, 0),
    ]
    empty_result = cluster_vectors(vectors.limit(0), "key", "values", 2)
    assert empty_result.assignments.dtypes == result.assignments.dtypes
    assert empty_result.assignments.isEmpty() and empty_result.clusters.isEmpty()


def test_raises_on_overflow_or_centroids_too_large_to_broadcast(spark):
    with pytest.raises(PythonException, match="overflow"):
        cluster_vectors(table(spark, [(1, [1e30, 0.0])]), "key", "values", 2)
    with pytest.raises(ValueError):
        cluster_vectors(
            table(spark, []), "key", "values", 2, k=100, max_centroid_values=199
        )
