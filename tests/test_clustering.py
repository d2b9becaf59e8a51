"""Test clustering algorithms against in-memory reference implementations."""

import numpy as np
import pytest

from sievelab.operators import clustering
from sievelab.runtime import checkpoint_to_parquet
from tests.support import pairwise_distances, to_pandas, make_points_df, rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def reference_dbscan(points: np.ndarray, radius: float, min_points: int) -> list[tuple]:
    adjacency = pairwise_distances(points) <= radius
    is_core = adjacency.sum(axis=1) >= min_points
    labels = np.zeros(len(points), dtype=int)
    for seed in np.flatnonzero(is_core):
        if not labels[seed]:
            members = adjacency[seed] & is_core
            while not np.array_equal(
                expanded := adjacency[members].any(axis=0) & is_core, members
            ):
                members = expanded
            labels[members] = labels.max() + 1
    return [
        (radius, i, is_core[i], min(labels[adjacency[i] & is_core], default=0))
        for i in range(len(points))
    ]


def test_seeded_kmeans_matches_lloyds_algorithm(spark):
    points = (
        np.random.default_rng(9).normal(size=(300, 2)) + np.arange(300)[:, None] % 3
    )
    df = (
        make_points_df(spark, points)
        .selectExpr("*", "if(id < 270, string(id % 3), NULL) AS kind")
        .repartition(3)
    )
    centroids = np.array([points[:270][label::3].mean(axis=0) for label in range(3)])
    labels = None
    while not np.array_equal(
        new_labels := ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1),
        labels,
    ):
        labels = new_labels
        centroids = np.array(
            [points[new_labels == label].mean(axis=0) for label in range(3)]
        )
    actual = to_pandas(clustering.seeded_kmeans(df, "kind", 2), "id")
    assert actual.cluster_name.tolist() == list(map(str, labels))
    np.testing.assert_allclose(np.stack(actual.centre), centroids[labels])
    assert clustering.seeded_kmeans(df.where("kind IS NULL"), "kind", 2).isEmpty()


def test_medoids_are_distinct_when_most_points_are_duplicates(spark):
    points = np.vstack([np.zeros((5_000, 2)), [[1, 0], [0, 1]]])
    assignments = to_pandas(clustering.k_medoids(make_points_df(spark, points), 5))
    assert (
        set(assignments.medoid_id) == {0, 5_000, 5_001}
        and assignments.distance.sum() == 0
    )


def laplacian_spectrum(edges) -> tuple[np.ndarray, np.ndarray]:
    weights = np.zeros((edges.src.max() + 1,) * 2)
    weights[edges.src, edges.dst] = edges.weight
    scale = weights.sum(axis=1) ** -0.5
    return weights, np.linalg.eigvalsh(
        np.eye(len(weights)) - scale[:, None] * weights * scale
    )


def test_kmeans_finds_small_outlier_clusters(spark):
    points = np.vstack(
        [
            np.random.default_rng(3).normal(size=(60_000, 2)),
            [[900.0, 0], [901, 0], [0, -900]],
        ]
    )
    result = clustering.kmeans(
        checkpoint_to_parquet(make_points_df(spark, points)), [3]
    )[3]
    assert sorted(result.members) == [1, 2, 60_000]


def test_silhouette_matches_hand_computed_value(spark):
    df = make_points_df(spark, np.array([[0.0], [2], [10]])).selectExpr(
        "point", "id div 2 AS part"
    )
    assert clustering.silhouette(df, "part") == pytest.approx(
        (8 / 10 + 6 / 8 + 0) / 3, abs=1e-6
    )
    assert clustering.silhouette(df.where("part = 0"), "part") is None
