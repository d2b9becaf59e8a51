"""Test high-dimensional and hierarchical density clustering against full distance matrices."""

import numpy as np
import pytest
from sievelab.operators.hierarchy import DensityHierarchy
from tests.support import (
    pairwise_distances,
    make_points_df,
    rows,
    write_table,
)


def make_blobs(num_points: int, dimensions: int) -> np.ndarray:
    """Generate blobs of varying density with many duplicates and some outliers, snapped to a grid so distances tie."""
    rng = np.random.default_rng(dimensions)
    centres = rng.uniform(-6, 6, (4, dimensions))
    stddevs = np.array([0.3, 0.5, 0.8, 3.0])
    labels = rng.choice(4, num_points, p=[0.3, 0.3, 0.3, 0.1])
    points = (
        np.round(
            8
            * (
                centres[labels]
                + stddevs[labels, None] * rng.standard_normal((num_points, dimensions))
            )
        )
        / 8
    )
    points[::5] = points[3]
    return points


def reference_mst_weights(weights: np.ndarray, max_weight: float) -> np.ndarray:
    """Return the sorted minimum spanning tree edge weights up to `max_weight`, using Prim's algorithm."""
    min_weights = weights[0].copy()
    unvisited = np.arange(len(weights)) > 0
    mst_weights = []
    while unvisited.any():
        nearest = np.flatnonzero(unvisited)[min_weights[unvisited].argmin()]
        mst_weights.append(min_weights[nearest])
        unvisited[nearest], min_weights = False, np.minimum(
            min_weights, weights[nearest]
        )
    return np.sort([weight for weight in mst_weights if weight <= max_weight])


def assert_minimum_spanning_forest(
    points: np.ndarray, min_points: int, max_radius: float, src_ids, dst_ids, radii
) -> np.ndarray:
    distances = pairwise_distances(points)
    core_distances = np.sort(distances, axis=1)[:, min_points - 1]
    weights = np.maximum(distances, np.maximum.outer(core_distances, core_distances))
    components = np.arange(len(points))
    for src, dst in zip(src_ids, dst_ids, strict=True):
        assert src < dst and components[src] != components[dst]
        components[components == components[dst]] = components[src]
    assert np.array_equal(radii, weights[src_ids, dst_ids])
    assert np.array_equal(np.sort(radii), reference_mst_weights(weights, max_radius))
    return core_distances


def test_too_few_points_have_no_core_distance_and_no_links(spark):
    hierarchy = DensityHierarchy.fit(make_points_df(spark, np.zeros((3, 2))), 4, 1.0)
    assert (
        rows(hierarchy.cores) == [(0, None), (1, None), (2, None)]
        and hierarchy.links.isEmpty()
    )
