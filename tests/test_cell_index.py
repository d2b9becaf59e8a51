"""Test the per-task neighbour search against brute force on generated points with ties and extreme values."""

import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sievelab.operators.space import (
    CellIndex,
    within_radius_mask,
    lexicographic_argsort,
)
from tests.support import pairwise_distances


@st.composite
def point_sets(draw) -> np.ndarray:
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    shape = draw(st.integers(1, 700)), draw(st.integers(1, 6))
    points = rng.standard_cauchy(shape).round(draw(st.integers(-1, 3)))
    return points * draw(st.sampled_from([1e-9, 0.1, 1e12])) + draw(
        st.sampled_from([0.0, 0.3, 1e9])
    )


@given(point_sets(), st.integers(1, 12))
@settings(max_examples=60, deadline=None, derandomize=True, database=None)
def test_nearest_neighbours_match_brute_force(points, k):
    index = CellIndex(np.arange(len(points)), points)
    _, ids, _ = index.nearest(points, np.full(len(points), np.inf), k)
    assert (
        ids.tolist()
        == np.argsort(pairwise_distances(points), axis=1, kind="stable")[:, :k]
        .ravel()
        .tolist()
    )


@given(point_sets())
@settings(max_examples=60, deadline=None, derandomize=True, database=None)
def test_radius_search_includes_boundary_points(points):
    distances = pairwise_distances(points)
    radii = np.sort(distances, axis=1)[:, len(points) // 20]
    match_counts = np.zeros(distances.shape, dtype=int)
    for rows, ids, _ in CellIndex(np.arange(len(points)), points).within(points, radii):
        match_counts[rows, ids] += 1
    assert np.array_equal(match_counts, distances <= radii[:, None])


@given(point_sets(), st.integers(1, 12))
@settings(max_examples=60, deadline=None, derandomize=True, database=None)
def test_float32_prefilter_preserves_distances_and_radius_mask(points, k):
    distances = pairwise_distances(points)
    index = CellIndex.coarse(np.arange(len(points)), points)
    _, actual = index.least_distances(points, np.full(len(points), np.inf), k)
    assert np.array_equal(actual, np.sort(distances, axis=1)[:, :k].ravel())
    assert np.array_equal(
        within_radius_mask(points, points, actual[-1]), distances <= actual[-1]
    )


def test_large_radii_do_not_materialise_all_pairs():
    points = np.random.default_rng(0).normal(size=(20_000, 4))
    index = CellIndex.coarse(np.arange(len(points)), points)
    tracemalloc.start()
    rows, _ = index.least_distances(points[:200], np.full(200, 100.0), 5)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(rows) == 1_000 and peak_bytes < 4 * 200 * len(points)


def test_lexicographic_argsort_matches_numpy_lexsort():
    rng = np.random.default_rng(1)
    key_values = [-3, 0, 7], [-(2**63), 1, 2**63 - 1], [np.nan, -0.0, 0.0, np.inf, 0.5]
    for size in (0, 1, 512):
        keys = [rng.choice(values, size) for values in key_values]
        assert np.array_equal(lexicographic_argsort(*keys), np.lexsort(keys[::-1]))
