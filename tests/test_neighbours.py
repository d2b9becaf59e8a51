"""Tests for nearest-neighbour searches against brute-force pairwise comparison."""

import numpy as np
import pytest

from sievelab.operators import factorization, sparse
from sievelab.operators.factorization import implicit_als, recommend
from sievelab.runtime import create_small_table
from tests.support import pairwise_distances, to_pandas, make_points_df, rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def make_edge_case_points(dimensions: int) -> np.ndarray:
    """Return Gaussian points, grid points with tied distances, duplicates (a third of all rows) and two outliers."""
    rng = np.random.default_rng(dimensions)
    gaussian = rng.normal(size=(400, dimensions))
    grid = rng.integers(0, 4, (200, dimensions))
    outliers = [[1e6] * dimensions, [-0.0] * (dimensions - 1) + [-300.0]]
    return rng.permutation(
        np.vstack([gaussian, grid, np.full((300, dimensions), 0.5), outliers])
    )


def brute_force_neighbours(points: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    expected = []
    for i, distances in enumerate(pairwise_distances(points)):
        neighbours = [j for j in np.lexsort((ids, distances)) if j != i][:k]
        expected += [
            (ids[i], rank, ids[j], distances[j]) for rank, j in enumerate(neighbours, 1)
        ]
    return sorted(expected)


@pytest.mark.parametrize("candidate_count", [3, 400])
def test_recommendations_match_brute_force_scoring(spark, candidate_count):
    rng = np.random.default_rng(6)
    candidates = np.abs(rng.normal(size=(candidate_count, 4))) * rng.lognormal(
        0, 2, (candidate_count, 1)
    )
    candidates[1] = 0
    queries = np.vstack([rng.normal(size=(30, 4)), -np.ones(4), np.zeros(4)])
    factor_dfs = [
        make_points_df(spark, factors).toDF("id", "factors")
        for factors in (queries, candidates)
    ]
    actual = to_pandas(recommend(*factor_dfs, k=5, shelf_size=8), "id", "place")
    scores = queries @ candidates.T
    top_ids = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert actual.suggested_id.tolist() == top_ids.ravel().tolist()
    np.testing.assert_allclose(
        actual.score, np.take_along_axis(scores, top_ids, axis=1).ravel()
    )


def test_recommend_prunes_candidate_buckets_by_direction(spark, monkeypatch):
    original_probes = factorization._shelf_probes
    probe_counts = []

    def probes_spy(*args):
        probe_counts.append((probes := original_probes(*args)).count())
        return probes

    monkeypatch.setattr(factorization, "_shelf_probes", probes_spy)
    # High-norm candidates share a direction that no query has, so norms alone prune none of the 400 buckets.
    rng = np.random.default_rng(8)
    candidates = np.eye(8)[np.arange(4_000) % 8] + rng.normal(0, 0.01, (4_000, 8))
    candidates *= (
        rng.uniform(1, 2, (4_000, 1)) * np.where(np.arange(4_000) % 8, 1, 3)[:, None]
    )
    queries = np.eye(8)[1 + np.arange(400) % 7] + rng.normal(0, 0.01, (400, 8))
    factor_dfs = [
        make_points_df(spark, factors).toDF("id", "factors")
        for factors in (queries, candidates)
    ]
    actual = to_pandas(recommend(*factor_dfs, k=3, shelf_size=10), "id", "place")
    assert (
        actual.suggested_id.tolist()
        == np.argsort(-queries @ candidates.T, axis=1)[:, :3].ravel().tolist()
    )
    assert probe_counts[0] < 20 * len(queries)


def test_recommend_returns_no_rows_without_queries_or_candidates(spark):
    df = make_points_df(spark, np.eye(3)).toDF("id", "factors")
    assert (
        recommend(df, df.limit(0), k=2).isEmpty()
        and recommend(df.limit(0), df, k=2).isEmpty()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_item_factors_solve_weighted_least_squares(spark, broadcast_bytes):
    rng = np.random.default_rng(7)
    plays = [
        (user, item, int(rng.integers(1, 9)))
        for user in range(40)
        for item in (0, *rng.integers(0, 9, 3))
    ]
    ratings = create_small_table(spark, plays, "user bigint, item bigint, strength int")
    model = implicit_als(
        ratings,
        rank=3,
        iterations=1,
        regularisation=0.1,
        broadcast_bytes=broadcast_bytes,
    )
    users, items = (
        np.stack(to_pandas(factors_df, "id").factors)
        for factors_df in (model.users, model.items)
    )
    rating_matrix = np.zeros((40, 9))
    for user, item, count in plays:
        rating_matrix[user, item] += count
    for item, counts in enumerate(rating_matrix.T):
        normal_matrix = users.T * (1 + counts) @ users + 0.1 * np.count_nonzero(
            counts
        ) * np.eye(3)
        np.testing.assert_allclose(
            items[item],
            np.linalg.solve(normal_matrix, users.T @ ((1 + counts) * (counts > 0))),
        )


def test_rating_chunk_size_accounts_for_factor_vector_size(spark, monkeypatch):
    monkeypatch.setattr(sparse, "BYTES_PER_TASK", 96_000)
    entries = spark.range(10_000).selectExpr("id % 50 AS row", "id AS col")
    sizes = to_pandas(
        sparse.partition_entries(entries, 10_000, bytes_per_vector=384)
        .groupBy("_chunk")
        .count()
    )["count"]
    assert sizes.sum() == 10_000 and sizes.max() * 384 < 1.5 * 96_000
