import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sievelab.llm import jobs
from sievelab.llm.permutation_index import PermutationIndex, PivotPostingLists
from sievelab.runtime import checkpoint_to_parquet, create_small_table
from tests.support import to_pandas, make_points_df, rows, read_stored_table


def recall(results, ids: np.ndarray, vectors: np.ndarray, k: int) -> float:
    """Return mean recall@k, asserting that scores are the exact cosine similarities in descending order."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    recalls = []
    for query_id, neighbours in results.sort_values("rank").groupby("query_id"):
        similarities = np.where(
            ids == query_id, -2, unit_vectors @ unit_vectors[ids == query_id][0]
        )
        assert (
            neighbours["rank"].tolist() == list(range(1, k + 1))
            and neighbours.score.is_monotonic_decreasing
        )
        assert neighbours.score.tolist() == pytest.approx(
            similarities[np.searchsorted(ids, neighbours.id)], abs=1e-12
        )
        recalls.append((neighbours.score >= np.sort(similarities)[-k] - 1e-12).mean())
    return np.mean(recalls)


def test_posting_lists_compute_footrule_distance():
    rng = np.random.default_rng(0)
    indexed, queries = (
        np.array([rng.permutation(30)[:depth] for _ in range(20)]) for depth in (5, 9)
    )
    expected = [
        [
            sum(
                abs(rank - [*query, pivot].index(pivot))
                for rank, pivot in enumerate(prefix)
            )
            for prefix in indexed
        ]
        for query in queries
    ]
    assert PivotPostingLists(indexed, 30).footrule(queries).tolist() == expected


def test_recall_on_unclustered_vectors_across_shards_and_blocks(spark):
    vectors = np.random.default_rng(1).normal(size=(12_000, 64))
    points_df = checkpoint_to_parquet(make_points_df(spark, vectors))
    index = PermutationIndex.build(points_df, "id", "point")
    queries_df = points_df.where("id % 100 = 0")
    results = to_pandas(index.search(queries_df, "id", "point", 5, block_size=50))
    measured_recall = recall(results, np.arange(len(vectors)), vectors, 5)
    assert (
        len(results) == 600
        and measured_recall >= 0.9
        and index.recall(queries_df, "id", "point", 5) == pytest.approx(measured_recall)
    )


def test_results_are_independent_of_shard_to_task_assignment(spark):
    points_df = checkpoint_to_parquet(
        make_points_df(spark, np.random.default_rng(3).normal(size=(2_000, 16)))
    )
    index = PermutationIndex.build(points_df, "id", "point", pivots=64, depth=4)
    queries_df = points_df.where("id % 20 = 0")
    options = {"depth": 4, "candidates": 5, "shard_size": 50}
    default_blocks_df, small_blocks_df = (
        index.search(queries_df, "id", "point", 5, block_size=size, **options)
        for size in (None, 40)
    )
    assert rows(default_blocks_df) == rows(small_blocks_df)


def make_clustered_vectors(num_vectors: int, num_clusters: int = 200) -> np.ndarray:
    rng = np.random.default_rng(4)
    return rng.normal(size=(num_clusters, 64))[
        rng.integers(num_clusters, size=num_vectors)
    ] + 0.5 * rng.normal(size=(num_vectors, 64))


def test_scan_fraction_decreases_as_clustered_table_grows(spark):
    scan_fractions = []
    for num_vectors in (3_000, 30_000):
        vectors = make_clustered_vectors(num_vectors)
        points_df = checkpoint_to_parquet(make_points_df(spark, vectors))
        index = PermutationIndex.build(points_df, "id", "point")
        search_result = index.answer(
            points_df.where("id % 50 = 0"), "id", "point", 5, shard_size=512
        )
        assert (
            recall(to_pandas(search_result.nearest), np.arange(num_vectors), vectors, 5)
            >= 0.95
        )
        scan_fractions.append(search_result.reach / search_result.districts)
    assert scan_fractions[1] <= min(scan_fractions[0] / 3, 0.1)


def test_query_with_too_few_candidates_probes_all_cells(spark):
    rng = np.random.default_rng(5)
    vectors = np.vstack([np.eye(8)[rng.integers(2, size=200)], -np.ones((2, 8))])
    points_df = make_points_df(spark, vectors)
    search_result = PermutationIndex.build(points_df, "id", "point").answer(
        points_df, "id", "point", 3, coverage=0.5, shard_size=50
    )
    neighbours = to_pandas(search_result.nearest)
    assert (search_result.reach, search_result.districts, len(neighbours)) == (
        1,
        3,
        606,
    )
    assert recall(neighbours, np.arange(len(vectors)), vectors, 3) == 1


def test_deduplicates_id_with_vectors_in_two_cells(spark):
    points = [(1, [1.0, 1.0]), (2, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [-1.0, 0.0])]
    points_df = create_small_table(spark, points, "id long, point array<double>")
    result_df = PermutationIndex.build(points_df, "id", "point").search(
        points_df.where("id < 3"), "id", "point", 5, shard_size=1
    )
    assert rows(result_df.drop("score")) == [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3)]


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    points_df = make_points_df(spark, vectors)
    index = PermutationIndex.build(points_df, "id", "point", pivots=64, depth=8)
    result_df = index.search(
        points_df.where("id = 6"),
        "id",
        "point",
        4,
        depth=16,
        candidates=10,
        shard_size=200,
    )
    assert rows(result_df.select("rank", "id")) == [(1, 0), (2, 3), (3, 9), (4, 12)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 0.0]),
        (2, [3e300, 4e300]),
        (2, [3e300, 4e300]),
        (3, [-1e-300, 0.0]),
        (None, [1.0, 0.0]),
    ]
    points_df = create_small_table(
        spark,
        [*valid_vector_rows, *enumerate(invalid_vectors, 10)],
        "key long, v array<double>",
    )
    points_df = points_df.withColumns(
        {name: F.lit("extra") for name in ("id", "vector", "shard", "score")}
    )
    result_df = PermutationIndex.build(points_df, "key", "v").search(
        points_df.where("key = 1 OR key > 9"), "key", "v", 5
    )
    assert rows(result_df) == [(1, 1, 2, pytest.approx(0.6)), (1, 2, 3, -1.0)]
    assert (
        PermutationIndex.build(points_df.limit(0), "key", "v")
        .search(points_df, "key", "v", 5)
        .isEmpty()
    )


def test_recall_on_stored_embeddings(spark, data):
    embeddings = (
        read_stored_table(data, "embeddings")
        .dropna(subset="embedding")
        .sort_values("vec_id")
    )
    results = to_pandas(jobs.embedding_neighbours(spark, data)).rename(
        columns={"vec_id": "id"}
    )
    assert set(results.query_id) == set(embeddings.query("vec_id % 50 == 0").vec_id)
    assert (
        recall(
            results,
            embeddings.vec_id.to_numpy(),
            np.stack(embeddings.embedding.tolist()).astype(float),
            5,
        )
        >= 0.9
    )
