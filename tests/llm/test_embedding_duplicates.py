import math

import numpy as np
import pytest

from sievelab.llm import embedding_duplicates, jobs
from sievelab.llm.embedding_duplicates import SearchConfig, find_embedding_components
from sievelab.llm.sign_codes import SignQuantizer, Codes
from sievelab.runtime import create_small_table
from tests.support import rows, read_stored_table


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors: np.ndarray, cosines, rng) -> np.ndarray:
    """For each unit vector, generate a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    cosines = np.reshape(cosines, (-1, 1))
    orthogonal = units(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def reference_components(
    vectors: np.ndarray, labels: np.ndarray, threshold: float
) -> list[tuple]:
    adjacency = (units(vectors) @ units(vectors).T >= threshold) & (
        labels[:, None] == labels
    )
    component_ids = np.arange(len(vectors))
    while not np.array_equal(
        propagated_ids := np.where(adjacency, component_ids, len(component_ids)).min(
            axis=1
        ),
        component_ids,
    ):
        component_ids = propagated_ids
    return list(
        zip(
            range(len(vectors)),
            (adjacency.sum(axis=1) - 1).tolist(),
            component_ids.tolist(),
        )
    )


def table(spark, vectors: np.ndarray, labels=None):
    labels = [0] * len(vectors) if labels is None else labels.tolist()
    records = zip(range(len(vectors)), vectors.tolist(), labels)
    return create_small_table(
        spark, records, "key long, values array<double>, label int"
    )


@pytest.fixture
def work(monkeypatch):
    """Record, per run, the number of codes assigned to tiles and the number of candidates that need a vector lookup."""
    counts = []
    find_candidates = embedding_duplicates.suspects

    def find_candidates_spy(tiled_codes, search):
        counts.append(
            (tiled_codes.count(), find_candidates(tiled_codes, search).count())
        )
        return find_candidates(tiled_codes, search)

    monkeypatch.setattr(embedding_duplicates, "suspects", find_candidates_spy)
    return counts


@pytest.mark.parametrize(
    "length, cosine", [(64, 0.93), (64, 0.3), (3, -0.5), (100, 0.8)]
)
def test_estimates_are_unbiased_over_rotations(length, cosine):
    basis_vector = np.eye(1, length)
    pair = np.vstack(
        [
            basis_vector,
            make_vectors_at_cosine(basis_vector, cosine, np.random.default_rng(0)),
        ]
    )
    encoded_pairs = (
        Codes(SignQuantizer(length, seed).encode(pair)) for seed in range(600)
    )
    estimates = np.array([codes.estimates(codes)[0, 1] for codes in encoded_pairs])
    assert (
        abs(estimates.mean() - cosine)
        < 4 * estimates.std() / math.sqrt(len(estimates))
        < 0.02
    )


def test_bounds_respect_false_negative_rate_and_prune_dissimilar_pairs():
    rng = np.random.default_rng(1)
    vectors = units(rng.standard_normal((2000, 64)))
    quantizer = SignQuantizer(64, 0)
    left_codes = Codes(quantizer.encode(vectors))
    right_codes = Codes(quantizer.encode(make_vectors_at_cosine(vectors, 0.93, rng)))
    assert 0.9 < np.diag(left_codes.may_reach(right_codes, 0.93, 0.1)).mean() < 1
    candidate_mask = left_codes.may_reach(right_codes, 0.93, 1e-5)
    assert np.diag(candidate_mask).all() and candidate_mask.sum() < 2020


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(risk=1e-9, bucket_size=100, slice_size=90)]
)
def test_components_match_brute_force_comparison(spark, like_a_cluster, search):
    rng = np.random.default_rng(2)
    random_vectors = units(rng.standard_normal((500, 64)))
    borderline = make_vectors_at_cosine(
        random_vectors[:200], np.resize([0.93 + 1e-9, 0.93 - 1e-9], 200), rng
    )
    dense_cluster = make_vectors_at_cosine(
        random_vectors[[0] * 400], rng.uniform(0.95, 1, 400), rng
    )
    chain = [random_vectors[1:2]]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(chain[-1], 0.94, rng))
    vectors = np.vstack(
        [
            random_vectors,
            borderline * 3,
            dense_cluster,
            *chain,
            dense_cluster[:20],
            random_vectors[[2] * 100],
        ]
    )
    labels = (rng.random(len(vectors)) < 0.15).astype(int)
    result = find_embedding_components(
        table(spark, vectors, labels).repartition(5), "key", "values", "label", search
    )
    assert rows(result) == reference_components(vectors, labels, 0.93)


def test_search_cost_scales_subquadratically(spark, work):
    """A third of the rows are near-duplicates of one vector, and the rest are unrelated random vectors."""
    rng = np.random.default_rng(3)
    for size in (1500, 6000):
        vectors = units(rng.standard_normal((size, 64)))
        vectors[: size // 3] = make_vectors_at_cosine(
            vectors[[0] * (size // 3)], 0.995, rng
        )
        search = SearchConfig(bucket_size=64, slice_size=96)
        result = find_embedding_components(
            table(spark, vectors), "key", "values", search=search
        )
        assert rows(result.groupBy("n_links").count()) == [
            (0, 2 * size // 3),
            (size // 3 - 1, size // 3),
        ]
    (small_code_count, _), (large_code_count, candidate_count) = work
    assert (
        large_code_count < 6.5 * small_code_count
        and candidate_count < large_code_count / 100
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2 + [[1.0] * 100_000]
    records = [(key, vector, "a") for key, vector in enumerate(invalid_vectors, 20)]
    records += [
        (1, [1e-320, 0.0], "a"),
        (2, [1e300, 1e298], "a"),
        (2, [1e300, 1e298], "a"),
        (None, [2.0, 0.0], "a"),
    ]
    records += [
        (3, [1.0, 0.0], None),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], "b"),
        (6, [-1.0, 0.0], "a"),
    ]
    records += [(7, [1.0, 0.0, 0.0], "a"), (8, [1.0, 0.1, 0.0], "a")]
    vectors = create_small_table(
        spark, records, "key long, values array<double>, label string"
    )
    vectors = vectors.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in ("id", "vector", "group", "n_links")]
    )
    result = find_embedding_components(vectors, "key", "values", "label")
    singletons = [(key, 0, key) for key in (3, 4, 5, 6, *range(20, 33))]
    assert rows(result) == [
        (None, 3, 1),
        *sorted([(1, 3, 1), (2, 3, 1), (2, 3, 1), (7, 1, 7), (8, 1, 7), *singletons]),
    ]
    empty_result = find_embedding_components(vectors.limit(0), "key", "values", "label")
    assert empty_result.dtypes == result.dtypes and empty_result.isEmpty()


def test_job_matches_reference_components_at_low_threshold(spark, data):
    embeddings = read_stored_table(data, "embeddings").sort_values("vec_id")
    ids = embeddings.vec_id.tolist()
    reference = reference_components(
        np.stack(embeddings.embedding).astype(float), embeddings.label.to_numpy(), 0.3
    )
    expected = [
        (ids[index], degree, ids[root_index], index == root_index)
        for index, degree, root_index in reference
    ]
    assert (
        any(degree for _, degree, _ in reference)
        and rows(jobs.embedding_duplicates(spark, data, 0.3)) == expected
    )
