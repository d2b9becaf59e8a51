import math
import random
from collections import Counter
from itertools import combinations
from statistics import median_high

import numpy as np
import pytest

from sievelab.llm import jobs, near_duplicates
from sievelab.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from sievelab.llm.weighted_minhash import WeightedMinHashSampler
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import rows, read_stored_table, write_table


def brute_force_duplicate_groups(
    texts: dict[int, str], threshold: float = 0.8, template_share: float = 0.01
) -> dict[int, int]:
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    shingles = {}
    for text, doc_id in min_id_by_text.items():
        words = "".join(
            char if char.isalnum() else " " for char in text.lower()
        ).split()
        shingles[doc_id] = Counter(
            " ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        )
    doc_freqs = Counter(
        shingle for doc_shingles in shingles.values() for shingle in doc_shingles
    )
    shared_shingles = {
        doc_id: {shingle for shingle in doc_shingles if doc_freqs[shingle] > 1}
        for doc_id, doc_shingles in shingles.items()
    }
    class_ids = {doc_id: doc_id for doc_id in shingles}

    def compute_tfidf(doc_shingles: Counter, max_freq_floor: float) -> dict[str, float]:
        freq_floor = min(
            median_high([doc_freqs[shingle] for shingle in doc_shingles] or [1]),
            max_freq_floor,
        )
        return {
            shingle: count
            * (1 + math.log(len(shingles) / max(doc_freqs[shingle], freq_floor)))
            for shingle, count in doc_shingles.items()
        }

    for max_freq_floor in (1, template_share * len(shingles)):
        weights = {
            doc_id: compute_tfidf(doc_shingles, max_freq_floor)
            for doc_id, doc_shingles in shingles.items()
        }
        totals = {
            doc_id: sum(doc_weights.values()) for doc_id, doc_weights in weights.items()
        }
        for a, b in combinations(shingles, 2):
            intersection = sum(
                min(weights[a][shingle], weights[b][shingle])
                for shingle in shared_shingles[a] & shared_shingles[b]
            )
            if (
                intersection
                and intersection / (totals[a] + totals[b] - intersection) >= threshold
            ):
                low, high = sorted([class_ids[a], class_ids[b]])
                class_ids = {
                    doc_id: low if class_id == high else class_id
                    for doc_id, class_id in class_ids.items()
                }
    return {doc_id: class_ids[min_id_by_text[text]] for doc_id, text in texts.items()}


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**63, size=40).astype(np.uint64)
    weights = rng.uniform(0.1, 9, (2, 40))
    first, second = WeightedMinHashSampler(4000).signatures(
        np.tile(keys, 2), weights.ravel(), np.array([0, 40, 80])
    )
    assert (first == second).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.025
    )


def test_matches_brute_force_with_skewed_buckets_and_small_blocks(
    spark, like_a_cluster
):
    base = generate_text(0, 200)
    boilerplate = generate_text(1, 150)
    texts = [base] * 60 + [
        apply_random_edits(base, seed, 1 + seed % 3) for seed in range(60)
    ]
    # Near-duplicate pairs that land in the large cluster's buckets but do not match its representative text.
    texts += [
        f"{apply_random_edits(base, seed, 4)} {suffix}"
        for seed in range(100, 115)
        for suffix in ("one", "two")
    ]
    texts += [f"{boilerplate} {generate_text(seed, 12)}" for seed in range(200, 230)]
    chain = [generate_text(2, 300)]
    for seed in range(12):
        chain.append(apply_random_edits(chain[-1], seed, 3))
    texts = dict(
        enumerate(texts + chain + [generate_text(seed, 40) for seed in range(300, 500)])
    )
    expected = brute_force_duplicate_groups(texts)
    classes_df = find_near_duplicate_classes(
        documents(spark, texts.items()), block_bytes=20_000, slice_load=2**13
    )
    assert dict(rows(classes_df.select("doc_id", "class_id"))) == expected
    assert any(expected[doc_id + 1] == doc_id for doc_id in range(120, 150, 2))
    assert expected[151] == 151 and expected[192] == 180


@pytest.mark.parametrize("threshold", [0.8, 0.9])
def test_matches_brute_force_on_templates_with_varying_suffix_lengths(spark, threshold):
    templates = [generate_text(0, 300), apply_random_edits(generate_text(0, 300), 0, 6)]
    texts = {
        doc_id: f"{templates[doc_id % 2]} {generate_text(doc_id + 1, 2 + doc_id // 8)}"
        for doc_id in range(120)
    }
    expected = brute_force_duplicate_groups(texts, threshold)
    classes_df = find_near_duplicate_classes(
        documents(spark, texts.items()), threshold=threshold, slice_load=2**13
    )
    assert dict(rows(classes_df.select("doc_id", "class_id"))) == expected
    assert 10 < len(set(expected.values())) < 110


def test_prunes_pages_with_too_much_unique_content_before_verification(
    spark, monkeypatch
):
    original_verify = near_duplicates._verified
    tile_counts = []

    def verify_spy(tiles, *args):
        tile_counts.append(tiles.count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    # Pairwise similarity is about 0.73, so a third of the pages collide in each LSH band's largest bucket.
    pages = [
        (doc_id, f"{generate_text(0, 200)} k{doc_id} {generate_text(doc_id + 1, 5)}")
        for doc_id in range(200)
    ]
    classes_df = find_near_duplicate_classes(documents(spark, pages), slice_load=2**13)
    assert classes_df.filter("doc_id != class_id").isEmpty() and tile_counts == [0]


def make_templated_texts(count: int, words_per_value: int) -> dict[int, str]:
    """Generate texts from a 400-word template with four slots, each filled with one of its 60 possible values."""
    rng = random.Random(0)
    parts = [generate_text(slot, 100) for slot in range(4)]

    def sample_slot_value(slot: int) -> str:
        value_id = rng.randrange(60)
        return " ".join(f"s{slot}v{value_id}w{i}" for i in range(words_per_value))

    return {
        doc_id: " ".join(
            f"{sample_slot_value(slot)} {part}" for slot, part in enumerate(parts)
        )
        for doc_id in range(count)
    }


@pytest.mark.parametrize("words_per_value", [1, 2])
def test_matches_brute_force_on_templates_with_repeated_values(spark, words_per_value):
    texts = make_templated_texts(400, words_per_value)
    expected = brute_force_duplicate_groups(texts)
    classes_df = find_near_duplicate_classes(
        documents(spark, texts.items()), slice_load=2**14
    )
    assert dict(rows(classes_df.select("doc_id", "class_id"))) == expected
    assert 100 < len(set(expected.values())) < 400


def test_total_tile_size_scales_linearly_on_templates_with_repeated_values(
    spark, monkeypatch
):
    original_verify = near_duplicates._verified
    total_tile_sizes = Counter()

    def verify_spy(tiles, *args):
        distinct_tiles = tiles.selectExpr(
            "array_sort(left) AS left", "array_sort(right) AS right"
        ).distinct()
        total_tile_sizes[num_docs] += distinct_tiles.selectExpr(
            "sum(size(array_union(left, right)))"
        ).first()[0]
        return original_verify(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    for num_docs in (2000, 4000):
        find_near_duplicate_classes(
            documents(spark, make_templated_texts(num_docs, 2).items()),
            slice_load=2**18,
        )
    assert total_tile_sizes[4000] <= 2.5 * total_tile_sizes[2000]


def test_duplicate_classes_job_matches_brute_force(spark, data):
    texts = (
        read_stored_table(data, "documents")
        .set_index("doc_id")
        .text.fillna("")
        .to_dict()
    )
    assert dict(
        rows(jobs.duplicate_classes(spark, data).drop("kept"))
    ) == brute_force_duplicate_groups(texts, template_share=1)


@pytest.mark.parametrize("copies", [3, 300])
def test_groups_near_duplicates_regardless_of_group_size(spark, tmp_path, copies):
    base = generate_text(0, 300)
    texts = [
        base,
        *(apply_random_edits(base, seed, 5) for seed in range(copies)),
        *(generate_text(seed, 60) for seed in range(1, 101)),
    ]
    data_dir = write_table(
        tmp_path, "documents", "doc_id long, text string", list(enumerate(texts))
    )
    actual = dict(rows(jobs.duplicate_classes(spark, data_dir).drop("kept")))
    assert actual == {
        doc_id: 0 if doc_id <= copies else doc_id for doc_id in range(len(texts))
    }


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (10, apply_random_edits(EDGE_CASE_ROWS[6][1], 0, 50)),
        (11, "Two words"),
        (12, "two, WORDS!"),
        (13, "one"),
        (13, "other"),
    ]
    docs = documents(spark, EDGE_CASE_ROWS + extra_rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in rows(deduplicated_df.select("doc_id"))] == [
        None,
        -(2**63),
        1,
        3,
        4,
        6,
        7,
        8,
        11,
        13,
    ]


def test_handles_empty_input(odd_docs):
    assert find_near_duplicate_classes(odd_docs.limit(0)).isEmpty()
