import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sievelab.llm import jobs, jobs_sql
from sievelab.llm.arrays import from_binary
from sievelab.llm.spelling import (
    group_variants,
    extract_latin_runs,
    count_latin_words,
    find_single_edit_pairs,
)
from sievelab.runtime import create_small_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_table, rows, run_sql


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def reference_spelling_groups(counts: dict[str, int]) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if edit_distance(word, other) == 1]
        for word in counts
    }
    top_neighbour = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return sorted(
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(preferred_forms.get(w)),
        )
        for w, n in counts.items()
    )


def reference_tokenize(text: str | None) -> list[str]:
    return [
        run.encode().lower().decode() for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def occurrences(spark, counts: dict):
    return create_small_table(
        spark, [(word,) for word in Counter(counts).elements()], "word string"
    )


def test_single_edit_pairs_match_brute_force(spark, like_a_cluster):
    rng = random.Random(3)
    words = sorted(
        {
            "".join(rng.choices("abé😀", [4, 3, 2, 1], k=rng.randrange(8)))
            for _ in range(900)
        }
    )
    expected = [
        (a, b)
        for a, b in combinations(range(len(words)), 2)
        if edit_distance(words[a], words[b]) == 1
    ]
    assert "" in words and len(expected) > 1000
    assert (
        rows(
            find_single_edit_pairs(
                create_small_table(spark, enumerate(words), "word_id long, word string")
            )
        )
        == expected
    )


def test_variant_groups_match_brute_force(spark):
    rng = random.Random(4)
    counts = {
        "".join(rng.choices("abÿ", k=rng.randrange(4, 8))): rng.choice(
            [2, 3, 6, 12, 25]
        )
        for _ in range(400)
    }
    expected = reference_spelling_groups(
        {word: n for word, n in counts.items() if n >= 3 and len(word) >= 5}
    )
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    assert rows(group_variants(occurrences(spark, counts))) == expected


def test_handles_ties_variant_chains_and_frequency_ratio(spark):
    chain = {"a" * (5 + step): 3 * 2**step for step in range(6)}
    counts = {
        "marke": 3,
        "markz": 6,
        "marké": 6,
        "tiger": 4,
        "tigre": 9,
        "timer": 7,
        None: 9,
    } | chain
    actual = {
        word: rest for word, *rest in rows(group_variants(occurrences(spark, counts)))
    }
    assert actual["marke"] == ["markz", "markz", 3, 2, 6]
    assert actual["tiger"] == [None, "tiger", 4, 1, None] and actual["tigre"] == [
        None,
        "tigre",
        9,
        0,
        None,
    ]
    assert {actual[word][1] for word in chain} == {"a" * 10} and actual["aaaaa"][
        0
    ] == "aaaaaa"
    with pytest.raises(ValueError):
        group_variants(occurrences(spark, counts), ratio=1)


def test_compares_very_long_words_without_truncation(spark):
    stem = "ab" * 20_000
    counts = {
        stem: 12,
        stem[:30_001] + stem[30_002:]: 3,
        "x" + stem[1:]: 3,
        "y" + stem[1:-1] + "y": 3,
    }
    actual = {
        word: (form, n_near)
        for word, form, _, _, n_near, _ in rows(
            group_variants(occurrences(spark, counts))
        )
    }
    assert [actual[word] for word in counts] == [
        (None, 2),
        (stem, 1),
        (stem, 1),
        (None, 0),
    ]


def test_extracts_latin_runs_and_lowercases_only_ascii(spark):
    docs = documents(spark, [(1, "ÉCOLE it's 3×4 ŁÓDŹ Straße"), (2, None), (3, "")])
    assert [word for word, _ in count_latin_words(docs).collect()] == [
        "École",
        "it",
        "s",
        "×",
        "Ód",
        "straße",
    ]


@given(st.lists(st.text("aZ@[`{¿À×ÿĀ ÃÉ😀") | st.text(), min_size=1))
def test_latin_runs_match_regex_and_respect_text_boundaries(texts):
    words, _ = extract_latin_runs(*from_binary(pa.array(texts), np.uint8))
    assert words.to_pylist() == [
        word for text in texts for word in reference_tokenize(text)
    ]


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs):
    words_df = count_latin_words(odd_docs).withColumnRenamed("n", "times")
    counts = Counter(
        word for _, text, _ in EDGE_CASE_ROWS for word in reference_tokenize(text)
    )
    conflicting_cols_df = words_df.selectExpr(
        "*",
        *[f"'extra' AS {name}" for name in ("n", "form", "root", "node", "word_id")],
    )
    result_df = group_variants(conflicting_cols_df, "times", min_count=1)
    assert dict(rows(result_df.select("word", "n"))) == {
        word: n for word, n in counts.items() if len(word) >= 5
    }
    assert "x" * 30_000 in counts
    empty_df = group_variants(words_df.limit(0))
    assert empty_df.dtypes == result_df.dtypes and empty_df.isEmpty()


def test_spelling_variants_job_matches_sql(spark, data):
    assert_same_table(
        jobs.spelling_variants(spark, data).toArrow(),
        run_sql(data, jobs_sql.SPELLING_VARIANTS_SQL),
    )
