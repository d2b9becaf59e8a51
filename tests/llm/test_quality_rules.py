import math

import numpy as np
import pytest

from sievelab.llm import jobs, jobs_sql
from sievelab.llm.quality_rules import (
    QualityThresholds,
    QualityRules,
    jensen_shannon_distance,
)
from tests.llm.corpus import COMMON_WORDS, EDGE_CASE_ROWS, documents, generate_text
from tests.support import (
    assert_same_table,
    to_pandas,
    rows,
    run_sql,
    read_stored_table,
    write_table,
)

OTHER_COMMON_WORDS = "le la de et un une des du en les".split()


@pytest.fixture(scope="module")
def rules(spark):
    texts = [(seed, generate_text(seed, 200), "en") for seed in range(30)]
    texts += [
        (seed, generate_text(seed, 200, common=OTHER_COMMON_WORDS), "fr")
        for seed in range(30, 60)
    ]
    return QualityRules.fit(
        documents(spark, [*texts, (60, generate_text(60, 200), "rare")]),
        common_words=10,
    )


def test_jensen_shannon_distance_matches_hand_computed_values():
    distances = jensen_shannon_distance(
        np.array([[3, 0], [0, 7], [1, 1], [0, 0]]), np.array([1.0, 0.0])
    )
    uniform_distance = math.sqrt((math.log2(4 / 3) + (math.log2(2 / 3) + 1) / 2) / 2)
    assert distances.tolist() == pytest.approx(
        [0, 1, uniform_distance, math.nan], nan_ok=True
    )


def test_references_contain_common_words_of_languages_with_enough_documents(rules):
    words_by_lang = {
        lang: set(reference.words) for lang, reference in rules.references.items()
    }
    assert words_by_lang == {"en": set(COMMON_WORDS), "fr": set(OTHER_COMMON_WORDS)}


def test_rejects_language_outliers_unless_too_short_to_assess(spark, rules):
    # Includes deliberately corrupted texts. Each case is (text, lang, expected kept, expected reference language).
    cases = [
        (generate_text(100, 300), "en", True, "en"),
        (generate_text(101, 300).upper(), "en", False, "en"),
        (generate_text(102, 300).replace(" ", "### "), "en", False, "en"),
        (
            generate_text(103, 300, common=["buy", "cheap", "best", "deal"]),
            "en",
            False,
            "en",
        ),
        (generate_text(104, 300), "fr", False, "fr"),
        (generate_text(105, 60), "fr", True, "fr"),
        (generate_text(106, 300, common=OTHER_COMMON_WORDS), None, True, "fr"),
        (generate_text(107, 300), "rare", True, "en"),
        (generate_text(108, 49), "en", False, "en"),
        (generate_text(109, 50), "en", True, "en"),
    ]
    docs = documents(spark, [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)])
    actual = rows(rules.judge(docs).select("doc_id", "kept", "compared_with"))
    assert [row[1:] for row in actual] == [case[2:] for case in cases]


def test_skips_word_distribution_check_for_language_without_reference(spark, rules):
    # Synthetic text and a deliberately corrupted copy of it.
    clean_text = generate_text(
        110, 300, common="og er til på som av med har om vi".split()
    )
    cases = [
        (clean_text, "rare", True),
        (clean_text.replace(" ", "### "), "rare", False),
        (clean_text, "en", False),
    ]
    cases += [(clean_text, None, False), (clean_text, "", False)]
    docs = documents(spark, [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)])
    assert [kept for _, kept in rows(rules.judge(docs).select("doc_id", "kept"))] == [
        case[2] for case in cases
    ]


def test_fits_all_eligible_languages_and_raises_above_max_languages(spark):
    # Synthetic languages that share the same ten texts.
    texts_df = documents(
        spark, [(seed, generate_text(seed, 50)) for seed in range(10)]
    ).drop("lang")
    docs = texts_df.crossJoin(spark.range(1005).selectExpr("concat('l', id) AS lang"))
    assert set(QualityRules.fit(docs).references) == {f"l{i}" for i in range(1005)}
    with pytest.raises(ValueError, match="languages"):
        QualityRules.fit(docs.where("lang IN ('l1', 'l2')"), max_languages=1)


def test_verdicts_match_naive_character_and_word_histograms(spark, rules):
    # Deliberately corrupted texts: a growing fraction of words is uppercased or replaced with the same word.
    words = generate_text(7, 200).split()
    reference = rules.references["en"]
    expected = []
    texts = [
        " ".join([*map(str.upper, words[:count]), *words[count:]])
        for count in range(0, 40, 2)
    ]
    texts += [
        " ".join("the" if i % 40 < count else word for i, word in enumerate(words))
        for count in range(20)
    ]

    def compute_divergence_and_noise(
        counts: list[int], reference_probs: np.ndarray
    ) -> tuple[float, float]:
        pairs = [
            (count / sum(counts), prob)
            for count, prob in zip(counts, reference_probs, strict=True)
        ]
        divergence = (
            sum(
                prob * math.log2(2 * prob / sum(pair))
                for pair in pairs
                for prob in pair
                if prob
            )
            / 2
        )
        return divergence, 2 * (len(counts) - 1) / (8 * math.log(2) * sum(counts))

    for text in texts:
        class_counts = [
            text.count(" "),
            0,
            0,
            0,
            sum(map(str.isupper, text)),
            sum(map(str.islower, text)),
            0,
        ]
        word_counts = [text.lower().split().count(word) for word in reference.words]
        class_divergence, class_noise = compute_divergence_and_noise(
            class_counts, reference.class_shares
        )
        word_divergence, word_noise = compute_divergence_and_noise(
            [*word_counts, 200 - sum(word_counts)], reference.word_shares
        )
        kept = (
            class_divergence <= 0.2**2 + class_noise
            and word_divergence <= 0.3**2 + word_noise
        )
        expected.append(
            (
                len(expected),
                kept,
                pytest.approx(class_divergence**0.5),
                pytest.approx(word_divergence**0.5),
            )
        )
    verdicts_df = rules.judge(documents(spark, enumerate(texts))).select(
        "doc_id", "kept", "class_distance", "word_distance"
    )
    assert (
        rows(verdicts_df) == expected
        and 10 < sum(kept for _, kept, *_ in expected) < 30
    )


def test_handles_edge_case_rows(rules, odd_docs):
    verdicts = to_pandas(rules.judge(odd_docs))
    assert len(verdicts) == len(EDGE_CASE_ROWS) and verdicts.columns.is_unique
    assert sorted(verdicts.query("kept").doc_id.fillna(0)) == [0, 4, 4, 6]
    assert verdicts.query("n_words == 0").class_distance.isna().tolist() == [True] * 3


def test_falls_back_to_base_rules_without_references(odd_docs):
    rules = QualityRules.fit(odd_docs.limit(0), limits=QualityThresholds(min_words=100))
    assert rows(rules.judge(odd_docs).where("kept").select("doc_id")) == [
        (4,),
        (4,),
        (6,),
    ]
    assert rules.judge(odd_docs.limit(0)).isEmpty()


def test_counts_match_sql_on_edge_cases(spark, tmp_path):
    texts = [
        "a a a a",
        "a b c x a b c",
        "a b c",
        "a b",
        "c a b c",
        "x\n \nx\n \nx \nx\r\nx",
        "a\x0bb\x0cc\x1cd e <#>",
    ]
    repeated_span = " ".join(f"w{i}" for i in range(15))
    texts += [
        f"{repeated_span} {generate_text(1, 30)} {repeated_span}",
        f"{repeated_span} {generate_text(1, 29)} {repeated_span}",
        *(row[1] for row in EDGE_CASE_ROWS),
    ]
    records = [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    data_dir = write_table(
        tmp_path, "documents", "doc_id long, text string, lang string", records
    )
    expected = run_sql(data_dir, jobs_sql.BASE_QUALITY_COUNTS_SQL).sort_by("doc_id")
    assert (
        expected["n_repeat_words"].to_pylist()[:5] == [4, 6, 0, 0, 0]
        and expected["n_dup_lines"][5].as_py() == 2
    )
    assert expected["base_failed"].to_pylist()[7:9] == [False, True]
    assert_same_table(
        jobs.quality_verdicts(spark, data_dir).select(*expected.column_names).toArrow(),
        expected,
    )


def test_quality_job_keeps_high_quality_and_rejects_low_quality_documents(spark, data):
    verdicts = jobs.quality_verdicts(spark, data).toArrow()
    expected = run_sql(data, jobs_sql.BASE_QUALITY_COUNTS_SQL)
    assert_same_table(verdicts.select(expected.column_names), expected)
    retention_rates = (
        verdicts.to_pandas()
        .merge(read_stored_table(data, "labels"))
        .query("not base_failed")
        .groupby("quality")
        .kept.mean()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.15
