import math
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sievelab.llm import jobs
from sievelab.llm.toxicity import ToxicityModel, find_maximal_segments
from sievelab.llm.words import CharacterBatch, Words
from sievelab.runtime import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import to_pandas, roc_area, rows, read_stored_table

# Made-up words used as placeholders for insults.
INSULTS = ["grumblort", "snarfwit", "zlorp"]


def reference_maximal_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find maximal segments by brute force: take the shortest maximum-sum span, then recurse on both sides."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if (total := sum(scores[start:end])) <= 0:
        return []
    before = reference_maximal_segments(scores[:start], offset)
    after = reference_maximal_segments(scores[end:], offset + end)
    return [*before, (offset + start, offset + end - 1, total), *after]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(
        np.array(scores, dtype=float)
    ) == reference_maximal_segments(scores)


@pytest.fixture(scope="module")
def model(spark):
    clean = [generate_text(seed, 150) for seed in range(400)]
    toxic = [
        f"{generate_text(seed, 70)} {INSULTS[seed % 3]} {generate_text(-seed, 5)} {INSULTS[seed % 2]}"
        for seed in range(500, 560)
    ]
    toxic += [
        apply_random_edits(f"{generate_text(0, 99)} quaintly zlorp zlorp", seed, 1)
        for seed in range(40)
    ]
    labels = create_small_table(
        spark, enumerate([0] * len(clean) + [1] * len(toxic)), "doc_id long, label int"
    )
    return ToxicityModel.fit(documents(spark, enumerate(clean + toxic)), labels)


def test_locates_all_toxic_passages_in_long_text(spark, model):
    first = "Grumblort of zlorp"
    second = "SNARFWITS and grumblorts"
    text = f"😀 {generate_text(1000, 30_000)} {first} {generate_text(1001, 30_000)} {second}."
    texts = [text, generate_text(1002, 60_000), f"{generate_text(1003, 50)} quaintly"]
    toxic, long_clean, correlated_clean = (
        model.score(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [text[passage.start : passage.end] for passage in toxic.passages] == [
        first,
        second,
    ]
    assert toxic.score > 0.9 and long_clean.score < 0.1 and correlated_clean.score < 0.1


def test_passages_and_scores_match_brute_force(spark, model):
    words = f"{generate_text(1, 30)} zlorp {generate_text(2, 3)} snarfwit {generate_text(3, 200)} grumblort".split()
    word_scores = [
        model.lexicon.scores(Words.of(CharacterBatch([word])))[0] for word in words
    ]
    e_values = {
        total: len(words) * math.exp(model.log_rate - model.decay * total)
        for _, _, total in reference_maximal_segments(word_scores)
    }
    passages = [
        (total, -math.expm1(-e_value))
        for total, e_value in e_values.items()
        if -math.expm1(-e_value) <= 0.05
    ]
    evidence = -sum(math.log(e_values[total]) for total, _ in passages)
    actual = model.score(documents(spark, [(0, " ".join(words))])).first()
    assert passages and np.array(actual.passages)[:, 2:] == pytest.approx(
        np.array(passages)
    )
    assert (actual.evidence, actual.score) == pytest.approx(
        (evidence, model.calibration(math.log1p(evidence)))
    )


def test_edge_case_rows_score_as_clean(model, odd_docs):
    scored_df = model.score(odd_docs)
    actual = rows(scored_df.select("score", "passages"))
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 < score < 0.1 and not passages for score, passages in actual
    )
    assert (
        len(set(scored_df.columns)) == len(scored_df.columns)
        and model.score(odd_docs.limit(0)).isEmpty()
    )


@pytest.mark.parametrize(
    "labels, score",
    [([], 0.5), ([(4, 0), (4, 0), (2, 0), (6, None), (None, 1), (7, 5)], 0.25)],
)
def test_score_is_constant_when_a_class_is_missing(spark, odd_docs, labels, score):
    model = ToxicityModel.fit(
        odd_docs, create_small_table(spark, labels, "doc_id long, label int")
    )
    assert rows(model.score(odd_docs).select("score").distinct()) == [
        (pytest.approx(score),)
    ]


def test_classifies_held_out_documents_without_label_leakage(spark, data, tmp_path):
    labels = read_stored_table(data, "labels").dropna()
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.assign(toxic=labels.toxic.where(~held_out, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    read_stored_table(data, "documents").to_parquet(tmp_path / "documents.parquet")
    scored, scored_flipped = (
        to_pandas(jobs.toxicity_scores(spark, source), "doc_id")
        for source in (data, str(tmp_path))
    )
    assert scored.score.tolist() == pytest.approx(scored_flipped.score.tolist())
    scored = scored.merge(labels).query("held_out")
    assert (
        roc_area(scored.toxic, scored.score) > 0.9
        and (scored.predicted == scored.toxic).mean() > 0.95
    )
