import math
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sievelab.llm import jobs, packing
from sievelab.llm.arrays import sizes_to_bounds, get_row_sizes
from sievelab.llm.byte_bpe import Encoder, Spelling
from sievelab.llm.packing import (
    InvertedIndex,
    RetrievalConfig,
    assemble_sequences,
    compute_packing_order,
    pack_documents,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import to_pandas, rows, read_stored_table

FRAGMENTS = [
    *"as'ZéÉ×÷1. \n\t\x1c\x85  　 —中😀",
    "'ll",
    "  ",
    " the",
    ".\n",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary(tokenizers) -> str:
    return f"{tokenizers}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(Path(vocabulary).read_text())


@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_cached_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, bounds = encoder.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == list(
        map(plain_ids, texts)
    )


def test_word_maps_to_same_term_regardless_of_tokenization(vocabulary, encoder):
    ids, bounds = encoder.encode(
        pa.array(["Zanzibar, zanzibar!\nZANZIBAR bar", "zanzi"])
    )
    words, bounds = Spelling.of(Path(vocabulary).read_text()).words(ids, bounds)
    assert (
        bounds.tolist() == [0, 4, 5]
        and len(set(words[:3])) == 1
        and len(set(words)) == 3
    )


def test_neighbour_ranking_matches_reference_bm25():
    rng = np.random.default_rng(0)
    texts = [rng.zipf(1.3, size=rng.integers(5, 60)) % 200 for _ in range(40)]
    idf = rng.uniform(0.1, 5, 200)
    term_freqs = [Counter(text.tolist()) for text in texts]
    index = InvertedIndex(
        np.concatenate(texts),
        sizes_to_bounds(get_row_sizes(texts)),
        idf,
        30,
        RetrievalConfig(),
    )
    index.use(0)
    index.use(1)

    def score(doc_id):
        length_norm = 1.2 * (0.25 + 0.75 * len(texts[doc_id]) / 30)
        return sum(
            idf[term]
            * term_freqs[doc_id][term]
            * 2.2
            / (term_freqs[doc_id][term] + length_norm)
            for term in term_freqs[0]
        )

    assert index.neighbours(0).tolist() == sorted(
        filter(score, range(2, 40)), key=lambda doc_id: -score(doc_id)
    )


def test_low_idf_seed_terms_are_scored_despite_many_high_idf_terms():
    texts = [np.arange(100), *np.arange(40)[:, None], np.arange(40, 100)]
    idf = np.where(np.arange(100) < 40, 2.0, 1.0)
    index = InvertedIndex(
        np.concatenate(texts),
        sizes_to_bounds(get_row_sizes(texts)),
        idf,
        30,
        RetrievalConfig(),
    )
    index.use(0)
    assert index.neighbours(0).tolist() == [41, *range(1, 41)]


@pytest.mark.parametrize("window", [300, 5000])
def test_packing_order_matches_brute_force_bm25(window):
    rng = np.random.default_rng(1)
    texts = [rng.zipf(1.2, size=rng.integers(1, 200)) % 900 for _ in range(130)]
    texts += [texts[5]] * 20 + [texts[0][:0]]
    idf = rng.uniform(0.1, 5, 900)
    term_freqs = np.array([np.bincount(text, minlength=900) for text in texts])
    term_scores = (
        idf
        * term_freqs
        * 2.2
        / (term_freqs + 1.2 * (0.25 + 0.75 * get_row_sizes(texts)[:, None] / 100))
    )
    lengths = (get_row_sizes(texts) + 1).tolist()
    expected_order = [0]
    while unused_ids := sorted(set(range(len(texts))) - set(expected_order)):
        scores = [
            math.fsum(row) for row in term_scores[:, term_freqs[expected_order[-1]] > 0]
        ]
        remaining_tokens = (
            window - sum(lengths[used_id] for used_id in expected_order) % window
        )
        for doc_id in (
            sorted(
                filter(scores.__getitem__, unused_ids),
                key=lambda doc_id: -scores[doc_id],
            )
            or unused_ids[:1]
        ):
            expected_order.append(doc_id)
            if (remaining_tokens := remaining_tokens - lengths[doc_id]) <= 0:
                break
    index = InvertedIndex(
        np.concatenate(texts),
        sizes_to_bounds(get_row_sizes(texts)),
        idf,
        100,
        RetrievalConfig(),
    )
    assert compute_packing_order(index, lengths, window).tolist() == expected_order


def test_packing_plan_covers_each_token_once_and_fills_sequences(
    spark, data, plain_ids
):
    pieces = to_pandas(jobs.packing_plan(spark, data), "doc_id", "start")
    tokens_by_doc = {
        doc_id: [*plain_ids(text), 1]
        for doc_id, text in read_stored_table(data, "documents")
        .set_index("doc_id")
        .text.items()
    }
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        pieces.groupby("doc_id").length.cumsum() - pieces.length == pieces.start
    ).all()
    for piece in pieces.itertuples():
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids[piece.start :][: piece.length]),
            len(token_ids),
        )
    pieces = pieces.sort_values(["sequence_id", "offset"])
    assert (
        pieces.groupby("sequence_id").length.cumsum() - pieces.length == pieces.offset
    ).all()
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 2048 and len(sequence_lengths) <= math.ceil(
        sequence_lengths.sum() / 2048 * 1.002
    )


def test_packs_related_documents_together_regardless_of_partitioning(
    spark, vocabulary, like_a_cluster
):
    topics = [[f"{letter}{vowel}" for vowel in "aeiou"] for letter in "bdkmrz"]
    docs = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 40, topics[doc_id % 6]))
            for doc_id in range(600)
        ],
    )
    options = {"end_id": 1, "window": 512, "shard_tokens": 16_000}
    pieces = pack_documents(docs, vocabulary, **options)
    sequences = assemble_sequences(pieces).collect()
    assert (
        np.mean([a % 6 == b % 6 for row in sequences for a, b in pairwise(row.doc_ids)])
        > 0.85
    )
    assert sum(len(row.ids) < 4 * 512 for row in sequences) <= len(
        {row.sequence_id >> 32 for row in sequences}
    )
    assert rows(pieces) == rows(
        pack_documents(docs.repartition(3), vocabulary, **options)
    )


def test_large_duplicate_group_is_split_across_shards(spark, vocabulary):
    docs = documents(
        spark, [(doc_id, "the same words again") for doc_id in range(2000)]
    )
    pieces = to_pandas(pack_documents(docs, vocabulary, end_id=1, shard_tokens=1000))
    assert pieces.groupby(pieces.sequence_id // 2**32).length.sum().max() < 1500


def test_handles_edge_case_rows(odd_docs, vocabulary, plain_ids):
    actual = Counter()
    for piece in pack_documents(odd_docs, vocabulary, end_id=1).collect():
        actual.update(
            (piece.doc_id, *pair)
            for pair in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
        )
    assert actual == Counter(
        (doc_id, *pair)
        for doc_id, text, _ in EDGE_CASE_ROWS
        for pair in enumerate([*plain_ids(text), 1])
    )
    assert pack_documents(odd_docs.limit(0), vocabulary, end_id=1).isEmpty()


def test_rankings_stay_exact_as_documents_are_removed_from_large_index():
    rng = np.random.default_rng(2)
    texts = [rng.zipf(1.2, size=rng.integers(1, 300)) % 900 for _ in range(600)]
    texts += [texts[7]] * 100
    idf = rng.uniform(0.1, 5, 900)
    term_freqs = np.array([np.bincount(text, minlength=900) for text in texts])
    term_scores = (
        idf
        * term_freqs
        * 2.2
        / (term_freqs + 1.2 * (0.25 + 0.75 * get_row_sizes(texts)[:, None] / 100))
    )
    index = InvertedIndex(
        np.concatenate(texts),
        sizes_to_bounds(get_row_sizes(texts)),
        idf,
        100,
        RetrievalConfig(),
    )
    for used_ids in np.array_split(rng.permutation(len(texts)), 20):
        for used_id in used_ids:
            index.use(used_id)
        scores = [math.fsum(row) for row in term_scores[:, term_freqs[used_ids[0]] > 0]]
        expected = sorted(
            filter(scores.__getitem__, np.flatnonzero(index.unused)),
            key=lambda doc_id: -scores[doc_id],
        )
        assert index.neighbours(used_ids[0]).tolist() == expected


def test_corpus_statistics_match_reference_counts(spark, vocabulary, encoder):
    texts = [generate_text(seed, seed % 7) for seed in range(5000)]
    tokenizer_json = Path(vocabulary).read_text()
    spelling = Spelling.of(tokenizer_json)
    docs = documents(spark, enumerate(texts))
    _, partial_counts = packing._tokenize_documents(
        docs.coalesce(1).union(docs.repartition(2)), tokenizer_json, spelling, 1
    )
    idf, mean_length = packing._compute_corpus_statistics(partial_counts)
    hashes, bounds = spelling.words(*encoder.encode(pa.array(filter(None, texts))))
    terms = (hashes >> (64 - packing.TERM_BITS)).tolist()
    distinct_doc_terms = [
        term for start, end in pairwise(bounds) for term in set(terms[start:end])
    ]
    doc_freqs = 2 * np.bincount(distinct_doc_terms, minlength=len(idf))
    np.testing.assert_allclose(
        idf, np.log1p((2 * len(texts) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    )
    assert mean_length == pytest.approx(np.mean([len(text.split()) for text in texts]))
