import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from sievelab.llm import jobs
from sievelab.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import to_pandas, read_stored_table

FRAGMENTS = [
    *"aelnsté1.=-* \n\t\x00中😀\U0010ffff",
    "ing",
    "the",
    "<s>",
    "<0x41>",
    " " * 7,
    "=" * 9,
    "aaaa",
]


@pytest.fixture(scope="module")
def model_file(tokenizers) -> str:
    return f"{tokenizers}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def codec(model_file):
    model = Path(model_file).read_bytes()
    return (
        PieceEncoder(model),
        PieceDecoder(model),
        SentencePieceProcessor(model_proto=model),
    )


def build_unigram_model() -> bytes:
    """Build a small unigram model with synthetic pieces and scores, serialized directly as protobuf."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(0)
    multi_char_texts = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("▁abc", *["abc"] * size)
    ]
    texts = [*"▁abc", *rng.sample(multi_char_texts, 60)]
    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(text, -rng.randrange(256, 2560) / 256, 1) for text in texts),
    ]
    return (
        b"".join(pieces)
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )


@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1
    )
)
@settings(deadline=None)
def test_bpe_encoding_matches_sentencepiece_and_round_trips(codec, texts):
    encoder, decoder, processor = codec
    ids = encoder.encode(texts)
    assert (
        ids.to_pylist() == processor.encode(texts)
        and decoder.decode(ids).to_pylist() == texts
    )


def test_tied_merges_in_repeated_runs_match_sentencepiece(codec):
    encoder, _, processor = codec
    texts = [
        f"x{unit * count}y"
        for unit in (" ", "-", "ab")
        for count in [*range(1, 50), 1100]
    ]
    assert encoder.encode(texts).to_pylist() == processor.encode(texts)


def test_very_long_word_uses_regular_segmenter(model_file, codec, monkeypatch):
    encoder = PieceEncoder(Path(model_file).read_bytes())
    widths = []
    original_segment = encoder._segmenter.segment
    text = "".join(random.Random(2).choices("aest", k=30_000))
    monkeypatch.setattr(
        encoder._segmenter,
        "segment",
        lambda words: widths.append(words.shape[1]) or original_segment(words),
    )
    assert encoder.encode([text]).to_pylist() == codec[2].encode([text]) and widths == [
        30_001
    ]


def test_unigram_encoding_matches_sentencepiece():
    rng = random.Random(1)
    model = build_unigram_model()
    texts = ["".join(rng.choices("aabbcc ?", k=rng.randrange(40))) for _ in range(500)]
    assert PieceEncoder(model).encode(texts).to_pylist() == SentencePieceProcessor(
        model_proto=model
    ).encode(texts)


def test_decodes_null_special_and_invalid_ids(codec):
    _, decoder, processor = codec
    word_ids = processor.encode("word")
    unk_text = processor.decode([0])
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [None],
        [-5],
        [10**6],
        [processor.piece_to_id("<0xFF>")],
    ]
    decoded = decoder.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == ["", "", "word", unk_text, unk_text, unk_text, "�"]


def test_handles_edge_case_rows(odd_docs, model_file, codec):
    decoded_df = decode_pieces(encode_pieces(odd_docs, model_file), model_file)
    assert (
        len(set(decoded_df.columns)) == len(decoded_df.columns)
        and decoded_df.where("NOT round_trip").isEmpty()
    )
    assert decode_pieces(
        encode_pieces(odd_docs.limit(0), model_file), model_file
    ).isEmpty()
    row_matches = [
        (row.ids, row.decoded) == (codec[2].encode(row.text or ""), row.text or "")
        for row in decoded_df.collect()
    ]
    assert row_matches == [True] * len(EDGE_CASE_ROWS)


def test_corpus_encoding_matches_sentencepiece_and_round_trips(spark, data, codec):
    results = to_pandas(jobs.sentence_piece_ids(spark, data), "doc_id")
    texts = (
        read_stored_table(data, "documents")
        .sort_values("doc_id")
        .text.fillna("")
        .tolist()
    )
    assert results.round_trip.all() and [ids.tolist() for ids in results.ids] == codec[
        2
    ].encode(texts)
