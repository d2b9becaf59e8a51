import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from sievelab.llm.words import CharacterBatch, WordCache, Words, hash_ngrams

TEXTS = st.lists(st.text("abAB1 é\n.😀", max_size=30), max_size=5)


def is_same_partition(keys, values) -> bool:
    return (
        len(set(keys)) == len(set(values)) == len(set(zip(keys, values, strict=True)))
    )


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_ngram_hashes_match_iff_tokens_match(texts, n):
    words = Words.of(CharacterBatch(texts))
    hashes, rows = hash_ngrams(words.hashes(), words.bounds, n)
    token_lists = [regex.findall(r"[\p{L}\p{N}]+", text.lower()) for text in texts]
    starts = [
        (row, start)
        for row, tokens in enumerate(token_lists)
        if tokens
        for start in range(max(len(tokens) - n + 1, 1))
    ]
    assert rows.tolist() == [row for row, _ in starts]
    assert is_same_partition(
        hashes.tolist(),
        [tuple(token_lists[row][start : start + n]) for row, start in starts],
    )


def test_word_cache_returns_correct_ids_after_overflow():
    encode_calls = []

    def encode(words):
        encode_calls.append(sorted(words.cast(pa.string()).to_pylist()))
        return words.to_pylist()

    cache = WordCache(encode, np.uint8, np.uint8, capacity=100)
    long_word = "d" * 100
    for words in (["ab", "c", "ab"], ["c", "ab"], [long_word, "c\0", "c"], ["c"], []):
        ids, bounds = cache.ids(pa.array(words, pa.binary()), np.array([0, len(words)]))
        assert (ids.tobytes().decode(), bounds.tolist()) == (
            "".join(words),
            [0, len(ids)],
        )
    assert encode_calls == [["ab", "c"], [], ["c\0", long_word], ["c"], []]
