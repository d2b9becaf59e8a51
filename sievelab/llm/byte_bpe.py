"""Fast byte-level BPE encoding from a `tokenizers` file, and word hashing directly from token ids."""

import json
import re
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sievelab.llm.arrays import (
    HASH_BASE,
    HASH_BASE_INVERSE,
    from_binary,
    concat_ranges,
    mix64,
    to_binary,
)
from sievelab.llm.words import WordCache

# Byte-level vocabularies map printable bytes to themselves, and all other bytes to code points starting at 256.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SYMBOL_OF_BYTE = {
    byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - _PRINTABLE))
}
_SYMBOLS = np.array([_SYMBOL_OF_BYTE.get(byte, byte) for byte in range(256)], "<u4")
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"


def _find_word_bounds(
    data: np.ndarray, bounds: np.ndarray, unsplit_rows: np.ndarray
) -> np.ndarray:
    """Return the offsets in UTF-8 texts where a byte-level tokenizer starts a new token regardless of context.

    Boundaries fall between a Latin letter and an ASCII non-letter, before a space or line feed that follows a
    visible character, and between such a line feed and a letter. Multi-byte whitespace starts with byte C2 or E1 to
    E3, so text is not split after those characters. All characters starting with C3 are letters, except × and ÷.
    """
    is_letter = (data | 32) - 97 < 26
    is_letter_end = is_letter.copy()
    is_letter_end[1:] |= (data[:-1] == 0xC3) & (data[1:] | 32 != 0xB7)
    space_after_visible = (data[:-1] > 32) & ((data[1:] == 32) | (data[1:] == 10))
    space_after_visible[1:] &= data[:-2] != 0xC2
    space_after_visible[2:] &= data[:-3] - 0xE1 > 2
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = space_after_visible | (
        is_letter_end[:-1] & ~is_letter[1:] & (data[1:] < 128)
    )
    is_boundary[2:-1] |= (
        space_after_visible[:-1]
        & (data[1:-1] == 10)
        & (is_letter[2:] | (data[2:] == 0xC3))
    )
    for row in unsplit_rows:
        is_boundary[bounds[row] : bounds[row + 1]] = False
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def get_token_id_dtype(vocab_size: int) -> np.dtype:
    return np.dtype(np.uint16 if vocab_size <= 2**16 else np.uint32)


class Encoder:
    """Caching encoder that returns the same ids as tokenising whole texts, but only tokenises uncached words."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._type = get_token_id_dtype(self._tokenizer.get_vocab_size())
        self._cache = WordCache(self._encoded, np.uint8, self._type)

    def _merged(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word by applying only the BPE merges, skipping pre-tokenisation."""
        data, bounds = from_binary(words, np.uint8)
        symbols = (
            np.insert(_SYMBOLS.take(data), bounds[1:], ord(" "))
            .tobytes()
            .decode("utf-32-le")
        )
        ids, id_bounds = [], [0]
        for tokens in map(self._tokenizer.model.tokenize, symbols.split(" ")[:-1]):
            for token in tokens:
                ids.append(token.id)
            id_bounds.append(len(ids))
        return to_binary(np.fromiter(ids, self._type, len(ids)), np.array(id_bounds))

    def _encoded(self, words: pa.Array) -> pa.Array:
        # Fast path: the pre-tokenizer never splits a Latin word, so skip it unless the word may contain an added token.
        is_fast = pc.match_substring_regex(
            words.view(pa.string()), _LATIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        is_fast = is_fast & (
            not any(re.match(_LATIN_WORD_PATTERN, token) for token in self._added)
        )
        fallback_ids = [
            array(
                self._type.char,
                self._tokenizer.encode(word.decode(), add_special_tokens=False).ids,
            ).tobytes()
            for word in words.filter(~is_fast).to_pylist()
        ]
        ids = pa.concat_arrays(
            [pa.array(fallback_ids, pa.binary()), self._merged(words.filter(is_fast))]
        )
        return ids.take(
            np.where(is_fast, len(fallback_ids) + is_fast.cumsum(), (~is_fast).cumsum())
            - 1
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the flat token ids and their row bounds."""
        data, bounds = from_binary(texts, np.uint8)
        has_added_token = np.zeros(len(texts), dtype=bool)
        if self._added:
            pattern = "|".join(map(re.escape, self._added))
            has_added_token = pc.match_substring_regex(texts, pattern).to_numpy(
                zero_copy_only=False
            )
        word_bounds = _find_word_bounds(data, bounds, np.flatnonzero(has_added_token))
        return self._cache.ids(
            to_binary(data, word_bounds), np.searchsorted(word_bounds, bounds)
        )


@dataclass(frozen=True)
class Spelling:
    """Lookup tables, indexed by token id, for hashing the words in a token sequence without decoding it.

    A token is `wordlike` if it contains only letters, digits and non-ASCII bytes after an optional leading space.
    A wordlike token without that space `continues` the previous token. `hash` is the polynomial hash of the token's
    lowercased bytes, and `stride` is the hash base raised to their length.
    """

    wordlike: np.ndarray
    continues: np.ndarray
    hash: np.ndarray
    stride: np.ndarray
    inverse_stride: np.ndarray

    @classmethod
    def of(cls, tokenizer_json: str) -> "Spelling":
        config = json.loads(tokenizer_json)
        pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
        required_settings = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        if (
            config["normalizer"]
            or not required_settings.items() <= pre_tokenizer.items()
        ):
            raise ValueError(
                "The tokenizer must be byte-level BPE with the standard split and no normaliser."
            )
        vocabulary = config["model"]["vocab"]
        tokens = [b""] * (
            max(
                [
                    *vocabulary.values(),
                    *(token["id"] for token in config["added_tokens"]),
                ]
            )
            + 1
        )
        symbol_to_byte = {symbol: byte for byte, symbol in _SYMBOL_OF_BYTE.items()}
        for token, token_id in vocabulary.items():
            tokens[token_id] = (
                token.translate(symbol_to_byte).encode("latin-1", "replace").lower()
            )
        word_pattern = re.compile(rb" ?[a-z0-9\x80-\xff]+")
        wordlike = np.array([bool(word_pattern.fullmatch(token)) for token in tokens])
        data, bounds = from_binary(
            (
                token.lstrip() * bool(is_word)
                for token, is_word in zip(tokens, wordlike)
            ),
            np.uint8,
        )
        sizes = np.diff(bounds)
        terms = data * HASH_BASE ** concat_ranges(np.zeros_like(sizes), sizes).view(
            np.uint64
        )
        hashes = np.diff(np.append(np.uint64(0), terms.cumsum())[bounds])
        continues = wordlike & [not token.startswith(b" ") for token in tokens]
        exponents = sizes.view(np.uint64)
        return cls(
            wordlike,
            continues,
            hashes,
            HASH_BASE**exponents,
            HASH_BASE_INVERSE**exponents,
        )

    def words(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each word in non-empty rows of token ids, and the row bounds of the hashes.

        A word has the same hash regardless of how it was tokenised.
        """
        ids = ids.astype(np.intp)
        wordlike = self.wordlike.take(ids)
        is_continuation = self.continues.take(ids)
        is_continuation[1:] &= wordlike[:-1]
        is_continuation[bounds[:-1]] = False
        word_starts = np.flatnonzero(wordlike & ~is_continuation)
        terms = self.hash.take(ids)
        inverses = np.ones(len(ids), np.uint64)
        terms[1:] *= self.stride.take(ids[:-1]).cumprod()
        np.cumprod(self.inverse_stride.take(ids[:-1]), out=inverses[1:])
        prefix_sums = np.append(np.uint64(0), terms.cumsum()).take(
            np.append(word_starts, len(ids))
        )
        return mix64(
            np.diff(prefix_sums) * inverses.take(word_starts)
        ), np.searchsorted(word_starts, bounds)
