"""Vectorised word tokenization and hashing for batches of texts."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sievelab.llm.arrays import (
    HASH_BASE,
    HASH_BASE_INVERSE,
    sizes_to_bounds,
    from_binary,
    iter_batch_slices,
    bounds_to_row_indices,
    mix64,
    get_row_sizes,
)

MAX_CHARACTERS_PER_BATCH = 2**19


class CharacterBatch:
    """A batch of texts as a flat array of code `points` with offsets in `bounds`. Each text ends with a line feed."""

    def __init__(self, texts: Sequence[str]):
        self.points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        self.bounds = sizes_to_bounds(get_row_sizes(texts) + 1)
        self._present = np.zeros(self.points.max(initial=0) + 1, dtype=bool)
        self._present[self.points] = True

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def mapped(self, func: Callable[[str], int], dtype=np.uint8) -> np.ndarray:
        """Map `func` over all characters, calling it once per distinct character."""
        lookup = np.zeros(len(self._present), dtype)
        lookup[self._present] = [
            func(chr(code_point))
            for code_point in np.flatnonzero(self._present).tolist()
        ]
        return lookup[self.points]


def iter_character_batches(
    texts: pa.Array | pa.ChunkedArray | Sequence[str],
) -> Iterator[CharacterBatch]:
    """Yield batches of whole texts, limiting the batch size to keep intermediate arrays small."""
    if isinstance(texts, pa.Array | pa.ChunkedArray):
        texts = texts.to_numpy(zero_copy_only=False)
    return (
        CharacterBatch(texts[rows])
        for rows in iter_batch_slices(
            get_row_sizes(texts) + 1, MAX_CHARACTERS_PER_BATCH
        )
    )


def is_word_character(character: str) -> bool:
    """Return whether the character is a letter, digit or combining mark."""
    return unicodedata.category(character)[0] in "LNM"


def lower_point(character: str) -> int:
    return ord(character.lower()[0])


def make_span_hasher(
    values: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes a 64-bit hash of each span `values[start:end]` in constant time."""
    powers = np.full(len(values), HASH_BASE).cumprod()
    inverse_powers = np.full(len(values), HASH_BASE_INVERSE).cumprod()
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(np.multiply(powers, values, out=powers), out=prefix_sums[1:])
    return lambda starts, ends: mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


@dataclass(frozen=True)
class Words:
    """Case-insensitive alphanumeric tokens as spans of `CharacterBatch.points`, with per-text offsets in `bounds`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hasher: Callable[[np.ndarray, np.ndarray], np.ndarray]

    @classmethod
    def of(cls, batch: CharacterBatch) -> "Words":
        lowercased = batch.mapped(
            lambda char: lower_point(char) * is_word_character(char), np.uint32
        )
        word_boundaries = np.flatnonzero(np.diff(lowercased != 0, prepend=False))
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        return cls(
            starts,
            ends,
            np.searchsorted(starts, batch.bounds),
            make_span_hasher(lowercased),
        )

    def hashes(self, max_len: int | None = None) -> np.ndarray:
        """Hash each word, truncated to its first `max_len` characters if given."""
        return self.hasher(
            self.starts,
            (
                self.ends
                if max_len is None
                else np.minimum(self.ends, self.starts + max_len)
            ),
        )


def hash_ngrams(
    tokens: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each n-gram. A non-empty text with fewer than `n` tokens yields one hash."""
    row_indices = bounds_to_row_indices(bounds)
    sizes = np.diff(bounds)
    positions = np.arange(len(tokens))
    padded_positions = positions + row_indices * (n - 1)
    padded = np.zeros(len(tokens) + (len(sizes) + 1) * (n - 1), np.uint64)
    padded[padded_positions] = tokens
    hashes = np.full(len(padded) - n + 1, n, np.uint64)
    for shift in range(n):
        hashes *= HASH_BASE
        hashes += padded[shift : shift + len(hashes)]
    is_ngram_start = positions <= np.maximum(bounds[1:] - n, bounds[:-1]).repeat(sizes)
    return mix64(hashes[padded_positions[is_ngram_start]]), row_indices[is_ngram_start]


class WordCache:
    """Cache token ids by word, so that each distinct word is tokenized roughly once.

    Words are binary-packed `unit_dtype` values, which `encode` maps to binary-packed `dtype` ids. Words are looked up
    by hash and then compared in full to rule out collisions. The cache is cleared once it exceeds `capacity` bytes.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], list[bytes] | pa.Array],
        unit_dtype,
        dtype,
        capacity: int = 3 * 2**24,
    ):
        self._encode = encode
        self._unit = unit_dtype
        self._dtype = dtype
        self._capacity = capacity
        self._forget()

    def _forget(self) -> None:
        self._words = self._ids = pa.array([b""], pa.binary())
        self._sorted_hashes, self._places = np.zeros(1, np.uint64), np.zeros(
            1, np.int32
        )

    def _looked_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > self._capacity:
            self._forget()
        units, bounds = from_binary(words, self._unit)
        hashes = make_span_hasher(np.pad(units, (0, 1)))(bounds[:-1], bounds[1:])
        order = hashes.argsort()
        slots = np.searchsorted(self._sorted_hashes, hashes[order], side="right")
        cache_indices = np.empty(len(words), np.int32)
        cache_indices[order] = self._places[slots - 1]
        is_miss = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )[order]
        misses, slots = order[is_miss], slots[is_miss]
        cache_indices[misses], new_words = len(self._words) + np.arange(
            len(misses)
        ), words.take(misses)
        new_ids = pa.array(self._encode(new_words), pa.binary())
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        self._sorted_hashes = np.insert(self._sorted_hashes, slots, hashes[misses])
        self._places = np.insert(self._places, slots, cache_indices[misses])
        return self._ids.take(cache_indices)

    def ids(self, words: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `words`, and `bounds` converted from word offsets to token offsets."""
        encoded = words.dictionary_encode()
        ids, id_bounds = from_binary(
            self._looked_up(encoded.dictionary).take(encoded.indices), self._dtype
        )
        return ids, id_bounds[bounds]
