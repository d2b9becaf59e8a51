"""Batched Viterbi segmentation of words into subword pieces.

Words of equal length are stacked into a matrix and processed together. Rolling hashes of their substrings are looked
up in the sorted piece keys to build a lattice. At each position, one vectorised argmax selects the best last piece
for every word and stores it as a backpointer.

In a unigram model, the best path has the highest total score. In a BPE model, scores are merge priorities and are
not additive. A path is the BPE encoding if and only if no two adjacent pieces would have merged across their boundary
first (Berglund and van der Merwe 2023), so such transitions score negative infinity, leaving a single path.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from sievelab.llm.arrays import HASH_BASE, sizes_to_bounds

ABSENT = -1

_MAX_CELLS_PER_BATCH = 2**17
_PAIR_TABLE_SIZE = 2**22
_UNKNOWN_PENALTY = 10.0


def batch_by_length(words: Sequence[bytes]) -> Iterator[tuple[list[int], np.ndarray]]:
    """Yield batches of equal-length UTF-32 words, shortest first, as their indices and a matrix of code points."""
    indices_by_length = defaultdict(list)
    for index, word in enumerate(words):
        indices_by_length[len(word) // 4].append(index)
    for length, indices in sorted(indices_by_length.items()):
        batch_size = max(_MAX_CELLS_PER_BATCH // length, 1)
        for start in range(0, len(indices), batch_size):
            batch = indices[start : start + batch_size]
            yield batch, np.frombuffer(
                b"".join([words[index] for index in batch]), np.uint32
            ).reshape(-1, length)


def _extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    return (hashes + code_points + 1) * HASH_BASE


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * 40_503 + right) & (_PAIR_TABLE_SIZE - 1)


class Segmenter:
    """A unigram or BPE segmenter over `pieces` (text by id) and `scores` (by id).

    Out-of-vocabulary characters map to the id `unknown`.
    """

    def __init__(
        self,
        pieces: dict[int, str],
        scores: Sequence[float],
        unknown: int,
        is_bpe: bool,
    ):
        ids = np.array(list(pieces))
        self._unknown, self._by_merges = unknown, is_bpe
        self._lengths = np.ones(len(scores) + 1, np.intp)
        self._lengths[ids] = [len(piece) for piece in pieces.values()]
        self._longest = int(self._lengths.max())
        self._scores = np.append(np.asarray(scores, dtype=float), -np.inf)
        self._gains = (
            np.append(np.zeros(len(scores)), -np.inf) if is_bpe else self._scores.copy()
        )
        self._gains[unknown] = self._gains[ids].min() - _UNKNOWN_PENALTY

        batches = list(
            batch_by_length([piece.encode("utf-32-le") for piece in pieces.values()])
        )
        prefix_hashes = []
        piece_hashes = np.empty(len(ids), np.uint64)
        pair_hashes = []
        for indices, code_points in batches:
            hashes = np.zeros(len(code_points), np.uint64)
            for column in code_points.T:
                prefix_hashes.append(hashes := _extend_hashes(hashes, column))
            piece_hashes[indices] = hashes
            pair_hashes.append(
                _hash_pairs(code_points[:, :-1], code_points[:, 1:]).ravel()
            )
        self._keys = np.unique(np.concatenate(prefix_hashes))
        self._key_ids = np.full(len(self._keys), ABSENT, np.int32)
        self._key_ids[np.searchsorted(self._keys, piece_hashes)] = ids
        self._inner_pairs = np.zeros(_PAIR_TABLE_SIZE, dtype=bool)
        self._inner_pairs[np.concatenate(pair_hashes)] = True

        self._halves = np.full((2, len(self._lengths)), ABSENT)
        self._made_at = np.where(self._lengths > 1, self._scores, np.inf)
        for indices, code_points in batches:
            if is_bpe and code_points.shape[1] > 1:
                self._learn_merges(ids[indices], code_points)

    def _learn_merges(self, ids: np.ndarray, code_points: np.ndarray) -> None:
        """Recover each piece's merge rule by segmenting its text with the piece itself excluded.

        A piece that splits into more than two parts is unreachable.
        """
        self._gains[ids] = -np.inf
        lattice = self._lattice(code_points)
        lattice[-1, code_points.shape[1]] = ABSENT
        parts, bounds = self._traced(self._backpointers(lattice))[:2]
        reachable = np.diff(bounds) == 2
        self._halves[:, ids[reachable]] = parts[
            bounds[:-1][reachable] + np.arange(2)[:, None]
        ]
        self._gains[ids[reachable]] = 0.0

    def separable(self, code_points: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points, true only between adjacent code points that no piece contains as a pair."""
        return ~self._inner_pairs[_hash_pairs(code_points[:-1], code_points[1:])]

    def _lattice(self, code_points: np.ndarray) -> np.ndarray:
        """Build the lattice of piece ids, indexed by end, length and word. Only prefixes of pieces are extended."""
        num_words, word_length = code_points.shape
        max_length = min(word_length, self._longest)
        lattice = np.full(
            (word_length + 1, max_length + 2, num_words), ABSENT, np.int32
        )
        by_position = code_points.T.ravel()
        cells = np.arange(code_points.size)
        hashes = np.zeros(code_points.size, np.uint64)
        for length in range(1, max_length + 1):
            hashes = _extend_hashes(hashes, by_position[cells])
            indices = np.searchsorted(self._keys, hashes, side="right") - 1
            hits = self._keys[indices] == hashes
            cells, hashes = cells[hits], hashes[hits]
            lattice[cells // num_words + 1, length, cells % num_words] = self._key_ids[
                indices[hits]
            ]
            num_active = np.searchsorted(cells, code_points.size - num_words)
            cells = cells[:num_active] + num_words
            hashes = hashes[:num_active]
        single_char_ids = lattice[1:, 1]
        single_char_ids[single_char_ids == ABSENT] = self._unknown
        return lattice

    def _merge_across(
        self,
        lattice: np.ndarray,
        words: np.ndarray,
        boundaries: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return whether BPE would merge across each boundary before forming the pieces on both sides.

        The merges that formed those pieces are undone in reverse order. After each one, the parts adjacent to the
        boundary must not form a piece with a higher merge priority. Ties go to the leftmost merge.
        """
        conflicts = np.zeros(len(words), dtype=bool)
        pending = np.arange(len(words))
        min_priority = np.full(len(words), -np.inf)
        while len(pending):
            right_length = self._lengths[right]
            length = np.minimum(
                self._lengths[left] + right_length, lattice.shape[1] - 1
            )
            merges_first = (
                self._scores[
                    lattice[boundaries[pending] + right_length, length, words[pending]]
                ]
                > min_priority
            )
            conflicts[pending[merges_first]] = True
            active = np.flatnonzero(~merges_first & (length > 2))
            pending = pending[active]
            left = left[active]
            right = right[active]
            left_priority = self._made_at[left]
            right_priority = self._made_at[right]
            undo_left = left_priority < right_priority
            min_priority = np.where(
                undo_left, left_priority, np.nextafter(right_priority, -np.inf)
            )
            left = np.where(undo_left, self._halves[1][left], left)
            right = np.where(undo_left, right, self._halves[0][right])
        return conflicts

    def _backpointers(self, lattice: np.ndarray) -> np.ndarray:
        """Return the last piece on the best path to each position of each word."""
        num_positions, depth, num_words = lattice.shape
        best_scores = np.zeros((num_positions, num_words))
        backpointers = np.full((num_positions, num_words), ABSENT)
        all_words = np.arange(num_words)
        for end in range(1, num_positions):
            min_start = max(end - depth + 2, 0)
            pieces = lattice[end, end - min_start : 0 : -1].astype(np.intp)
            path_scores = best_scores[min_start:end] + self._gains[pieces]
            if self._by_merges:
                offsets, words = np.nonzero(
                    (path_scores > -np.inf) & (backpointers[min_start:end] != ABSENT)
                )
                boundaries = offsets + min_start
                invalid = self._merge_across(
                    lattice,
                    words,
                    boundaries,
                    backpointers[boundaries, words],
                    pieces[offsets, words],
                )
                path_scores[offsets[invalid], words[invalid]] = -np.inf
            best_offsets = path_scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                path_scores[best_offsets, all_words],
                pieces[best_offsets, all_words],
            )
        return backpointers

    def _traced(
        self, backpointers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        on_path = np.zeros(backpointers.shape, dtype=bool)
        words = np.arange(backpointers.shape[1])
        ends = np.full(backpointers.shape[1], len(backpointers) - 1)
        while len(words):
            on_path[ends, words] = True
            ends = ends - self._lengths[backpointers[ends, words]]
            words, ends = words[ends > 0], ends[ends > 0]
        return (
            backpointers.T[on_path.T],
            sizes_to_bounds(on_path.sum(axis=0)),
            on_path[1:].T,
        )

    def segment(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Segment words given as rows of code points.

        Returns the piece ids, each word's bounds within those ids, and the last code point of each piece. Ties go to
        the path with the longer last piece.
        """
        ids, bounds, piece_ends = self._traced(
            self._backpointers(self._lattice(code_points))
        )
        return ids, bounds, code_points[piece_ends]
