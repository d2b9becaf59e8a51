"""Weighted MinHash and similarity clustering within a task. A set has distinct 64-bit keys with positive weights."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from sievelab.llm.arrays import (
    HASH_BASE,
    sizes_to_bounds,
    iter_batch_slices,
    concat_ranges,
    bounds_to_row_indices,
    mix64,
)

LEFT, RIGHT = 1, 2

# A similarity within floating-point rounding error of the threshold counts as a match.
ROUNDING_TOLERANCE = 1e-9

_LEVELS = 2**16
_MAX_KEYS_PER_BATCH = 2**15


class WeightedMinHashSampler:
    """Improved consistent weighted sampling (Ioffe 2010).

    Two sets produce the same sample with probability equal to their weighted Jaccard similarity. Each key's random
    variates are derived from its hash using a quantile lookup table, so sampling needs no per-key state and is
    deterministic across tasks.
    """

    def __init__(self, num_samples: int):
        self._salts = mix64(np.arange(1, num_samples + 1, dtype=np.uint64) * HASH_BASE)
        grid = np.linspace(0, 20, 4 * _LEVELS)
        gamma = np.interp(
            (np.arange(_LEVELS) + 0.5) / _LEVELS, 1 - (1 + grid) * np.exp(-grid), grid
        )
        self._gamma = gamma.astype(np.float32)
        self._log_gamma = np.log(gamma).astype(np.float32)

    def _drawn(
        self, keys: np.ndarray, weights: np.ndarray, sizes: np.ndarray
    ) -> Iterator[np.ndarray]:
        starts = sizes_to_bounds(sizes)[:-1]
        log_weights = np.log(weights.astype(float)).astype(np.float32)
        for salt in self._salts:
            levels = mix64(keys ^ salt).view(np.uint16)
            rate = self._gamma.take(levels[0::4])
            shift = levels[1::4] * np.float32(1 / _LEVELS)
            step = np.floor(log_weights / rate + shift)
            scores = self._log_gamma.take(levels[2::4]) - rate * (step - shift + 1)
            min_indices = np.flatnonzero(
                scores == np.minimum.reduceat(scores, starts).repeat(sizes)
            )
            selected = min_indices[np.searchsorted(min_indices, starts)]
            yield mix64(
                keys[selected]
                + step[selected].astype(np.int64).view(np.uint64) * HASH_BASE
                + salt
            )

    def signatures(
        self, keys: np.ndarray, weights: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return one signature row per non-empty set. Each entry hashes the key and step selected by one sample."""
        sizes = np.diff(bounds)
        signatures = np.empty((len(sizes), len(self._salts)), np.uint64)
        for rows in iter_batch_slices(sizes, _MAX_KEYS_PER_BATCH):
            key_slice = slice(bounds[rows.start], bounds[rows.stop])
            signatures[rows] = np.column_stack(
                list(self._drawn(keys[key_slice], weights[key_slice], sizes[rows]))
            )
        return signatures


def find_component_roots(
    keys: np.ndarray,
    weights: np.ndarray,
    bounds: np.ndarray,
    totals: np.ndarray,
    sides: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return the lowest index in each set's connected component, linking sets with weighted Jaccard >= `threshold`.

    `totals` holds each set's total weight, which may include keys that were pruned because no other set has them.
    Two sets are compared only if their `sides` cover both LEFT and RIGHT, they are not already connected, and each
    has enough weight in keys shared within this input. A cluster of true near-duplicates therefore costs one
    comparison per member.
    """
    codes, unique_keys = pd.factorize(keys)
    sizes = np.diff(bounds)
    weights = weights.astype(float)
    shared = np.bincount(
        bounds_to_row_indices(bounds),
        weights * (np.bincount(codes)[codes] > 1),
        len(sizes),
    )
    roots = np.full(len(sizes), -1)
    dense_weights = np.zeros(len(unique_keys))
    min_overlap_ratio = threshold / (1 + threshold) - ROUNDING_TOLERANCE
    for root in range(len(sizes)):
        if roots[root] >= 0:
            continue
        roots[root], frontier = root, [root]
        while frontier and (unvisited := roots < 0).any():
            node = frontier.pop()
            min_overlap = min_overlap_ratio * (totals[node] + totals)
            eligible = (sides[node] | sides == LEFT | RIGHT) & (
                np.minimum(shared[node], shared) >= min_overlap
            )
            others = np.flatnonzero(unvisited & eligible)
            if len(others):
                span = slice(bounds[node], bounds[node + 1])
                other_idx = concat_ranges(bounds[others], sizes[others])
                dense_weights[codes[span]] = weights[span]
                overlap = np.minimum(
                    dense_weights[codes[other_idx]], weights[other_idx]
                )
                dense_weights[codes[span]] = 0
                matches = others[
                    np.add.reduceat(overlap, sizes_to_bounds(sizes[others])[:-1])
                    >= min_overlap[others]
                ]
                roots[matches] = root
                frontier += matches.tolist()
    return roots
