"""Binary quantization of unit vectors for unbiased cosine estimates with error bounds (RaBitQ; Gao and Long 2024).

Each vector is randomly rotated and stored as the signs of its components, which identify a hypercube vertex. Its
correction factor is its cosine similarity to that vertex. The inner product of the vertex and a query vector, divided
by the factor, is an unbiased estimate of the two vectors' cosine similarity. For use as a query, each vector is also
quantized to four bits per component, with stochastic rounding to keep the estimate unbiased.
"""

import math

import numpy as np

_QUANTIZATION_STEPS = 15
_WORD_BITS = 64


class SignQuantizer:
    """Random rotation and stochastic rounding for vectors of dimension `length`, padded to a multiple of 64."""

    def __init__(self, length: int, seed: int):
        rng = np.random.default_rng([seed, length])
        padded_dim = -(-length // _WORD_BITS) * _WORD_BITS
        q, r = np.linalg.qr(rng.standard_normal((padded_dim, length)))
        self._rotation = (q * np.sign(np.diag(r))).T
        self._dither = rng.random(padded_dim)

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of bytes: correction factor, offset, step size, signs and 4-bit levels."""
        rotated = unit_vectors @ self._rotation
        factors = np.abs(rotated).sum(axis=1, keepdims=True) / math.sqrt(
            rotated.shape[1]
        )
        offsets = rotated.min(axis=1, keepdims=True)
        steps = np.maximum(
            np.ptp(rotated, axis=1, keepdims=True) / _QUANTIZATION_STEPS, 1e-30
        )
        levels = np.minimum(
            (rotated - offsets) / steps + self._dither, _QUANTIZATION_STEPS
        ).astype(np.uint8)
        header = np.hstack([factors, offsets, steps]).astype("<f4").view(np.uint8)
        return np.hstack(
            [
                header,
                np.packbits(rotated > 0, axis=1),
                levels[:, ::2] << 4 | levels[:, 1::2],
            ]
        )


class Codes:
    """The output of `SignQuantizer.encode`, unpacked for pairwise comparison."""

    def __init__(self, packed: np.ndarray):
        self._width = (packed.shape[1] - 12) * 8 // 5
        header, signs, levels = np.split(packed, [12, 12 + self._width // 8], axis=1)
        self._factors, offsets, self._steps = np.split(
            header.copy().view("<f4"), 3, axis=1
        )
        vertices = np.unpackbits(signs, axis=1) * np.float32(2) - 1
        self._corrected = vertices / (self._factors * math.sqrt(self._width))
        self._rounded = offsets + self._steps * np.stack(
            [levels >> 4, levels & 15], axis=2
        ).reshape(len(packed), -1)

    def estimates(self, queries: "Codes") -> np.ndarray:
        """Estimate the cosine similarity of each vector to each query, using this side's sign bits."""
        return self._corrected @ queries._rounded.T

    def may_reach(
        self, queries: "Codes", threshold: float, false_negative_rate: float
    ) -> np.ndarray:
        """Return a mask of the pairs whose upper confidence bound is at least `threshold`.

        A pair whose true similarity meets the threshold is missed with probability below `false_negative_rate`.
        The error is the sum of two sub-Gaussian terms: the sign quantization error, which shrinks as the similarity
        grows, and the rounding error of the query.
        """
        sign_variance = (1 - self._factors**2) * (1 - threshold**2) / (self._width - 1)
        margins = np.sqrt(sign_variance + queries._steps.T**2 / 4)
        margins *= math.sqrt(-2 * math.log(false_negative_rate)) / self._factors
        return self.estimates(queries) + margins >= threshold
