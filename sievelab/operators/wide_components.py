"""Truncated PCA for sparse vectors with too many dimensions to materialise a covariance matrix.

The covariance is only applied to a small block of directions, in one pass that neither densifies nor shuffles the
rows. A random block approximates the range of the leading components (Halko et al. 2011), and each further pass
extends the basis with the residuals of the current estimates, as in block Lanczos.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievelab.functions.hashing import DEFAULT_SEED
from sievelab.operators.blocks import Block, Blocks, rebatch, to_list_array
from sievelab.operators.decomposition import compute_principal_axes
from sievelab.runtime import ConvergenceError

LOADING_SCHEMA = "component_no int, index int, loading double, eigenvalue double, variance_share double"
MAX_BLOCK_VALUES = 2**24
_ROWS_PER_BLOCK = 2**15
_MAX_BASIS_BLOCKS = 3


def _to_sparse_block(indices: pa.Array, values: pa.Array) -> Block:
    rows = np.repeat(
        np.arange(len(indices), dtype=np.int32), indices.value_lengths().to_numpy()
    )
    entries = {
        "indices": indices.flatten().to_numpy(),
        "values": values.flatten().to_numpy(),
    }
    return {"count": len(indices), "rows": rows} | entries


def _to_sparse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return (
        _to_sparse_block(*batch.columns) for batch in rebatch(batches, _ROWS_PER_BLOCK)
    )


def _sparse_matvec(block: Block, vector: np.ndarray) -> np.ndarray:
    return np.bincount(
        block["rows"], vector.take(block["indices"]) * block["values"], block["count"]
    )


def _orthonormalise_against(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Project the orthonormal rows of `basis` out of `block` and return orthonormal rows spanning the remainder."""
    block = block / np.maximum(np.linalg.norm(block, axis=1, keepdims=True), 1e-300)
    for _ in range(2):
        block = block - block @ basis.T @ basis
        eigvals, eigvecs = np.linalg.eigh(block @ block.T)
        block = (
            eigvecs[:, eigvals > 1e-12] / np.sqrt(eigvals[eigvals > 1e-12])
        ).T @ block
    return block


def leading_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray],
    initial_block: np.ndarray,
    k: int,
    tolerance: float,
    max_passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` eigenvalues and eigenvectors (as rows) of the covariance that `matmul` multiplies rows by.

    The estimates are optimal within the current subspace (Rayleigh-Ritz), so their scores are uncorrelated and have
    exactly these variances. Iteration stops when each residual norm is below `tolerance` times its eigenvalue.
    """
    basis = products = initial_block[:0]
    search_directions = initial_block
    for _ in range(max_passes):
        new_vectors = _orthonormalise_against(search_directions, basis)
        basis = np.vstack([basis, new_vectors])
        products = np.vstack([products, matmul(new_vectors)])
        projected_cov = basis @ products.T
        eigvals, eigvecs = compute_principal_axes((projected_cov + projected_cov.T) / 2)
        top_eigvecs = eigvecs[:, : _MAX_BASIS_BLOCKS * len(initial_block)].T
        basis = top_eigvecs @ basis
        products = top_eigvecs @ products
        num_pairs = min(len(initial_block), len(basis))
        residuals = products[:num_pairs] - eigvals[:num_pairs, None] * basis[:num_pairs]
        unconverged = np.linalg.norm(residuals, axis=1) > tolerance * np.maximum(
            eigvals[:num_pairs], 1e-9 * eigvals[0]
        )
        if not unconverged[:k].any():
            return eigvals[:k], basis[:k]
        search_directions = residuals[unconverged]
    raise ConvergenceError(
        f"The leading components have not settled after {max_passes:,} passes."
    )


@dataclass(frozen=True)
class WideComponents:
    """Principal `axes` (as rows) of vectors centred on their `mean`. The axes are 0 outside the `occupied` indices."""

    mean: np.ndarray
    occupied: np.ndarray
    total_variance: float
    eigenvalues: np.ndarray
    axes: np.ndarray

    def scores(self, indices_col: str, values_col: str) -> Column:
        """Project each mean-centred sparse vector onto the principal axes."""
        axes = self.axes
        projected_mean = self.axes @ self.mean

        @F.arrow_udf("array<double>")
        def project(*arrays: pa.Array) -> pa.Array:
            block = _to_sparse_block(*arrays)
            return to_list_array(
                np.column_stack([_sparse_matvec(block, axis) for axis in axes])
                - projected_mean
            )

        return project(indices_col, values_col)

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return one loading per `component_no` and occupied `index`, with its `eigenvalue` and `variance_share`."""
        components = np.arange(len(self.axes), dtype=np.int32).repeat(
            len(self.occupied)
        )
        indices = np.tile(self.occupied.astype(np.int32), len(self.axes))
        variances = self.eigenvalues[components]
        variance_ratios = variances / (self.total_variance or 1.0)
        columns = [
            components + 1,
            indices,
            self.axes[components, indices],
            variances,
            variance_ratios,
        ]
        return spark.createDataFrame(
            pa.table(columns, LOADING_SCHEMA.split()[::2]), LOADING_SCHEMA
        )


def wide_pca(
    df: DataFrame,
    indices_col: str,
    values_col: str,
    width: int,
    k: int,
    *,
    oversampling: int = 9,
    tolerance: float = 1e-3,
    max_passes: int = 200,
    seed: int = DEFAULT_SEED,
    max_block_values: int = MAX_BLOCK_VALUES,
) -> WideComponents | None:
    """Compute the top `k` principal components of sparse vectors, or return None if there are no entries.

    Each vector's indices must be distinct and below `width`. Each axis is signed so that its largest-magnitude entry
    is positive. Regardless of row count, tasks receive and return `k` + `oversampling` vectors of length `width`,
    which may hold at most `max_block_values` values in total.
    """
    if (k + oversampling) * width > max_block_values:
        raise ValueError(
            f"A block of directions may hold {max_block_values:,} numbers."
        )

    def compute_power_sums(block: Block) -> tuple:
        power_sums = [
            np.bincount(block["indices"], block["values"] ** float(power), width)
            for power in range(3)
        ]
        return block["count"], *power_sums

    with Blocks(df.select(indices_col, values_col), _to_sparse_blocks).kept() as blocks:
        num_rows, feature_counts, sums, sq_sums = blocks.summarise(
            compute_power_sums
        ) or (0, *np.zeros((3, width)))
        if not feature_counts.any():
            return None
        mean = sums / num_rows
        occupied = np.flatnonzero(feature_counts)

        def apply_covariance(directions: np.ndarray) -> np.ndarray:
            padded = np.zeros((len(directions), width))
            padded[:, occupied] = directions
            directions_bc = df.sparkSession.sparkContext.broadcast(padded)
            offsets = padded @ mean

            def compute_partial_products(block: Block) -> np.ndarray:
                scores = (
                    _sparse_matvec(block, row) - offset
                    for row, offset in zip(directions_bc.value, offsets)
                )
                terms = (
                    score.take(block["rows"]) * block["values"] for score in scores
                )
                return np.array(
                    [
                        np.bincount(block["indices"], weights, width)[occupied]
                        for weights in terms
                    ]
                )

            products = blocks.summarise(compute_partial_products) / num_rows
            directions_bc.destroy()
            return products.reshape(directions.shape)

        initial_block = np.random.default_rng(seed).standard_normal(
            (min(k + oversampling, len(occupied)), len(occupied))
        )
        total_variance = float(np.maximum(sq_sums / num_rows - mean**2, 0).sum())
        if total_variance > 1e-14 * (mean @ mean):
            eigvals, eigvecs = leading_eigenpairs(
                apply_covariance, initial_block, k, tolerance, max_passes
            )
        else:
            eigvals, eigvecs = np.zeros(len(initial_block[:k])), np.eye(
                len(initial_block[:k]), len(occupied)
            )
    axes = np.zeros((len(eigvecs), width))
    axes[:, occupied] = (
        eigvecs
        * np.sign(eigvecs[np.arange(len(eigvecs)), np.abs(eigvecs).argmax(axis=1)])[
            :, None
        ]
    )
    return WideComponents(mean, occupied, total_variance, eigvals, axes)
