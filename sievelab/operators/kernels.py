"""Kernel methods without the n x n kernel matrix.

Each row is represented by its similarity to a fixed number of landmark rows (the Nystrom method; Williams and
Seeger 2001). A linear method on those features approximates the kernel method, at a cost linear in the row count.
"""

from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame

from sievelab.functions.expressions import ColumnOrName
from sievelab.operators.blocks import Block, Blocks, map_vectors
from sievelab.operators.decomposition import compute_principal_axes
from sievelab.operators.moments import Moments
from sievelab.operators.sampling import sample_vectors


def squared_distances(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between two sets of rows with a single matrix product."""
    origin = other_rows.mean(axis=0)
    rows = rows - origin
    other_rows = other_rows - origin
    squared_norms = np.einsum("ij,ij->i", rows, rows)[:, None] + np.einsum(
        "ij,ij->i", other_rows, other_rows
    )
    return np.maximum(squared_norms - 2 * rows @ other_rows.T, 0.0)


@dataclass(frozen=True)
class Kernel:
    """`rbf` is exp(-gamma |a - b|^2), `poly` is (gamma a.b + offset)^degree, `sigmoid` is tanh(gamma a.b + offset)."""

    name: Literal["rbf", "poly", "sigmoid"]
    gamma: float
    degree: int = 3
    offset: float = 0.0

    def _of_products(self, dot_products: np.ndarray) -> np.ndarray:
        inner = self.gamma * dot_products + self.offset
        return {
            "poly": lambda: inner**self.degree,
            "sigmoid": lambda: np.tanh(inner),
        }[self.name]()

    def between(self, rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        if self.name == "rbf":
            return np.exp(-self.gamma * squared_distances(rows, other_rows))
        return self._of_products(rows @ other_rows.T)

    def with_itself(self, rows: np.ndarray) -> np.ndarray:
        return (
            np.ones(len(rows))
            if self.name == "rbf"
            else self._of_products((rows * rows).sum(axis=1))
        )


@dataclass(frozen=True)
class KernelMap:
    """A feature map that computes `kernel(vector, landmarks) @ projection - origin`."""

    kernel: Kernel
    landmarks: np.ndarray
    projection: np.ndarray
    origin: np.ndarray | float = 0.0

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.kernel.between(rows, self.landmarks) @ self.projection - self.origin

    def __call__(self, vector: ColumnOrName) -> Column:
        return map_vectors(vector, self.apply)


def fit_nystroem_map(
    df: DataFrame, vector: str, kernel: Kernel, num_landmarks: int = 256
) -> KernelMap | None:
    """Fit a feature map whose dot products approximate the kernel. Return None if there are no rows.

    The sigmoid kernel is not positive semi-definite, so its features approximate the nearest kernel that is,
    obtained by dropping the negative eigenvalues.
    """
    landmarks = sample_vectors(df, vector, num_landmarks)
    if not len(landmarks):
        return None
    eigenvalues, axes = compute_principal_axes(kernel.between(landmarks, landmarks))
    is_positive = eigenvalues > 1e-10 * eigenvalues[0]
    return KernelMap(
        kernel, landmarks, axes[:, is_positive] / np.sqrt(eigenvalues[is_positive])
    )


def kernel_pca(
    df: DataFrame, vector: str, kernel: Kernel, k: int, num_landmarks: int = 256
) -> tuple[KernelMap, np.ndarray] | None:
    """Return a projection onto `k` kernel principal components and their explained variance ratios."""
    feature_map = fit_nystroem_map(df, vector, kernel, num_landmarks)
    if feature_map is None:
        return None

    def summarise_block(block: Block) -> tuple[Moments, float]:
        return (
            Moments.of(feature_map.apply(block[vector])),
            kernel.with_itself(block[vector]).sum(),
        )

    moments, kernel_trace = Blocks(df.select(vector)).summarise(summarise_block)
    eigenvalues, axes = compute_principal_axes(moments.covariance)
    padding = max(k - len(eigenvalues), 0)
    eigenvalues = np.pad(eigenvalues[:k], (0, padding))
    axes = np.pad(axes[:, :k], ((0, 0), (0, padding)))
    variance = kernel_trace / moments.count - moments.mean @ moments.mean
    variance_ratios = eigenvalues / variance if variance > 1e-12 else np.zeros(k)
    return (
        KernelMap(
            kernel,
            feature_map.landmarks,
            feature_map.projection @ axes,
            moments.mean @ axes,
        ),
        variance_ratios,
    )
