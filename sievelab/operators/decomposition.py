"""Principal component analysis. Rows are aggregated in one pass; only the d x d covariance is decomposed locally."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievelab.functions.expressions import ColumnOrName, literal_array
from sievelab.operators.blocks import map_vectors
from sievelab.operators.moments import Moments, vector_moments
from sievelab.runtime import checkpoint, create_small_table

SCREE_SCHEMA = (
    "component_no int, eigenvalue double, variance_share double, cumulative_share double, "
    "reaches_target boolean, gcv double, gcv_best boolean"
)
DESCRIPTION_SCHEMA = (
    "component_no int, row_kind string, item_name string, figure double"
)


def compute_principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and unit eigenvectors (as columns), each with its dominant entry positive."""
    if covariance.size == 0:
        return np.empty(0), covariance
    values, vectors = np.linalg.eigh(covariance)
    values = np.maximum(values[::-1], 0.0)
    vectors = vectors[:, ::-1]
    dominant_entries = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    return values, vectors * np.sign(dominant_entries)


@dataclass(frozen=True)
class Components:
    """Principal axes (as columns) fitted on `count` vectors, after centring on `mean` and dividing by `unit`."""

    count: int
    mean: np.ndarray
    unit: np.ndarray
    eigenvalues: np.ndarray
    axes: np.ndarray

    @classmethod
    def of(cls, moments: Moments, standardize: bool = False) -> "Components":
        """Decompose the covariance matrix or, with `standardize`, the correlation matrix of non-constant variables."""
        if not standardize:
            return cls(
                moments.count,
                moments.mean,
                np.ones_like(moments.mean),
                *compute_principal_axes(moments.covariance)
            )
        mask = moments.varies
        scale = np.where(mask, moments.deviation, 1.0)
        eigenvalues, vectors = compute_principal_axes(
            (moments.covariance / np.outer(scale, scale))[np.ix_(mask, mask)]
        )
        axes = np.zeros((len(scale), len(eigenvalues)))
        axes[mask] = vectors
        return cls(moments.count, moments.mean, scale, eigenvalues, axes)

    def project(self, rows: np.ndarray, k: int, centred: bool = True) -> np.ndarray:
        return (rows - self.mean if centred else rows) / self.unit @ self.axes[:, :k]

    def scores(self, vector: ColumnOrName, k: int, centred: bool = True) -> Column:
        """Project a vector column onto the top `k` principal axes."""
        return map_vectors(vector, lambda rows: self.project(rows, k, centred))

    def reconstruction(self, vector: ColumnOrName, k: int) -> Column:
        """Reconstruct a vector column from its top `k` principal components."""
        return map_vectors(
            vector,
            lambda rows: self.project(rows, k) @ self.axes[:, :k].T * self.unit
            + self.mean,
        )

    def variable_correlations(self) -> np.ndarray:
        """Return the correlation of variable j with component c's scores at [j, c]; NaN for constant variables."""
        loadings = self.axes * np.sqrt(self.eigenvalues)
        stddev = np.linalg.norm(loadings, axis=1, keepdims=True)
        return loadings / np.where(stddev > 0, stddev, np.nan)


def pca(df: DataFrame, vector_col: str, standardize: bool = False) -> Components | None:
    """Fit PCA on a column of finite vectors. Returns None if there are no rows."""
    moments = vector_moments(df, vector_col)
    return moments and Components.of(moments, standardize)


def scree_table(
    spark: SparkSession, components: Components | None, target_variance: float = 0.95
) -> DataFrame:
    """Return each component's explained variance ratio, with two criteria for how many components to keep.

    `reaches_target` flags the first component whose cumulative ratio reaches `target_variance`. `gcv_best` flags the
    lowest generalised cross-validation error (Josse and Husson 2012).
    """
    if components is None or not components.eigenvalues.any():
        return create_small_table(spark, [], SCREE_SCHEMA)
    n = components.count
    eigenvalues = components.eigenvalues
    p = len(eigenvalues)
    variance_ratios = eigenvalues / eigenvalues.sum()
    cumulative = variance_ratios.cumsum()
    target_rank = min(int(np.searchsorted(cumulative, target_variance)) + 1, p)
    residual_dof = {q: (n - 1) * p - q * (n + p - q - 1) for q in range(1, p + 1)}
    gcv = {
        q: n * p * (n * eigenvalues[q:].sum()) / float(dof) ** 2
        for q, dof in residual_dof.items()
        if dof
    }
    best_rank = min(gcv, key=gcv.get, default=None)
    variances = enumerate(zip(eigenvalues, variance_ratios, cumulative, strict=True), 1)
    rows = [
        (q, *variance, q == target_rank, gcv.get(q), q == best_rank)
        for q, variance in variances
    ]
    return create_small_table(spark, rows, SCREE_SCHEMA)


def describe_components(
    df: DataFrame,
    vector_col: str,
    names: Sequence[str],
    category_col: str,
    components: Components | None,
    k: int,
) -> DataFrame:
    """Describe the top `k` components of `df`, with one statistic (`figure`) per `row_kind` and `item_name`.

    `eigenvalue` rows hold the variance of the scores, and `variable` rows their correlation with each input. For the
    supplementary variable `category_col`, `level` rows hold each level's mean score, and `category` rows the
    proportion of score variance explained by the levels.
    """
    if components is None or not len(components.eigenvalues):
        return create_small_table(df.sparkSession, [], DESCRIPTION_SCHEMA)
    eigenvalues = components.eigenvalues[:k]
    correlations = components.variable_correlations()
    rows = []
    for idx, eigenvalue in enumerate(eigenvalues):
        rows.append((idx + 1, "eigenvalue", "all", eigenvalue))
        rows += [
            (idx + 1, "variable", name, r)
            for name, r in zip(names, correlations[:, idx])
            if not np.isnan(r)
        ]

    level_stats = checkpoint(
        df.select(category_col, components.scores(vector_col, k).alias("scores"))
        .select(category_col, F.posexplode("scores").alias("at", "score"))
        .groupBy("at", F.col(category_col).cast("string").alias("level"))
        .agg(
            F.avg("score").alias("mean_score"),
            (F.count("*") / components.count).alias("share"),
        )
    )
    eta_squared = F.try_divide(
        F.sum(F.col("share") * F.pow("mean_score", 2)),
        F.get(literal_array(eigenvalues), "at"),
    )
    explained_variance = level_stats.groupBy("at").agg(eta_squared.alias("figure"))
    return (
        create_small_table(df.sparkSession, rows, DESCRIPTION_SCHEMA)
        .union(
            level_stats.select(F.col("at") + 1, F.lit("level"), "level", "mean_score")
        )
        .union(
            explained_variance.select(
                F.col("at") + 1, F.lit("category"), F.lit(category_col), "figure"
            )
        )
    )
