"""Principal component analysis of per-pixel brightness time series from an imaging run.

Each line describes one pixel: `x y` followed by 240 samples (12 stimulus blocks of 20). `source` contains the table
`pixel_lines` (`line_id`, `raw_line`), or is the path to the raw text files.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievelab.functions import vectors
from sievelab.functions.expressions import prevent_inlining, literal_array
from sievelab.functions.numeric import to_polar
from sievelab.operators.blocks import map_vectors
from sievelab.operators.decomposition import pca, compute_principal_axes
from sievelab.operators.moments import vector_moments
from sievelab.runtime import checkpoint, create_small_table
from sievelab.sources.readers import read_numbered_lines, read_table
from sievelab.sources.records import count_parse_results, parse_keyed_series
from sievelab.sources.sinks import write_reports

__all__ = [
    "pixel_components",
    "pixel_series_features",
    "pixel_covariance",
    "pixel_reconstruction",
]

BLOCKS, BLOCK_LENGTH = 12, 20
SAMPLES = BLOCKS * BLOCK_LENGTH
COMPONENTS = 3

# Transformation matrix for each view of a series: identity, sum by phase, and sum by block.
VIEWS = {
    "full": np.eye(SAMPLES),
    "phase": np.eye(BLOCK_LENGTH)[np.arange(SAMPLES) % BLOCK_LENGTH],
    "block": np.eye(BLOCKS)[np.arange(SAMPLES) // BLOCK_LENGTH],
}


def load_pixel_lines(spark: SparkSession, source: str) -> DataFrame:
    """Parse each line into `x`, `y`, `series` and its fractional `changes` (null if they cannot be computed)."""
    lines = read_table(
        spark,
        source,
        "pixel_lines",
        lambda: read_numbered_lines(spark, source),
        costly_rows=True,
    )
    parsed = parse_keyed_series(
        lines.select("line_id", "raw_line"), ("x", "y"), SAMPLES
    )
    return parsed.drop("raw_line").withColumn(
        "changes", prevent_inlining(vectors.fractional_change("series"))
    )


def load_pixels(spark: SparkSession, source: str) -> DataFrame:
    return load_pixel_lines(spark, source).filter("changes IS NOT NULL")


def pixel_series_features(
    spark: SparkSession,
    source: str,
    min_level_std: float = 100.0,
    min_change_std: float = 0.1,
) -> DataFrame:
    """Return per-pixel brightness statistics, variability and response flags, and changes summed by phase and block."""
    brightness_stats = {
        "min_level": F.array_min("series"),
        "max_level": F.array_max("series"),
        "mean_level": vectors.mean("series"),
        "std_level": vectors.deviation("series"),
    }
    response_features = {
        "varies": F.col("std_level") > min_level_std,
        "responsive": vectors.deviation("changes") > min_change_std,
        "phase_sums": vectors.sum_by_phase("changes", BLOCK_LENGTH),
        "block_sums": vectors.sum_by_block("changes", BLOCK_LENGTH),
    }
    return (
        load_pixels(spark, source)
        .withColumns(brightness_stats)
        .withColumns(response_features)
        .drop("series", "changes")
    )


def pixel_covariance(spark: SparkSession, source: str) -> DataFrame:
    """Return the means and the upper triangle of the population covariance matrix of the pixels' changes."""
    schema = "i int, j int, mean_i double, mean_j double, covariance double"
    moments = vector_moments(load_pixels(spark, source), "changes")
    if moments is None:
        return create_small_table(spark, [], schema)
    i, j = (indices.astype(np.int32) for indices in np.triu_indices(SAMPLES))
    columns = {"i": i, "j": j, "mean_i": moments.mean[i], "mean_j": moments.mean[j]}
    return spark.createDataFrame(
        pa.table(columns | {"covariance": moments.covariance[i, j]}), schema
    )


def pixel_components(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return three uncentred principal component scores per pixel and view, with the first two also in polar form.

    The views are linear, so all three share one covariance pass and one scoring pass. If `output` is set, writes each
    view's components and eigenvalues, and a count of rejected lines.
    """
    pixels = checkpoint(load_pixels(spark, source).drop("series"))
    moments = vector_moments(pixels, "changes")
    covariance = moments.covariance if moments else np.zeros((SAMPLES, SAMPLES))
    pca_by_view = {
        name: compute_principal_axes(view.T @ covariance @ view)
        for name, view in VIEWS.items()
    }
    if output:
        component_rows = [
            (name, axes[:, :COMPONENTS].T.tolist(), eigenvalues.tolist())
            for name, (eigenvalues, axes) in pca_by_view.items()
        ]
        schema = "view_name string, components array<array<double>>, eigenvalues array<double>"
        create_small_table(spark, component_rows, schema).write.parquet(
            f"{output}/components"
        )
        write_reports(
            output,
            lines=count_parse_results(load_pixel_lines(spark, source), "changes"),
        )
    projection = np.hstack(
        [VIEWS[name] @ axes[:, :COMPONENTS] for name, (_, axes) in pca_by_view.items()]
    )
    score_exprs = [
        f"scores[view_no * {COMPONENTS} + {i}] AS score{i + 1}"
        for i in range(COMPONENTS)
    ]
    return (
        pixels.withColumn(
            "scores", map_vectors("changes", lambda batch: batch @ projection)
        )
        .select("*", F.posexplode(literal_array(VIEWS)).alias("view_no", "view_name"))
        .selectExpr("view_name", "line_id", "x", "y", *score_exprs)
        .withColumns(to_polar("score1", "score2"))
    )


def pixel_reconstruction(
    spark: SparkSession, source: str, k: int = COMPONENTS
) -> DataFrame:
    """Reconstruct each pixel's changes from `k` principal components and compute the reconstruction RMSE."""
    pixels = checkpoint(load_pixels(spark, source).select("line_id", "changes"))
    pca_model = pca(pixels, "changes")
    reconstructed = pixels.withColumn(
        "rebuilt",
        pca_model.reconstruction("changes", k) if pca_model else F.col("changes"),
    )
    return reconstructed.select(
        "line_id",
        "rebuilt",
        (vectors.distance("rebuilt", "changes") / SAMPLES**0.5).alias("rmse"),
    )
