"""K-means clustering of embeddings in integer arithmetic, so results are deterministic across runs and Spark clusters.

Vectors are quantised once. Each iteration builds a vantage-point tree of the centroids and broadcasts it. Tasks use
the tree to assign their vectors and compute partial sums per centroid, so vectors are never shuffled and skewed
cluster sizes add no cost.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievelab.llm.arrays import from_binary, rows_to_binary, find_run_bounds
from sievelab.llm.tasks import FINITE_VECTOR_EXPR, limit_arrow_batch_size
from sievelab.llm.vantage_tree import VantagePointTree
from sievelab.operators.blocks import Blocks, to_matrix
from sievelab.runtime import (
    broadcast_model,
    delete_checkpoints,
    checkpoint_to_parquet,
    create_small_table,
)

MAX_CENTROID_VALUES = 2**24
_ASSIGNMENT_SCHEMA = "id long, cluster int, distance long"


@dataclass(frozen=True)
class Clustering:
    """Result of k-means clustering.

    `assignments` has one row per vector: `id`, `cluster` and the squared `distance` to its centroid.
    `clusters` has one row per centroid: `cluster`, `centroid`, `members` (row count) and `cluster_inertia` (sum of
    squared distances).
    """

    assignments: DataFrame
    clusters: DataFrame


def _quantize_vectors(df: DataFrame, dimensions: int, scale: float) -> DataFrame:
    """Return a checkpointed DataFrame of `id` and `point`, with components quantised to int32 as `floor(scale * x)`."""
    max_component = math.isqrt((2**63 - 2) // dimensions) // 2

    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.floor(scale * to_matrix(batch["vector"]))
            if np.abs(points).max() > max_component:
                raise ValueError(
                    f"Squared distances would overflow: a scaled component exceeds {max_component:,}."
                )
            yield pa.record_batch(
                {"id": batch["id"], "point": rows_to_binary(points.astype("<i4"))}
            )

    return checkpoint_to_parquet(
        df.mapInArrow(quantize_batches, "id long, point binary"), compression="zstd"
    )


def _decode_points(batch: pa.RecordBatch | pa.Table, dimensions: int) -> np.ndarray:
    return (
        from_binary(batch["point"], "<i4")[0].reshape(-1, dimensions).astype(np.int64)
    )


def _update_centroids(points_df: DataFrame, tree: VantagePointTree) -> np.ndarray:
    """Recompute each centroid as the floored mean of its assigned points. Empty clusters keep their centroid."""
    broadcast_tree, (num_clusters, dimensions) = (
        broadcast_model(points_df.sparkSession, tree),
        tree.centroids.shape,
    )

    def compute_partial_sums(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cluster_ids = broadcast_tree.value.nearest(block)[0]
        order = cluster_ids.argsort()
        sums = np.zeros((num_clusters, dimensions), np.int64)
        starts = find_run_bounds(cluster_ids[order])[:-1]
        sums[cluster_ids[order[starts]]] = np.add.reduceat(block[order], starts)
        return sums, np.bincount(cluster_ids, minlength=num_clusters)[:, None]

    blocks = Blocks(
        points_df.select("point"),
        lambda batches: (_decode_points(batch, dimensions) for batch in batches),
    )
    sums, counts = blocks.summarise(compute_partial_sums)
    broadcast_tree.destroy()
    return np.where(counts > 0, sums // np.maximum(counts, 1), tree.centroids)


def _assign_clusters(points_df: DataFrame, tree: VantagePointTree) -> DataFrame:
    broadcast_tree = broadcast_model(points_df.sparkSession, tree)
    dimensions = tree.centroids.shape[1]

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster_ids, distances, _ = broadcast_tree.value.nearest(
                _decode_points(batch, dimensions)
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "cluster": cluster_ids.astype(np.int32),
                    "distance": distances,
                }
            )

    return checkpoint_to_parquet(
        points_df.mapInArrow(assign_batches, _ASSIGNMENT_SCHEMA)
    )


def cluster_vectors(
    df: DataFrame,
    key_col: str,
    vector_col: str,
    dimensions: int,
    *,
    k: int = 16,
    rounds: int = 3,
    scale: float = 64,
    seed: int = 1,
    leaf_size: int = 4,
    max_centroid_values: int = MAX_CENTROID_VALUES,
) -> Clustering:
    """Fit `k` centroids with `rounds` iterations of Lloyd's algorithm, then assign each vector to its nearest centroid.

    Centroids are initialised from the vectors with the lowest SHA-256 of `seed:key`, and numbered from 0 in that
    order. Distance ties go to the lower cluster id. The broadcast size, `k * dimensions`, must not exceed
    `max_centroid_values`.

    Vectors that are null, differ in length from `dimensions`, or have a null or non-finite component are dropped.
    All other rows are used, including duplicates and rows with a null key; null keys rank last for initialisation.
    With fewer than `k` vectors there is one centroid per vector, and empty input yields empty DataFrames. Other
    columns are ignored. The job fails if a component is large enough for a squared distance to overflow 64 bits;
    lower `scale` for such data.
    """
    if not 0 < k * dimensions <= max_centroid_values:
        raise ValueError(
            f"The centroids must hold between 1 and {max_centroid_values:,} numbers."
        )
    spark = df.sparkSession
    limit_arrow_batch_size(spark)
    input_df = df.select(
        F.col(key_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    points_df = _quantize_vectors(
        input_df.filter(f"size(vector) = {dimensions} AND {FINITE_VECTOR_EXPR}"),
        dimensions,
        scale,
    )

    sample_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    sample_df = (
        points_df.withColumn("draw", sample_hash)
        .orderBy(F.asc_nulls_last("draw"), "point")
        .limit(k)
    )
    centroids = _decode_points(sample_df.toArrow(), dimensions)
    if len(centroids):
        for _ in range(rounds):
            centroids = _update_centroids(
                points_df, VantagePointTree(centroids, leaf_size)
            )
        assignments_df = _assign_clusters(
            points_df, VantagePointTree(centroids, leaf_size)
        )
    else:
        assignments_df = create_small_table(spark, [], _ASSIGNMENT_SCHEMA)
    delete_checkpoints(points_df)

    agg_exprs = F.count("*").alias("members"), F.sum("distance").alias(
        "cluster_inertia"
    )
    stats_df = assignments_df.groupBy("cluster").agg(*agg_exprs)
    clusters_df = create_small_table(
        spark, enumerate(centroids.tolist()), "cluster int, centroid array<long>"
    )
    return Clustering(
        assignments_df,
        checkpoint_to_parquet(clusters_df.join(stats_df, "cluster", "left").fillna(0)),
    )
