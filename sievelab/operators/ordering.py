"""Row numbers, running totals and top-k rankings that scale to tables and groups of any size.

A plain window processes a whole group, or the whole table, in one task. These operators split the sort order into
chunks, run a window within each chunk, and propagate totals between chunks using one summary row per chunk.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievelab.functions.expressions import ColumnOrName, as_column
from sievelab.runtime import checkpoint


def partition_by_range(
    df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition `df` into roughly equal partitions and add the partition id as `_chunk`.

    Spark chooses the partition count if `num_partitions` is omitted. Range boundaries are sampled, so the result is
    checkpointed to keep them consistent for all consumers.
    """
    partitioned = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    return checkpoint(partitioned.withColumn("_chunk", F.spark_partition_id()))


def with_running_values(
    df: DataFrame,
    order_by: Sequence[str],
    *,
    by: Sequence[str] = (),
    sums: Mapping[str, ColumnOrName] | None = None,
    previous: Mapping[str, ColumnOrName] | None = None,
    chunk: Column | None = None,
) -> DataFrame:
    """Add running totals and lagged values in ascending `order_by` order within each `by` group.

    Each entry of `sums` adds `name`, the sum up to and including the row, and `name_total`, the sum over the
    group. Each entry of `previous` adds `name`, the last non-null value before the row. To save a pass, set `chunk`
    to an expression that is non-decreasing in the sort order and splits the rows into small chunks.
    """
    sums, previous = sums or {}, previous or {}
    chunked = (
        partition_by_range(df, [*by, *order_by])
        if chunk is None
        else df.withColumn("_chunk", chunk)
    )
    chunked = chunked.withColumns(
        {name: as_column(value) for name, value in {**sums, **previous}.items()}
        | {"_chunk": F.struct(*by, "_chunk")}
    )

    chunk_summaries = chunked.groupBy("_chunk").agg(
        *[F.sum(name).alias(name) for name in sums],
        *[
            F.max_by(name, F.when(F.isnotnull(name), F.struct(*order_by))).alias(name)
            for name in previous
        ],
    )
    group_window = Window.partitionBy(*[f"_chunk.{key}" for key in by])
    preceding_chunks = group_window.orderBy("_chunk._chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_offsets = chunk_summaries.select(
        "_chunk",
        F.struct(
            *[F.sum(name).over(preceding_chunks).alias(name) for name in sums],
            *[
                F.last(name, ignorenulls=True).over(preceding_chunks).alias(name)
                for name in previous
            ],
        ).alias("_carried"),
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in sums],
    )

    chunk_window = Window.partitionBy("_chunk").orderBy(*order_by)
    running_window, preceding_rows = (
        chunk_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    return (
        chunked.withColumns(
            {name: F.sum(name).over(running_window) for name in sums}
            | {
                name: F.last(name, ignorenulls=True).over(preceding_rows)
                for name in previous
            }
        )
        .join(chunk_offsets, "_chunk")
        .withColumns(
            {
                name: F.zeroifnull(name) + F.zeroifnull(f"_carried.{name}")
                for name in sums
            }
            | {name: F.coalesce(name, f"_carried.{name}") for name in previous}
        )
        .select(*df.columns, *sums, *[f"{name}_total" for name in sums], *previous)
    )


def with_position(
    df: DataFrame,
    order_by: Sequence[str],
    *,
    by: Sequence[str] = (),
    chunk: Column | None = None,
) -> DataFrame:
    """Add `position`, a consecutive zero-based row number ordered by `order_by` within each group, and `group_size`."""
    numbered = with_running_values(
        df, order_by, by=by, sums={"position": F.lit(1)}, chunk=chunk
    )
    return numbered.withColumn("position", F.col("position") - 1).withColumnRenamed(
        "position_total", "group_size"
    )


def with_lag_difference(
    df: DataFrame, order_by: Sequence[str], value_col: str, *, by: Sequence[str] = ()
) -> DataFrame:
    """Add `gap`, the absolute difference from the previous non-null value; null for the first row of each group."""
    return with_running_values(
        df, order_by, by=by, previous={"gap": value_col}
    ).withColumn("gap", F.abs(F.col(value_col) - F.col("gap")))


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, *, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows of the table, or of each group, with their one-based rank in `place`.

    In both cases Spark keeps only `k` rows per task and group before the shuffle, so skewed groups are safe.
    """
    candidates = df if by else df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates.withColumn("place", row_number).filter(F.col("place") <= k)
