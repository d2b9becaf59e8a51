"""Streaming versions of three reports, handling late, duplicate and corrected rows.

None of them sets a watermark, because late rows must not be dropped. Each keeps a fixed amount of state per key
and produces the same table regardless of batch boundaries, arrival order or restarts.

    run_files = read_parquet_stream(spark, "/plant/incoming", RUN_FILE_SCHEMA)
    build_unit_status_table(run_files, "/plant/unit_status").start(processingTime="1 minute")
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievelab.functions.times import from_epoch_seconds, hour_start
from sievelab.plans.factory import parse_runs, unit_status
from sievelab.plans.statuses import flatten_statuses, explode_hashtags
from sievelab.plans.traffic import parse_readings
from sievelab.streaming.upserts import StreamingUpsertTable, read_parquet_stream

__all__ = ["refresh_unit_status", "refresh_hashtag_counts", "refresh_hourly_traffic"]

RUN_FILE_SCHEMA = "file_path string, arrived_at timestamp_ntz"
FETCH_SCHEMA = (
    "fetch_id bigint, search_tag string, fetched_at timestamp_ntz, payload string"
)
TRAFFIC_LINE_SCHEMA = "site_id bigint, file_kind string, raw_line string"


def build_unit_status_table(
    run_files: DataFrame, output_dir: str
) -> StreamingUpsertTable:
    """Track each unit's run counts and current status. Late files count but never overwrite a newer run's status."""
    return StreamingUpsertTable(
        unit_status(parse_runs(run_files)), ["fixture", "unit_name"], output_dir
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def build_hashtag_count_table(
    fetches: DataFrame, output_dir: str
) -> StreamingUpsertTable:
    """Count distinct statuses per UTC creation date and hashtag."""
    created_on = (
        from_epoch_seconds(F.unix_seconds("created_at"))
        .cast("date")
        .alias("created_on")
    )
    hashtags = explode_hashtags(flatten_statuses(fetches)).select(
        "status_id", created_on, "hashtag"
    )
    # Streaming dropDuplicates has no map-side stage, so deduplicate refetched statuses per Arrow batch first.
    deduplicated = (
        hashtags.filter("created_on IS NOT NULL")
        .mapInArrow(_deduplicate_batches, hashtags.schema)
        .dropDuplicates()
    )
    key_cols = ["created_on", "hashtag"]
    return StreamingUpsertTable(
        deduplicated.groupBy(*key_cols).agg(F.count("*").alias("status_count")),
        key_cols,
        output_dir,
    )


def build_hourly_traffic_table(
    lines: DataFrame, output_dir: str
) -> StreamingUpsertTable:
    """Aggregate car counts per site and clock hour, using only the maximum reading for each minute.

    The state for an hour is the maximum count for each of its 60 minutes. Duplicates and corrections never lower
    those values, so a single aggregation replaces two chained ones.
    """
    readings = parse_readings(lines).withColumns(
        {"hour_start": hour_start("read_at"), "minute": F.minute("read_at")}
    )
    minute_max_sql = ", ".join(
        f"max(if(minute = {minute}, cars, NULL))" for minute in range(60)
    )
    key_cols = ["site_id", "hour_start"]
    hourly_counts = readings.groupBy(*key_cols).agg(
        F.expr(f"array_compact(array({minute_max_sql})) AS counts")
    )
    totals = hourly_counts.selectExpr(
        *key_cols,
        "bigint(size(counts)) AS slots",
        "aggregate(counts, 0L, (total, cars) -> total + cars) AS total_cars",
        "array_max(counts) AS peak_cars",
    )
    return StreamingUpsertTable(totals, key_cols, output_dir)


def refresh_unit_status(
    spark: SparkSession, source: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Incrementally update the unit status table in `output` from new Parquet files in `source`."""
    return build_unit_status_table(
        read_parquet_stream(spark, source, RUN_FILE_SCHEMA, files_per_batch), output
    ).catch_up()


def refresh_hashtag_counts(
    spark: SparkSession, source: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Incrementally update the daily hashtag counts in `output` from new Parquet files in `source`."""
    return build_hashtag_count_table(
        read_parquet_stream(spark, source, FETCH_SCHEMA, files_per_batch), output
    ).catch_up()


def refresh_hourly_traffic(
    spark: SparkSession, source: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Incrementally update the hourly car totals in `output` from new Parquet files in `source`."""
    return build_hourly_traffic_table(
        read_parquet_stream(spark, source, TRAFFIC_LINE_SCHEMA, files_per_batch), output
    ).catch_up()
