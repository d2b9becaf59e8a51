"""Helpers for passing text to Python workers in size-limited Arrow batches and collecting the results."""

import heapq
import math
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sievelab.functions.expressions import ColumnOrName, as_column, prevent_inlining
from sievelab.llm.arrays import to_binary
from sievelab.runtime import create_small_table, get_target_parallelism

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 2**23
VECTOR_ROWS_SCHEMA = "start long, values binary"
FINITE_VECTOR_EXPR = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"

_VALUES_PER_ROW = 2**15
_TASKS_PER_LANE = 128
_BUCKETS_PER_TASK = 64


def sanitize_text(column: ColumnOrName) -> Column:
    """Normalize text for all operators: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(column).cast("string")), F.lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MiB unless the session already sets a limit. Spark's default assumes short rows."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(MAX_BATCH_BYTES))


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., pa.StructArray],
    schema_ddl: str,
    *inputs: Column,
) -> DataFrame:
    """Apply `compute` to each batch of `inputs` and add the columns in `schema_ddl`, replacing any of the same name.

    Only the inputs are sent to Python, and only once, regardless of downstream filters on the new columns.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    result_col = f"_{uuid.uuid4().hex}"

    @F.arrow_udf(schema)
    def compute_udf(*columns: pa.Array) -> pa.Array:
        return compute(*columns)

    with_result = df.select(
        "*", prevent_inlining(compute_udf(*inputs)).alias(result_col)
    ).drop(*schema.names)
    return with_result.select("*", f"{result_col}.*").drop(result_col)


def cache_per_worker(
    spark: SparkSession, build: Callable[[Any], Any], argument: Any
) -> Callable[[], Any]:
    """Return a getter for use in tasks that computes `build(argument)` once per Python worker and caches it."""
    broadcast = spark.sparkContext.broadcast({"argument": argument})

    def get_or_build() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["argument"])
        return cache["built"]

    return get_or_build


def repartition_by_load(df: DataFrame, loads: DataFrame, key: str) -> DataFrame:
    """Repartition `df` by `key` into partitions of roughly equal load. `loads` has the `key` and its `load`.

    Plain hash partitioning can put several heavy keys in one partition. Instead, keys are hashed into 64 buckets per
    task, and each bucket, heaviest first, is assigned to the least loaded task. Only the buckets are collected and
    broadcast, regardless of key cardinality.
    """
    num_tasks = get_target_parallelism(df.sparkSession)
    bucket = F.pmod(F.xxhash64(key), F.lit(num_tasks * _BUCKETS_PER_TASK)).alias("_lot")
    bucket_loads = dict(loads.groupBy(bucket).agg(F.sum("load")).collect())
    task_heap = [(0, task) for task in range(num_tasks)]
    assignments = []
    for bucket_id in sorted(
        bucket_loads, key=lambda bucket_id: (-bucket_loads[bucket_id], bucket_id)
    ):
        load, task = task_heap[0]
        heapq.heapreplace(task_heap, (load + bucket_loads[bucket_id], task))
        assignments.append((bucket_id, task))
    assignments = F.broadcast(
        create_small_table(df.sparkSession, assignments, "_lot long, _task int")
    )
    assigned = df.select("*", bucket).join(assignments, "_lot", "left")
    return assigned.repartitionById(
        num_tasks, F.coalesce("_task", F.col("_lot").cast("int"))
    ).drop("_lot", "_task")


def iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple[Any, Iterator[dict]]]:
    """Iterate over the (key, row iterator) groups of a partition that is already sorted by `keys`."""
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter(*keys)
    )


def vector_to_rows(vector: np.ndarray) -> pa.RecordBatch:
    """Split a task's partial sum of a model-sized vector into chunks, one per row, for `sum_vectors` to aggregate."""
    bounds = np.append(np.arange(0, len(vector), _VALUES_PER_ROW), len(vector))
    return pa.record_batch(
        {"start": bounds[:-1], "values": to_binary(vector.astype(float), bounds)}
    )


def collect_vector(chunks: DataFrame, size: int) -> np.ndarray:
    """Collect a single vector stored in `vector_to_rows` format to the driver. Missing chunks are filled with 0.

    The driver copies each task result several times, so every chunk is sent by its own task and streamed.
    """
    chunks = chunks.repartitionById(
        math.ceil(size / _VALUES_PER_ROW) or 1,
        F.expr(f"int(start div {_VALUES_PER_ROW})"),
    )
    vector, table = np.zeros(size), chunks.toArrow()
    for start, values in zip(table["start"].to_pylist(), table["values"], strict=True):
        vector[start : start + _VALUES_PER_ROW] = np.frombuffer(values.as_buffer())
    return vector


def sum_vectors(chunks: DataFrame, size: int) -> np.ndarray:
    """Sum vectors stored in `vector_to_rows` format on the executors, and collect only the result.

    Large clusters use a salted two-stage aggregation to limit the number of partial sums per task.
    """

    def sum_chunks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(chunk.as_buffer())
            for batch in batches
            for chunk in batch["values"]
        )
        yield pa.record_batch({"start": [key[0].as_py()], "values": [total.tobytes()]})

    if (
        num_salts := get_target_parallelism(chunks.sparkSession) // _TASKS_PER_LANE
    ) > 1:
        chunks = chunks.withColumn(
            "lane", F.pmod(F.xxhash64("values"), F.lit(num_salts))
        )
        chunks = chunks.groupBy("start", "lane").applyInArrow(
            sum_chunks, VECTOR_ROWS_SCHEMA
        )
    return collect_vector(
        chunks.groupBy("start").applyInArrow(sum_chunks, VECTOR_ROWS_SCHEMA), size
    )
