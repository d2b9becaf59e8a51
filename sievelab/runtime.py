"""Session setup, checkpointing and helpers for safely moving small data between the driver and executors."""

import pickle
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sievelab.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs repeat the same stages; these settings let them reuse generated code and speed up planning.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# DataFrame attribute holding the path written by `checkpoint_to_parquet`. `delete_checkpoints` only deletes such paths.
_STEP_FOLDER_ATTR = "_sievelab_step_folder"


class NoDataError(ValueError):
    """Raised when a path has no input data or there are no rows to fit a model on."""


class ConvergenceError(RuntimeError):
    """Raised when an iterative method reaches its iteration limit without meeting its tolerance."""


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("sievelab").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can read.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = context.getCheckpointDir()
    if configured_dir:
        if not (
            current_dir
            and current_dir.startswith(files.qualify_path(spark, configured_dir) + "/")
        ):
            context.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="sievelab-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so that it is not recomputed and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Checkpoint `df` as Parquet so that the optimizer has accurate size statistics.

    A regular checkpoint inherits the size estimate of its source plan. After a join, that estimate is too large for
    Spark to broadcast the table, and an iterative self-join squares it on every iteration until planning stalls.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path, compression=compression)
    checkpointed_df = df.sparkSession.read.schema(df.schema).parquet(path)
    vars(checkpointed_df)[_STEP_FOLDER_ATTR] = path
    return checkpointed_df


def delete_checkpoints(*dfs: DataFrame) -> None:
    """Delete the files of `checkpoint_to_parquet` results that will not be read again. Ignore other DataFrames."""
    for df in dfs:
        if path := vars(df).pop(_STEP_FOLDER_ATTR, None):
            files.remove(df.sparkSession, path)


@contextmanager
def using_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting for actions run inside the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Have Spark delete shuffle files as soon as each action finishes instead of waiting for garbage collection."""
    return using_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


@contextmanager
def pinned(saved: DataFrame, key: str, numbered: bool = False) -> Iterator[DataFrame]:
    """Repartition a materialized DataFrame by `key` and cache it so repeated joins and group-bys on it avoid a shuffle.

    Hash partitioning may colocate several keys. Set `numbered` if `key` is a partition ID to get one key per partition.
    """
    num_partitions = saved.rdd.getNumPartitions()
    if numbered:
        partitioned_df = saved.repartitionById(max(num_partitions, 1), key)
    else:
        partitioned_df = saved.repartition(
            max(get_target_parallelism(saved.sparkSession), num_partitions), key
        )
    partitioned_df = partitioned_df.sortWithinPartitions(key).persist()
    try:
        # The planner only knows a cache's partitioning once it is materialized.
        partitioned_df.count()
        yield partitioned_df
    finally:
        partitioned_df.unpersist()


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a compute-heavy stage on this cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def has_few_partitions(df: DataFrame) -> bool:
    """Return whether a scan or checkpoint has at most `defaultParallelism` partitions."""
    return df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores, as its rows may be in one partition. Return large inputs as is."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if has_few_partitions(df)
        else df
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising instead of truncating if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"More than {limit:,} {description}.")
    return rows


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a small object along with its class definition.

    By default, Spark pickles the class by reference, and executors may not be able to import it.
    """

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, with size statistics available to the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, at_once: int = 8
) -> list:
    """Run independent Spark jobs in a thread pool so that short stages do not leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
