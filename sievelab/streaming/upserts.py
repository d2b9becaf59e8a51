"""Upsert the results of a streaming aggregation into a plain Parquet table."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sievelab.operators.cleaning import latest_per_key
from sievelab.sources import files

_VERSION_COLUMN = "batch_no"


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in `source_dir` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(source_dir)


@dataclass(frozen=True)
class StreamingUpsertTable:
    """A merge-on-read table in `folder` that stores the streaming aggregation `totals`, one current row per `key`.

    Each micro-batch appends the updated rows, versioned by batch ID, and readers select the latest version per key.
    Replaying a batch after a crash is idempotent because it appends the same totals again. A full snapshot is
    written every `snapshot_every` batches, and readers skip the changes it already includes.

    While running, the table deletes data superseded by the previous snapshot, giving active readers one snapshot
    interval to finish. It deletes only directories it created; superseded ones from earlier runs remain, unread.
    """

    totals: DataFrame
    key: Sequence[str]
    folder: str
    snapshot_every: int = 100
    # Maps each directory created by this instance to the first batch ID whose snapshot supersedes it.
    _own_folders: dict[str, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the stream, passing `trigger` to `DataStreamWriter.trigger`."""
        writer = self.totals.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return (
            (writer.trigger(**trigger) if trigger else writer)
            .foreachBatch(self.upsert)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the current table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        self._append(
            updates, f"changes/{_VERSION_COLUMN}={batch_id}", superseded_by=batch_id
        )
        if (batch_id + 1) % self.snapshot_every == 0 and (
            previous_snapshot_id := self._last_snapshot()
        ) < batch_id:
            self._append(
                self.read(),
                f"snapshots/{_VERSION_COLUMN}={batch_id}",
                superseded_by=batch_id + 1,
            )
            for path in [
                path
                for path, superseded_by in self._own_folders.items()
                if superseded_by <= previous_snapshot_id
            ]:
                files.remove(self.totals.sparkSession, path)
                del self._own_folders[path]

    def _append(self, df: DataFrame, subdir: str, superseded_by: int) -> None:
        path = f"{self.folder}/{subdir}"
        if not files.exists(self.totals.sparkSession, path):
            self._own_folders[path] = superseded_by
        df.write.parquet(path, mode="append")

    def _batches(self, pattern: str) -> list[int]:
        paths = files.glob(self.totals.sparkSession, f"{self.folder}/{pattern}")
        return [
            int(path.removesuffix("/_SUCCESS").rpartition("=")[2]) for path in paths
        ]

    def _last_snapshot(self) -> int:
        return max(self._batches("snapshots/*/_SUCCESS"), default=-1)

    def read(self) -> DataFrame:
        spark = self.totals.sparkSession
        snapshot_id = self._last_snapshot()
        schema = self.totals.withColumn(
            _VERSION_COLUMN, F.lit(None).cast("bigint")
        ).schema
        batch_ids_by_root = {
            f"{self.folder}/changes": [
                batch_id
                for batch_id in self._batches(f"changes/{_VERSION_COLUMN}=*")
                if batch_id > snapshot_id
            ],
            f"{self.folder}/snapshots": [snapshot_id] if snapshot_id >= 0 else [],
        }
        versions = spark.createDataFrame([], schema)
        for root, batch_ids in batch_ids_by_root.items():
            if paths := [
                f"{root}/{_VERSION_COLUMN}={batch_id}" for batch_id in batch_ids
            ]:
                versions = versions.union(
                    spark.read.schema(schema).option("basePath", root).parquet(*paths)
                )
        return latest_per_key(versions, self.key, [_VERSION_COLUMN]).drop(
            _VERSION_COLUMN
        )
