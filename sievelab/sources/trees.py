"""Distributed listing and reading of directory trees with very many small files.

Spark's built-in file sources collect every path on the driver. Here the pending directories are held in a DataFrame
and listed one level per pass, so the paths stay distributed. Tasks access the files through Arrow filesystems.
"""

import os
from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from sievelab.operators.joins import union_all
from sievelab.runtime import (
    checkpoint_to_parquet,
    create_small_table,
    get_target_parallelism,
)
from sievelab.sources import files

# Maps each Hadoop URI scheme to its Arrow equivalent.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}

_ENTRY_SCHEMA = "file_path string, is_folder boolean, size bigint"
_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 2**23


def _split_uri(uri: str) -> tuple[str, str, str]:
    """Split a qualified Hadoop path into scheme, authority and path. Unlike a URI, it is not percent-encoded."""
    scheme, _, rest = uri.partition(":")
    authority, _, path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest[1:])
    )
    return scheme, authority, f"/{path}".rstrip("/")


def is_directly_accessible(spark: SparkSession, root: str) -> bool:
    """Return whether tasks can access `root` through an Arrow filesystem instead of Hadoop."""
    return _split_uri(files.qualify_path(spark, root))[0] in ARROW_SCHEMES


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow filesystem and the path within it. Intended for use inside tasks."""
    scheme, authority, path = _split_uri(uri)
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES[scheme]}://{authority}/"
    )
    return filesystem, base_path.rstrip("/") + path


def _iter_entries(
    filesystem: fs.FileSystem, directory: str
) -> Iterator[tuple[str, bool, int]]:
    """Yield (name, is_folder, size) for each entry. Listings of locally mounted directories are streamed."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        for entry in filesystem.get_file_info(fs.FileSelector(directory)):
            yield entry.base_name, entry.type == fs.FileType.Directory, entry.size or 0
        return
    with os.scandir(directory or "/") as entries:
        for entry in entries:
            if entry.is_dir() or entry.is_file():
                yield entry.name, entry.is_dir(), (
                    entry.stat().st_size if entry.is_file() else 0
                )


def _list_folders(
    directories: DataFrame, uri: str, name_pattern: str | None
) -> DataFrame:
    """List the entries of each directory, or only the matching subdirectories if `name_pattern` is given."""

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_filesystem(uri)
        entries = (
            (f"{directory}/{name}".lstrip("/"), is_folder, size)
            for batch in batches
            for directory in batch["file_path"].to_pylist()
            for name, is_folder, size in _iter_entries(
                filesystem, f"{base_path}/{directory}".rstrip("/")
            )
            if name_pattern is None or (is_folder and fnmatchcase(name, name_pattern))
        )
        while chunk := list(islice(entries, _NAMES_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*chunk))), ["file_path", "is_folder", "size"]
            )

    return directories.repartition(
        get_target_parallelism(directories.sparkSession), "file_path"
    ).mapInArrow(list_partition, _ENTRY_SCHEMA)


def list_tree(spark: SparkSession, root: str, pattern: str = "") -> DataFrame:
    """List the relative `file_path` and `size` of every file under `root`, including empty and hidden files.

    With a `pattern` such as `*/data`, only directories that match the segment for their level are traversed.
    """
    uri = files.qualify_path(spark, root)
    patterns = iter(filter(None, pattern.split("/")))
    directories = create_small_table(spark, [("", True, 0)], _ENTRY_SCHEMA)
    levels = []
    while not directories.isEmpty():
        levels.append(
            checkpoint_to_parquet(_list_folders(directories, uri, next(patterns, None)))
        )
        directories = levels[-1].filter("is_folder")
    return union_all(levels).filter("NOT is_folder").drop("is_folder")


def read_file_contents(listing: DataFrame, root: str) -> DataFrame:
    """Read each `file_path` under `root` into a binary `body` column. Files filtered out upstream are never opened.

    The listing is repartitioned by path to avoid skew when one directory holds most of the files.
    """
    uri = files.qualify_path(listing.sparkSession, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_filesystem(uri)
        for batch in batches:
            bodies, buffered_bytes = [], 0
            for end, path in enumerate(batch["file_path"].to_pylist(), 1):
                with filesystem.open_input_stream(
                    f"{base_path}/{path}", compression=None
                ) as stream:
                    bodies.append(stream.read())
                buffered_bytes += len(bodies[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    yield batch[end - len(bodies) : end].append_column(
                        "body", pa.array(bodies, pa.binary())
                    )
                    bodies, buffered_bytes = [], 0

    repartitioned = listing.repartition(
        get_target_parallelism(listing.sparkSession), "file_path"
    )
    return repartitioned.mapInArrow(
        read_partition, f"{listing.schema.toDDL()}, body binary"
    )
