"""Readers for Parquet tables, text files, delimited files and directory trees of small files."""

import re
from collections.abc import Callable
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sievelab.functions.expressions import sql_name
from sievelab.operators.ordering import with_position
from sievelab.runtime import NoDataError, spread
from sievelab.sources import files, trees

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"


def read_table(
    spark: SparkSession,
    source: str,
    name: str,
    otherwise: Callable[[], DataFrame] | None = None,
    costly_rows: bool = False,
) -> DataFrame:
    """Read `source/name.parquet`, falling back to the raw file reader `otherwise` if the table does not exist.

    Set `costly_rows` to repartition a small table whose rows are much more expensive to parse than to shuffle.
    """
    path = f"{source}/{name}.parquet"
    if files.exists(spark, path):
        table = spark.read.parquet(path)
        return spread(table) if costly_rows else table
    if (
        otherwise is None
        or not files.glob(spark, source)
        or files.glob(spark, f"{source}/*.parquet")
    ):
        raise NoDataError(f"There is no {name} data in {source}.")
    return otherwise()


def _scan_lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    # The text reader returns each line's raw bytes regardless of its `encoding` option.
    line = (
        F.col("value")
        if encoding == UTF8
        else F.decode(F.col("value").cast("binary"), encoding)
    )
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("arrival"),
        line.alias("raw_line"),
    )


def read_lines(spark: SparkSession, path: str, encoding: str = UTF8) -> DataFrame:
    """Return `file_path` and `raw_line` for each line of the text files under `path`."""
    return _scan_lines(spark, path, encoding).select("file_path", "raw_line")


def read_file_lines(spark: SparkSession, path: str, encoding: str = UTF8) -> DataFrame:
    """Return `file_path`, `line_no` (1-based per file) and `raw_line`. Large files are still read in parallel."""
    lines = _scan_lines(spark, path, encoding)
    lines = with_position(
        lines, ["arrival"], by=["file_path"], chunk=F.col("split_start")
    )
    return lines.select(
        "file_path", (F.col("position") + 1).alias("line_no"), "raw_line"
    )


def read_numbered_lines(
    spark: SparkSession, path: str, encoding: str = UTF8
) -> DataFrame:
    """Return `line_id` (1-based across all files in path order), `file_path` and `raw_line`."""
    lines = with_position(
        _scan_lines(spark, path, encoding),
        ["arrival"],
        chunk=F.struct("file_path", "split_start"),
    )
    return lines.select(
        (F.col("position") + 1).alias("line_id"), "file_path", "raw_line"
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    sep: str = ",",
    header: bool = True,
    encoding: str = UTF8,
    multiline: bool = False,
) -> DataFrame:
    """Read comma-, semicolon- or tab-delimited files with double-quoted fields.

    Columns in `schema` are matched by name if there is a header, otherwise by position. Values that cannot be cast
    become null. Without `schema`, types are inferred in an extra pass. `multiline` allows line breaks in quoted
    fields, but each file is then read by a single task.
    """
    reader = spark.read.options(
        sep=sep, header=header, encoding=encoding, escape='"', multiLine=multiline
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    fields = StructType.fromDDL(schema).fields
    if not header:
        reader = reader.schema(
            ", ".join(f"{sql_name(field.name)} string" for field in fields)
        )
    return reader.csv(path).select(
        *[F.col(sql_name(f.name)).try_cast(f.dataType).alias(f.name) for f in fields]
    )


def read_file_tree(
    spark: SparkSession, pattern: str, root: str, with_bodies: bool = True
) -> DataFrame:
    """Return `file_path` (relative to `root`) and text `body` for each file under the directories matching `pattern`.

    Executors list the directories and open the files only if `with_bodies` is set. Storage accessible only through
    Hadoop falls back to a Spark file scan, which holds the file list on the driver and skips hidden files.
    """
    root_uri = files.qualify_path(spark, root)
    if trees.is_directly_accessible(spark, root):
        listing = trees.list_tree(
            spark, root, files.qualify_path(spark, pattern).removeprefix(root_uri)
        ).drop("size")
        return (
            trees.read_file_contents(listing, root).selectExpr(
                "file_path", "string(body)"
            )
            if with_bodies
            else listing
        )

    scan = spark.read.text(pattern, wholetext=True, recursiveFileLookup=True)
    prefix = r"\A[^/]*(//[^/]*)?" + re.escape(urlsplit(root_uri).path.rstrip("/")) + "/"

    def to_relative_path(uri: Column) -> Column:
        return F.regexp_replace(
            F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), prefix, ""
        ).alias("file_path")

    # The scan skips empty files, so take the paths from its input file listing.
    file_paths = files.scanned_files(scan).select(to_relative_path(F.col("uri")))
    bodies = scan.select(
        to_relative_path(F.col("_metadata.file_path")), F.col("value").alias("body")
    )
    return (
        file_paths.join(bodies, "file_path", "left").fillna({"body": ""})
        if with_bodies
        else file_paths
    )
