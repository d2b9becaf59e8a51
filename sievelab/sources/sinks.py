"""Writers that never overwrite data: they either append or fail if the path exists."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
)

from sievelab.functions.expressions import sql_name
from sievelab.sources import files


def current_timestamp_folder() -> str:
    """Return the current UTC timestamp as a directory name that sorts chronologically."""
    return datetime.now(UTC).strftime("%Y%m%d-%H%M%S-%f")


def _format_field(field: StructField, decimals: int | None) -> Column:
    value = F.col(sql_name(field.name))
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return F.to_json(value).alias(field.name)
    if decimals is not None and isinstance(field.dataType, DoubleType | FloatType):
        return F.when(
            value.isNotNull(), F.format_string(f"%.{decimals}f", value)
        ).alias(field.name)
    return value


def write_delimited(
    df: DataFrame,
    path: str,
    *,
    sep: str = "\t",
    header: bool = True,
    decimals: int | None = None,
    encoding: str = "UTF-8",
    partition_by: Sequence[str] = (),
    append: bool = False,
) -> None:
    """Write delimited text, preserving delimiters, quotes, line breaks and leading or trailing whitespace in values.

    Nested values are serialized as JSON. Floating-point values are formatted to `decimals` places, if set.
    """
    formatted_df = df.select(*[_format_field(field, decimals) for field in df.schema])
    formatted_df.write.partitionBy(*partition_by).csv(
        path,
        mode="append" if append else "error",
        sep=sep,
        header=header,
        encoding=encoding,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_json(df: DataFrame, path: str) -> None:
    """Write one JSON object per line, including null fields."""
    df.write.json(path, ignoreNullFields=False)


def write_reports(
    output_dir: str, decimals: int | None = None, **reports: DataFrame
) -> None:
    """Write each report as TSV with a header, in a subdirectory named after its keyword argument."""
    for name, report in reports.items():
        write_delimited(report, f"{output_dir}/{name}", decimals=decimals)


def write_clusters(
    assignments: DataFrame, source_df: DataFrame, id_column: str, path: str
) -> None:
    """Join cluster assignments to the source rows and write Parquet partitioned by `k` and `cluster_no`."""
    members = assignments.join(source_df, id_column).hint(
        "rebalance", "k", "cluster_no"
    )
    members.write.partitionBy("k", "cluster_no").parquet(path)


def append_new_rows(
    df: DataFrame, path: str, key: Sequence[str], partition_by: Sequence[str] = ()
) -> None:
    """Idempotently append rows whose `key` is not yet in the Parquet table, so loads can be safely rerun or retried."""
    spark = df.sparkSession
    if files.exists(spark, path):
        df = df.join(
            spark.read.schema(df.schema).parquet(path),
            [*partition_by, *key],
            "left_anti",
        ).select(df.columns)
    df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(
        path, mode="append"
    )
