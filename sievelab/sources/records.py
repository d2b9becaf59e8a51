"""Parsers that convert raw text lines into typed records.

Each parser preserves all input rows and sets the parsed columns to null for malformed lines, so the caller
can decide whether to drop, count or quarantine them.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from sievelab.functions.expressions import prevent_inlining
from sievelab.functions.parsing import parse_integer, parse_numbers, split_fields
from sievelab.functions.text import tokenize
from sievelab.operators.ordering import with_running_values

_LINES_PER_CHUNK = 10_000


def parse_records(lines: DataFrame, schema: str, sep: str = "\t") -> DataFrame:
    """Parse delimited lines, adding `field_count`, `accepted` and the columns of `schema`.

    A line is accepted if it has one parseable, non-empty field per column, ignoring trailing empty fields.
    """
    columns = StructType.fromDDL(schema).fields
    values = {}
    is_valid = F.size("fields") == len(columns)
    for index, column in enumerate(columns):
        text = F.nullif(F.get("fields", index), F.lit(""))
        dtype = column.dataType
        is_integer = isinstance(dtype, IntegralType)
        values[column.name] = (
            parse_integer(text, dtype.simpleString())
            if is_integer
            else text.try_cast(dtype)
        )
        is_valid &= F.col("record")[column.name].isNotNull()
    record = F.struct(*[value.alias(name) for name, value in values.items()])
    return (
        lines.withColumn("fields", prevent_inlining(split_fields("raw_line", sep)))
        .withColumn("record", prevent_inlining(record))
        .withColumns({"field_count": F.size("fields"), "accepted": is_valid})
        .withColumns(
            {name: F.when(F.col("accepted"), F.col("record")[name]) for name in values}
        )
        .drop("fields", "record")
    )


def profile_field_counts(
    lines: DataFrame, sep: str, by: tuple[str, ...] = ()
) -> DataFrame:
    """Count `lines` per `field_count`. A useful first check when a file fails to load."""
    field_count = F.size(split_fields("raw_line", sep)).alias("field_count")
    return lines.groupBy(*by, field_count).agg(F.count("*").alias("lines"))


def count_parse_results(parsed: DataFrame, parsed_column: str) -> DataFrame:
    """Return a single row with the total number of `lines` and the `accepted` and `rejected` counts."""
    total = F.count("*")
    accepted = F.count(parsed_column)
    return parsed.agg(
        total.alias("lines"),
        accepted.alias("accepted"),
        (total - accepted).alias("rejected"),
    )


def parse_labeled_points(
    lines: DataFrame, feature_count: int, sep: str = ","
) -> DataFrame:
    """Add `label` and `features` from lines of exactly `1 + feature_count` finite numbers."""
    numbers = parse_numbers(F.split("raw_line", re.escape(sep)), 1 + feature_count)
    return (
        lines.withColumn("numbers", prevent_inlining(numbers))
        .withColumns(
            {
                "label": F.get("numbers", 0),
                "features": F.slice("numbers", 2, feature_count),
            }
        )
        .drop("numbers")
    )


def parse_categorical_points(
    lines: DataFrame, field_count: int, separators: str = "\t,"
) -> DataFrame:
    """Add a 0/1 `label` and a `fields` array of the `field_count` strings that follow it. Empty strings are valid."""
    is_valid = (F.size("texts") == 1 + field_count) & F.get("texts", 0).isin("0", "1")
    return (
        lines.withColumn(
            "texts", prevent_inlining(F.split("raw_line", f"[{re.escape(separators)}]"))
        )
        .withColumn("label", F.when(is_valid, F.get("texts", 0).try_cast("int")))
        .withColumn("fields", F.when(is_valid, F.slice("texts", 2, field_count)))
        .drop("texts")
    )


def parse_keyed_series(
    lines: DataFrame, keys: tuple[str, ...], length: int
) -> DataFrame:
    """Add integer `keys` and a `series` of `length` finite numbers, splitting each line on one or more spaces."""
    key_values = {
        name: parse_integer(F.get("texts", index), "int")
        for index, name in enumerate(keys)
    }
    is_valid = F.size("texts") == len(keys) + length
    for value in key_values.values():
        is_valid &= value.isNotNull()
    series = F.when(
        is_valid, parse_numbers(F.slice("texts", len(keys) + 1, length), length)
    )
    return (
        lines.withColumn("texts", prevent_inlining(tokenize("raw_line", " ")))
        .withColumn("series", prevent_inlining(series))
        .withColumns(
            {
                name: F.when(F.col("series").isNotNull(), value)
                for name, value in key_values.items()
            }
        )
        .drop("texts")
    )


def tag_sections(lines: DataFrame, comment_chars: str = ";#") -> DataFrame:
    """Tag each data line with the nearest preceding `[Header]` in its file.

    Expects `file_path`, `line_no` and `raw_line`. Returns the first two plus `section_name`, the trimmed `line_text`
    and its `fields`. Blank lines, comments and lines before the first header are dropped. Large files are processed
    in parallel chunks.
    """
    first_character = F.substring("line_text", 1, 1)
    with_headers = (
        lines.select(
            "file_path",
            "line_no",
            F.btrim("raw_line", F.lit(" \t\r")).alias("line_text"),
        )
        .filter(~first_character.isin("", *comment_chars))
        .withColumn("header", F.when(first_character == "[", F.col("line_text")))
    )
    chunk_id = F.floor(F.col("line_no") / _LINES_PER_CHUNK)
    tagged = with_running_values(
        with_headers,
        ["line_no"],
        by=["file_path"],
        previous={"section_name": "header"},
        chunk=chunk_id,
    )
    return tagged.filter("header IS NULL AND section_name IS NOT NULL").select(
        "file_path",
        "line_no",
        "section_name",
        "line_text",
        F.split("line_text", "[ \t]+").alias("fields"),
    )
