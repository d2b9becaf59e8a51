"""Strict string parsers. Malformed input yields null instead of raising an error."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sievelab.functions.expressions import ColumnOrName, as_column, bind_once
from sievelab.functions.numeric import finite_or_null, is_finite

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"

# Maps each time format token to its datetime field and the regex for the digits it accepts.
_TIME_FORMAT_TOKENS = {
    "yyyy": ("year", "(?!0000)[0-9]{4}"),
    "yy": ("year", "[0-9]{2}"),
    "MM": ("month", "[0-9]{2}"),
    "M": ("month", "[0-9]{1,2}"),
    "dd": ("day", "[0-9]{2}"),
    "d": ("day", "[0-9]{1,2}"),
    "HH": ("hour", "[0-9]{2}"),
    "H": ("hour", "[0-9]{1,2}"),
    "mm": ("minute", "[0-9]{2}"),
    "ss": ("second", "[0-9]{2}"),
}


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, returning null if it is malformed or overflows `data_type`."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal such as `3.`, `-.5` or `1e3`. A plain cast would also accept `1d`, `0x1p3` and `NaN`."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_numbers(fields: Column, expected_count: int) -> Column:
    """Parse an array of strings as exactly `expected_count` finite doubles, returning null otherwise."""

    def validate_and_cast(strings: Column) -> Column:
        is_candidate = (F.size(strings) == expected_count) & F.array_join(
            strings, ""
        ).rlike(r"\A[-+.0-9eE\s]*+\z")
        numbers = F.when(is_candidate, strings.try_cast("array<double>"))
        return bind_once(
            numbers, lambda values: F.when(F.forall(values, is_finite), values)
        )

    return bind_once(fields, validate_and_cast)


def split_fields(line: ColumnOrName, sep: str) -> Column:
    """Split a line on `sep`, dropping trailing empty fields. An empty line yields an empty array."""
    escaped_sep = re.escape(sep)
    trimmed = (
        F.rtrim(line, F.lit(sep))
        if len(sep) == 1
        else F.regexp_replace(line, rf"({escaped_sep})+\z", "")
    )
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, escaped_sep)
    )


def parse_time(text: ColumnOrName, time_format: str, first_year: int = 1969) -> Column:
    """Parse a `timestamp_ntz` that exactly matches `time_format` (tokens: yyyy, yy, MM, M, dd, d, HH, H, mm, ss).

    The session time zone is ignored, so timestamps inside a daylight-saving gap are preserved. A two-digit year
    resolves to the 100-year window starting at `first_year`.
    """
    text = as_column(text)
    pattern = ""
    replacements = {"hour": "0", "minute": "0", "second": "0"}
    for token in re.findall(r"y+|M+|d+|H+|m+|s+|.", time_format):
        if token in _TIME_FORMAT_TOKENS:
            field, digit_pattern = _TIME_FORMAT_TOKENS[token]
            pattern += f"(?<{field}>{digit_pattern})"
            replacements[field] = "${" + field + "}"
        else:
            pattern += re.escape(token)
    # Malformed input matches the `.*` alternative, which captures no groups, so the cast returns null.
    iso_text = F.regexp_replace(
        text,
        rf"(?s)\A(?:{pattern}|.*)\z",
        "{year}-{month}-{day} {hour}:{minute}:{second}".format(**replacements),
    )
    if "yyyy" not in time_format:
        century, pivot_year = divmod(first_year, 100)
        iso_text = F.concat(
            F.when(iso_text >= f"{pivot_year:02d}", str(century)).otherwise(
                str(century + 1)
            ),
            iso_text,
        )
    return iso_text.try_cast("timestamp_ntz")
