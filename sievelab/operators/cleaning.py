"""Column selection and row cleaning: sentinel values, missing values and duplicate keys."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, NumericType, StringType

from sievelab.functions.expressions import sql_name
from sievelab.operators.joins import lookup_join
from sievelab.operators.ordering import top_k


def columns_of_type(
    df: DataFrame, data_type: type[DataType], without: Sequence[str] = ()
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in without
    ]


def numeric_columns(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    return columns_of_type(df, NumericType, without)


def string_columns(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    return columns_of_type(df, StringType, without)


def nullify_sentinels(df: DataFrame, sentinels: Mapping[str, Sequence]) -> DataFrame:
    """Replace each column's sentinel values, such as -1 or the string `null`, with nulls."""
    return df.withColumns(
        {
            name: F.when(~F.col(name).isin(*values), F.col(name))
            for name, values in sentinels.items()
        }
    )


def filter_missing(
    df: DataFrame,
    columns: Sequence[str],
    how: Literal["any", "all"] = "any",
    keep_gaps: bool = False,
) -> DataFrame:
    """Drop rows where any (or all) of `columns` are null or NaN. If `keep_gaps` is set, return only those rows."""
    float_cols = columns_of_type(df, FractionalType)
    checks = [
        (
            f"isnull(nanvl({sql_name(c)}, NULL))"
            if c in float_cols
            else f"isnull({sql_name(c)})"
        )
        for c in columns
    ]
    is_missing = F.expr({"any": " OR ", "all": " AND "}[how].join(checks))
    return df.filter(is_missing if keep_gaps else ~is_missing)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `key`, keeping the latest row according to `order_by`."""
    return top_k(df, [F.desc(name) for name in order_by], 1, by=key).drop("place")


def find_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows whose key occurs more than once."""
    return lookup_join(
        df, df.groupBy(*key).count().filter("count > 1").drop("count"), key, "left_semi"
    )
