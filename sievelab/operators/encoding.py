"""Sparse encodings of rows of categorical fields, for more levels than any one machine could list.

The input is an array column `fields`. A feature is a field's number together with its exact text.
"""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sievelab.functions.expressions import ColumnOrName, as_column, prevent_inlining
from sievelab.functions.hashing import md5_bucket
from sievelab.operators.joins import lookup_join
from sievelab.operators.ordering import with_position
from sievelab.runtime import run_concurrently, checkpoint_to_parquet

FEATURE_KEY = ("field_no", "field_text")


def feature_counts(df: DataFrame) -> DataFrame:
    """Every distinct feature with its `frequency`, the number of rows that have it."""
    features = df.select(F.posexplode("fields").alias(*FEATURE_KEY))
    return features.groupBy(*FEATURE_KEY).agg(F.count("*").alias("frequency"))


def one_hot_dictionary(df: DataFrame) -> DataFrame:
    """`feature_counts` with a `feature_index` from 0, by field and text. The dictionary always stays a table."""
    numbered = with_position(feature_counts(df), FEATURE_KEY)
    return numbered.select(
        *FEATURE_KEY, F.col("position").alias("feature_index"), "frequency"
    )


def build_ordinal_codes(df: DataFrame, column: str, code: str) -> DataFrame:
    """A table of each distinct value of `column` with its `code`: its position from 0 in sorted order, null first."""
    return with_position(df.select(column).distinct(), [column]).select(
        column, F.col("position").alias(code)
    )


def with_codes_and_indicators(
    df: DataFrame, training: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add each value's `<column>_code` among the sorted levels of `training`, and `indicators` for all the levels.

    A null or unseen value has a null code and no indicator set. The levels stay in tables, so any number will do.
    """

    def levels_of(name: str) -> tuple[DataFrame, int]:
        levels = checkpoint_to_parquet(
            build_ordinal_codes(
                training.filter(F.isnotnull(name)), name, f"{name}_code"
            )
        )
        return (
            levels.withColumn(f"{name}_code", F.col(f"{name}_code").cast("int")),
            levels.count(),
        )

    parts = []
    for name, (levels, size) in zip(
        columns, run_concurrently(df.sparkSession, levels_of, columns), strict=True
    ):
        df = lookup_join(df, levels, [name])
        marked = F.array_insert(
            F.array_repeat(F.lit(0), size - 1), F.col(f"{name}_code") + 1, 1
        )
        parts.append(F.coalesce(marked, F.array_repeat(F.lit(0), size)))
    return df.withColumn("indicators", F.concat(*parts))


def lookup_and_aggregate_features(
    df: DataFrame, table: DataFrame, *aggregates: Column
) -> DataFrame:
    """Look up each row's features in a table keyed by feature, and replace `fields` by aggregates of the matches.

    The other columns of `df` must identify a row. Features that the table lacks match nulls.
    """
    others = [name for name in df.columns if name != "fields"]
    features = df.select(*others, F.posexplode_outer("fields").alias(*FEATURE_KEY))
    return lookup_join(features, table, FEATURE_KEY).groupBy(*others).agg(*aggregates)


def one_hot_encode(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace `fields` by the ascending `indices` of the row's features and the count of `unseen` ones."""
    return lookup_and_aggregate_features(
        df,
        dictionary.select(*FEATURE_KEY, "feature_index"),
        F.sort_array(F.collect_list("feature_index")).alias("indices"),
        (F.count("field_no") - F.count("feature_index")).cast("int").alias("unseen"),
    )


def hash_features(df: DataFrame, width: int) -> DataFrame:
    """Replace `fields` by its ascending occupied `buckets` and their `bucket_counts`. There is no shuffle.

    A feature's token is its text followed by its field number; equal tokens in a row count once.
    """
    tokens = F.array_distinct(
        F.transform(
            "fields", lambda text, number: F.concat(text, number.cast("string"))
        )
    )
    hits = F.sort_array(F.transform(tokens, lambda token: md5_bucket(token, width)))
    counted = F.transform(
        "buckets",
        lambda bucket: F.size("_hits") - F.size(F.array_remove("_hits", bucket)),
    )
    no_collision = F.size("buckets") == F.size("_hits")
    return (
        df.withColumn("_hits", prevent_inlining(hits))
        .withColumn("buckets", F.array_distinct("_hits"))
        .withColumn(
            "bucket_counts",
            F.when(no_collision, F.array_repeat(F.lit(1), F.size("_hits"))).otherwise(
                counted
            ),
        )
        .drop("fields", "_hits")
    )


def frequency_buckets(counts: DataFrame, largest: int = 1_024) -> DataFrame:
    """The number of `features` per `frequency_class`: the least power of two, up to `largest`, that is no smaller."""
    power = F.expr(
        "if(frequency = 1, 1, shiftleft(1, length(bin(frequency - 1))))"
    ).alias("frequency_class")
    return (
        counts.filter(F.col("frequency") <= largest)
        .groupBy(power)
        .agg(F.count("*").alias("features"))
    )


def density(df: DataFrame, indices: str, width: int) -> DataFrame:
    """One row: the number of `vectors`, their `width`, their `stored_entries` and the share of cells those fill."""
    sizes = df.agg(
        F.count("*").alias("vectors"),
        F.zeroifnull(F.sum(F.size(indices))).alias("stored_entries"),
    )
    filled = F.try_divide("stored_entries", F.col("vectors") * float(width))
    return sizes.withColumns({"width": F.lit(width), "density": filled})


def with_sparse_vector(
    df: DataFrame,
    indices: ColumnOrName,
    values: ColumnOrName,
    width: int,
    keep: list[str],
) -> DataFrame:
    """`keep` and `features`, an MLlib sparse vector.

    No SQL function builds one. The vector's fields are assembled in the JVM instead, and the batches make one
    trip through Arrow, untouched, to come back under the vector type.
    """
    fields = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(width).cast("int").alias("size"),
        as_column(indices).cast("array<int>").alias("indices"),
        as_column(values).cast("array<double>").alias("values"),
    )
    schema = StructType(
        [*df.select(*keep).schema, StructField("features", VectorUDT())]
    )
    return df.select(*keep, fields.alias("features")).mapInArrow(
        lambda batches: batches, schema
    )
