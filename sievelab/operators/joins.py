"""Joins that tolerate skewed keys."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievelab.functions.numeric import null_to_false


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    defaults: Mapping | None = None,
) -> DataFrame:
    """Join the non-key columns of `lookup_df` onto `fact_df`, using null-safe key equality.

    There is no broadcast hint: Spark broadcasts the lookup if it is small enough, and otherwise splits skewed
    partitions. It can split them only if both sides are shuffled for the join itself. The null-safe comparison
    ensures that; plain equality would reuse the partitioning of a lookup that was just aggregated.
    """
    if not on:
        return with_global_summary(fact_df, lookup_df)
    key_aliases = {key: f"_lookup_{key}" for key in on}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    joined_df = fact_df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())
    return joined_df.fillna(dict(defaults)) if defaults else joined_df


def with_global_summary(df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Add the columns of a one-row summary to every row, using a scalar subquery rather than a join."""
    summary_subquery = summary_df.select(F.struct("*")).scalar()
    return (
        df.withColumn("_overall", summary_subquery)
        .select("*", "_overall.*")
        .drop("_overall")
    )


def existence_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` to every row of `fact_df`, indicating whether its key exists in `lookup_df`."""
    return lookup_join(
        fact_df,
        lookup_df.select(*on).distinct().withColumn(flag_col, F.lit(True)),
        on,
        defaults={flag_col: False},
    )


def remap_aliases(
    df: DataFrame, aliases_df: DataFrame, id_col: str, output_col: str | None = None
) -> DataFrame:
    """Map ids to canonical ids using the `wrong_id` and `right_id` columns of `aliases_df`, keeping every row.

    If an id has several `right_id` values, the smallest is used. Aliases are not resolved transitively.
    """
    canonical_df = aliases_df.groupBy(F.col("wrong_id").alias(id_col)).agg(
        F.min("right_id").alias("_right_id")
    )
    remapped_df = lookup_join(df, canonical_df, [id_col]).withColumn(
        output_col or id_col, F.coalesce("_right_id", id_col)
    )
    return remapped_df.drop("_right_id")


def _merge_overlapping_intervals(
    intervals_df: DataFrame,
    on: Sequence[str],
    flag_bounds: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Collect the intervals active on each key and `_date` into `_spans`, merging overlaps with the same `_flag`."""
    interval_structs = [
        F.struct(
            F.lit(flag_index).alias("_flag"),
            F.col(start).alias("_start"),
            F.col(end).alias("_end"),
        )
        for flag_index, (start, end) in enumerate(flag_bounds.values())
    ]
    partition_keys = [*on, "_date"]
    window = Window.partitionBy(*partition_keys, "_flag").orderBy("_start", "_end")
    max_previous_end = F.max("_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.select(*on, F.inline(F.array(*interval_structs)))
        .filter("_start <= _end")
        .withColumn("_date", F.expr("explode(sequence(date(_start), date(_end)))"))
        .distinct()
        .repartition(*partition_keys)
        .withColumn(
            "_opens", null_to_false(F.col("_start") > max_previous_end).cast("int")
        )
        .withColumn("_run", F.sum("_opens").over(window))
        .groupBy(*partition_keys, "_flag", "_run")
        .agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"))
        .groupBy(*partition_keys)
        .agg(F.collect_list(F.struct("_flag", "_start", "_end")).alias("_spans"))
    )


def interval_join(
    readings_df: DataFrame,
    intervals_df: DataFrame,
    on: Sequence[str],
    time_col: str,
    flag_bounds: Mapping[str, tuple[str, str]],
    daily_df: DataFrame | None = None,
) -> DataFrame:
    """Flag the readings that fall within any interval with the same key. Bounds are inclusive.

    `flag_bounds` maps each new flag to its start and end columns in `intervals_df`. Intervals are first merged into
    one row per key and day, so the join is an equi-join that never duplicates a reading, however many intervals
    overlap. Day-level attributes (`daily_df`, keyed by `on` and `date`) are added in the same join.
    """

    def is_in_interval(flag_index: int) -> Column:
        timestamp = F.col(time_col)
        return F.exists(
            "_spans",
            lambda span: (span["_flag"] == flag_index)
            & timestamp.between(span["_start"], span["_end"]),
        )

    join_keys = [*on, "_date"]
    lookup_df = _merge_overlapping_intervals(intervals_df, on, flag_bounds)
    if daily_df is not None:
        lookup_df = lookup_df.join(
            daily_df.withColumnRenamed("date", "_date"), join_keys, "full"
        )
    return (
        lookup_join(
            readings_df.withColumn("_date", F.col(time_col).cast("date")),
            lookup_df,
            join_keys,
        )
        .withColumns(
            {
                name: null_to_false(is_in_interval(flag_index))
                for flag_index, name in enumerate(flag_bounds)
            }
        )
        .drop("_date", "_spans")
    )
