"""Data profiling: column types, frequencies, distributions, correlations and outliers.

Most operators use the long format produced by `melt`, so the query plan does not grow with the number of columns.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievelab.functions.expressions import literal_array, sql_name
from sievelab.functions.numeric import equal_width_bin, finite_or_null, percentage
from sievelab.functions.vectors import assemble_vector
from sievelab.operators.cleaning import numeric_columns
from sievelab.operators.joins import lookup_join, with_global_summary
from sievelab.operators.moments import PairwiseMoments, pairwise_moments
from sievelab.operators.quantiles import BOUND_TOLERANCE, QUARTILES, describe
from sievelab.runtime import create_small_table


def _unpivot(
    df: DataFrame, columns: Sequence[str], values: Column, id_columns: Sequence[str]
) -> DataFrame:
    long_df = df.select(*id_columns, F.posexplode(values).alias("_at", "value"))
    return long_df.select(
        *id_columns,
        F.get(literal_array(columns), "_at").cast("string").alias("column_name"),
        "value",
    )


def melt(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of `id_columns`, `column_name` and `value`. NaN and infinities become null."""
    return _unpivot(df, columns, assemble_vector(columns), id_columns).withColumn(
        "value", finite_or_null("value")
    )


def melt_text(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns like `melt`, casting every value to string."""
    cast_exprs = ", ".join(f"string({sql_name(name)})" for name in columns)
    return _unpivot(
        df, columns, F.expr(f"cast(array({cast_exprs}) AS array<string>)"), id_columns
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `column_kind`, `missing_share` and the `describe` statistics for each column and group.

    The kind is `categorical` for text, `binary` if the values are exactly 0 and 1, and `continuous` otherwise.
    """
    numeric_cols = [name for name in numeric_columns(df) if name in columns]
    categorical_cols = [name for name in columns if name not in numeric_cols]
    is_binary = F.expr("distinct_count = 2 AND min_value = 0 AND max_value = 1")
    profile = describe(melt(df, numeric_cols, by), "value", ["column_name", *by])
    profile = profile.withColumn(
        "column_kind", F.when(is_binary, "binary").otherwise("continuous")
    )
    if categorical_cols:
        category_counts = (
            melt_text(df, categorical_cols, by)
            .groupBy("column_name", *by, "value")
            .count()
        )
        categorical_profile = category_counts.groupBy("column_name", *by).agg(
            F.expr("sum(if(value IS NULL, 0, count)) AS value_count"),
            F.expr("sum(if(value IS NULL, count, 0)) AS missing_count"),
            F.count("value").alias("distinct_count"),
            F.lit("categorical").alias("column_kind"),
        )
        profile = profile.unionByName(categorical_profile, allowMissingColumns=True)
    return profile.withColumn(
        "missing_share", F.expr("missing_count / (missing_count + value_count)")
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], **conditions: Column
) -> DataFrame:
    """Return `row_count` and `row_share` (fraction of all rows) per `column_name` and `value`, including nulls.

    Each keyword argument adds a column counting the rows that meet its condition, producing a crosstab.
    """
    long_df = melt_text(df.withColumns(conditions), columns, list(conditions))
    counts = long_df.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count"),
        *[F.count_if(name).alias(name) for name in conditions],
    )
    counts = with_global_summary(counts, df.agg(F.count("*").alias("_rows")))
    return counts.withColumn("row_share", F.col("row_count") / F.col("_rows")).drop(
        "_rows"
    )


def flag_rates(
    df: DataFrame, flags: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `set_count`, `unset_count` and `set_pct` (of all rows) for each 0/1 or boolean column and group."""
    set_count = F.count_if(F.col("value") == 1)
    return (
        melt(df, flags, by)
        .groupBy("column_name", *by)
        .agg(
            set_count.alias("set_count"),
            F.count_if(F.col("value") == 0).alias("unset_count"),
            percentage(set_count, F.count("*")).alias("set_pct"),
        )
    )


def share_above_mean(
    df: DataFrame, value: str, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each group's percentage of values strictly above its own mean and the overall mean.

    The output has `members`, `mean_value`, `overall_mean`, `standing` (group mean versus overall mean),
    `pct_above_own`, `pct_above_overall` and any `extra_aggs`.
    """
    # Clamp the mean to [min, max]: with identical values, rounding error could put them all above or below it.
    mean = F.expr("least(greatest(try_divide(total, members), low), high)")
    totals = df.groupBy(*by).agg(
        F.sum(value).alias("total"),
        F.count(value).alias("members"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    overall = totals.selectExpr(
        "sum(total) total", "sum(members) members", "min(low) low", "max(high) high"
    )
    means = with_global_summary(
        totals.select(*by, mean.alias("mean_value")),
        overall.select(mean.alias("overall_mean")),
    )
    member_count = F.count(value)
    mean_diff = F.col("mean_value") - F.col("overall_mean")
    return (
        lookup_join(df, means, by, "inner")
        .groupBy(*by, "mean_value", "overall_mean")
        .agg(
            member_count.alias("members"),
            percentage(
                F.count_if(F.col(value) > F.col("mean_value")), member_count
            ).alias("pct_above_own"),
            percentage(
                F.count_if(F.col(value) > F.col("overall_mean")), member_count
            ).alias("pct_above_overall"),
            *extra_aggs,
        )
        .withColumn(
            "standing",
            F.when(mean_diff > 0, "above")
            .when(mean_diff < 0, "below")
            .when(mean_diff == 0, "equal"),
        )
    )


def binned(
    df: DataFrame, columns: Sequence[str], bins: int, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot with `melt`, drop nulls, and add `bin_no` and `bin_start` using equal-width bins per column."""
    long_df = melt(df, columns, id_columns).filter("value IS NOT NULL")
    ranges = long_df.groupBy("column_name").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    # Safe to broadcast: one row per column, regardless of table size.
    return (
        long_df.join(F.broadcast(ranges), "column_name")
        .withColumn("bin_no", equal_width_bin("value", "low", "high", bins))
        .withColumn("bin_start", F.expr(f"low + bin_no * (high - low) / {bins}"))
        .drop("low", "high")
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Return `value_count` per `column_name` and non-empty bin (`bin_no`, `bin_start`)."""
    grouped = binned(df, columns, bins).groupBy("column_name", "bin_no")
    return grouped.agg(
        F.min("bin_start").alias("bin_start"), F.count("*").alias("value_count")
    )


def kernel_density(
    df: DataFrame, value: str, by: Sequence[str], steps: int = 100, start: float = 0.0
) -> DataFrame:
    """Estimate each group's Gaussian kernel `density` on a shared grid (`grid_no`, `at`) from `start` to the maximum.

    The `bandwidth` follows Scott's rule. Groups with fewer than two distinct values have none and are omitted.
    """
    counts = (
        df.filter(F.isnotnull(value))
        .groupBy(*by, F.col(value).alias("x"))
        .agg(F.count("*").alias("copies"))
    )
    bandwidths = (
        df.groupBy(*by)
        .agg(
            F.count(value).alias("n"),
            F.when(F.max(value) > F.min(value), F.stddev_samp(value)).alias("spread"),
        )
        .filter("spread > 0")
        .select(*by, "n", F.expr("spread * pow(n, -0.2) AS bandwidth"))
    )
    return (
        lookup_join(
            counts,
            with_global_summary(bandwidths, df.agg(F.max(value).alias("end"))),
            by,
            "inner",
        )
        .withColumn("grid_no", F.explode(F.sequence(F.lit(0), F.lit(steps))))
        .withColumn("at", start + F.col("grid_no") * (F.col("end") - start) / steps)
        .withColumn(
            "bump",
            F.expr("copies / n * exp(-pow((at - x) / bandwidth, 2) / 2) / bandwidth"),
        )
        .groupBy(*by, "grid_no", "at", "bandwidth")
        .agg((F.sum("bump") / math.sqrt(math.tau)).alias("density"))
    )


def column_moments(df: DataFrame, columns: Sequence[str]) -> PairwiseMoments:
    return pairwise_moments(
        df.select(assemble_vector(columns).alias("values")), "values", len(columns)
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's `r` for each ordered pair of distinct columns over the `pair_count` rows with both values.

    `place` ranks the pairs within `column_a` by signed r. Both are null if either column is constant on those rows.
    """
    moments = column_moments(df, columns)
    r = moments.correlation
    rows = [
        (a, b, int(moments.count[i, j]), None if np.isnan(r[i, j]) else r[i, j])
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
        if i != j
    ]
    pairs = create_small_table(
        df.sparkSession,
        rows,
        "column_a string, column_b string, pair_count bigint, r double",
    )
    rank_window = Window.partitionBy("column_a").orderBy(F.desc("r"), "column_b")
    return pairs.withColumn(
        "place", F.when(F.isnotnull("r"), F.row_number().over(rank_window))
    )


def target_correlation(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Return the correlation `r` of each `column_name` with the target, and its rank by signed r (`place`)."""
    pairs = correlation_matrix(df, [target, *columns]).filter(
        F.col("column_a") == target
    )
    return pairs.select(F.col("column_b").alias("column_name"), "r", "place")


def detect_outliers(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str],
    *,
    z_threshold: float = 3.0,
    iqr_multiplier: float = 1.5,
    tail_prob: float = 0.025,
    lower_only: bool = True,
) -> DataFrame:
    """Return the values, in long format, flagged by at least one of three outlier rules.

    `by_zscore`: more than `z_threshold` population standard deviations from the mean, in either direction.
    `by_iqr`: more than `iqr_multiplier` interquartile ranges outside the quartiles.
    `by_percentile`: below the `tail_prob` quantile or above the `1 - tail_prob` quantile.

    The last two check only the lower bound unless `lower_only` is False.
    """
    long_df = melt(df, columns, id_columns).filter("value IS NOT NULL")
    bounds = describe(
        long_df,
        "value",
        ["column_name"],
        QUARTILES | {"low_tail": tail_prob, "high_tail": 1 - tail_prob},
    )

    def is_out_of_bounds(
        low: str, high: str, margin: Column | float, one_sided: bool
    ) -> Column:
        is_below = F.col("value") < F.col(low) - margin - BOUND_TOLERANCE
        return (
            is_below
            if one_sided
            else is_below | (F.col("value") > F.col(high) + margin + BOUND_TOLERANCE)
        )

    flags = {
        "by_zscore": is_out_of_bounds(
            "mean_value", "mean_value", z_threshold * F.col("population_std"), False
        ),
        "by_iqr": is_out_of_bounds(
            "q1", "q3", iqr_multiplier * (F.col("q3") - F.col("q1")), lower_only
        ),
        "by_percentile": is_out_of_bounds("low_tail", "high_tail", 0.0, lower_only),
    }
    # Safe to broadcast: one row per column, regardless of table size.
    flagged_df = long_df.join(F.broadcast(bounds), "column_name").withColumns(flags)
    return flagged_df.filter(" OR ".join(flags)).select(*long_df.columns, *flags)
