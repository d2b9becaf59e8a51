"""Exact quantiles and summary statistics for groups of any size.

Spark's `percentile` holds all of a group's distinct values in one task. This module counts each distinct value,
then computes cumulative counts over a distributed sort, so no task holds more than one chunk of a group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievelab.operators.joins import lookup_join
from sievelab.operators.ordering import with_running_values

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

# Values within this distance of a bound count as in range, to allow for floating-point error in the bound.
BOUND_TOLERANCE = 1e-9


def _cumulative_value_counts(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return the frequency (`copies`), cumulative count and cumulative sum per group and distinct value `x`."""
    counts = df.groupBy(*by, F.col(value).cast("double").alias("x")).agg(
        F.count("*").alias("copies")
    )
    sums = {"upto": F.expr("if(x IS NULL, 0, copies)"), "mass": F.expr("x * copies")}
    return with_running_values(counts, ["x"], by=by, sums=sums)


def _quantile_aggregates(probs: Mapping[str, float]) -> list[Column]:
    """Build quantile aggregates over cumulative counts, interpolating linearly between adjacent values."""
    columns = []
    for name, prob in probs.items():
        rank = f"({prob!r}D * (upto_total - 1))"
        low, high = (
            f"min(if(upto > {round_fn}{rank}, x, NULL))"
            for round_fn in ("floor", "ceil")
        )
        columns.append(
            F.expr(
                f"if({low} = {high}, {low}, {low} + ({high} - {low}) * max({rank} % 1))"
            ).alias(name)
        )
    return columns


def _summary_aggregates(probs: Mapping[str, float]) -> list[Column]:
    n = "double(max(upto_total))"
    has_variance = "count(x) > 1"
    m2, m3 = (
        f"sum(copies * pow(x - try_divide(mass_total, upto_total), {power}))"
        for power in (2, 3)
    )
    stat_exprs = {
        "value_count": "coalesce(max(upto_total), 0)",
        "missing_count": "coalesce(sum(copies) - max(upto_total), 0)",
        "distinct_count": "count(x)",
        "mean_value": f"if({has_variance}, try_divide(max(mass_total), {n}), min(x))",
        "std_value": f"CASE WHEN {has_variance} THEN sqrt(try_divide({m2}, {n} - 1)) WHEN {n} > 1 THEN 0 END",
        "population_std": f"CASE WHEN {has_variance} THEN sqrt(try_divide({m2}, {n})) WHEN {n} > 0 THEN 0 END",
        "min_value": "min(x)",
        "max_value": "max(x)",
        "mode_value": "min_by(x, if(x IS NULL, NULL, struct(-copies, x)))",
        "skew": f"if({has_variance}, try_divide({n} * sqrt({n} - 1) * {m3}, ({n} - 2) * pow({m2}, 1.5)), NULL)",
    }
    return [
        F.expr(f"{expr} AS {name}") for name, expr in stat_exprs.items()
    ] + _quantile_aggregates(probs)


def quantiles(
    df: DataFrame, value: str, probs: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, one column per entry in `probs`. Nulls are ignored."""
    return (
        _cumulative_value_counts(df, value, by)
        .groupBy(*by)
        .agg(*_quantile_aggregates(probs))
    )


def describe(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    probs: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return one row per group with the exact quantiles in `probs` and these statistics of its non-null values:

    `value_count`, `missing_count`, `distinct_count`, `mean_value`, `std_value` (sample), `population_std`,
    `min_value`, `max_value`, `mode_value` (the smallest on a tie) and `skew` (corrected for sample size).
    """
    return (
        _cumulative_value_counts(df, value, by)
        .groupBy(*by)
        .agg(*_summary_aggregates(probs))
    )


def box_stats(
    df: DataFrame, value: str, by: Sequence[str] = (), iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return the `describe` statistics plus `low_whisker` and `high_whisker` for a box plot.

    The whiskers are the most extreme values within `iqr_multiplier` interquartile ranges of the quartiles.
    """
    counts = _cumulative_value_counts(df, value, by)
    quartiles = counts.groupBy(*by).agg(
        *_quantile_aggregates({"box_low": 0.25, "box_high": 0.75})
    )
    margin = f"({iqr_multiplier!r}D * (box_high - box_low) + {BOUND_TOLERANCE!r})"
    inlier = F.expr(
        f"if(x BETWEEN box_low - {margin} AND box_high + {margin}, x, NULL)"
    )
    whiskers = F.min(inlier).alias("low_whisker"), F.max(inlier).alias("high_whisker")
    return (
        lookup_join(counts, quartiles, by)
        .groupBy(*by)
        .agg(*_summary_aggregates(QUARTILES), *whiskers)
    )


def approximate_quantiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return `value_count` and quantiles from a mergeable sketch, with rank error at most `value_count / accuracy`."""
    sketch = F.percentile_approx(value, list(probs.values()), accuracy).alias("_sketch")
    summary = df.groupBy(*by).agg(F.count(value).alias("value_count"), sketch)
    return summary.withColumns(
        {name: F.get("_sketch", i) for i, name in enumerate(probs)}
    ).drop("_sketch")
