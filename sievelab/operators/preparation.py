"""Feature preprocessing that is fitted on training data and then applied unchanged to any dataset.

Each step is a small immutable object with a `transform` method; steps with learned parameters also have a `fit`.
A `Preparation` chains steps and can be saved, so new data always gets the columns the model was trained on.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from sievelab.functions.expressions import sql_name, sql_value
from sievelab.functions.numeric import nan_to_null
from sievelab.operators.cleaning import columns_of_type
from sievelab.operators.joins import lookup_join
from sievelab.operators.profiling import melt, profile_columns
from sievelab.operators.quantiles import quantiles
from sievelab.runtime import collect_bounded, create_small_table
from sievelab.sources.stages import load_document, save_document

MAX_DENSE_LEVELS = 50_000


def _present(df: DataFrame) -> dict[str, str]:
    """Return a SQL expression for each column that replaces NaN and infinite values with null."""
    exprs = {name: sql_name(name) for name in df.columns}
    for name in columns_of_type(df, FractionalType):
        exprs[name] = f"if(abs({exprs[name]}) < double('inf'), {exprs[name]}, NULL)"
    return exprs


def _project(
    df: DataFrame, overrides: Mapping[str, str], drop_cols: Sequence[str] = ()
) -> DataFrame:
    exprs = {
        name: sql_name(name) for name in df.columns if name not in drop_cols
    } | dict(overrides)
    return df.selectExpr(
        *[f"{expr} AS {sql_name(name)}" for name, expr in exprs.items()]
    )


@dataclass(frozen=True)
class Flags:
    """Adds a 0/1 column per SQL condition. A condition that evaluates to null gives 0."""

    conditions: dict[str, str]

    def transform(self, df: DataFrame) -> DataFrame:
        return _project(
            df,
            {
                name: f"if({condition}, 1, 0)"
                for name, condition in self.conditions.items()
            },
        )


@dataclass(frozen=True)
class Imputation:
    """Imputes missing values with the constants in `fills` and removes the `dropped` columns."""

    fills: dict[str, float | str]
    dropped: list[str] = field(default_factory=list)
    missing_shares: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        strategy: Literal["median", "mean", "mode"] = "median",
        *,
        max_missing: float = 1.0,
        whole: Sequence[str] = (),
        unknown: Mapping[str, str] | None = None,
    ) -> "Imputation":
        """Compute a fill value for each column, dropping those whose missing fraction exceeds `max_missing`.

        Binary columns use their mode (0 on a tie). Categorical columns use their entry in `unknown`, or "unknown".
        Other numeric columns use the exact `strategy` statistic (0 if undefined), floored for columns in `whole`.
        """
        profile = profile_columns(df, columns).select(
            "column_name",
            "column_kind",
            "missing_share",
            F.col(f"{strategy}_value").alias("centre"),
        )
        fill_values, dropped, missing_shares = {}, [], {}
        for name, kind, missing_share, statistic in sorted(
            collect_bounded(profile, len(columns), "columns")
        ):
            missing_shares[name] = missing_share
            if missing_share > max_missing:
                dropped.append(name)
            elif kind == "categorical":
                fill_values[name] = (unknown or {}).get(name, "unknown")
            elif kind == "binary":
                fill_values[name] = int(statistic > 0.5)
            else:
                fill_values[name] = (
                    math.floor(statistic or 0) if name in whole else statistic or 0.0
                )
        return cls(fill_values, dropped, missing_shares)

    def transform(self, df: DataFrame) -> DataFrame:
        finite_exprs = _present(df)
        fill_exprs = {
            name: f"coalesce({finite_exprs[name]}, {sql_value(value)})"
            for name, value in self.fills.items()
        }
        return _project(df, fill_exprs, self.dropped)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the columns that had missing values in the training data and the action taken for each."""
        rows = [
            (
                name,
                share,
                *(
                    ("dropped", None)
                    if name in self.dropped
                    else ("filled", str(self.fills[name]))
                ),
            )
            for name, share in self.missing_shares.items()
            if share > 0
        ]
        return create_small_table(
            spark,
            rows,
            "column_name string, missing_share double, action string, fill_value string",
        )


@dataclass(frozen=True)
class Indicators:
    """One-hot encodes categorical columns into `column=level` columns. Null and unseen values encode as all zeros."""

    levels: dict[str, list]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        drop_first: bool = False,
        max_levels: int = MAX_DENSE_LEVELS,
    ) -> "Indicators":
        """Collect each column's sorted levels, omitting the first if `drop_first`. Raises above `max_levels` in total."""
        if not columns:
            return cls({})
        level_counts = df.groupingSets([[name] for name in columns], *columns).agg(
            F.count("*")
        )
        rows = collect_bounded(
            level_counts, max_levels, "levels; use the sparse encoders for such columns"
        )
        levels = {
            name: sorted({row[name] for row in rows} - {None}) for name in columns
        }
        return cls(
            {
                name: values[1:] if drop_first else values
                for name, values in levels.items()
            }
        )

    @property
    def names(self) -> list[str]:
        return [
            f"{name}={level}"
            for name, levels in self.levels.items()
            for level in levels
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        exprs = [
            f"int({sql_name(name)} <=> {sql_value(v)})"
            for name, levels in self.levels.items()
            for v in levels
        ]
        return _project(
            df, dict(zip(self.names, exprs, strict=True)), list(self.levels)
        )


@dataclass(frozen=True)
class Scaling:
    """Scales each column to (value - origin) / unit; a column with a unit of 0 becomes 0."""

    origins: dict[str, float]
    units: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        method: Literal["standard", "min_max", "centre", "shift"] = "standard",
        *,
        skip_binary: bool = False,
        jointly: bool = False,
    ) -> "Scaling":
        """Fit z-score scaling (population standard deviation), min-max scaling, or subtraction of the mean or minimum.

        `skip_binary` skips columns whose values are exactly {0, 1}. `jointly` fits a single scale across all columns.
        """
        offset_expr, scale_expr = {
            "standard": (
                "avg(value)",
                "if(max(value) > min(value), stddev_pop(value), 0)",
            ),
            "min_max": ("min(value)", "max(value) - min(value)"),
            "centre": ("avg(value)", "1D"),
            "shift": ("min(value)", "1D"),
        }[method]
        is_binary_expr = "bool_and(value IN (0, 1)) AND max(value) > min(value)"
        group_key = F.lit(None) if jointly else F.col("column_name")
        summary = (
            melt(df, columns)
            .groupBy(group_key)
            .agg(*map(F.expr, (offset_expr, scale_expr, is_binary_expr)))
        )
        offsets, scales = {}, {}
        for name, offset, scale, is_binary in collect_bounded(
            summary, len(columns), "columns"
        ):
            if not (skip_binary and is_binary):
                for column in columns if jointly else [name]:
                    offsets[column], scales[column] = offset or 0.0, scale or 0.0
        return cls(offsets, scales)

    def transform(self, df: DataFrame) -> DataFrame:
        def build_scaling_expr(name: str, offset: float, scale: float) -> str:
            return (
                f"({sql_name(name)} - {sql_value(offset)}) / {sql_value(scale)}"
                if scale
                else "0D"
            )

        return _project(
            df,
            {
                name: build_scaling_expr(name, offset, self.units[name])
                for name, offset in self.origins.items()
            },
        )


@dataclass(frozen=True)
class Dropping:
    """Drops the given columns."""

    columns: list[str]

    def transform(self, df: DataFrame) -> DataFrame:
        return _project(df, {}, self.columns)


Step = Flags | Imputation | Indicators | Scaling | Dropping
STEP_TYPES = {step_type.__name__: step_type for step_type in Step.__args__}


@dataclass(frozen=True)
class Preparation:
    """A pipeline of fitted preprocessing steps, applied in order."""

    steps: tuple[Step, ...] = ()

    def then(self, step: Step) -> "Preparation":
        return Preparation((*self.steps, step))

    def transform(self, df: DataFrame) -> DataFrame:
        for step in self.steps:
            df = step.transform(df)
        return df

    def save(self, spark: SparkSession, path: str) -> None:
        save_document(
            spark, [[type(step).__name__, asdict(step)] for step in self.steps], path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        return cls(
            tuple(
                STEP_TYPES[type_name](**params)
                for type_name, params in load_document(spark, path)
            )
        )


def align_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select exactly `keep` and the training `columns` by name, filling absent columns (e.g. indicators) with 0."""
    return df.selectExpr(
        *[
            sql_name(c) if c in df.columns else f"0 AS {sql_name(c)}"
            for c in [*keep, *columns]
        ]
    )


def with_group_medians(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add `<column>_median`, the exact median of the row's group in `train_df`, for imputing missing values."""
    long_df = train_df.unpivot(
        list(by), list(columns), "column_name", "value"
    ).withColumn("value", nan_to_null("value"))
    medians = quantiles(long_df, "value", {"median": 0.5}, [*by, "column_name"])
    wide_df = medians.groupBy(*by).agg(
        *[
            F.max(F.when(F.col("column_name") == name, F.col("median"))).alias(
                f"{name}_median"
            )
            for name in columns
        ]
    )
    return lookup_join(df, wide_df, by)
