"""Scalar arithmetic, indicator flags, binning and value mapping."""

import math
from collections.abc import Mapping, Sequence
from itertools import chain, pairwise
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from sievelab.functions.expressions import ColumnOrName, as_column, sql_name

MARGIN_LIMIT = 20.0


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values, and false for infinities and NaN (which Spark sorts above infinity)."""
    return F.abs(value) < math.inf


def all_finite(columns: Sequence[str]) -> Column:
    """Build a predicate that matches rows in which all of `columns` are finite."""
    return F.expr(
        " AND ".join(
            f"abs(double({sql_name(name)})) < double('inf')" for name in columns
        )
    )


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), as_column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def null_to_false(condition: ColumnOrName) -> Column:
    """Replace null with false in a boolean column."""
    return F.coalesce(condition, F.lit(False))


def flag(condition: ColumnOrName) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return null_to_false(condition).cast("int")


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def logistic(margin: ColumnOrName) -> Column:
    """Apply the logistic function to a margin clipped to +/- 20, so the probability is never exactly 0 or 1."""
    margin = as_column(margin)
    clipped = F.when(margin > MARGIN_LIMIT, MARGIN_LIMIT).when(
        margin < -MARGIN_LIMIT, -MARGIN_LIMIT
    )
    return 1.0 / (1.0 + F.exp(-clipped.otherwise(margin)))


def to_polar(x: ColumnOrName, y: ColumnOrName) -> dict[str, Column]:
    """Convert a point to `radius` and `angle`, with the angle as a fraction of a full turn in [0, 1).

    The angle is null for a near-zero radius, where it would be dominated by numerical noise.
    """
    x, y = as_column(x), as_column(y)
    radius = F.hypot(x, y)
    angle = F.pmod(F.atan2(-x, -y) + math.pi / 2, F.lit(math.tau)) / math.tau
    return {"radius": radius, "angle": F.when(radius >= 1e-9, angle)}


def bin_values(
    value: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence,
    closed: Literal["left", "right"] = "right",
) -> Column:
    """Return the label of the bin between consecutive `edges` that contains the value, or null if out of range."""
    value = as_column(value)
    in_bin = {
        "left": lambda low, high: (value >= low) & (value < high),
        "right": lambda low, high: (value > low) & (value <= high),
    }[closed]
    return F.coalesce(
        *[
            F.when(in_bin(*bounds), label)
            for bounds, label in zip(pairwise(edges), labels, strict=True)
        ]
    )


def equal_width_bin(
    value: ColumnOrName, low: ColumnOrName, high: ColumnOrName, num_bins: int
) -> Column:
    """Return the zero-based index of the value's bin between `low` and `high`. The last bin includes `high`."""
    value = as_column(value)
    low = as_column(low)
    high = as_column(high)
    bin_index = F.least(
        F.floor(num_bins * (value - low) / (high - low)), F.lit(num_bins - 1)
    )
    return F.when(high > low, bin_index).otherwise(0).cast("int")


def recode(value: ColumnOrName, mapping: Mapping, strict: bool = True) -> Column:
    """Map values through `mapping`, preserving nulls. An unmapped value fails the job if `strict`, else is null."""
    value = as_column(value)
    mapped = F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items()))), value
    )
    if not strict:
        return mapped
    error_msg = F.concat(
        F.lit("Unknown code '"),
        value.cast("string"),
        F.lit(f"'; expected one of {list(mapping)}"),
    )
    return F.when(value.isNotNull(), F.coalesce(mapped, F.raise_error(error_msg)))
