"""Arithmetic on `array<double>` columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sievelab.functions.expressions import ColumnOrName, as_column, bind_once, sql_name

_MAX_UNROLLED_WIDTH = 64


def assemble_vector(columns: Sequence[str]) -> Column:
    """Combine the named columns into one `array<double>` column."""
    return F.expr(
        f"cast(array({', '.join(f'double({sql_name(name)})' for name in columns)}) AS array<double>)"
    )


def total(vector: ColumnOrName) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def mean(vector: ColumnOrName) -> Column:
    return F.try_divide(total(vector), F.size(vector))


def deviation(vector: ColumnOrName) -> Column:
    """Return the population standard deviation of a vector's elements."""

    def compute_stddev(values: Column, avg: Column) -> Column:
        sum_of_squares = F.aggregate(
            values, F.lit(0.0), lambda acc, x: acc + (x - avg) * (x - avg)
        )
        return F.sqrt(F.try_divide(sum_of_squares, F.size(values)))

    return bind_once(
        vector,
        lambda values: bind_once(mean(values), lambda avg: compute_stddev(values, avg)),
    )


def scale(vector: ColumnOrName, factor: Column | float) -> Column:
    return F.transform(vector, lambda value: value * factor)


def subtract(left: ColumnOrName, right: ColumnOrName) -> Column:
    return F.zip_with(left, right, lambda a, b: a - b)


def multiply(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the element-wise product."""
    return F.zip_with(left, right, lambda a, b: a * b)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    return total(multiply(left, right))


def fixed_width_dot(left: str, right: str, width: int) -> Column:
    """Return the dot product of two named vectors of known width. Short vectors are unrolled to enable codegen."""
    if not 0 < width <= _MAX_UNROLLED_WIDTH:
        return dot(left, right)
    return F.expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(width)))


def distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Euclidean distance."""
    return F.sqrt(total(F.zip_with(left, right, lambda a, b: (a - b) * (a - b))))


def interpolate(
    start: ColumnOrName, end: ColumnOrName, fraction: ColumnOrName
) -> Column:
    """Linearly interpolate from `start` to `end` by `fraction`."""
    return F.zip_with(start, end, lambda a, b: a + as_column(fraction) * (b - a))


def fractional_change(series: ColumnOrName) -> Column:
    """Return `(x - mean) / mean` for each sample in the series, or null if the mean is 0."""
    return bind_once(
        mean(series),
        lambda avg: F.when(avg != 0, F.transform(series, lambda x: (x - avg) / avg)),
    )


def sum_by_phase(series: ColumnOrName, period: int) -> Column:
    """Sum samples grouped by index modulo `period`, returning an array of `period` sums."""

    def sum_phase(values: Column, phase: Column) -> Column:
        indices = F.sequence(
            phase, F.greatest(F.size(values) - 1, phase), F.lit(period)
        )
        return F.aggregate(indices, F.lit(0.0), lambda acc, i: acc + F.get(values, i))

    phases = F.sequence(F.lit(0), F.lit(period - 1))
    return bind_once(
        series,
        lambda values: F.transform(phases, lambda phase: sum_phase(values, phase)),
    )


def sum_by_block(series: ColumnOrName, block_size: int) -> Column:
    """Sum each consecutive block of `block_size` samples."""

    def sum_blocks(values: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(block_size)
        )
        return F.transform(
            starts, lambda start: total(F.slice(values, start, block_size))
        )

    return bind_once(series, sum_blocks)


def two_way_interactions(vector: ColumnOrName) -> Column:
    """Append the products of all ordered pairs of elements to the vector: [2, 3] becomes [2, 3, 4, 6, 6, 9]."""
    return bind_once(
        vector,
        lambda values: F.concat(
            values, F.flatten(F.transform(values, lambda a: scale(values, a)))
        ),
    )
