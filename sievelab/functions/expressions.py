"""Helpers for building expressions that are cheap to plan and to evaluate."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def bind_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` or its lambdas reference it."""
    return F.transform(F.array(value), func)[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap `value` as a select expression that downstream filters reference instead of recomputing.

    Predicate pushdown inlines a projected expression into every filter on it, which multiplies the cost of parsing.
    The optimiser does not inline the output of a generator.
    """
    return F.explode(F.array(value))


def sql_name(name: str) -> str:
    """Quote a column name as a SQL identifier. Wide projections are built as SQL strings, which plan much faster."""
    return "`" + name.replace("`", "``") + "`"


def sql_value(value: str | float | None) -> str:
    """Format a Python scalar as a lossless SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def literal_array(values: Iterable[str | float | None]) -> Column:
    """Build an array literal with a single `expr` call, regardless of its length."""
    return F.expr(f"array({', '.join(map(sql_value, values))})")
