"""Mutual information between numeric columns and a class label, estimated by k-NN instead of binning (Ross 2014).

In one dimension, both steps reduce to sorting, so no self-join is needed. A value's nearest neighbours in its class are
among the k rows before and after it, and the number of values within a radius is the difference between two ranks.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievelab.functions.expressions import literal_array
from sievelab.functions.hashing import DEFAULT_SEED, seeded_uniform
from sievelab.operators.ordering import with_running_values, with_position
from sievelab.operators.profiling import melt
from sievelab.runtime import checkpoint_to_parquet, create_small_table

_DIGAMMA_EXACT_LIMIT = 32
_INT64_MIN = np.iinfo(np.int64).min


def digamma(count: Column) -> Column:
    """Compute digamma of a positive integer, using a harmonic sum if it is small and the asymptotic series if not."""
    exact_values = accumulate(
        (1 / n for n in range(1, _DIGAMMA_EXACT_LIMIT)), initial=-float(np.euler_gamma)
    )
    series = (
        F.log(count)
        - 0.5 / count
        - F.pow(count, -2) / 12
        + F.pow(count, -4) / 120
        - F.pow(count, -6) / 252
    )
    return F.when(
        count <= _DIGAMMA_EXACT_LIMIT,
        F.get(literal_array(exact_values), (count - 1).cast("int")),
    ).otherwise(series)


def _to_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Map the bit patterns of doubles to integers with the same sort order. The same mapping converts them back."""
    return np.where(bits < 0, _INT64_MIN - bits, bits)


def exclusive_upper_bounds(values: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each value, binary search for the smallest double x >= value with x - value >= radius in floating point.

    Rounding makes value + radius unsafe: the neighbour that defines the radius is on the boundary and must be excluded.
    """
    low = _to_sortable_bits(values.view(np.int64))
    high = np.full(len(values), np.inf).view(np.int64)
    while (low < high).any():
        middle = (low >> 1) + (high >> 1) + (low & high & 1)
        with np.errstate(over="ignore"):
            is_outside = _to_sortable_bits(middle).view(float) - values >= radii
        low = np.where(is_outside, low, middle + 1)
        high = np.where(is_outside, middle, high)
    return _to_sortable_bits(high).view(float)


def _with_knn_radii(long_df: DataFrame, k: int, chunk_size: int) -> DataFrame:
    """Add `class_size` and `radius`, the distance to the k-th neighbour in the class (or the farthest, if fewer).

    Single-row classes are dropped. Each sorted class is split into chunks that overlap by k rows, so a large class is
    spread across many tasks.
    """
    ranked_df = with_position(
        long_df, ["value", "key"], by=["column_name", "label"]
    ).filter("group_size > 1")
    chunk_expr = f"explode(sequence(greatest(position - {k}, 0) div {chunk_size}, (position + {k}) div {chunk_size}))"
    window = Window.partitionBy("column_name", "label", "chunk").orderBy("position")
    neighbours = [
        F.lag("value", offset).over(window) for offset in range(-k, k + 1) if offset
    ]
    distances = F.sort_array(
        F.array(
            *[
                F.coalesce(F.abs(other - F.col("value")), F.lit(np.inf))
                for other in neighbours
            ]
        )
    )
    radius = F.element_at(
        distances, F.least(F.lit(k), F.col("group_size") - 1).cast("int")
    )
    chunked_df = ranked_df.withColumn("chunk", F.expr(chunk_expr)).withColumn(
        "radius", radius
    )
    deduplicated_df = chunked_df.filter(f"chunk = position div {chunk_size}")
    return deduplicated_df.select(
        "column_name",
        "key",
        "label",
        "value",
        F.col("group_size").alias("class_size"),
        "radius",
    )


def _range_counts(long_df: DataFrame) -> DataFrame:
    """Per `column_name` and `key`, count the row itself and the other values strictly between its `low` and `high`.

    The bounds are sorted together with the values, so a running count of the values gives each bound's rank.
    """
    sides = {"high": -1, "value": 0, "low": 1}
    event_structs = [
        F.struct(F.col(name).alias("at"), F.lit(side).alias("side"))
        for name, side in sides.items()
    ]
    events_df = long_df.select("column_name", "key", F.inline(F.array(*event_structs)))
    ranked_df = with_running_values(
        events_df,
        ["at", "side", "key"],
        by=["column_name"],
        sums={"rank": F.expr("int(side = 0)")},
    )
    bounds_by_key = ranked_df.filter("side != 0").groupBy("column_name", "key")
    return bounds_by_key.agg(F.expr("greatest(-sum(side * rank), 1) AS count"))


def knn_mutual_information(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    label: str,
    k: int = 3,
    *,
    jitter: float = 2.0**-14,
    seed: int = DEFAULT_SEED,
    chunk_size: int = 2**16,
) -> DataFrame:
    """Estimate `mutual_info` with the label, in nats, for each `column_name`.

    A value's radius is the distance to the k-th nearest neighbour in its class; fewer values from other classes within
    that radius mean higher mutual information. The result is 0 if the estimate is negative or there are fewer than two
    classes. Ties are broken by adding noise of up to `jitter`, derived from the unique `key`. Missing values, null
    labels and single-row classes are excluded.
    """

    @F.arrow_udf("double")
    def upper_bound_udf(values: pa.Array, radii: pa.Array) -> pa.Array:
        return pa.array(exclusive_upper_bounds(values.to_numpy(), radii.to_numpy()))

    row_struct = F.struct(
        F.col(key).alias("key"),
        F.col(label).alias("label"),
        seeded_uniform(key, seed=seed).alias("draw"),
    )
    long_df = melt(
        df.filter(F.isnotnull(label)).withColumn("_row", row_struct), columns, ["_row"]
    ).filter("value IS NOT NULL")
    jittered_value = (F.col("value") + F.col("_row.draw") * jitter).alias("value")
    long_df = _with_knn_radii(
        long_df.select("column_name", "_row.key", "_row.label", jittered_value),
        k,
        chunk_size,
    )
    bounds = {
        "low": -upper_bound_udf(-F.col("value"), "radius"),
        "high": upper_bound_udf("value", "radius"),
    }
    long_df = checkpoint_to_parquet(long_df.withColumns(bounds))

    class_size = F.col("class_size")
    by_column = long_df.groupBy("column_name")
    max_mi = digamma(F.count("*")) + F.avg(
        digamma(F.least(F.lit(k), class_size - 1)) - digamma(class_size)
    )
    max_mi_df = by_column.agg(
        F.when(F.min("label") != F.max("label"), max_mi).alias("ceiling")
    )
    count_term_df = (
        _range_counts(long_df)
        .groupBy("column_name")
        .agg(F.avg(digamma(F.col("count"))).alias("crowding"))
    )
    columns_df = create_small_table(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    estimates_df = columns_df.join(
        max_mi_df.join(count_term_df, "column_name"), "column_name", "left"
    )
    return estimates_df.selectExpr(
        "column_name", "greatest(ceiling - crowding, 0D) AS mutual_info"
    )
