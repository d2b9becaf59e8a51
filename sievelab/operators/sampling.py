"""Deterministic samples, splits and folds. A row's assignment depends on its key and the seed, not on partitioning."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievelab.functions.hashing import (
    DEFAULT_SEED,
    digest_to_fraction,
    seeded_digest,
    seeded_uniform,
)
from sievelab.operators.blocks import to_matrix
from sievelab.operators.joins import lookup_join, with_global_summary
from sievelab.operators.ordering import top_k, with_position
from sievelab.operators.quantiles import quantiles
from sievelab.runtime import checkpoint, checkpoint_to_parquet, get_target_parallelism

TRAIN_VALIDATION_TEST = {"train": 8, "validation": 1, "test": 1}
MOST_ROWS_MERGED = 500_000
_CHUNKS_PER_TASK = 8


def random_split(
    key: str, weights: Mapping[str, int], seed: int = DEFAULT_SEED
) -> Column:
    """Return each row's split name, with split sizes approximately proportional to the integer `weights`."""
    total = sum(weights.values())
    names = list(weights)
    rand = seeded_uniform(key, seed=seed)
    cases = [
        F.when(rand < bound / total, name)
        for name, bound in zip(names[:-1], accumulate(weights.values()))
    ]
    return F.coalesce(*cases, F.lit(names[-1]))


def random_fold(key: str, folds: int, seed: int | str = DEFAULT_SEED) -> Column:
    """Return each row's zero-based fold number. Use a different seed from any split of the same rows."""
    return F.floor(folds * seeded_uniform(key, seed=seed)).cast("int")


def _prefilter_sample(df: DataFrame, rand: Column, n: int) -> DataFrame:
    """Return a superset of the `n` rows with the lowest uniform random value `rand`.

    A top-n sends n rows from every partition to one task. If that would be too many, a threshold on `rand` first
    reduces the table to about 2n rows.
    """
    if df.rdd.getNumPartitions() * n <= MOST_ROWS_MERGED:
        return df
    candidates_df = checkpoint(df.filter(rand * df.count() < 2 * n + 100))
    return candidates_df if candidates_df.count() >= n else df


def sample_n(
    df: DataFrame, key: str, n: int, seed: int | str = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly `n` rows without replacement, or all if there are fewer. `place` is the rank in the sample."""
    hashed_df = df.withColumn("_digest", seeded_digest(key, seed=seed))
    return top_k(
        _prefilter_sample(hashed_df, digest_to_fraction("_digest"), n),
        ["_digest", key],
        n,
    ).drop("_digest")


def sample_vectors(
    df: DataFrame, vector: str, n: int, seed: int = DEFAULT_SEED
) -> np.ndarray:
    """Collect up to `n` random vectors as a matrix to initialise a model. Sampling hashes all columns of `df`."""
    rand = F.xxhash64(F.lit(seed), *df.columns) / 2.0**64 + 0.5
    sample = (
        _prefilter_sample(df, rand, n)
        .orderBy(rand)
        .limit(n)
        .select(vector)
        .toArrow()
        .column(0)
    )
    return (
        to_matrix(sample.combine_chunks()).astype(float) if len(sample) else np.empty(0)
    )


def with_random_position(
    df: DataFrame,
    key: Sequence[str],
    *,
    by: Sequence[str] = (),
    seed: int | str = DEFAULT_SEED,
    unique: bool = True,
) -> DataFrame:
    """Add each row's `position` in a random ordering of its group, and the `group_size`.

    If `unique` is False, rows that share a key must be exact duplicates; they get adjacent positions.
    """
    hashed_df = df.withColumn("_digest", seeded_digest(*key, seed=seed))
    # Digests are uniformly distributed, so equal-width hash ranges split even the largest group evenly.
    num_tasks = get_target_parallelism(df.sparkSession)
    chunk = F.floor(digest_to_fraction("_digest") * _CHUNKS_PER_TASK * num_tasks)
    if unique:
        return with_position(hashed_df, ["_digest", *key], by=by, chunk=chunk).drop(
            "_digest"
        )
    # Duplicates share a digest and can skew a range. Breaking ties by partition ID lets them span several chunks.
    helper_cols = {
        "_origin": F.spark_partition_id(),
        "_range": chunk,
        "_digest": F.unhex("_digest"),
    }
    hashed_df = checkpoint_to_parquet(hashed_df.withColumns(helper_cols))
    is_skewed = (
        hashed_df.groupBy("_range")
        .count()
        .selectExpr(f"max(count) * {2 * num_tasks} > sum(count)")
        .first()[0]
    )
    ranked_df = with_position(
        hashed_df,
        ["_digest", "_origin"],
        by=by,
        chunk=None if is_skewed else F.col("_range"),
    )
    return ranked_df.drop("_digest", "_origin", "_range")


def stratified_split(
    df: DataFrame,
    key: Sequence[str],
    stratum: str,
    weights: Mapping[str, int],
    seed: int | str = DEFAULT_SEED,
    unique: bool = True,
) -> DataFrame:
    """Split each stratum by `weights`, adding `split_name` and the `split_position` within the stratum and split.

    Split boundaries are rounded down, and the last split gets the remainder.
    """
    total = sum(weights.values())
    bounds = [
        F.expr(f"group_size * {cum_weight} div {total}")
        for cum_weight in accumulate(weights.values(), initial=0)
    ]
    position = F.col("position")
    cases = [
        F.when(
            position < end,
            F.struct(
                F.lit(name).alias("split_name"),
                (position - start).alias("split_position"),
            ),
        )
        for name, start, end in zip(weights, bounds, bounds[1:])
    ]
    ranked_df = with_random_position(df, key, by=[stratum], seed=seed, unique=unique)
    return ranked_df.withColumn("_part", F.coalesce(*cases)).select(
        *df.columns, "_part.*"
    )


def stratified_folds(
    df: DataFrame,
    key: Sequence[str],
    stratum: str,
    folds: int,
    seed: int | str = DEFAULT_SEED,
    unique: bool = True,
) -> DataFrame:
    """Assign a zero-based `fold_no` round-robin over each stratum's randomly ordered rows.

    The output also includes `position` and `group_size`.
    """
    ranked_df = with_random_position(df, key, by=[stratum], seed=seed, unique=unique)
    return ranked_df.withColumn("fold_no", (F.col("position") % folds).cast("int"))


def with_quantile_stratum(df: DataFrame, value: str, num_strata: int = 4) -> DataFrame:
    """Add `stratum`, the index of the value's quantile bucket, for stratifying on a numeric target."""
    cuts = {f"_cut{i}": i / num_strata for i in range(1, num_strata)}
    stratum = sum((F.col(value) > F.col(cut)).cast("int") for cut in cuts)
    return (
        with_global_summary(df, quantiles(df, value, cuts))
        .withColumn("stratum", stratum)
        .drop(*cuts)
    )


def class_weights(
    df: DataFrame, label: str, weights: Mapping | None = None
) -> DataFrame:
    """Return each label's `class_weight` from `weights`, defaulting to 1 for unlisted labels.

    If `weights` is None, use balanced weights: every class has the same total weight and the mean row weight is 1.
    """
    counts = df.groupBy(label).count()
    if weights is not None:
        cases = [
            F.when(F.col(label) == value, float(weight))
            for value, weight in weights.items()
        ]
        return counts.select(
            label, F.coalesce(*cases, F.lit(1.0)).alias("class_weight")
        )
    mean_count = counts.agg(F.avg("count").alias("even_share"))
    return with_global_summary(counts, mean_count).select(
        label, F.expr("even_share / count AS class_weight")
    )


def with_class_weights(
    df: DataFrame, label: str, train_df: DataFrame | None = None
) -> DataFrame:
    """Add a `weight` column of balanced class weights, computed from `train_df` if given and from `df` otherwise."""
    return lookup_join(
        df,
        class_weights(df if train_df is None else train_df, label).toDF(
            label, "weight"
        ),
        [label],
    )
