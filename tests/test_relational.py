"""Tests for ordering, joins, cleaning and sampling on skewed data, where one group spans many partitions."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sievelab.operators import cleaning, joins, ordering, sampling
from sievelab.runtime import create_small_table
from tests.support import to_pandas, rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return 600 rows, two thirds sharing one hot key, with some null keys and a long run of nulls in `value`."""
    return spark.range(600, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 2 = 0 THEN string(id % 10) END AS key",
        "if(id BETWEEN 150 AND 420 OR id % 7 = 0, NULL, id * 37 % 101) AS value",
    )


@pytest.mark.parametrize("known_chunks", [False, True])
def test_running_values_match_window_functions(skewed, known_chunks):
    chunk = F.expr("id div 50") if known_chunks else None
    actual_df = ordering.with_running_values(
        skewed,
        ["id"],
        by=["key"],
        sums={"sum": "value"},
        previous={"was": "value"},
        chunk=chunk,
    )
    window_spec = "PARTITION BY key ORDER BY id"
    expected_df = skewed.selectExpr(
        "*",
        f"coalesce(sum(value) OVER ({window_spec}), 0)",
        "sum(value) OVER (PARTITION BY key)",
        f"lag(value) IGNORE NULLS OVER ({window_spec})",
    )
    assert rows(actual_df) == rows(expected_df)


def test_range_partitioning_splits_hot_key_across_chunks(skewed):
    chunk_sizes = to_pandas(
        ordering.partition_by_range(skewed, ["key", "id"]).groupBy("_chunk").count()
    )
    assert chunk_sizes["count"].max() < 150


def test_positions_are_contiguous(skewed):
    indexed_pdf = to_pandas(
        ordering.with_position(skewed.where("id % 4 > 0"), ["id"]), "id"
    )
    assert list(indexed_pdf.position) == list(range(450))
    assert set(indexed_pdf.group_size) == {450}


def test_lag_difference_top_k_and_deduplication(spark):
    df = create_small_table(
        spark,
        [(1, "a", 5), (2, "a", 2), (3, "b", 5), (4, "a", 9)],
        "id int, key string, value int",
    )
    assert [
        row[-1] for row in rows(ordering.with_lag_difference(df, ["id"], "value"))
    ] == [None, 3, 3, 4]
    sort_order = [F.desc("value"), "id"]
    assert rows(ordering.top_k(df, sort_order, 2).select("place", "id")) == [
        (1, 4),
        (2, 1),
    ]
    assert rows(ordering.top_k(df, sort_order, 1, by=["key"]).select("id")) == [
        (3,),
        (4,),
    ]
    assert rows(cleaning.latest_per_key(df, ["key"], ["id"]).select("id")) == [
        (3,),
        (4,),
    ]
    assert rows(cleaning.find_duplicates(df, ["value"]).select("id")) == [(1,), (3,)]


def test_lookup_join_on_aggregate_uses_aqe_skew_join(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    joined_df = joins.lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_joins_match_null_keys_and_fill_unmatched_rows(spark):
    facts_df = create_small_table(spark, [("a",), ("b",), (None,)], "key string")
    lookup_df = create_small_table(
        spark, [("a", "one"), (None, "none")], "key string, name string"
    )
    joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], defaults={"name": "?"})
    assert rows(joined_df) == [(None, "none"), ("a", "one"), ("b", "?")]
    flagged_df = joins.existence_join(
        facts_df, lookup_df.union(lookup_df), ["key"], "known"
    )
    assert rows(flagged_df) == [(None, True), ("a", True), ("b", False)]


def test_remap_aliases_picks_smallest_target_and_is_not_transitive(spark):
    aliases_df = create_small_table(
        spark, [(1, 3), (1, 2), (2, 9)], "wrong_id bigint, right_id bigint"
    )
    ids_df = create_small_table(spark, [(1,), (1,), (2,), (5,)], "id bigint")
    assert rows(joins.remap_aliases(ids_df, aliases_df, "id")) == [
        (2,),
        (2,),
        (5,),
        (9,),
    ]


def test_interval_join_matches_brute_force_search(spark):
    rng = np.random.default_rng(1)
    base_time = datetime(2023, 3, 11)
    starts = [
        base_time + timedelta(seconds=int(second))
        for second in rng.integers(0, 250_000, 12)
    ]
    durations = [0, 30, 59, 3_600, 90_000, -600, *rng.integers(0, 9_000, 6).tolist()]
    intervals = [
        (i % 2, start, start + timedelta(seconds=durations[i]))
        for i, start in enumerate(starts)
    ]
    intervals.append(
        (0, base_time + timedelta(minutes=59), base_time + timedelta(minutes=60))
    )
    readings = [
        (site, base_time + timedelta(minutes=minute))
        for site in range(3)
        for minute in range(5_000)
    ]
    offsets = [
        timedelta(microseconds=micros) for micros in (-15_000_000, -1, 0, 1, 15_000_000)
    ]
    readings += [
        (site, bound + offset)
        for site, *bounds in intervals
        for bound in bounds
        for offset in offsets
    ]
    readings.sort()
    flagged_df = joins.interval_join(
        create_small_table(spark, readings, "site int, read_at timestamp_ntz"),
        create_small_table(
            spark, intervals, "site int, starts timestamp_ntz, ends timestamp_ntz"
        ),
        ["site"],
        "read_at",
        {"inside": ("starts", "ends")},
    )
    expected = [
        (
            site,
            ts,
            any(key == site and start <= ts <= end for key, start, end in intervals),
        )
        for site, ts in readings
    ]
    assert rows(flagged_df) == expected


def test_sentinel_and_missing_value_handling(spark):
    df = create_small_table(
        spark,
        [(1, -1.0, "null"), (2, float("nan"), "a"), (3, 2.0, "b")],
        "id int, n double, s string",
    )
    cleaned_df = cleaning.nullify_sentinels(df, {"n": [-1], "s": ["null"]})
    assert rows(cleaning.filter_missing(cleaned_df, ["n", "s"]).select("id")) == [(3,)]
    assert rows(
        cleaning.filter_missing(cleaned_df, ["n", "s"], "all", keep_gaps=True).select(
            "id"
        )
    ) == [(1,)]
    assert (
        cleaning.numeric_columns(df, without=["id"]),
        cleaning.string_columns(df),
    ) == (["n"], ["s"])


def test_stratified_split_has_exact_proportions_regardless_of_partitioning(skewed):
    def split(df):
        return to_pandas(
            sampling.stratified_split(df, ["id"], "key", {"test": 3, "train": 7}), "id"
        )

    split_pdf = split(skewed)
    pd.testing.assert_frame_equal(split_pdf, split(skewed.repartition(3, "value")))
    for _, stratum in split_pdf.groupby("key", dropna=False):
        assert (stratum.split_name == "test").sum() == 3 * len(stratum) // 10
        train_pdf = stratum[stratum.split_name == "train"]
        assert sorted(train_pdf.split_position) == list(range(len(train_pdf)))


def test_folds_strata_samples_and_class_weights(skewed):
    folds_pdf = to_pandas(
        sampling.stratified_folds(skewed, ["id"], "key", 4).where("key = 'hot'")
    )
    assert folds_pdf.fold_no.value_counts().tolist() == [100] * 4
    assert (
        to_pandas(sampling.with_quantile_stratum(skewed, "id"))
        .stratum.value_counts()
        .tolist()
        == [150] * 4
    )
    sample = rows(sampling.sample_n(skewed, "id", 25))
    assert len(sample) == 25 and sample == rows(
        sampling.sample_n(skewed.repartition(2), "id", 25)
    )
    labels_df = skewed.selectExpr("id < 100 AS label")
    assert rows(sampling.class_weights(labels_df, "label")) == [
        (False, 0.6),
        (True, 3.0),
    ]


def test_prefiltering_large_table_does_not_change_sample(skewed, monkeypatch):
    expected = rows(sampling.sample_n(skewed, "id", 25))
    monkeypatch.setattr(sampling, "MOST_ROWS_MERGED", 0)
    assert rows(sampling.sample_n(skewed, "id", 25)) == expected
    assert sampling.sample_n(skewed, "id", 700).count() == 600


def test_stratified_split_of_duplicate_rows_is_independent_of_partitioning(skewed):
    def split(df):
        return rows(
            sampling.stratified_split(
                df, ["value"], "key", {"test": 1, "train": 1}, unique=False
            )
        )

    split_rows = split(skewed.drop("id"))
    assert split_rows == split(skewed.drop("id").repartition(7))
    assert (
        sum(
            key == "hot" and split_name == "test"
            for key, _, split_name, _ in split_rows
        )
        == 200
    )
