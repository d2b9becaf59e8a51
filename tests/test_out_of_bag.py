"""Tests for forests with hash-based bootstrap sampling against in-memory reference trees and metrics."""

import numpy as np
import pandas as pd
import pytest

from sievelab.operators import bagging
from sievelab.operators.bagging import BaggedForest, ForestConfig
from sievelab.operators.out_of_bag import OutOfBag
from sievelab.plans import passengers
from sievelab.runtime import checkpoint_to_parquet, create_small_table
from tests.support import to_pandas, read_report, rows, write_table


def make_examples_df(spark, features: np.ndarray, labels: np.ndarray):
    records = zip(
        range(len(labels)), labels.astype(float), features.astype(float).tolist()
    )
    return checkpoint_to_parquet(
        create_small_table(
            spark, records, "id bigint, label double, features array<double>"
        )
    )


def bootstrap_counts(df, config: ForestConfig) -> np.ndarray:
    hashes = to_pandas(
        df.selectExpr("id", "xxhash64(id) AS hash"), "id"
    ).hash.to_numpy()
    return np.array([config.draws(hashes, tree) for tree in range(config.trees)])


def reference_tree_predictions(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a regression tree to the bootstrap sample by exhaustive split search and predict every row."""

    def squared_error(mask: np.ndarray) -> float:
        return (
            weights[mask]
            @ (labels[mask] - np.average(labels[mask], weights=weights[mask])) ** 2
        )

    splits = [
        column <= value
        for column in features.T
        for value in np.unique(column[weights > 0])[:-1]
    ]
    predictions = np.full(len(labels), np.average(labels, weights=weights))
    if depth and splits:
        left = min(splits, key=lambda mask: squared_error(mask) + squared_error(~mask))
        for mask in (left, ~left):
            predictions[mask] = reference_tree_predictions(
                features[mask], labels[mask], weights[mask], depth - 1
            )
    return predictions


def test_bootstrap_samples_are_drawn_independently_with_replacement():
    counts = np.array(
        [ForestConfig().draws(np.arange(50_000) * 7_919, tree) for tree in range(6)]
    )
    assert np.bincount(counts.ravel())[:4] / counts.size == pytest.approx(
        np.exp(-1) / np.array([1, 1, 2, 6]), abs=0.005
    )
    assert np.corrcoef(counts) == pytest.approx(np.eye(6), abs=0.02)


def test_predictions_and_oob_curve_match_reference_regardless_of_partitioning(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(bagging, "_SUMS_PER_TASK", 2_000)
    rng = np.random.default_rng(0)
    features = rng.integers(4, size=(900, 3))
    labels = 2_000 + features[:, 0] * features[:, 1] + rng.standard_normal(900)
    df = make_examples_df(spark, features, labels)
    config = ForestConfig(trees=5, depth=3, tried=3)
    forest = BaggedForest.fit(df, "id", config)
    bag_counts = bootstrap_counts(df, config)
    tree_predictions = np.array(
        [
            reference_tree_predictions(features, labels, counts, 3)
            for counts in bag_counts
        ]
    )
    actual = to_pandas(df.select("id", forest.prediction().alias("year")), "id").year
    assert actual.to_numpy() == pytest.approx(tree_predictions.mean(axis=0), abs=1e-9)

    curve = to_pandas(
        OutOfBag.of(forest, df, "id", block_size=200).error_curve(), "tree_count"
    )
    oob_counts = (bag_counts == 0).cumsum(axis=0)
    oob_sums = (tree_predictions * (bag_counts == 0)).cumsum(axis=0)
    errors = (
        np.ma.masked_where(
            oob_counts == 0, oob_sums / np.maximum(oob_counts, 1) - labels
        )
        ** 2
    )
    assert curve.scored.tolist() == errors.count(axis=1).tolist()
    assert curve.oob_error.tolist() == pytest.approx(errors.mean(axis=1).tolist())


def test_oob_error_excludes_in_bag_predictions(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(3, size=150)
    df = make_examples_df(spark, rng.random((150, 6)), labels)
    forest = BaggedForest.fit(
        df, "id", ForestConfig(trees=40, depth=9, classes=3, tried=6)
    )
    assert (
        to_pandas(df.select("id", forest.prediction().alias("class")), "id")["class"]
        == labels
    ).mean() > 0.97
    assert OutOfBag.of(forest, df, "id").summary().first().oob_error > 0.55


def test_oob_summary_and_importances_for_two_decision_stumps(spark):
    # The label equals the first feature. One stump splits on it, the other always predicts 1; both ignore the second.
    features = np.column_stack([np.arange(4_000) % 2, np.arange(4_000) % 3 % 2])
    df = make_examples_df(spark, features, features[:, 0])
    config = ForestConfig(trees=2, depth=1, classes=2)
    leaves = np.array([[[1, 0], [0, 1]], [[0, 1], [0, 1]]])
    nodes = np.zeros((2, 2), int)
    forest = BaggedForest(
        config,
        [np.array([0.5])] * 2,
        nodes,
        nodes,
        leaves,
        np.array([[3.0, 0], [0, 0]]),
    )
    oob, (oob_for_split, oob_for_constant) = (
        OutOfBag.of(forest, df, "id"),
        bootstrap_counts(df, config) == 0,
    )
    # A class 0 row that is out-of-bag for both stumps gets a tied vote, which resolves to class 0.
    misclassified = oob_for_constant & ~oob_for_split & (features[:, 0] == 0)
    expected_summary = (
        np.mean([oob_for_split, oob_for_constant]),
        misclassified.sum() / (oob_for_split | oob_for_constant).sum(),
    )
    assert tuple(oob.summary().first()) == pytest.approx(expected_summary)
    # Permuting the first feature halves the splitting stump's accuracy and does not affect the constant stump.
    expected_stats = pytest.approx(0.25, abs=0.02), pytest.approx(
        0.25 / 2**0.5, abs=0.02
    )
    assert rows(oob.importances(["telling", "idle"])) == [
        ("idle", 0.0, 0.0, 0.0, 2),
        ("telling", *expected_stats, 1.0, 1),
    ]


def test_passenger_oob_importance_ranks_sex_first(spark, data, output):
    actual = to_pandas(passengers.passenger_out_of_bag(spark, data, output), "place")
    assert (
        actual.feature_name[0] == "sex"
        and actual.importance[0] > 0.1
        and actual.importance.is_monotonic_decreasing
    )
    assert (
        actual.oob_share.between(0.35, 0.39).all()
        and actual.oob_error.between(0.2, 0.3).all()
    )
    assert sum(
        float(row["impurity_importance"]) for row in read_report(output)
    ) == pytest.approx(1)
