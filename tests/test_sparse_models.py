"""Tests for the L1-regularized click model and high-dimensional PCA against dense reference implementations."""

import numpy as np
import pandas as pd
import pytest

from sievelab.operators import indicator_fit
from sievelab.operators.indicator_solvers import Ridge
from sievelab.operators.sparse_logistic import OneHotModel
from sievelab.operators.wide_components import wide_pca
from sievelab.plans import clicks
from sievelab.runtime import create_small_table
from tests.support import (
    to_pandas,
    principal_axes,
    read_numeric_lines,
    reference_lasso,
    read_report,
    rows,
    write_table,
)

LOG_SCHEMA = "line_id bigint, raw_line string"


def test_sharded_and_unsharded_weights_match_reference_objective_and_sparsity(spark):
    rng = np.random.default_rng(3)
    fields = np.column_stack(
        [rng.integers(3, size=600), rng.zipf(2, 600), rng.integers(2, size=600)]
    )
    labels = (rng.random(600) < 0.2 + 0.5 * (fields[:, 0] == 1)).astype(int)
    records = zip(range(600), labels.tolist(), fields.astype(str).tolist())
    df = create_small_table(
        spark, records, "id long, label int, fields array<string>"
    ).repartition(2)
    for storage_options in ({}, {"vector_limit": 0, "shard_size": 4}):
        model = OneHotModel.fit_sparse(df, 0.02, tolerance=0.01, **storage_options)
        weights_pdf = to_pandas(model.weights, "field_no", "field_text")
        design_matrix = (
            fields.astype(str)[:, weights_pdf.field_no]
            == weights_pdf.field_text.to_numpy(str)
        ) * 1.0

        def compute_objective(intercept: float, *coefs: float) -> float:
            margins = design_matrix @ coefs + intercept
            return (
                np.mean(np.logaddexp(0, margins) - labels * margins)
                + 0.02 * np.abs(coefs).sum()
            )

        expected = reference_lasso(design_matrix, labels, 0.02 * 600)
        assert compute_objective(model.intercept, *weights_pdf.weight) == pytest.approx(
            compute_objective(*expected), abs=2e-6
        )
        assert (weights_pdf.weight != 0).tolist() == (
            expected[1:] != 0
        ).tolist() and 0 < np.count_nonzero(expected) < 5


def test_sparse_click_model_satisfies_optimality_conditions(spark, data, output):
    weights_pdf = (
        to_pandas(clicks.click_model_sparse(spark, data, output))
        .set_index(["field_no", "field_text"])
        .sort_index()
    )
    train_df = clicks.split_impressions(clicks.load_log(spark, data)).where(
        "split_name = 'train'"
    )
    train_pdf = to_pandas(train_df, "line_id")
    entries = [
        (row, *feature)
        for row, fields in enumerate(train_pdf.fields)
        for feature in enumerate(["", *fields], -1)
    ]
    entries = pd.DataFrame(entries, columns=["row", *weights_pdf.index.names]).join(
        weights_pdf.weight, on=weights_pdf.index.names
    )
    probabilities = 1 / (1 + np.exp(-entries.groupby("row").weight.sum()))
    residuals = entries.row.map(probabilities - train_pdf.label).groupby(
        [entries.field_no, entries.field_text]
    )
    gradient = residuals.sum() / len(train_pdf)
    is_active = weights_pdf.weight != 0
    assert (
        weights_pdf.index.equals(gradient.index)
        and weights_pdf.impressions.tolist() == residuals.size().tolist()
    )
    expected_gradient = (
        -1e-3
        * np.sign(weights_pdf.weight)
        * (weights_pdf.index.get_level_values("field_no") >= 0)
    )
    assert (gradient - expected_gradient)[is_active].abs().max() < 1e-4 and gradient[
        ~is_active
    ].abs().max() < 1.1e-3
    expected_sparsity = {
        "features": str(len(weights_pdf) - 1),
        "non_zero_weights": str(is_active.sum() - 1),
    }
    assert (
        read_report(f"{output}/sparsity") == [expected_sparsity]
        and is_active.mean() < 0.1
    )
    losses = {row["split_name"]: row for row in read_report(f"{output}/log_loss")}
    assert len(losses) == 3 and float(losses["train"]["log_loss"]) < float(
        losses["train"]["baseline_log_loss"]
    )
    scored_pdf = to_pandas(
        OneHotModel.load(spark, f"{output}/model").transform(train_df), "line_id"
    )
    assert scored_pdf.probability.tolist() == pytest.approx(probabilities.tolist())


def test_click_jobs_handle_no_impressions_or_identical_impressions(spark, tmp_path):
    empty_source = write_table(
        tmp_path / "empty", "ad_log", LOG_SCHEMA, [(1, "not an impression")]
    )
    assert (
        clicks.click_model_sparse(spark, empty_source).isEmpty()
        and clicks.click_components(spark, empty_source).isEmpty()
    )
    constant_source = write_table(
        tmp_path / "alike",
        "ad_log",
        LOG_SCHEMA,
        [(i, "0" + "\tx" * 39) for i in range(9)],
    )
    assert [
        weight < 0
        for *_, weight in rows(clicks.click_model_sparse(spark, constant_source))
    ] == [True] + [False] * 39
    assert set(
        to_pandas(clicks.click_components(spark, constant_source)).eigenvalue
    ) == {0.0}


def test_wide_pca_matches_exact_pca_on_pixel_data(spark, data):
    series = read_numeric_lines(data, "pixel_lines", None, 242).to_numpy()[:, 2:]
    records = [(list(range(0, 2_400, 10)), row) for row in series.tolist()]
    df = create_small_table(
        spark, records, "indices array<int>, values array<double>"
    ).repartition(3)
    pca = wide_pca(df, "indices", "values", 100_000, 3, tolerance=1e-6)
    covariance = np.cov(series.T, ddof=0)
    assert pca.eigenvalues == pytest.approx(np.linalg.eigvalsh(covariance)[:-4:-1])
    assert pca.axes[:, pca.occupied].T == pytest.approx(
        principal_axes(covariance, 3), abs=1e-4
    )
    assert pca.total_variance == pytest.approx(np.trace(covariance))


def test_wide_pca_handles_rank_deficient_input(spark):
    df = create_small_table(
        spark,
        [([0, 5, 7, 8], [n, 2 * n, 1, 1]) for n in range(4)],
        "at array<int>, n array<int>",
    )
    pca = wide_pca(df, "at", "n", 9, 3)
    assert pca.eigenvalues == pytest.approx([6.25, 0, 0], abs=1e-9)
    assert pca.axes @ pca.axes.T == pytest.approx(np.eye(3))


def test_click_components_have_expected_variances_and_uncorrelated_scores(
    spark, data, output
):
    loadings_pdf = to_pandas(
        clicks.click_components(spark, data, output, width=2_048),
        "component_no",
        "bucket",
    )
    hashed_pdf = to_pandas(
        clicks.click_hash_encode(spark, data, width=2_048), "line_id"
    )
    counts = np.zeros((len(hashed_pdf), 2_048))
    axes = np.zeros((2_048, 3))
    for row, (buckets, values) in enumerate(
        zip(hashed_pdf.buckets, hashed_pdf.bucket_counts)
    ):
        counts[row, buckets] = values
    axes[loadings_pdf.bucket, loadings_pdf.component_no - 1] = loadings_pdf.loading
    scores = (counts - counts.mean(axis=0)) @ axes
    summary = loadings_pdf.groupby("component_no").first()
    assert (
        loadings_pdf.bucket.tolist() == np.flatnonzero(counts.any(axis=0)).tolist() * 3
    )
    assert (
        axes.T @ axes == pytest.approx(np.eye(3), abs=1e-9)
        and (axes.max(axis=0) >= -axes.min(axis=0)).all()
    )
    assert np.cov(scores.T, ddof=0) == pytest.approx(
        np.diag(summary.eigenvalue), abs=1e-9
    )
    assert summary.eigenvalue.tolist() == pytest.approx(
        np.linalg.eigvalsh(np.cov(counts.T, ddof=0))[:-4:-1], rel=1e-4
    )
    assert summary.variance_share.tolist() == pytest.approx(
        (summary.eigenvalue / counts.var(axis=0).sum()).tolist()
    )
    assert np.stack(
        to_pandas(spark.read.parquet(f"{output}/scores"), "line_id").scores
    ) == pytest.approx(scores)


def test_driver_collects_one_gradient_per_pass_regardless_of_task_count(
    spark, monkeypatch
):
    train_df = spark.range(30_000, numPartitions=12).selectExpr(
        "int(id % 3 = 0) AS label", "array(id) AS indices"
    )
    original_collect = type(train_df).collect
    collected_bytes = []

    def collect_and_record_size(df):
        collected_rows = original_collect(df)
        collected_bytes.append(
            sum(len(row.box) for row in collected_rows if "box" in row)
        )
        return collected_rows

    def fit_weights() -> list[tuple]:
        return rows(
            indicator_fit.fit_indicators(
                train_df, 30_000, Ridge(1e-3, 2), 2**19, 2**15
            )[0]
        )

    monkeypatch.setattr(type(train_df), "collect", collect_and_record_size)
    weights_with_executor_aggregation = fit_weights()
    assert max(collected_bytes) < 1.1 * 8 * 30_000
    monkeypatch.setattr(indicator_fit, "_MOST_VALUES_FETCHED", 2**30)
    assert weights_with_executor_aggregation == fit_weights()
