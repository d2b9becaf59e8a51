"""Tests for summary statistics, moments and evaluation metrics against pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sievelab.operators import evaluation, profiling, quantiles
from sievelab.runtime import create_small_table
from tests.support import to_pandas, roc_area, rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {
            "skewed": rng.lognormal(size=400).round(1),
            "offset": 1e9 + rng.normal(size=400),
            "flag": rng.integers(0, 2, 400).astype(float),
            "constant": 0.1,
            "absent": np.nan,
        }
    )
    pdf["where_flag"] = np.where(
        pdf.flag == 1, pdf.skewed + rng.normal(size=400), np.nan
    )
    pdf["single"] = np.where(pdf.index == 0, 7.0, np.inf)
    return pdf


def test_profile_matches_pandas(spark, table):
    profile_pdf = to_pandas(
        profiling.profile_columns(spark.createDataFrame(table), list(table))
    ).set_index("column_name")
    finite_pdf = table.replace(np.inf, np.nan)
    expected = {
        "value_count": finite_pdf.count(),
        "missing_share": finite_pdf.isna().mean(),
        "distinct_count": finite_pdf.nunique(),
        "mean_value": finite_pdf.mean(),
        "std_value": finite_pdf.std(),
        "population_std": finite_pdf.std(ddof=0),
        "mode_value": finite_pdf.mode().iloc[0],
        "q1": finite_pdf.quantile(0.25),
        "median_value": finite_pdf.median(),
        "skew": finite_pdf.skew().where(finite_pdf.nunique() > 1),
    }
    for name, values in expected.items():
        np.testing.assert_allclose(
            profile_pdf[name][list(table)], values, rtol=1e-9, atol=1e-5, err_msg=name
        )
    assert list(profile_pdf.index[profile_pdf.column_kind == "binary"]) == ["flag"]


def test_ungrouped_quantiles_on_populated_and_empty_input(spark):
    probabilities = {"least": 0.0, "odd": 0.37, "most": 1.0}
    assert rows(quantiles.quantiles(spark.range(101), "id", probabilities)) == [
        (0.0, 37.0, 100.0)
    ]
    assert rows(quantiles.quantiles(spark.range(0), "id", probabilities)) == [
        (None, None, None)
    ]


def test_box_plot_whiskers_end_at_last_value_within_iqr_fences(spark):
    stats = quantiles.box_stats(
        create_small_table(spark, zip([-30, 1, 2, 3, 4, 5, 6, 12, 13]), "v int"), "v"
    ).first()
    assert (stats.q1, stats.q3, stats.low_whisker, stats.high_whisker) == (2, 6, 1, 12)


def test_correlations_use_pairwise_complete_rows(spark, table):
    correlations_pdf = to_pandas(
        profiling.correlation_matrix(
            spark.createDataFrame(table).repartition(5), list(table)
        )
    )
    expected = table.replace(np.inf, np.nan).corr()
    for pair in correlations_pdf.itertuples():
        assert pair.r == pytest.approx(
            expected.loc[pair.column_a, pair.column_b], abs=1e-6, nan_ok=True
        )
    ranking_df = profiling.target_correlation(
        spark.createDataFrame(table), ["offset", "skewed", "flag"], "where_flag"
    )
    assert rows(ranking_df.select("place", "column_name")) == [
        (None, "flag"),
        (1, "skewed"),
        (2, "offset"),
    ]


def test_outlier_detection_supports_lower_tail_and_two_sided_modes(spark):
    df = create_small_table(
        spark, enumerate([-50.0, *np.linspace(0, 1, 60), 50.0]), "id int, v double"
    )
    assert rows(
        profiling.detect_outliers(df, ["v"], ["id"]).where("by_iqr").select("id")
    ) == [(0,)]
    two_sided_df = profiling.detect_outliers(df, ["v"], ["id"], lower_only=False)
    assert rows(two_sided_df.where("by_iqr AND by_zscore").select("id")) == [
        (0,),
        (61,),
    ]
    assert rows(two_sided_df.where("by_percentile").select("id")) == [
        (0,),
        (1,),
        (60,),
        (61,),
    ]


def test_constant_values_are_not_above_their_mean(spark):
    shares_df = profiling.share_above_mean(
        spark.range(30).selectExpr("id % 3 AS g", "0.1D AS v"), "v", ["g"]
    )
    assert rows(
        shares_df.select("standing", "pct_above_own", "pct_above_overall").distinct()
    ) == [("equal", 0.0, 0.0)]


def test_flag_rates(spark):
    flags_df = create_small_table(
        spark, [(True,), (False,), (False,), (None,)], "late boolean"
    )
    assert rows(profiling.flag_rates(flags_df, ["late"])) == [("late", 1, 2, 25.0)]


def test_regression_metrics_and_log_loss(spark):
    regression_df = create_small_table(
        spark, [(4.0, 1.0), (0.0, 4.0), (None, 1.0)], "label double, guess double"
    )
    assert rows(evaluation.regression_metrics(regression_df, "label", "guess")) == [
        (2, 12.5, 12.5**0.5)
    ]
    classification_df = create_small_table(
        spark, [(1, 0.5), (1, 0.0), (0, 0.0)], "label int, p double"
    )
    losses = [
        row[0]
        for row in classification_df.select(evaluation.log_loss("label", "p")).collect()
    ]
    assert losses == pytest.approx([np.log(2), 11 * np.log(10), 0], abs=1e-9)


def test_roc_auc_counts_ties_as_half(spark):
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 500)
    scored_pdf = pd.DataFrame(
        {
            "label": labels,
            "score": (labels + rng.normal(size=500)).round(1),
            "part": "mixed",
        }
    )
    combined_df = spark.createDataFrame(
        pd.concat(
            [scored_pdf, scored_pdf[scored_pdf.label == 1].assign(part="one class")]
        )
    )
    mixed_summary, one_class_summary = rows(
        evaluation.roc_summary(combined_df, "label", "score", ["part"])
    )
    assert mixed_summary[1] == pytest.approx(roc_area(labels, scored_pdf.score))
    assert one_class_summary == ("one class", None, None)

    def compute_tpr_tnr_gap(threshold):
        return abs(
            (scored_pdf.score[labels == 1] >= threshold).mean()
            - (scored_pdf.score[labels == 0] < threshold).mean()
        )

    assert mixed_summary[2] == min(set(scored_pdf.score), key=compute_tpr_tnr_gap)
    min_threshold_row = (
        evaluation.threshold_curves(
            combined_df.where("part = 'mixed'"), "label", "score"
        )
        .orderBy("threshold")
        .first()
    )
    assert (min_threshold_row.tpr, min_threshold_row.fpr, min_threshold_row.ppv) == (
        1.0,
        1.0,
        labels.mean(),
    )


def test_classification_report_handles_class_with_no_predictions(spark):
    predictions_df = create_small_table(
        spark, zip([0, 1, 1, 1]), "label int"
    ).withColumn("guess", F.lit(1))
    report_df = evaluation.classification_report(
        evaluation.confusion_matrix(predictions_df, "label", "guess")
    )
    assert rows(report_df) == [
        (0, 1, 0, 0, None, 0.0, 0.0, 0.75),
        (1, 3, 4, 3, 0.75, 1.0, 6 / 7, 0.75),
    ]
