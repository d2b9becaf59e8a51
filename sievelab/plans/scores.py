"""Threshold curves, summary metrics and a classification report for a scored table.

These jobs evaluate a fixed graduation scorecard, so the metrics do not depend on model fitting. See `students` for
the format of `source`. To evaluate other scores, call the functions in `operators.evaluation`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievelab.functions.numeric import all_finite, logistic
from sievelab.operators import evaluation
from sievelab.operators.joins import with_global_summary
from sievelab.plans.students import OUTCOME, load_students
from sievelab.runtime import create_small_table

__all__ = [
    "score_threshold_curves",
    "score_quality_summary",
    "score_classification_report",
]

# Coefficients: the change in the log odds of graduating per unit of each feature.
SCORECARD = {"gpa": 2.0, "admission_test": 0.025, "classes_missed": -0.5}
SCORECARD_OFFSET = -5.5


def load_scored(spark: SparkSession, source: str) -> DataFrame:
    """Return `label` and the scorecard `score`, rounded to six decimals, for students whose inputs are all finite."""
    margin = (
        sum(weight * F.col(name) for name, weight in SCORECARD.items())
        + SCORECARD_OFFSET
    )
    students = load_students(spark, source).filter(all_finite(list(SCORECARD)))
    return students.select(
        F.col(OUTCOME).alias("label"), F.round(logistic(margin), 6).alias("score")
    )


def score_threshold_curves(spark: SparkSession, source: str) -> DataFrame:
    """Return the ROC and precision-recall curves, with one point per distinct score."""
    return evaluation.threshold_curves(load_scored(spark, source), "label", "score")


def score_quality_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the ROC AUC, log loss, baseline log loss (predicting the base rate) and equal error rate threshold."""
    scored = load_scored(spark, source)
    losses = scored.agg(
        F.count("*").alias("scored"),
        F.avg(evaluation.log_loss("label", "score")).alias("log_loss"),
        evaluation.log_loss(F.avg("label"), F.avg("label")).alias("baseline_log_loss"),
    )
    summary = with_global_summary(
        evaluation.roc_summary(scored, "label", "score"), losses
    )
    return summary.select(
        "scored", "roc_auc", "log_loss", "baseline_log_loss", "best_threshold"
    )


def score_classification_report(
    spark: SparkSession, source: str, thresholds: Sequence[float] = (0.5, 0.58)
) -> DataFrame:
    """Return confusion counts, precision, recall, F1 and accuracy per class at each threshold."""
    predictions = evaluation.predict_at_thresholds(
        load_scored(spark, source), "score", thresholds
    )
    confusion = evaluation.confusion_matrix(
        predictions, "label", "prediction", ["threshold"]
    )
    # Add a zero-count row so each threshold appears in the report even if no student can be scored.
    schema = "threshold double, actual int, predicted int, row_count bigint"
    confusion = confusion.union(
        create_small_table(
            spark, [(float(threshold), 0, 0, 0) for threshold in thresholds], schema
        )
    )
    return evaluation.classification_report(confusion, by=["threshold"])
