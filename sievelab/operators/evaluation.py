"""Model evaluation metrics. Group with `by` to evaluate many models, folds or splits in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievelab.functions.expressions import ColumnOrName, as_column, literal_array
from sievelab.operators.ordering import with_running_values

# Offset applied to probabilities of exactly 0 or 1 to keep the log loss finite.
PROBABILITY_EPSILON = 1e-11


def regression_metrics(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `mse`, `rmse` and the number of `scored` rows."""
    squared_error = F.pow(F.col(prediction_col) - F.col(label_col), 2)
    metrics = df.groupBy(*by).agg(
        F.count(squared_error).alias("scored"), F.avg(squared_error).alias("mse")
    )
    return metrics.withColumn("rmse", F.sqrt("mse"))


def log_loss(label: ColumnOrName, probability: ColumnOrName) -> Column:
    """Return the per-row log loss (natural logarithm). The label may also be a fraction of positives."""
    label = as_column(label)
    prob = as_column(probability)
    clipped = (
        F.when(prob == 0, PROBABILITY_EPSILON)
        .when(prob == 1, 1 - PROBABILITY_EPSILON)
        .otherwise(prob)
    )
    return -(label * F.log(clipped) + (1 - label) * F.log(1 - clipped))


def accuracy(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return F.avg((as_column(label) == as_column(prediction)).cast("double"))


def apply_threshold(
    score: ColumnOrName, threshold: Column | float, inclusive: bool = True
) -> Column:
    """Return 1 for scores above the threshold (or equal to it if `inclusive`), and 0 otherwise."""
    score = as_column(score)
    return (score >= threshold if inclusive else score > threshold).cast("int")


def predict_at_thresholds(
    df: DataFrame, score_col: str, thresholds: Sequence[float], inclusive: bool = True
) -> DataFrame:
    """Explode each row into one row per `threshold`, with the corresponding `prediction`."""
    exploded = df.withColumn(
        "threshold", F.explode(literal_array(sorted(set(map(float, thresholds)))))
    )
    return exploded.withColumn(
        "prediction", apply_threshold(score_col, F.col("threshold"), inclusive)
    )


def confusion_matrix(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `row_count` for each observed pair of `actual` and `predicted` classes."""
    grouped = df.groupBy(
        *by, F.col(label_col).alias("actual"), F.col(prediction_col).alias("predicted")
    )
    return grouped.agg(F.count("*").alias("row_count"))


def classification_report(
    confusion: DataFrame, classes: Sequence = (0, 1), by: Sequence[str] = ()
) -> DataFrame:
    """Compute `support`, `predicted`, `correct`, `ppv` (precision), `recall` and `f1` per `class_label`, plus overall
    `accuracy`, from a confusion matrix. Ratios with a zero denominator are null."""
    counts = (
        confusion.withColumn("class_label", F.explode(literal_array(classes)))
        .groupBy(*by, "class_label")
        .agg(
            F.expr("sum(if(actual = class_label, row_count, 0)) AS support"),
            F.expr("sum(if(predicted = class_label, row_count, 0)) AS predicted"),
            F.expr(
                "sum(if(actual = class_label AND predicted = class_label, row_count, 0)) AS correct"
            ),
            F.expr(
                "try_divide(sum(if(actual = predicted, row_count, 0)), sum(row_count)) AS accuracy"
            ),
        )
    )
    return counts.selectExpr(
        "* EXCEPT (accuracy)",
        "try_divide(correct, predicted) AS ppv",
        "try_divide(correct, support) AS recall",
        "try_divide(2 * correct, support + predicted) AS f1",
        "accuracy",
    )


def _cumulative_counts_by_score(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str]
) -> DataFrame:
    """Count positives and negatives per distinct score, with cumulative counts at or above it and group totals."""
    score_counts = (
        df.filter(F.isnotnull(score_col) & F.isnotnull(label_col))
        .groupBy(*by, F.col(score_col).alias("threshold"))
        .agg(
            F.count_if(F.col(label_col) == 1).alias("positives"),
            F.count_if(F.col(label_col) != 1).alias("negatives"),
        )
        .withColumn("falling", -F.col("threshold"))
    )
    return with_running_values(
        score_counts,
        ["falling"],
        by=by,
        sums={"true_pos": "positives", "false_pos": "negatives"},
    )


def threshold_curves(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC and precision-recall curves: `true_pos`, `false_pos`, `tpr`, `fpr` and `ppv` per distinct score."""
    return _cumulative_counts_by_score(df, label_col, score_col, by).selectExpr(
        *by,
        "threshold",
        "true_pos",
        "false_pos",
        "try_divide(true_pos, true_pos_total) AS tpr",
        "try_divide(false_pos, false_pos_total) AS fpr",
        "true_pos / (true_pos + false_pos) AS ppv",
    )


def roc_summary(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact `roc_auc` (ties count half) and the `best_threshold` balancing sensitivity and specificity.

    The threshold minimises |tpr - (1 - fpr)|, taking the largest on ties. Both are null if either class is absent.
    """
    concordant_pairs = "negatives * (true_pos - positives / 2)"
    total_pairs = "double(max(true_pos_total)) * max(false_pos_total)"
    # Scaling by both class sizes makes the imbalance an integer, so ties are detected exactly.
    true_pos = "cast(true_pos AS decimal(18))"
    true_neg = "cast(false_pos_total - false_pos AS decimal(18))"
    imbalance = f"abs({true_pos} * false_pos_total - {true_neg} * true_pos_total)"
    return (
        _cumulative_counts_by_score(df, label_col, score_col, by)
        .groupBy(*by)
        .agg(
            F.expr(f"try_divide(sum({concordant_pairs}), {total_pairs}) AS roc_auc"),
            F.expr(
                f"if({total_pairs} > 0, min_by(threshold, struct({imbalance}, falling)), NULL) AS best_threshold"
            ),
        )
    )


def mark_best(
    candidates: DataFrame, flag_col: str, *order_by: ColumnOrName
) -> DataFrame:
    """Add a boolean `flag_col` that is true for the top-ranked row by `order_by`. Expects one row per model."""
    return candidates.withColumn(
        flag_col, F.row_number().over(Window.orderBy(*order_by)) == 1
    )
