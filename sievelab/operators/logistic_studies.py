"""Cross-validation for logistic regression: regularisation search, feature elimination and learning curves.

Each function takes a checkpointed DataFrame of `label`, `features` and `fold_no`, and fits its models in shared passes.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievelab.operators.blocks import Block, Blocks
from sievelab.operators.evaluation import (
    accuracy,
    apply_threshold,
    mark_best,
    roc_summary,
)
from sievelab.operators.logistic import (
    LogisticModel,
    LogisticProblem,
    fit_logistic,
    exclude_fold,
    with_margins,
)
from sievelab.runtime import create_small_table

# Sentinel fold that matches no rows, so holding it out fits the model on the full dataset.
NO_FOLD = -1


def penalty_search(
    df: DataFrame,
    num_features: int,
    num_folds: int,
    log10_cs: Sequence[int],
    num_levels: int = 0,
) -> tuple[DataFrame, dict[int, LogisticModel]]:
    """Cross-validate the inverse L2 strengths 10^`log10_cs`. If `num_levels` is set, `df` needs a `level` column.

    Returns `mean_accuracy`, `mean_log_loss` and `is_best` (highest accuracy, ties broken by the stronger penalty)
    per `log10_c`, along with a model fitted on the full dataset for each strength.
    """
    problems = {
        (log10_c, fold): LogisticProblem(
            range(num_features), 10.0**-log10_c, exclude_fold(fold)
        )
        for log10_c in log10_cs
        for fold in (NO_FOLD, *range(num_folds))
    }
    with Blocks(
        df.select("label", "features", "fold_no", *(["level"] if num_levels else []))
    ).kept() as blocks:
        models = fit_logistic(blocks, num_features, problems, num_levels)
    loss = F.expr("greatest(margin, 0) - label * margin + log1p(exp(-abs(margin)))")
    scores = (
        with_margins(df, models, "log10_c int, fold_no int", ["fold_no"])
        .groupBy("log10_c", "fold_no")
        .agg(
            accuracy("label", apply_threshold("margin", 0.0)).alias("accuracy"),
            F.avg(loss).alias("log_loss"),
        )
        .groupBy("log10_c")
        # Round so that floating-point summation order cannot break ties between equal accuracies.
        .agg(
            F.round(F.avg("accuracy"), 13).alias("mean_accuracy"),
            F.avg("log_loss").alias("mean_log_loss"),
        )
    )
    ranked = mark_best(scores, "is_best", F.desc("mean_accuracy"), "log10_c")
    return ranked, {log10_c: models[log10_c, NO_FOLD] for log10_c in log10_cs}


def recursive_feature_elimination(
    df: DataFrame, feature_names: Sequence[str], num_folds: int, penalty: float = 1.0
) -> DataFrame:
    """Iteratively eliminate the standardised feature with the smallest absolute weight.

    Returns one row per `feature_count` with the `weakest` feature, the `mean_auc` over held-out folds, and a `chosen`
    flag marking the highest AUC, with ties broken by the fewest features.
    """
    remaining, eliminated, models = list(range(len(feature_names))), [], {}
    with Blocks(df.select("label", "features", "fold_no")).kept() as blocks:
        for count in range(len(feature_names), 0, -1):
            problems = {
                (count, fold): LogisticProblem(
                    tuple(remaining),
                    penalty,
                    exclude_fold(fold),
                    models.get((count + 1, fold)),
                )
                for fold in (NO_FOLD, *range(num_folds))
            }
            models |= fit_logistic(blocks, len(feature_names), problems)
            _, name, feature_idx = min(
                (abs(models[count, NO_FOLD].weights[i]), feature_names[i], i)
                for i in remaining
            )
            eliminated.append((count, name))
            remaining.remove(feature_idx)
    held_out = with_margins(df, models, "feature_count int, fold_no int", ["fold_no"])
    fold_aucs = roc_summary(held_out, "label", "margin", ["feature_count", "fold_no"])
    mean_aucs = fold_aucs.groupBy("feature_count").agg(
        F.round(F.avg("roc_auc"), 13).alias("mean_auc")
    )
    eliminated_df = create_small_table(
        df.sparkSession, eliminated, "feature_count int, weakest string"
    )
    return mark_best(
        eliminated_df.join(mean_aucs, "feature_count", "left"),
        "chosen",
        F.desc("mean_auc"),
        "feature_count",
    )


def _training_subset_filter(
    held_out_fold: int, num_folds: int, permille: int
) -> Callable[[Block], np.ndarray]:
    """Build a filter for the first `permille` thousandths, rounded up, of each class's rows outside `held_out_fold`."""

    def count_training_rows_before(position: np.ndarray) -> np.ndarray:
        return position - (position + num_folds - 1 - held_out_fold) // num_folds

    def get_subset_mask(block: Block) -> np.ndarray:
        in_prefix = 1000 * count_training_rows_before(
            block["position"]
        ) < permille * count_training_rows_before(block["group_size"])
        return in_prefix & (block["fold_no"] != held_out_fold)

    return get_subset_mask


def learning_curve(
    df: DataFrame,
    num_features: int,
    num_folds: int,
    permilles: Sequence[int],
    penalty: float = 1.0,
) -> DataFrame:
    """Return the mean and population standard deviation across folds of training and validation F1, per training size.

    F1 is computed for class 1. `df` also needs the `position` and `group_size` columns added by `stratified_folds`.
    """
    problems = {
        (permille, fold): LogisticProblem(
            range(num_features),
            penalty,
            _training_subset_filter(fold, num_folds, permille),
        )
        for permille in permilles
        for fold in range(num_folds)
    }

    def compute_f1_terms(
        block: Block, key: tuple[int, int], model: LogisticModel
    ) -> np.ndarray:
        predicted = block["features"] @ model.weights + model.intercept >= 0
        terms = np.column_stack(
            [2 * predicted * block["label"], predicted + block["label"]]
        )
        return np.array(
            [
                terms[mask].sum(axis=0)
                for mask in (problems[key].rows(block), block["fold_no"] == key[1])
            ]
        )

    with Blocks(
        df.select("label", "features", "fold_no", "position", "group_size")
    ).kept() as blocks:
        models = fit_logistic(blocks, num_features, problems)
        totals = blocks.summarise(
            lambda block: np.array(
                [compute_f1_terms(block, *entry) for entry in models.items()]
            )
        )
    scores = (
        np.zeros((len(models), 2))
        if totals is None
        else totals[..., 0] / np.maximum(totals[..., 1], 1)
    )
    fold_scores = [
        (permille, *pair) for (permille, _), pair in zip(models, scores, strict=True)
    ]
    return (
        create_small_table(
            df.sparkSession,
            fold_scores,
            "train_permille int, train double, validation double",
        )
        .groupBy("train_permille")
        .agg(
            *[
                agg_func(split).alias(f"{split}_f1_{suffix}")
                for split in ("train", "validation")
                for suffix, agg_func in (("mean", F.avg), ("std", F.stddev_pop))
            ]
        )
    )
