"""Training example sampling and probability calibration for the text classifiers."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievelab.llm.tasks import limit_arrow_batch_size, sanitize_text
from sievelab.operators.sampling import sample_n
from sievelab.runtime import (
    run_concurrently,
    checkpoint_to_parquet,
    eager_shuffle_cleanup,
)

MAX_EXAMPLES = 200_000
CALIBRATION_FOLDS = 3


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled documents and return their distinct (`text`, `label`) pairs, checkpointed.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1 are ignored, and 1 takes precedence if an id has both.
    Texts are deduplicated so that a large group of duplicates cannot dominate training. The sample limit allows the
    labels to be broadcast, which avoids shuffling the corpus.
    """
    limit_arrow_batch_size(docs.sparkSession)
    valid = labels.select("doc_id", F.col("label").try_cast("int").alias("label"))
    valid = (
        valid.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled = F.broadcast(
        sample_n(valid, "doc_id", max_examples).select("doc_id", "label")
    )
    examples = (
        docs.select("doc_id", "text")
        .join(sampled, "doc_id")
        .select(sanitize_text("text").alias("text"), "label")
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        return checkpoint_to_parquet(examples.distinct(), compression="zstd")


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic mapping from a raw score to the probability of label 1 (Platt 1999)."""

    slope: float = 0.0
    intercept: float = 0.0

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self.slope * scores - self.intercept))

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit by Newton's method, using smoothed targets to keep the coefficients finite for separable classes.

        With only one class, the result always predicts the smoothed base rate. With no examples, it predicts 0.5.
        """
        positives = int(labels.sum())
        negatives = int((labels == 0).sum())
        params = np.array([0.0, np.log((positives + 1) / (negatives + 1))])
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design = np.column_stack([scores, np.ones(len(scores))])

        def loss(candidate: np.ndarray) -> float:
            margins = design @ candidate
            return (np.logaddexp(0, margins) - targets * margins).sum()

        while positives and negatives:
            fitted = cls(*params)(scores)
            hessian = design.T * (fitted * (1 - fitted)) @ design + 1e-9 * np.eye(2)
            step, current_loss = np.linalg.solve(
                hessian, design.T @ (fitted - targets)
            ), loss(params)
            candidates = (params - step / 2**halvings for halvings in range(30))
            next_params = next(
                (
                    candidate
                    for candidate in candidates
                    if loss(candidate) < current_loss - 1e-9
                ),
                None,
            )
            if next_params is None:
                break
            params = next_params
        return cls(*params.tolist())

    @classmethod
    def cross_fit(
        cls,
        examples: DataFrame,
        fold_key: Column,
        folds: int,
        fit_and_score: Callable[[DataFrame, DataFrame], tuple],
    ) -> "Calibration":
        """Fit on out-of-fold scores, since a model's scores on its own training data are overconfident.

        The integer `fold_key` assigns each example to one of `folds` folds. `fit_and_score` trains on its first
        DataFrame and returns the raw scores and labels of its second. If the fitted slope is not positive, a constant
        calibration is returned.
        """
        if folds < 2:
            raise ValueError("Calibration needs at least two folds.")
        fold = F.pmod(fold_key, F.lit(folds))
        spark = examples.sparkSession

        def score_fold(fold_index: int) -> tuple:
            return fit_and_score(
                examples.filter(fold != fold_index), examples.filter(fold == fold_index)
            )

        with eager_shuffle_cleanup(spark):
            scores, labels = map(
                np.concatenate,
                zip(*run_concurrently(spark, score_fold, range(folds), 3), strict=True),
            )
        calibration = cls.fit(scores, labels)
        return (
            calibration
            if calibration.slope > 0
            else cls.fit(np.zeros(len(labels)), labels)
        )
