"""Multinomial naive Bayes, fitted with a single aggregation and scored with a column expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievelab.functions.expressions import literal_array
from sievelab.functions.vectors import dot, assemble_vector
from sievelab.runtime import collect_bounded

MAX_CLASSES = 10_000


@dataclass(frozen=True)
class NaiveBayes:
    columns: Sequence[str]
    classes: list
    log_priors: np.ndarray
    log_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        label: str,
        smoothing: float = 1.0,
        max_classes: int = MAX_CLASSES,
    ) -> "NaiveBayes":
        """Fit on non-negative feature `columns`, adding `smoothing` to every class count and column sum.

        Raises an error if there are more than `max_classes` distinct labels.
        """
        totals_df = df.groupBy(label).agg(F.count("*"), *map(F.sum, columns))
        rows = sorted(collect_bounded(totals_df, max_classes, "classes"))
        smoothed = (
            np.array([row[1:] for row in rows], dtype=float).reshape(
                len(rows), 1 + len(columns)
            )
            + smoothing
        )
        class_counts = smoothed[:, 0]
        feature_sums = smoothed[:, 1:]
        log_weights = np.log(feature_sums / feature_sums.sum(axis=1, keepdims=True))
        return cls(
            columns,
            [row[0] for row in rows],
            np.log(class_counts / class_counts.sum()),
            log_weights,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the highest-scoring class as `predicted`, along with its `log_score`. Ties go to the smallest class."""
        num_features = len(self.columns)
        weights = literal_array(self.log_weights.ravel()).cast("array<double>")
        scores = F.transform(
            literal_array(self.log_priors).cast("array<double>"),
            lambda prior, i: prior
            + dot(
                assemble_vector(self.columns),
                F.slice(weights, i * num_features + 1, num_features),
            ),
        )
        predicted = F.get(
            literal_array(self.classes),
            (F.array_position("_scores", F.array_max("_scores")) - 1).cast("int"),
        )
        scored_df = df.withColumn("_scores", scores)
        return scored_df.withColumns(
            {"predicted": predicted, "log_score": F.array_max("_scores")}
        ).drop("_scores")
