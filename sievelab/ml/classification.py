"""Logistic regression with L1 or L2 regularisation and class weights. Fits a whole parameter grid at once."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievelab.functions.expressions import bind_once, literal_array
from sievelab.functions.vectors import dot
from sievelab.ml.base import Stage, one_of, declare_param
from sievelab.operators.blocks import Blocks
from sievelab.operators.logistic import LogisticProblem, fit_logistic
from sievelab.runtime import NoDataError


class _LogisticParams(
    Stage,
    HasFeaturesCol,
    HasLabelCol,
    HasRawPredictionCol,
    HasProbabilityCol,
    HasPredictionCol,
):
    penalty = declare_param(
        "penalty",
        "the summed absolute weights (l1), or half their squares (l2)",
        one_of("l1", "l2"),
    )
    c = declare_param(
        "c",
        "how much the summed log loss counts against the penalty",
        TypeConverters.toFloat,
    )
    weighting = declare_param(
        "weighting",
        "whether the classes weigh the same, or as given",
        one_of("balanced", "given"),
    )
    classWeights = declare_param(
        "classWeights",
        "the given weights of labels 0 and 1",
        TypeConverters.toListFloat,
    )
    DEFAULTS = {
        "penalty": "l2",
        "c": 1.0,
        "weighting": "given",
        "classWeights": [1.0, 1.0],
    }


class PenalisedLogisticModel(_LogisticParams, Model):
    """Add the raw prediction, probability and prediction columns expected by MLlib evaluators."""

    coefficients = declare_param(
        "coefficients", "the weight of each feature", TypeConverters.toListFloat
    )
    intercept = declare_param(
        "intercept", "the margin of a vector of zeros", TypeConverters.toFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def to_probabilities(logit: Column) -> Column:
            return F.array(1 / (1 + F.exp(logit)), 1 / (1 + F.exp(-logit)))

        margin = (
            dot(
                vector_to_array(F.col(self.getFeaturesCol())),
                literal_array(self["coefficients"]),
            )
            + self["intercept"]
        )
        return dataset.withColumns(
            {
                self.getRawPredictionCol(): array_to_vector(
                    bind_once(margin, lambda logit: F.array(-logit, logit))
                ),
                self.getProbabilityCol(): array_to_vector(
                    bind_once(margin, to_probabilities)
                ),
                self.getPredictionCol(): (margin > 0).cast("double"),
            }
        )


class PenalisedLogistic(_LogisticParams, Estimator):
    """Minimise `c` times the class-weighted sum of log losses plus the penalty. The intercept is not penalised.

    Features are not rescaled, and an L1 penalty produces exact zeros. Balanced class weights are computed at fit time.
    """

    def _problem(self, num_features: int, class_counts: np.ndarray) -> LogisticProblem:
        if self["c"] <= 0:
            raise ValueError("c must be positive.")
        balanced_weights = (
            class_counts.sum()
            / np.count_nonzero(class_counts)
            / np.maximum(class_counts, 1)
        )
        class_weights = (
            balanced_weights
            if self["weighting"] == "balanced"
            else np.array(self["classWeights"])
        )
        penalty_kwargs = {
            "l1_penalty" if self["penalty"] == "l1" else "penalty": 1 / self["c"]
        }
        return LogisticProblem(
            range(num_features),
            rows=lambda block: class_weights[block["label"]],
            **penalty_kwargs
        )

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, Model]]:
        """Fit one model per param map. Models with the same input columns share data passes, about ten in total."""
        estimators_by_cols, models = {}, {}
        for index, param_map in enumerate(paramMaps):
            estimator = self.copy(param_map)
            estimators_by_cols.setdefault(
                (estimator.getLabelCol(), estimator.getFeaturesCol()), {}
            )[index] = estimator
        for (label, features), estimators in estimators_by_cols.items():
            df = dataset.select(
                F.col(label).cast("int"), vector_to_array(F.col(features))
            ).toDF("label", "features")
            with Blocks(df).kept() as blocks:
                # The feature sums are collected only to determine the number of features.
                stats = blocks.summarise(
                    lambda block: (
                        np.eye(2)[block["label"]].sum(0),
                        block["features"].sum(0),
                    )
                )
                if stats is None:
                    raise NoDataError("There are no rows to train on.")
                class_counts, num_features = stats[0], len(stats[1])
                problems = {
                    index: est._problem(num_features, class_counts)
                    for index, est in estimators.items()
                }
                fits = fit_logistic(blocks, num_features, problems)
            for index, fit in fits.items():
                model = PenalisedLogisticModel(
                    coefficients=fit.weights.tolist(), intercept=float(fit.intercept)
                )
                models[index] = estimators[index]._copyValues(model)
        return iter(sorted(models.items()))

    def _fit(self, dataset: DataFrame) -> PenalisedLogisticModel:
        return next(self.fitMultiple(dataset, [{}]))[1]
