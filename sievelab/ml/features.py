"""Pipeline stages for flagging, imputation, one-hot encoding, scaling and vector assembly.

A stage's input columns depend on the fitted upstream stages. Each name in `inputCols` therefore resolves to the
columns derived from that raw column: the column itself, its `name=level` indicators, or none if it was dropped.
"""

from abc import abstractmethod
from dataclasses import asdict

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.sql import DataFrame

from sievelab.functions.vectors import assemble_vector
from sievelab.ml.base import Stage, one_of, declare_param
from sievelab.operators.preparation import (
    MAX_DENSE_LEVELS,
    STEP_TYPES,
    Flags,
    Imputation,
    Indicators,
    Scaling,
    Step,
)


def _resolve_derived_columns(df: DataFrame, names: list[str]) -> list[str]:
    return [
        column
        for name in names
        for column in df.columns
        if column == name or column.startswith(f"{name}=")
    ]


class ConditionFlagger(Stage, Transformer):
    """Add a 0/1 column per SQL condition. A null input yields 0."""

    conditions = declare_param(
        "conditions", "each new column's name with its SQL condition", dict
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return Flags(self["conditions"]).transform(dataset)


class StepModel(Stage, Model):
    """Apply a fitted `operators.preparation` step to any DataFrame without refitting."""

    kind = declare_param("kind", "the step's class", one_of(*STEP_TYPES))
    learned = declare_param("learned", "the step's fields", dict)

    @property
    def step(self) -> Step:
        return STEP_TYPES[self["kind"]](**self["learned"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.step.transform(dataset)


class _StepEstimator(Stage, Estimator, HasInputCols):
    @abstractmethod
    def _learn(self, dataset: DataFrame, columns: list[str]) -> Step: ...

    def _fit(self, dataset: DataFrame) -> StepModel:
        step = self._learn(
            dataset, _resolve_derived_columns(dataset, self.getInputCols())
        )
        return StepModel(kind=type(step).__name__, learned=asdict(step))


class MissingValueImputer(_StepEstimator):
    """Drop columns with too many missing values and impute the rest.

    Flags are filled with their mode, strings with a placeholder, and other columns according to `strategy`.
    """

    strategy = declare_param(
        "strategy",
        "the exact statistic that fills numbers",
        one_of("median", "mean", "mode"),
    )
    maxMissing = declare_param(
        "maxMissing",
        "the largest share of gaps in a column that stays",
        TypeConverters.toFloat,
    )
    wholeCols = declare_param(
        "wholeCols", "columns whose fill is rounded down", TypeConverters.toListString
    )
    unknown = declare_param("unknown", "stand-ins for missing text, by column", dict)
    DEFAULTS = {"strategy": "median", "maxMissing": 1.0, "wholeCols": [], "unknown": {}}

    def _learn(self, dataset: DataFrame, columns: list[str]) -> Step:
        options = {
            "max_missing": self["maxMissing"],
            "whole": self["wholeCols"],
            "unknown": self["unknown"],
        }
        return Imputation.fit(dataset, columns, self["strategy"], **options)


class IndicatorEncoder(_StepEstimator):
    """One-hot encode categorical columns using the training levels. Null and unseen values encode as all zeros."""

    dropFirst = declare_param(
        "dropFirst",
        "whether the smallest level gets no column",
        TypeConverters.toBoolean,
    )
    maxLevels = declare_param(
        "maxLevels",
        "the number of levels above which fitting fails",
        TypeConverters.toInt,
    )
    DEFAULTS = {"dropFirst": False, "maxLevels": MAX_DENSE_LEVELS}

    def _learn(self, dataset: DataFrame, columns: list[str]) -> Step:
        return Indicators.fit(dataset, columns, self["dropFirst"], self["maxLevels"])


class Scaler(_StepEstimator):
    """Rescale columns in place. Constant columns become 0."""

    method = declare_param(
        "method", "the kind of scale", one_of("standard", "min_max", "centre", "shift")
    )
    skipBinary = declare_param(
        "skipBinary",
        "whether columns of exactly 0 and 1 are left alone",
        TypeConverters.toBoolean,
    )
    DEFAULTS = {"method": "standard", "skipBinary": False}

    def _learn(self, dataset: DataFrame, columns: list[str]) -> Step:
        return Scaling.fit(
            dataset, columns, self["method"], skip_binary=self["skipBinary"]
        )


class AssemblerModel(Stage, Model, HasInputCols, HasOutputCol):
    """Assemble exactly the training columns, in the same order, into a dense MLlib vector."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), array_to_vector(assemble_vector(self.getInputCols()))
        )


class Assembler(Stage, Estimator, HasInputCols, HasOutputCol):
    """Resolve the columns that upstream stages derived from `inputCols`, for assembly into a vector."""

    DEFAULTS = {"outputCol": "features"}

    def _fit(self, dataset: DataFrame) -> AssemblerModel:
        return AssemblerModel(
            inputCols=_resolve_derived_columns(dataset, self.getInputCols()),
            outputCol=self.getOutputCol(),
        )
