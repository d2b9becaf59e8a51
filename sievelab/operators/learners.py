"""A common interface for random forests and MLlib's boosted trees, SVMs and penalised logistic regression.

A `Learner` is fitted on a DataFrame with `label`, `features` (an array of doubles) and, optionally, `weight`. The
fitted `Predictor` adds `score` and `prediction` columns to any DataFrame that has `features`.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Model, classification, regression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievelab.functions.expressions import literal_array, sql_name
from sievelab.functions.hashing import DEFAULT_SEED
from sievelab.operators.bagging import MAX_LEAF_VALUES
from sievelab.operators.forests import BinnedRows, ForestModel, binned_rows
from sievelab.operators.kernels import Kernel, KernelMap, fit_nystroem_map
from sievelab.runtime import NoDataError, get_target_parallelism

# Metadata key for a categorical column's cardinality. On `features` it holds a list, with 0 for each numeric feature.
LEVEL_COUNT = "level_count"

_VECTOR_COLUMN = "_vector"
_MIN_ROWS_PER_TASK = 4_096
_MIN_ROWS_FOR_BINNING = 2**15
_MAX_VALUES_PER_TREE = 2**13


def _with_lazy_trees(
    estimator_cls: type[Estimator], model_cls: type[Model]
) -> type[Estimator]:
    """Subclass an ensemble estimator so that its models create the Python wrappers for `trees` lazily.

    PySpark 4.1 evaluates that cached property while discovering a new model's params, at about 8 ms per tree.
    """

    class LazyModel(model_cls):
        @property
        def trees(self) -> list:
            return super().trees

    class LazyEstimator(estimator_cls):
        def _create_model(self, java_model) -> Model:
            return LazyModel(java_model)

    return LazyEstimator


_LazyForestClassifier = _with_lazy_trees(
    classification.RandomForestClassifier,
    classification.RandomForestClassificationModel,
)
_LazyForestRegressor = _with_lazy_trees(
    regression.RandomForestRegressor, regression.RandomForestRegressionModel
)
_LazyGBTClassifier = _with_lazy_trees(
    classification.GBTClassifier, classification.GBTClassificationModel
)


def encode_categoricals(
    df: DataFrame, levels_by_column: Mapping[str, Sequence]
) -> DataFrame:
    """Encode columns as indices that trees treat as categorical. Null and unknown values share the reserved code 0."""
    for name, levels in levels_by_column.items():
        code = F.zeroifnull(F.array_position(literal_array(levels), F.col(name)))
        df = df.withColumn(name, code).withMetadata(
            name, {LEVEL_COUNT: len(levels) + 1}
        )
    return df


def _with_vector(df: DataFrame, kernel_map: KernelMap | None) -> DataFrame:
    vector_df = df.withColumn(
        _VECTOR_COLUMN,
        array_to_vector(kernel_map("features") if kernel_map else F.col("features")),
    )
    level_counts = df.schema["features"].metadata.get(LEVEL_COUNT, [])
    if kernel_map or not any(level_counts):
        return vector_df
    nominal_attrs = [
        {"idx": i, "num_vals": count} for i, count in enumerate(level_counts) if count
    ]
    return vector_df.withMetadata(
        _VECTOR_COLUMN,
        {
            "ml_attr": {
                "attrs": {"nominal": nominal_attrs},
                "num_attrs": len(level_counts),
            }
        },
    )


def slice_features(df: DataFrame, indices: Sequence[int]) -> DataFrame:
    """Keep only the elements of `features` at the given indices."""
    level_counts = df.schema["features"].metadata.get(LEVEL_COUNT)
    sliced_df = df.withColumn(
        "features", F.expr(f"array({', '.join(f'features[{i}]' for i in indices)})")
    )
    return (
        sliced_df.withMetadata(
            "features", {LEVEL_COUNT: [level_counts[i] for i in indices]}
        )
        if level_counts
        else sliced_df
    )


def _rank_features(names: Sequence[str], values: np.ndarray) -> dict[str, float]:
    return dict(
        sorted(
            zip(names, values.tolist(), strict=True),
            key=lambda item: (-item[1], item[0]),
        )
    )


@dataclass(frozen=True)
class Predictor:
    model: Model
    kernel_map: KernelMap | None = None

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `prediction` and `score`: class 1's probability if the model has one, else its margin or estimate."""
        model = self.model
        if not model.hasParam("rawPredictionCol"):
            score = prediction = F.col("prediction")
        elif model.hasParam("probabilityCol"):
            score = vector_to_array(F.col("probability"))[1]
            prediction = (
                score > 0.5 if model.numClasses == 2 else F.col("prediction")
            ).cast("int")
        else:
            score = vector_to_array(F.col("rawPrediction"))[1]
            prediction = (score > 0.0).cast("int")
        scored_df = model.transform(_with_vector(df, self.kernel_map))
        return scored_df.select(
            *map(sql_name, df.columns),
            score.alias("score"),
            prediction.alias("prediction"),
        )

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add a `probabilities` array column with one element per class."""
        scored_df = self.model.transform(_with_vector(df, self.kernel_map))
        return scored_df.select(
            *map(sql_name, df.columns),
            vector_to_array(F.col("probability")).alias("probabilities"),
        )

    def importances(
        self, names: Sequence[str], signed: bool = False
    ) -> dict[str, float]:
        """Return feature importances in descending order, breaking ties by name.

        Tree models use the normalised impurity decrease. Linear models use the coefficients, absolute unless `signed`.
        """
        if self.kernel_map:
            raise ValueError(
                "A kernel model has no weights per feature; use permutation importance."
            )
        has_trees = hasattr(type(self.model), "featureImportances")
        values = (
            self.model.featureImportances if has_trees else self.model.coefficients
        ).toArray()
        return _rank_features(names, values if signed else np.abs(values))


@dataclass(frozen=True)
class Learner:
    estimator: Estimator
    kernel: Kernel | None = None
    landmarks: int = 200
    classes: int = 2

    def fit(self, rows: DataFrame) -> Predictor:
        if not (num_rows := rows.count()):
            raise NoDataError("There are no rows to train on.")
        # Coalesce small inputs: each task keeps aggregates for every node or weight, which costs far more than the scan.
        if (
            num_partitions := 2 ** (num_rows // _MIN_ROWS_PER_TASK).bit_length()
        ) < get_target_parallelism(rows.sparkSession):
            rows = rows.coalesce(num_partitions)
        estimator = self.estimator.copy().setFeaturesCol(_VECTOR_COLUMN)
        if "weight" in rows.columns:
            estimator.setWeightCol("weight")
        kernel_map = self.kernel and fit_nystroem_map(
            rows, "features", self.kernel, self.landmarks
        )
        # Label metadata saves MLlib a pass to count the classes, and preserves classes missing from the training data.
        nominal_attr = {"type": "nominal", "num_vals": max(self.classes, 2)}
        label_metadata = (
            {"ml_attr": nominal_attr} if estimator.hasParam("rawPredictionCol") else {}
        )
        train_df = rows.withColumn("label", F.col("label").cast("double")).withMetadata(
            "label", label_metadata
        )
        return Predictor(estimator.fit(_with_vector(train_df, kernel_map)), kernel_map)

    @contextmanager
    def on_subsets(
        self, rows: DataFrame
    ) -> Iterator[Callable[[Sequence[int]], Predictor]]:
        """Yield a function that fits on `rows` using only the given feature indices (see `slice_features`)."""
        yield lambda indices: self.fit(slice_features(rows, indices))


@dataclass(frozen=True)
class _ForestPredictor(Predictor):
    model: ForestModel
    classes: int | None = None

    def transform(self, df: DataFrame) -> DataFrame:
        estimates = F.col(_VECTOR_COLUMN)
        score = prediction = estimates[1 if self.classes else 0]
        if self.classes:
            top_class = F.array_position(estimates, F.array_max(estimates)) - 1
            prediction = (score > 0.5 if self.classes == 2 else top_class).cast("int")
        scored_df = df.withColumn(_VECTOR_COLUMN, self.model.estimates("features"))
        return scored_df.select(
            *map(sql_name, df.columns),
            score.alias("score"),
            prediction.alias("prediction"),
        )

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        return df.withColumn("probabilities", self.model.estimates("features"))

    def importances(
        self, names: Sequence[str], signed: bool = False
    ) -> dict[str, float]:
        return _rank_features(names, self.model.shares)


class ForestLearner(Learner):
    """Trains a forest on `binned_rows`, reused across fits on the same data. Falls back to MLlib for small inputs."""

    def bins(self, rows: DataFrame) -> bool:
        """Return whether there are enough rows to justify the cost of binning."""
        return rows.count() >= _MIN_ROWS_FOR_BINNING

    def _binned(self, rows: DataFrame) -> AbstractContextManager[BinnedRows]:
        classes = (
            max(self.classes, 2)
            if self.estimator.hasParam("rawPredictionCol")
            else None
        )
        level_counts = rows.schema["features"].metadata.get(LEVEL_COUNT, [])
        return binned_rows(rows, classes, level_counts, self.estimator.getNumTrees())

    def _grown(self, binned: BinnedRows, indices: Sequence[int]) -> Predictor:
        forest_params = (
            self.estimator.getNumTrees(),
            self.estimator.getMaxDepth(),
            self.estimator.getSeed(),
        )
        return _ForestPredictor(
            binned.forest(indices, *forest_params), classes=binned.classes
        )

    def fit(self, rows: DataFrame) -> Predictor:
        if not self.bins(rows):
            return super().fit(rows)
        with self._binned(rows) as binned:
            return self._grown(binned, range(len(binned.edges)))

    @contextmanager
    def on_subsets(
        self, rows: DataFrame
    ) -> Iterator[Callable[[Sequence[int]], Predictor]]:
        if not self.bins(rows):
            yield lambda indices: Learner.fit(self, slice_features(rows, indices))
            return
        with self._binned(rows) as binned:
            yield lambda indices: self._grown(binned, indices)


def _build_forest_learner(
    estimator_cls: type[Estimator],
    trees: int,
    depth: int,
    seed: int,
    classes: int,
    params: dict,
) -> Learner:
    """Build a forest learner, using MLlib if given extra `params` or the forest is too large for full binary trees."""
    leaf_values = 2**depth * max(classes, 2)
    can_use_binning = (
        not params
        and depth > 0
        and leaf_values <= _MAX_VALUES_PER_TREE
        and 0 < trees * leaf_values <= MAX_LEAF_VALUES
    )
    estimator = estimator_cls(numTrees=trees, maxDepth=depth, seed=seed, **params)
    return (ForestLearner if can_use_binning else Learner)(estimator, classes=classes)


def forest_classifier(
    trees: int, depth: int = 5, seed: int = DEFAULT_SEED, classes: int = 2, **params
) -> Learner:
    """Create a random forest for labels 0 to `classes` - 1, passing `params` to MLlib's `RandomForestClassifier`."""
    return _build_forest_learner(
        _LazyForestClassifier, trees, depth, seed, classes, params
    )


def forest_regressor(
    trees: int, depth: int = 6, seed: int = DEFAULT_SEED, **params
) -> Learner:
    return _build_forest_learner(_LazyForestRegressor, trees, depth, seed, 2, params)


def boosted_classifier(
    trees: int,
    depth: int = 3,
    learning_rate: float = 0.1,
    seed: int = DEFAULT_SEED,
    **params,
) -> Learner:
    return Learner(
        _LazyGBTClassifier(
            maxIter=trees, maxDepth=depth, stepSize=learning_rate, seed=seed, **params
        )
    )


def logistic_classifier(reg_param: float, l1_ratio: float = 0.0, **params) -> Learner:
    """Create a logistic regression learner with an L2, L1 (`l1_ratio` = 1) or elastic net penalty."""
    return Learner(
        classification.LogisticRegression(
            regParam=reg_param, elasticNetParam=l1_ratio, **params
        )
    )


def svm_classifier(
    reg_param: float, kernel: Kernel | None = None, num_landmarks: int = 200, **params
) -> Learner:
    """Create an SVM classifier, either linear or with a kernel approximated from `num_landmarks` rows."""
    return Learner(
        classification.LinearSVC(regParam=reg_param, standardization=False, **params),
        kernel,
        num_landmarks,
    )
