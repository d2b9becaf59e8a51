"""Logistic regression on categorical `fields` with a binary `label`, using one-hot encoding or feature hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievelab.functions.expressions import ColumnOrName
from sievelab.functions.numeric import logistic
from sievelab.operators import encoding
from sievelab.operators.indicator_fit import (
    fit_indicators,
    assign_row_blocks,
    with_fixed_point_sums,
)
from sievelab.operators.indicator_solvers import Lasso, Ridge
from sievelab.operators.ordering import with_position
from sievelab.runtime import checkpoint, checkpoint_to_parquet
from sievelab.sources.stages import load_document, save_document

# MLlib broadcasts the full weight vector to every executor on each iteration; this many weights take 128 MiB.
MAX_BROADCAST_WEIGHTS = 2**24
VECTOR_LIMIT = 2**19
SHARD_SIZE = 2**15
_FIXED_POINT_SCALE = 2.0**40


def _fit_vector(
    rows: DataFrame,
    indices: ColumnOrName,
    values: ColumnOrName,
    width: int,
    reg_param: float,
    iterations: int,
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept that minimise mean log loss plus `reg_param` / 2 times the squared, unscaled weights."""
    vectors = checkpoint(
        encoding.with_sparse_vector(rows, indices, values, width, keep=["label"]).hint(
            "rebalance"
        )
    )
    if vectors.isEmpty():
        return np.zeros(width), 0.0
    estimator = LogisticRegression(
        regParam=reg_param, maxIter=iterations, standardization=False, family="binomial"
    )
    model = estimator.fit(vectors)
    return model.coefficients.toArray(), model.intercept


@dataclass(frozen=True)
class HashedModel:
    """A model with one weight per hash bucket, for the `buckets` and `bucket_counts` columns from `hash_features`."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        hashed_df: DataFrame,
        width: int,
        reg_param: float,
        iterations: int,
        max_width: int = MAX_BROADCAST_WEIGHTS,
    ) -> "HashedModel":
        """Fit with at most `iterations` L-BFGS steps. Raise ValueError if `width` exceeds `max_width`."""
        if width > max_width:
            raise ValueError(f"A weight vector holds at most {max_width:,} features.")
        return cls(
            *_fit_vector(
                hashed_df, "buckets", "bucket_counts", width, reg_param, iterations
            )
        )

    def probability(self) -> Column:
        weights = self.weights

        @F.arrow_udf("double")
        def weighted_sum(buckets: pa.Array, counts: pa.Array) -> pa.Array:
            terms = weights[buckets.flatten().to_numpy()] * counts.flatten().to_numpy()
            row_indices = np.repeat(
                np.arange(len(buckets)), buckets.value_lengths().to_numpy()
            )
            return pa.array(np.bincount(row_indices, terms, len(buckets)), pa.float64())

        return logistic(weighted_sum("buckets", "bucket_counts") + self.intercept)


def _fixed_point_weight() -> Column:
    """Convert `weight` to fixed point, so sums are order-independent and identical rows get identical probabilities."""
    return F.rint(F.col("weight") * _FIXED_POINT_SCALE).cast("bigint").alias("ticks")


@dataclass(frozen=True)
class OneHotModel:
    """A model stored as a table with one `weight` per training feature. Scoring is a join and ignores unseen features."""

    weights: DataFrame
    intercept: float

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        reg_param: float,
        iterations: int,
        vector_limit: int = VECTOR_LIMIT,
        shard_size: int = SHARD_SIZE,
    ) -> "OneHotModel":
        """Fit with at most `iterations` L-BFGS steps. `rows` has `label`, `fields` and columns forming a unique key.

        Above `vector_limit` features, the weights are split into shards of `shard_size`; the steps are unchanged.
        """
        dictionary = checkpoint(encoding.one_hot_dictionary(rows))
        encoded = encoding.one_hot_encode(rows, dictionary)
        width = dictionary.count()
        weights, intercept = fit_indicators(
            encoded, width, Ridge(reg_param, iterations), vector_limit, shard_size
        )
        return cls(dictionary.join(weights, "feature_index"), intercept)

    @classmethod
    def fit_sparse(
        cls,
        rows: DataFrame,
        reg_param: float,
        tolerance: float = 0.05,
        vector_limit: int = VECTOR_LIMIT,
        shard_size: int = SHARD_SIZE,
    ) -> "OneHotModel":
        """Like `fit`, but minimise mean log loss plus `reg_param` times the L1 norm, leaving most weights at exactly 0.

        Iterates until every subgradient component is within `tolerance` * `reg_param` of zero. If a feature occurs in
        at most a `reg_param` fraction of rows, its gradient can never exceed the penalty, so its weight is set to 0
        without fitting. That leaves at most (number of fields) / `reg_param` weights to fit, regardless of row count.
        """
        if reg_param <= 0:
            raise ValueError("The strength of an L1 penalty must be positive.")
        counts = checkpoint_to_parquet(encoding.feature_counts(rows))
        frequent = with_position(
            counts.filter(F.col("frequency") > reg_param * rows.count()),
            encoding.FEATURE_KEY,
        )
        dictionary = checkpoint_to_parquet(
            frequent.selectExpr(*encoding.FEATURE_KEY, "position AS feature_index")
        )
        encoded = encoding.one_hot_encode(rows, dictionary)
        solver = Lasso(reg_param, tolerance * reg_param)
        weights, intercept = fit_indicators(
            encoded, dictionary.count(), solver, vector_limit, shard_size
        )
        fitted_weights = dictionary.join(weights, "feature_index").drop("feature_index")
        return cls(
            counts.join(fitted_weights, list(encoding.FEATURE_KEY), "left").fillna(
                {"weight": 0.0}
            ),
            intercept,
        )

    def pruned(self) -> "OneHotModel":
        """Return a copy of the model without its zero-weight features."""
        return OneHotModel(
            checkpoint_to_parquet(self.weights.filter("weight != 0")), self.intercept
        )

    @classmethod
    def fit_transform(
        cls,
        rows: DataFrame,
        train_filter: Column | str,
        reg_param: float,
        iterations: int,
        vector_limit: int = VECTOR_LIMIT,
        shard_size: int = SHARD_SIZE,
    ) -> tuple["OneHotModel", DataFrame]:
        """Fit on the rows matching `train_filter` and score all rows, joining their fields only once."""
        dictionary = checkpoint(encoding.one_hot_dictionary(rows.filter(train_filter)))
        blocks = assign_row_blocks(
            encoding.one_hot_encode(rows, dictionary).drop("unseen")
        )
        width = dictionary.count()
        train_df = blocks.filter(train_filter)
        weights, intercept = fit_indicators(
            train_df, width, Ridge(reg_param, iterations), vector_limit, shard_size
        )
        sums = with_fixed_point_sums(
            blocks,
            weights.select("feature_index", _fixed_point_weight()),
            width,
            vector_limit,
        )
        scored = sums.withColumn(
            "probability", logistic(F.col("ticks") / _FIXED_POINT_SCALE + intercept)
        ).drop("ticks")
        return cls(dictionary.join(weights, "feature_index"), intercept), scored

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace `fields` with the `probability` of label 1. The remaining columns must form a unique key."""
        fixed_point_weights = self.weights.select(
            *encoding.FEATURE_KEY, _fixed_point_weight()
        )
        margin = F.zeroifnull(F.sum("ticks")) / _FIXED_POINT_SCALE + self.intercept
        return encoding.lookup_and_aggregate_features(
            rows, fixed_point_weights, logistic(margin).alias("probability")
        )

    def save(self, path: str) -> None:
        self.weights.write.parquet(f"{path}/dictionary")
        save_document(
            self.weights.sparkSession,
            {"intercept": self.intercept},
            f"{path}/intercept",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OneHotModel":
        return cls(
            spark.read.parquet(f"{path}/dictionary"),
            load_document(spark, f"{path}/intercept")["intercept"],
        )
