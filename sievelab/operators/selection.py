"""Feature selection by variance and correlation, univariate scores, and model-based importance."""

from collections.abc import Iterator, Mapping, Sequence
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sievelab.functions.expressions import literal_array
from sievelab.functions.hashing import DEFAULT_SEED
from sievelab.functions.vectors import assemble_vector
from sievelab.operators.evaluation import accuracy
from sievelab.operators.learners import (
    LEVEL_COUNT,
    ForestLearner,
    Learner,
    Predictor,
    slice_features,
    forest_classifier,
)
from sievelab.operators.profiling import binned, column_moments, melt
from sievelab.operators.sampling import with_random_position
from sievelab.runtime import (
    checkpoint,
    run_concurrently,
    has_few_partitions,
    create_small_table,
    spread,
)

PRUNING_SCHEMA = "feature_name string, population_variance double, low_variance boolean, redundant boolean, kept boolean"
_TREES_PER_SUBFOREST = 125
# MLlib adds the partition index to the seed, so nearby seeds would produce duplicate bootstrap samples.
_SEED_STRIDE = 10_000_019


def prune_features(
    df: DataFrame,
    columns: Sequence[str],
    min_variance: float = 0.05,
    max_correlation: float = 0.75,
) -> DataFrame:
    """Flag features that have low variance or are redundant with a later feature.

    Each feature is grouped with all features whose signed correlation with it exceeds `max_correlation`. Every
    member of a group except the last in `columns` order is marked `redundant`.
    """
    moments = column_moments(df, columns)
    groups = (moments.correlation > max_correlation) | np.eye(len(columns), dtype=bool)
    redundant_indices = {
        member for group in groups for member in np.flatnonzero(group)[:-1]
    }
    rows = []
    for i, (name, variance) in enumerate(zip(columns, moments.variance, strict=True)):
        low_var = not variance > min_variance
        redundant = i in redundant_indices
        rows.append(
            (
                name,
                None if np.isnan(variance) else variance,
                low_var,
                redundant,
                not (low_var or redundant),
            )
        )
    return create_small_table(df.sparkSession, rows, PRUNING_SCHEMA)


def anova_scores(
    df: DataFrame, columns: Sequence[str], label: str, k: int
) -> DataFrame:
    """Compute the one-way ANOVA `f_score` across classes per `column_name`, and mark the top `k` as `selected`.

    The score is null if there are fewer than two classes or the within-class variance is zero.
    """
    window = Window.partitionBy("column_name")
    class_stats = (
        melt(df, columns, [label])
        .groupBy("column_name", label)
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.expr(
                "if(max(value) > min(value), var_pop(value) * count(value), 0) AS within"
            ),
        )
        .withColumn(
            "grand_mean",
            F.try_divide(
                F.sum(F.expr("n * mean")).over(window), F.sum("n").over(window)
            ),
        )
    )
    ms_between = "try_divide(sum(n * pow(mean - grand_mean, 2)), count(mean) - 1)"
    ms_within = "try_divide(sum(within), sum(n) - count(mean))"
    scores = class_stats.groupBy("column_name").agg(
        F.expr(f"try_divide({ms_between}, {ms_within}) AS f_score")
    )
    rank = F.row_number().over(Window.orderBy(F.desc("f_score"), "column_name"))
    return scores.withColumn("selected", (rank <= k) & F.isnotnull("f_score"))


def mutual_information(
    df: DataFrame, columns: Sequence[str], label: str, bins: int = 10
) -> DataFrame:
    """Compute `mutual_info`, in nats, between the equal-width bin and the class for each non-empty `column_name`.

    Rows are weighted to balance the classes; otherwise a rare class would contribute almost no information.
    """
    window = Window.partitionBy("column_name")
    joint_prob = F.col("joint")
    return (
        binned(df, columns, bins, [label])
        .groupBy("column_name", label, "bin_no")
        .count()
        .repartition("column_name")
        .withColumn(
            "within_class",
            F.col("count")
            / F.sum("count").over(Window.partitionBy("column_name", label)),
        )
        .withColumn(
            "joint", F.col("within_class") / F.round(F.sum("within_class").over(window))
        )
        .withColumn(
            "bin_share",
            F.sum("joint").over(Window.partitionBy("column_name", "bin_no")),
        )
        .groupBy("column_name")
        .agg(
            F.sum(joint_prob * F.log(F.col("within_class") / F.col("bin_share"))).alias(
                "mutual_info"
            )
        )
    )


def assemble_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Assemble the named columns into the `features` vector that a `Learner` expects."""
    counts = {field.name: field.metadata.get(LEVEL_COUNT, 0) for field in df.schema}
    assembled_df = df.withColumn("features", assemble_vector(names))
    level_counts = [counts[name] for name in names]
    return (
        assembled_df.withMetadata("features", {LEVEL_COUNT: level_counts})
        if any(level_counts)
        else assembled_df
    )


def select_features(
    df: DataFrame, names: Sequence[str], selected: Sequence[str]
) -> DataFrame:
    """Slice the `features` vector, whose elements correspond to `names`, to the `selected` features."""
    return slice_features(df, [names.index(name) for name in selected])


def _build_ranking_table(
    spark: SparkSession, importances: Mapping[str, float]
) -> DataFrame:
    ranked = sorted(importances.items(), key=lambda entry: (-entry[1], entry[0]))
    rows = [(rank, *entry) for rank, entry in enumerate(ranked, 1)]
    return create_small_table(
        spark, rows, "place int, feature_name string, importance double"
    )


def importance_table(
    spark: SparkSession, predictor: Predictor, names: Sequence[str]
) -> DataFrame:
    """Return each `feature_name` with its `importance` in a fitted model and its one-based rank (`place`)."""
    return _build_ranking_table(spark, predictor.importances(names))


def forest_importances(
    train_df: DataFrame,
    names: Sequence[str],
    trees: int,
    depth: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a very large random forest on checkpointed training data and return its `importance_table`.

    Rows are binned once for all trees. Forests too large for that fall back to MLlib, which stores a count per row
    and tree, so they are trained as subforests, each on all rows: sequentially, or concurrently if the table is small.
    """
    if isinstance(
        forest := forest_classifier(trees, depth, seed), ForestLearner
    ) and forest.bins(train_df):
        return importance_table(train_df.sparkSession, forest.fit(train_df), names)
    sizes = [
        min(_TREES_PER_SUBFOREST, trees - offset)
        for offset in range(0, trees, _TREES_PER_SUBFOREST)
    ]

    def fit_subforest(index: int) -> dict[str, float]:
        return (
            forest_classifier(sizes[index], depth, seed + index * _SEED_STRIDE)
            .fit(train_df)
            .importances(names)
        )

    results = run_concurrently(
        train_df.sparkSession,
        fit_subforest,
        range(len(sizes)),
        at_once=8 if has_few_partitions(train_df) else 1,
    )
    totals = {
        name: sum(
            size * scores[name] for size, scores in zip(sizes, results, strict=True)
        )
        for name in names
    }
    grand_total = sum(totals.values()) or 1.0
    return _build_ranking_table(
        train_df.sparkSession,
        {name: total / grand_total for name, total in totals.items()},
    )


def select_from_model(
    predictor: Predictor, names: Sequence[str], threshold: float
) -> list[str]:
    """Return the features with importance of at least `threshold`, or the most important one if none qualify."""
    importances = predictor.importances(names)
    return [name for name in names if importances[name] >= threshold] or list(
        importances
    )[:1]


def backward_elimination(
    df: DataFrame,
    names: Sequence[str],
    learner: Learner,
    fewest: int = 1,
    step: int = 1,
) -> Iterator[tuple[list[str], Predictor]]:
    """Run recursive feature elimination on columns `names`, yielding each feature subset and its fitted model.

    Each iteration drops the `step` least important features and refits while at least `fewest` remain.
    """
    remaining = list(names)
    with learner.on_subsets(assemble_features(df, names)) as fit:
        while len(remaining) >= fewest:
            predictor = fit([names.index(name) for name in remaining])
            yield remaining, predictor
            least_important = list(predictor.importances(remaining))[-step:]
            remaining = [name for name in remaining if name not in least_important]


def permutation_importance(
    holdout_df: DataFrame,
    key: str,
    names: Sequence[str],
    predictor: Predictor,
    metric: Literal["accuracy", "mse"] = "accuracy",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return `base_<metric>`, `shuffled_<metric>`, the degradation (`importance`) and rank (`place`) per `feature_name`.

    Rows are randomly ordered and each takes the feature value from the next row, wrapping around. This cyclic shift
    is a random permutation of the whole table, and needs only one join and one scoring pass for all features.
    """
    ranked_df = checkpoint(
        with_random_position(
            holdout_df.select(key, "label", "features"), [key], seed=f"ring{seed}"
        )
    )
    shifted_df = ranked_df.selectExpr(
        "pmod(position - 1, group_size) AS position", "features AS lent"
    )
    baseline_index = len(names)
    permuted_features = F.transform(
        "features", lambda x, i: F.when(i == F.col("at"), F.get("lent", i)).otherwise(x)
    )
    permuted_df = (
        spread(checkpoint(ranked_df.join(shifted_df, "position")))
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(baseline_index))))
        .select("at", "label", permuted_features.alias("features"))
    )
    score = (
        accuracy("label", "prediction")
        if metric == "accuracy"
        else F.expr("avg(pow(prediction - label, 2))")
    )
    base = f"base_{metric}"
    shuffled = f"shuffled_{metric}"
    baseline_score = F.max(F.when(F.col("at") == baseline_index, F.col(shuffled))).over(
        Window.partitionBy()
    )
    return (
        predictor.transform(permuted_df)
        .groupBy("at")
        .agg(score.alias(shuffled))
        .select(
            F.get(literal_array(names), "at").alias("feature_name"),
            baseline_score.alias(base),
            shuffled,
        )
        .filter("feature_name IS NOT NULL")
        .withColumn(
            "importance",
            F.expr(
                f"{base} - {shuffled}"
                if metric == "accuracy"
                else f"{shuffled} - {base}"
            ),
        )
        .withColumn(
            "place",
            F.row_number().over(Window.orderBy(F.desc("importance"), "feature_name")),
        )
    )
