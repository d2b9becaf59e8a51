"""Descriptive statistics, feature engineering and survival models for a shipwreck passenger dataset.

`source` contains the table `passengers`, or quoted CSV files `labelled*` and `unlabelled*` with headers matching
`PASSENGER_SCHEMA`. Only the labelled files have a `survived` column; it is predicted for unlabelled passengers.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievelab.functions.expressions import sql_value
from sievelab.functions.numeric import (
    all_finite,
    finite_or_null,
    logistic,
    percentage,
    nan_to_null,
)
from sievelab.functions.text import extract_title, token_initials
from sievelab.operators.bagging import BaggedForest, ForestConfig
from sievelab.operators.cleaning import filter_missing, nullify_sentinels
from sievelab.operators.encoding import build_ordinal_codes, with_codes_and_indicators
from sievelab.operators.evaluation import (
    accuracy,
    apply_threshold,
    predict_at_thresholds,
    confusion_matrix,
    roc_summary,
)
from sievelab.operators.joins import lookup_join, with_global_summary
from sievelab.operators.learners import forest_classifier
from sievelab.operators.logistic_studies import penalty_search
from sievelab.operators.out_of_bag import OutOfBag
from sievelab.operators.preparation import (
    Flags,
    Imputation,
    Indicators,
    align_columns,
    with_group_medians,
)
from sievelab.operators.profiling import kernel_density, melt, value_counts
from sievelab.operators.quantiles import box_stats
from sievelab.operators.sampling import random_fold, random_split
from sievelab.operators.selection import (
    backward_elimination,
    permutation_importance,
    assemble_features,
)
from sievelab.operators.tuning import cross_validate, learning_curve, measure
from sievelab.runtime import (
    NoDataError,
    checkpoint,
    run_concurrently,
    checkpoint_to_parquet,
    create_small_table,
    spread,
)
from sievelab.sources import files
from sievelab.sources.readers import read_delimited, read_table
from sievelab.sources.sinks import write_delimited, write_reports

__all__ = [
    "passenger_survival_model",
    "passenger_backward_selection",
    "passenger_features",
    "passenger_encoding",
    "passenger_group_statistics",
    "passenger_age_density",
    "passenger_survival_crosstab",
    "passenger_cross_validation",
    "passenger_permutation_importance",
    "passenger_out_of_bag",
    "passenger_coefficient_ranking",
    "passenger_learning_curve",
    "passenger_incomplete_records",
]

PASSENGER_SCHEMA = (
    "passenger_id bigint, pclass int, full_name string, sex string, age double, "
    "sib_sp int, parch int, fare double, cabin string, embarked string"
)
ADULT_AGE = 16
# Fill values for a missing cabin and a missing port.
UNKNOWN_DECK = "U"
DEFAULT_PORT = "S"
BASIC_FEATURES = ["pclass", "sex", "age", "sib_sp", "parch", "fare"]
NUMERIC_COLUMNS = ("pclass", "age_filled", "fare_filled")
# Category levels to one-hot encode for feature ranking.
INDICATOR_LEVELS = {
    "title": ["mrs.", "ms."],
    "person": ["female", "child"],
    "family_size": ["WithFamily"],
}
LOG10_INVERSE_STRENGTHS = range(-3, 4)
# Maps each prediction column to the minimum probability classified as "survived".
THRESHOLDS = {"predicted_50": 0.5, "predicted_58": 0.58}
_IS_LABELLED = "survived IS NOT NULL"
_TRAINING, _HOLDOUT, _UNLABELLED = (
    f"split_name = '{name}'" for name in ("train", "holdout", "unlabelled")
)


def load_passengers(spark: SparkSession, source: str) -> DataFrame:
    def read_csv_files() -> DataFrame:
        labelled = read_delimited(
            spark, f"{source}/labelled*", f"{PASSENGER_SCHEMA}, survived int"
        )
        if not files.glob(spark, f"{source}/unlabelled*"):
            return labelled
        unlabelled = read_delimited(spark, f"{source}/unlabelled*", PASSENGER_SCHEMA)
        return labelled.unionByName(unlabelled, allowMissingColumns=True)

    return read_table(spark, source, "passengers", otherwise=read_csv_files)


def derive_features(
    passengers: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Derive person type, title, family and deck features, and impute missing ages and fares.

    Imputation uses the median of the labelled rows in each passenger class. A zero fare is treated as missing, but
    is still included in the median.
    """
    age = nan_to_null("age")
    decks = token_initials("cabin", UNKNOWN_DECK)
    return with_group_medians(
        passengers, passengers.filter(_IS_LABELLED), ["age", "fare"], ["pclass"]
    ).select(
        "passenger_id",
        *passthrough_columns,
        F.when(age < ADULT_AGE, "child").otherwise(F.col("sex")).alias("person"),
        extract_title("full_name").alias("title"),
        F.expr("if(bigint(sib_sp) + parch = 0, 'Alone', 'WithFamily') AS family_size"),
        F.element_at(decks, -1).alias("deck"),
        F.array_join(F.sort_array(F.array_distinct(decks)), "").alias("decks"),
        F.coalesce(age, F.expr("age_median - age_median % 1")).alias("age_filled"),
        F.coalesce(F.nullifzero(nan_to_null("fare")), "fare_median").alias(
            "fare_filled"
        ),
        F.coalesce("embarked", F.lit(DEFAULT_PORT)).alias("port_filled"),
    )


def _with_split(passengers: DataFrame, folds: int = 5) -> DataFrame:
    """Add `label`, `split_name` (80% train, 20% holdout, or unlabelled) and an independent `fold_no`."""
    split = F.when(
        F.expr(_IS_LABELLED), random_split("passenger_id", {"train": 8, "holdout": 2})
    ).otherwise("unlabelled")
    fold = random_fold("passenger_id", folds, seed="fold")
    return passengers.withColumns(
        {"label": F.col("survived"), "split_name": split, "fold_no": fold}
    )


def _with_basic_features(
    passengers: DataFrame, train_filter: str, *passthrough_columns: str
) -> DataFrame:
    """Assemble the six basic features, imputing age and fare with the medians of rows matching `train_filter`."""
    numeric = passengers.withColumn("sex", F.expr("int(sex = 'female')"))
    assembled = assemble_features(
        Imputation.fit(numeric.filter(train_filter), ["age", "fare"]).transform(
            numeric
        ),
        BASIC_FEATURES,
    )
    return checkpoint(
        assembled.select(
            "passenger_id", "label", "fold_no", "features", *passthrough_columns
        )
    )


def _write_predictions(scored: DataFrame, prediction_column: str, path: str) -> None:
    predictions = scored.filter(_UNLABELLED).select(
        "passenger_id", F.col(prediction_column).alias("survived")
    )
    write_delimited(predictions, path, sep=",")


def passenger_survival_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    folds: int = 5,
    max_titles: int = 250_000,
) -> DataFrame:
    """Predict each passenger's survival probability using logistic regression with a cross-validated penalty.

    If `output` is set, writes the weights, holdout metrics and per-threshold predictions for unlabelled passengers.
    Titles are free text, so they are encoded with a lookup table. Each title gets its own weight, and more than
    `max_titles` distinct titles raises `ValueError`.
    """
    passengers = checkpoint(
        _with_split(
            derive_features(load_passengers(spark, source), ["pclass", "survived"]),
            folds,
        )
    )
    training = passengers.filter(_TRAINING)
    numeric_columns = list(NUMERIC_COLUMNS)
    title_codes = checkpoint_to_parquet(
        build_ordinal_codes(training.filter("title IS NOT NULL"), "title", "level")
    )
    if (title_count := title_codes.count()) > max_titles:
        raise ValueError(f"More than {max_titles:,} titles.")
    passengers = lookup_join(passengers, title_codes, ["title"], defaults={"level": -1})
    indicators = Indicators.fit(
        training, ["person", "family_size", "deck", "port_filled"]
    )
    feature_names = numeric_columns + indicators.names
    # A passenger class with no labelled ages or fares has no median, so fall back to the training mean.
    means = training.agg(
        *[
            F.zeroifnull(F.avg(finite_or_null(name))).alias(name)
            for name in numeric_columns
        ]
    ).first()
    assembled = assemble_features(
        indicators.transform(Imputation(means.asDict()).transform(passengers)),
        feature_names,
    )

    candidates, models = penalty_search(
        assembled.filter(_TRAINING),
        len(feature_names),
        folds,
        LOG10_INVERSE_STRENGTHS,
        title_count,
    )
    best = candidates.filter("is_best").first()
    if best is None:
        raise NoDataError(f"There are no labelled passengers in {source} to train on.")
    model = models[best.log10_c]
    effects = create_small_table(
        spark, enumerate(model.effects.tolist()), "level bigint, effect double"
    )
    probability = logistic(model.margin("features") + F.zeroifnull("effect")).alias(
        "probability"
    )
    scored = lookup_join(assembled, effects, ["level"]).select(
        "passenger_id", "split_name", "survived", probability
    )
    scored = scored.withColumns(
        {
            name: apply_threshold("probability", threshold)
            for name, threshold in THRESHOLDS.items()
        }
    )
    if output:
        weights = [
            ("intercept", model.intercept),
            *zip(feature_names, model.weights, strict=True),
        ]
        title_weights = title_codes.join(effects, "level").selectExpr(
            "concat('title=', title)", "effect"
        )
        predictions = predict_at_thresholds(
            scored.filter(_HOLDOUT), "probability", list(THRESHOLDS.values())
        )
        write_reports(
            output,
            penalties=candidates,
            weights=create_small_table(
                spark, weights, "feature_name string, weight double"
            ).union(title_weights),
            holdout_accuracy=predictions.groupBy("threshold").agg(
                accuracy("survived", "prediction").alias("accuracy")
            ),
            holdout_roc=roc_summary(scored.filter(_HOLDOUT), "survived", "probability"),
            holdout_confusion=confusion_matrix(
                predictions, "survived", "prediction", ["threshold"]
            ),
        )
        for name in THRESHOLDS:
            _write_predictions(scored, name, f"{output}/{name}")
    return scored


def passenger_backward_selection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trees: int = 200,
    depth: int = 6,
    folds: int = 5,
) -> DataFrame:
    """Run backward feature elimination with a random forest and flag the subset with the best holdout accuracy.

    If `output` is set, writes that subset's confusion matrix and its predictions for the unlabelled passengers.
    """
    passengers = _with_split(load_passengers(spark, source), folds)
    passengers = _with_basic_features(
        passengers, _TRAINING, "split_name", *BASIC_FEATURES
    )
    training = passengers.filter(_TRAINING)
    learner = forest_classifier(trees, depth)

    def evaluate_step(step: tuple) -> tuple:
        feature_names, forest = step
        scored = forest.transform(assemble_features(passengers, feature_names))
        holdout_accuracy = measure(scored.filter(_HOLDOUT), "accuracy").first().quality
        cv_error = 1 - cross_validate(
            assemble_features(training, feature_names),
            learner,
            range(folds),
            "accuracy",
        )
        return (
            list(forest.importances(feature_names)),
            holdout_accuracy,
            cv_error,
            scored,
        )

    results = run_concurrently(
        spark,
        evaluate_step,
        backward_elimination(spread(training), BASIC_FEATURES, learner, fewest=2),
    )
    best_features, _, _, scored = max(results, key=lambda result: result[1] or 0.0)
    if output:
        write_reports(
            output,
            validation_confusion=confusion_matrix(
                scored.filter(_HOLDOUT), "label", "prediction"
            ),
        )
        _write_predictions(scored, "prediction", f"{output}/predictions")
    rows = [
        (len(names), names, score, cv_error, names == best_features)
        for names, score, cv_error, _ in results
    ]
    schema = "feature_count int, features array<string>, accuracy double, cv_error double, chosen boolean"
    return create_small_table(spark, rows, schema)


def passenger_features(spark: SparkSession, source: str) -> DataFrame:
    """Return each passenger's person type, title, family and deck, with age and fare imputed from class medians."""
    return derive_features(load_passengers(spark, source))


def passenger_encoding(spark: SparkSession, source: str) -> DataFrame:
    """Ordinal- and one-hot encode sex, port and title, fitting on labelled rows so all rows get the same columns."""
    passengers = load_passengers(spark, source).withColumn(
        "title", extract_title("full_name")
    )
    encoded = with_codes_and_indicators(
        passengers, passengers.filter(_IS_LABELLED), ["sex", "embarked", "title"]
    )
    return encoded.select(
        "passenger_id", "sex_code", "embarked_code", "title_code", "indicators"
    )


def passenger_group_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Return the count, mean, standard deviation, mode and box-plot statistics of age and fare per passenger class."""
    values = melt(load_passengers(spark, source), ["age", "fare"], ["pclass"]).filter(
        "value IS NOT NULL"
    )
    summary_columns = ("value_count", "mean_value", "std_value", "mode_value")
    box_plot_columns = ("q1", "median_value", "q3", "low_whisker", "high_whisker")
    group_stats = box_stats(values, "value", ["pclass", "column_name"])
    return group_stats.select(
        "pclass",
        F.col("column_name").alias("measure_name"),
        *summary_columns,
        *box_plot_columns,
    )


def passenger_age_density(spark: SparkSession, source: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate of age for each passenger class, on a common grid."""
    ages = load_passengers(spark, source).select(
        "pclass", finite_or_null("age").alias("age")
    )
    return kernel_density(ages, "age", ["pclass"]).withColumnRenamed("at", "age_at")


def passenger_survival_crosstab(spark: SparkSession, source: str) -> DataFrame:
    """Return the frequency, proportion, outcome counts and survival rate for each level of class, sex and port."""
    survived = F.col("survived")
    outcomes = {
        "survivors": survived == 1,
        "lost": survived == 0,
        "unlabelled": survived.isNull(),
    }
    level_counts = value_counts(
        load_passengers(spark, source), ["pclass", "sex", "embarked"], **outcomes
    ).selectExpr(
        "column_name AS field_name",
        "value AS level_name",
        "row_count AS passenger_count",
        "row_share",
        *outcomes,
    )
    return level_counts.withColumn(
        "survival_pct", percentage("survivors", F.expr("survivors + lost"))
    )


def passenger_cross_validation(
    spark: SparkSession, source: str, folds: int = 10
) -> DataFrame:
    """Return the cross-validated accuracy and log loss of a logistic survival model at seven penalty strengths."""
    labelled = load_passengers(spark, source).filter(_IS_LABELLED)
    labelled = labelled.withColumns(
        {"label": F.col("survived"), "fold_no": random_fold("passenger_id", folds)}
    )
    assembled = _with_basic_features(labelled, _IS_LABELLED)
    return penalty_search(
        assembled, len(BASIC_FEATURES), folds, LOG10_INVERSE_STRENGTHS
    )[0]


def passenger_permutation_importance(
    spark: SparkSession, source: str, trees: int = 200, depth: int = 6
) -> DataFrame:
    """Return the drop in a random forest's holdout accuracy when each feature is permuted."""
    passengers = _with_basic_features(
        _with_split(load_passengers(spark, source)), _TRAINING, "split_name"
    )
    forest = forest_classifier(trees, depth).fit(spread(passengers.filter(_TRAINING)))
    return permutation_importance(
        passengers.filter(_HOLDOUT), "passenger_id", BASIC_FEATURES, forest
    )


def passenger_out_of_bag(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trees: int = 200,
    depth: int = 6,
) -> DataFrame:
    """Return the out-of-bag error and permutation importances of a random forest that predicts survival.

    Trains on all labelled passengers, since no holdout is needed. If `output` is set, writes the impurity
    importances alongside the permutation importances.
    """
    labelled = (
        load_passengers(spark, source)
        .filter(_IS_LABELLED)
        .withColumn("label", F.col("survived"))
    )
    if labelled.isEmpty():
        metrics_schema = "importance double, std_error double, place int, oob_share double, oob_error double"
        return create_small_table(spark, [], f"feature_name string, {metrics_schema}")
    assembled = _with_basic_features(
        labelled.withColumn("fold_no", F.lit(0)), _IS_LABELLED
    )
    forest = BaggedForest.fit(
        assembled, "passenger_id", ForestConfig(trees, depth, classes=2)
    )
    out_of_bag = OutOfBag.of(forest, assembled, "passenger_id")
    importances = out_of_bag.importances(BASIC_FEATURES)
    if output:
        write_reports(output, importances=importances)
    return with_global_summary(
        importances.drop("impurity_importance"), out_of_bag.summary()
    )


def _ordinal_encode(passengers: DataFrame) -> tuple[DataFrame, list[str]]:
    """Replace each categorical value with its index in sorted order. Return the DataFrame and the feature names."""
    names = ["person", "title", "family_size", "deck", "port_filled"]
    code_tables = run_concurrently(
        passengers.sparkSession,
        lambda name: build_ordinal_codes(passengers, name, "code"),
        names,
    )
    for name, codes in zip(names, code_tables, strict=True):
        passengers = (
            lookup_join(passengers, codes, [name])
            .withColumn(name, F.col("code"))
            .drop("code")
        )
    return passengers, names


def _one_hot_encode(passengers: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add indicators for `INDICATOR_LEVELS` and every port and deck. Return the DataFrame and the feature names."""
    deck_letters = passengers.select(
        F.explode(F.split("decks", "")).alias("decks")
    ).filter("decks != ''")
    deck_levels = Indicators.fit(deck_letters, ["decks"]).levels["decks"]
    deck_flags = Flags(
        {
            f"decks={letter}": f"contains(decks, {sql_value(letter)})"
            for letter in deck_levels
        }
    )
    indicators = Indicators(
        INDICATOR_LEVELS | Indicators.fit(passengers, ["port_filled"]).levels
    )
    return deck_flags.transform(indicators.transform(passengers)), [
        *indicators.names,
        *deck_flags.conditions,
    ]


def passenger_coefficient_ranking(
    spark: SparkSession, source: str, folds: int = 10
) -> DataFrame:
    """Rank features by signed logistic regression coefficient for the `codes` and `indicators` encodings.

    Includes each encoding's cross-validated accuracy so the two can be compared.
    """
    passengers = derive_features(load_passengers(spark, source), ["pclass", "survived"])
    passengers = passengers.filter(
        F.expr(_IS_LABELLED) & all_finite(NUMERIC_COLUMNS)
    ).withColumnRenamed("survived", "label")
    passengers = checkpoint(
        passengers.withColumn("fold_no", random_fold("passenger_id", folds))
    )
    encoders = {"codes": _ordinal_encode, "indicators": _one_hot_encode}

    def rank_features(encoding: str) -> list[tuple]:
        encoded, encoded_names = encoders[encoding](passengers)
        feature_names = [*NUMERIC_COLUMNS, *encoded_names]
        assembled = checkpoint(
            assemble_features(
                align_columns(encoded, feature_names, keep=["label", "fold_no"]),
                feature_names,
            )
        )
        cv_results, models = penalty_search(assembled, len(feature_names), folds, [0])
        mean_accuracy = cv_results.agg(F.max("mean_accuracy")).first()[0]
        weights = sorted(
            zip(feature_names, models[0].weights.tolist(), strict=True),
            key=lambda entry: (-entry[1], entry[0]),
        )
        return [
            (encoding, *entry, rank, mean_accuracy)
            for rank, entry in enumerate(weights, 1)
        ]

    schema = "encoding_name string, feature_name string, coefficient double, place int, cv_accuracy double"
    return create_small_table(
        spark,
        chain.from_iterable(run_concurrently(spark, rank_features, encoders)),
        schema,
    )


def passenger_learning_curve(
    spark: SparkSession,
    source: str,
    shares: Sequence[float] = (0.25, 0.5, 1.0),
    trees: int = 50,
    depth: int = 6,
    folds: int = 5,
) -> DataFrame:
    """Return a random forest's training and validation accuracy by training set size, to show if more data helps."""
    assembled = _with_basic_features(
        _with_split(load_passengers(spark, source).filter(_IS_LABELLED), folds),
        _IS_LABELLED,
    )
    curve = learning_curve(
        assembled,
        "passenger_id",
        forest_classifier(trees, depth),
        shares,
        range(folds),
        "accuracy",
    )
    return curve.toDF("train_share", "part", "mean_accuracy", "std_accuracy")


def passenger_incomplete_records(spark: SparkSession, source: str) -> DataFrame:
    """Return passengers with a missing age, fare or port, treating a zero fare as missing."""
    required_columns = ["age", "fare", "embarked"]
    passengers = nullify_sentinels(load_passengers(spark, source), {"fare": [0]})
    return filter_missing(passengers, required_columns, keep_gaps=True).select(
        "passenger_id", "pclass", *required_columns
    )
