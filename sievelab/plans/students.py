"""Exploratory analysis and preprocessing of student data, in which about 10% of students do not graduate.

`source` contains the `students` table, or is a semicolon-delimited file with a header, in which flag columns may be
encoded as Yes/No.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sievelab.functions.numeric import all_finite, recode
from sievelab.operators import profiling
from sievelab.operators.cleaning import numeric_columns
from sievelab.operators.decomposition import describe_components, pca
from sievelab.operators.information import knn_mutual_information
from sievelab.operators.joins import lookup_join
from sievelab.operators.kernels import Kernel, kernel_pca
from sievelab.operators.neighbour_graph import Descent, measured_recall, neighbour_graph
from sievelab.operators.ordering import top_k
from sievelab.operators.preparation import (
    Dropping,
    Flags,
    Imputation,
    Indicators,
    Preparation,
    Scaling,
)
from sievelab.operators.resampling import synthetic_minority
from sievelab.operators.sampling import class_weights, random_split, stratified_split
from sievelab.operators.selection import (
    anova_scores,
    mutual_information,
    prune_features,
    assemble_features,
)
from sievelab.runtime import checkpoint, checkpoint_to_parquet, create_small_table
from sievelab.sources.readers import read_delimited, read_table
from sievelab.sources.sinks import write_reports

__all__ = [
    "student_profile",
    "student_histograms",
    "student_correlations",
    "student_outliers",
    "student_feature_matrix",
    "student_feature_pruning",
    "student_univariate_selection",
    "student_neighbour_information",
    "student_nearest_peers",
    "student_stratified_split",
    "student_oversampling",
    "student_component_study",
    "student_kernel_components",
    "student_flag_rates",
]

KEY, OUTCOME = "student_id", "graduated"
FLAG_COLUMNS = (OUTCOME, "athlete", "greek", "illness")
FLAG_CODES = {"Yes": 1, "No": 0, "1": 1, "0": 0}
# Conditions that define the low-score flag columns.
LOW_SCORE_CONDITIONS = {"gpa_low": "gpa < 2", "admtest_low": "admission_test < 80"}
CATEGORICAL_COLUMNS = ("professor", "classes_missed")
UNKNOWN_PROFESSOR = "prof_unknown"
CORE_NUMERIC_COLUMNS = ("gpa", "admission_test", "x01", "x02", "x03", "x04")
TRAINING = "split_name = 'train'"
TEST = "split_name = 'test'"


def load_students(spark: SparkSession, source: str) -> DataFrame:
    def read_csv_file() -> DataFrame:
        students = read_delimited(spark, source, sep=";")
        flags = {
            name: recode(F.col(name).cast("string"), FLAG_CODES)
            for name in FLAG_COLUMNS
            if name in students.columns
        }
        return students.withColumns(flags | {KEY: F.col(KEY).cast("bigint")})

    return read_table(spark, source, "students", otherwise=read_csv_file)


def get_numeric_columns(students: DataFrame) -> list[str]:
    """Return the numeric column names, excluding the key and the outcome."""
    return numeric_columns(students, without=(KEY, OUTCOME))


def to_examples(
    students: DataFrame, columns: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Build labelled examples with the outcome as `label` and `columns` assembled into `features`."""
    return assemble_features(students, columns).select(
        KEY, F.col(OUTCOME).alias("label"), "features", *extra_columns
    )


def to_standardized_examples(students: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build labelled examples from the z-scores of `columns`, dropping rows with missing or non-finite values."""
    complete_cases = students.filter(all_finite(columns))
    return to_examples(
        Scaling.fit(complete_cases, columns).transform(complete_cases), columns
    )


def split_students(students: DataFrame) -> DataFrame:
    """Add `split_name` and `split_position` for a 70/30 train/test split stratified by outcome."""
    return stratified_split(students, [KEY], OUTCOME, {"test": 3, "train": 7})


def fit_encoding(
    train_df: DataFrame, columns: Sequence[str]
) -> tuple[Preparation, list[str]]:
    """Fit a pipeline that flags low scores, drops columns over 30% missing, imputes and one-hot encodes categoricals.

    Returns the fitted pipeline and its output feature names.
    """
    add_flags, columns = Flags(LOW_SCORE_CONDITIONS), [
        *columns,
        "professor",
        *LOW_SCORE_CONDITIONS,
    ]
    train_df = add_flags.transform(train_df)
    imputer = Imputation.fit(
        train_df,
        columns,
        max_missing=0.3,
        whole=["classes_missed"],
        unknown={"professor": UNKNOWN_PROFESSOR},
    )
    retained_columns = [name for name in columns if name not in imputer.dropped]
    categorical_columns = [
        name for name in CATEGORICAL_COLUMNS if name in retained_columns
    ]
    encoder = Indicators.fit(
        imputer.transform(train_df), categorical_columns, drop_first=True
    )
    feature_names = [
        name for name in retained_columns if name not in categorical_columns
    ] + encoder.names
    return (
        Preparation((Dropping(["hs_code"]), add_flags, imputer, encoder)),
        feature_names,
    )


def fit_feature_matrix(students: DataFrame) -> tuple[DataFrame, Preparation, list[str]]:
    """Fit encoding and scaling on a random 70% training split.

    Returns the students with `split_name` added, the fitted pipeline and the feature names.
    """
    split_df = students.withColumn(
        "split_name", random_split(KEY, {"train": 7, "test": 3})
    )
    pipeline, feature_names = fit_encoding(
        split_df.filter(TRAINING), get_numeric_columns(students)
    )
    scaler = Scaling.fit(
        pipeline.transform(split_df.filter(TRAINING)), feature_names, skip_binary=True
    )
    return split_df, pipeline.then(scaler), feature_names


def student_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each column's type, missing and distinct counts, summary statistics and skew, overall and per outcome."""
    students = load_students(spark, source)
    cohorts = students.withColumn(
        "cohort",
        F.expr(f"explode(array('all', if({OUTCOME} = 1, 'graduated', 'left')))"),
    )
    profile = profiling.profile_columns(cohorts, students.drop(KEY).columns, ["cohort"])
    column_kind = F.expr("max(if(cohort = 'all', column_kind, NULL))").over(
        Window.partitionBy("column_name")
    )
    counts = (
        F.col("value_count").alias("present_count"),
        "missing_count",
        "missing_share",
        "distinct_count",
    )
    stats = (
        "mean_value",
        "std_value",
        "min_value",
        "q1",
        "median_value",
        "q3",
        "max_value",
        "skew",
    )
    return profile.select(
        "column_name", "cohort", column_kind.alias("column_kind"), *counts, *stats
    )


def student_histograms(spark: SparkSession, source: str, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram for each numeric feature."""
    students = load_students(spark, source)
    return profiling.histogram(
        students, get_numeric_columns(students), bins
    ).withColumnRenamed("column_name", "feature_name")


def student_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the numeric columns, including the outcome, ranked per column."""
    students = load_students(spark, source)
    return profiling.correlation_matrix(
        students, [OUTCOME, *get_numeric_columns(students)]
    )


def student_outliers(
    spark: SparkSession, source: str, columns: Sequence[str] = ("gpa", "admission_test")
) -> DataFrame:
    """Detect outliers in grades and test scores using z-score, IQR and percentile thresholds."""
    outliers = profiling.detect_outliers(load_students(spark, source), columns, [KEY])
    return outliers.withColumnsRenamed(
        {"column_name": "measure_name", "value": "measured"}
    )


def student_feature_matrix(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each student's flagged, imputed, encoded and scaled features, fitting on a 70% training split.

    If `output` is set, reports the imputed and dropped columns and saves the fitted pipeline for `Preparation.load`.
    """
    students, pipeline, feature_names = fit_feature_matrix(load_students(spark, source))
    if output:
        pipeline.save(spark, f"{output}/preparation")
        imputer = next(step for step in pipeline.steps if isinstance(step, Imputation))
        write_reports(output, gaps=imputer.report(spark))
    return profiling.melt(pipeline.transform(students), feature_names, [KEY]).toDF(
        KEY, "feature_name", "feature_value"
    )


def student_feature_pruning(spark: SparkSession, source: str) -> DataFrame:
    """Flag features that have low variance or are highly correlated with a later column."""
    students = load_students(spark, source)
    return prune_features(students, get_numeric_columns(students))


def student_univariate_selection(
    spark: SparkSession, source: str, min_information: float = 0.10
) -> DataFrame:
    """Score features against the outcome by ANOVA and mutual information, and flag those selected by each method."""
    students = load_students(spark, source)
    columns = get_numeric_columns(students)
    return (
        anova_scores(students, columns, OUTCOME, k=16)
        .join(mutual_information(students, columns, OUTCOME), "column_name", "left")
        .fillna({"mutual_info": 0.0})
        .withColumn("informative", F.col("mutual_info") > min_information)
        .withColumnsRenamed({"column_name": "feature_name", "selected": "in_best_16"})
    )


def student_neighbour_information(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    k: int = 3,
    min_information: float = 0.10,
) -> DataFrame:
    """Rank features by mutual information with the outcome, estimated from `k` nearest neighbours instead of bins.

    If `output` is set, reports which of the top 16 features by ANOVA F-score are not `informative`.
    """
    students = load_students(spark, source)
    columns = get_numeric_columns(students)
    estimates = knn_mutual_information(students, KEY, columns, OUTCOME, k).toDF(
        "feature_name", "mutual_info"
    )
    ranking = top_k(estimates, [F.desc("mutual_info"), "feature_name"], len(columns))
    ranking = ranking.withColumn("informative", F.col("mutual_info") > min_information)
    if output:
        ranking = checkpoint_to_parquet(ranking)
        top_features = (
            anova_scores(students, columns, OUTCOME, k=16)
            .filter("selected")
            .drop("selected")
        )
        uninformative = top_features.toDF("feature_name", "f_score").join(
            ranking.filter("NOT informative"), "feature_name"
        )
        write_reports(
            output,
            uninformative_best=uninformative.drop("informative").orderBy(
                F.desc("f_score")
            ),
        )
    return ranking


def student_nearest_peers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    k: int = 5,
    degree: int = 24,
    trees: int = 4,
) -> DataFrame:
    """Return each student's `k` nearest neighbours over all preprocessed features, with the neighbours' outcomes.

    Uses the same approximate search as oversampling. If `output` is set, reports per-iteration progress and recall
    on a sample.
    """
    students, pipeline, feature_names = fit_feature_matrix(load_students(spark, source))
    points = checkpoint_to_parquet(
        to_examples(pipeline.transform(students), feature_names).toDF(
            "id", OUTCOME, "point"
        )
    )
    graph = neighbour_graph(points, k, Descent(degree, trees))
    if output:
        write_reports(
            output,
            progress=graph.progress,
            recall=measured_recall(points, graph.neighbours, k),
        )
    outcomes = points.selectExpr("id AS peer_id", f"{OUTCOME} AS peer_graduated")
    return lookup_join(
        graph.neighbours.toDF(KEY, "place", "peer_id", "distance"),
        outcomes,
        ["peer_id"],
        "inner",
    )


def student_stratified_split(
    spark: SparkSession, source: str, folds: int = 5
) -> DataFrame:
    """Create a stratified 70/30 split, with stratified folds and balanced class weights for the training rows."""
    students = checkpoint(
        split_students(load_students(spark, source).select(KEY, OUTCOME))
    )
    # The weights have one row per class, so they are safe to broadcast at any input size.
    return students.join(
        F.broadcast(class_weights(students.filter(TRAINING), OUTCOME)), OUTCOME, "left"
    ).selectExpr(
        KEY,
        OUTCOME,
        "split_name",
        f"if({TRAINING}, int(split_position % {folds}), NULL) AS fold_no",
        f"if({TRAINING}, class_weight, NULL) AS class_weight",
    )


def student_oversampling(
    spark: SparkSession, source: str, columns: Sequence[str] = CORE_NUMERIC_COLUMNS
) -> DataFrame:
    """Generate SMOTE samples to balance the classes by interpolating between minority rows and their neighbours."""
    examples = checkpoint(
        to_standardized_examples(load_students(spark, source), columns)
    )
    return synthetic_minority(examples, KEY).withColumnRenamed("label", OUTCOME)


def student_component_study(
    spark: SparkSession,
    source: str,
    columns: Sequence[str] = (*CORE_NUMERIC_COLUMNS, "x05", "x06", "x07"),
    k: int = 3,
) -> DataFrame:
    """Run PCA on the standardized `columns` and describe the top `k` components by variable and by professor."""
    students = (
        load_students(spark, source)
        .filter(all_finite(columns))
        .fillna({"professor": UNKNOWN_PROFESSOR})
    )
    features_df = assemble_features(students, columns)
    return describe_components(
        features_df,
        "features",
        columns,
        "professor",
        pca(features_df, "features", standardize=True),
        k,
    )


def student_kernel_components(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    gamma: float = 0.15,
    landmarks: int = 400,
) -> DataFrame:
    """Project students onto two RBF kernel PCA components. If `output` is set, report explained variance ratios."""
    examples = to_standardized_examples(
        load_students(spark, source), CORE_NUMERIC_COLUMNS
    )
    fitted = kernel_pca(examples, "features", Kernel("rbf", gamma), 2, landmarks)
    if fitted is None:
        return create_small_table(
            spark, [], f"{KEY} bigint, score1 double, score2 double"
        )
    project, variance_ratios = fitted
    if output:
        report = create_small_table(
            spark,
            enumerate(variance_ratios, 1),
            "component_no int, variance_share double",
        )
        write_reports(output, variance_shares=report)
    return examples.withColumn("scores", project("features")).selectExpr(
        KEY, "scores[0] AS score1", "scores[1] AS score2"
    )


def student_flag_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the rate of each flag, grouped by graduation outcome."""
    rates = profiling.flag_rates(
        load_students(spark, source),
        [name for name in FLAG_COLUMNS if name != OUTCOME],
        [OUTCOME],
    )
    return rates.withColumnRenamed("column_name", "flag_name")
