"""Hyperparameter tuning for a preprocessing and logistic regression pipeline that predicts graduation.

See `students` for the format of `source`.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievelab.ml.classification import PenalisedLogistic
from sievelab.ml.features import (
    Assembler,
    ConditionFlagger,
    MissingValueImputer,
    IndicatorEncoder,
    Scaler,
)
from sievelab.ml.search import SharedStagePipeline, cross_validate_logistic
from sievelab.operators.evaluation import mark_best, roc_summary
from sievelab.plans.retention import CLASS_COSTS
from sievelab.plans.students import (
    CATEGORICAL_COLUMNS,
    LOW_SCORE_CONDITIONS,
    OUTCOME,
    TEST,
    TRAINING,
    UNKNOWN_PROFESSOR,
    load_students,
    get_numeric_columns,
    split_students,
)
from sievelab.runtime import checkpoint_to_parquet, create_small_table
from sievelab.sources.sinks import write_reports

__all__ = ["student_penalty_search"]

_HYPERPARAMETERS = ("penalty", "log10_c", "weighting")


def build_graduation_pipeline(
    numeric_columns: Sequence[str], weights: Mapping[int, float] = CLASS_COSTS
) -> SharedStagePipeline:
    """Build a logistic regression pipeline that preprocesses raw student rows as `student_feature_matrix` does."""
    input_columns = [*numeric_columns, "professor", *LOW_SCORE_CONDITIONS]
    fill_values = {"professor": UNKNOWN_PROFESSOR}
    stages = [
        ConditionFlagger(conditions=LOW_SCORE_CONDITIONS),
        MissingValueImputer(
            inputCols=input_columns,
            maxMissing=0.3,
            wholeCols=["classes_missed"],
            unknown=fill_values,
        ),
        IndicatorEncoder(
            inputCols=[name for name in CATEGORICAL_COLUMNS if name in input_columns],
            dropFirst=True,
        ),
        Scaler(inputCols=input_columns, skipBinary=True),
        Assembler(inputCols=input_columns),
        PenalisedLogistic(
            labelCol=OUTCOME, classWeights=[weights.get(label, 1.0) for label in (0, 1)]
        ),
    ]
    return SharedStagePipeline(stages=stages)


def _write_best_model_reports(
    model: PipelineModel, test: DataFrame, output: str
) -> None:
    *_, assembler, logistic = model.stages
    terms = zip(
        ["intercept", *assembler.getInputCols()],
        [logistic["intercept"], *logistic["coefficients"]],
    )
    scored = model.transform(test).select(
        OUTCOME, vector_to_array(F.col("rawPrediction"))[1].alias("margin")
    )
    model.save(f"{output}/model")
    write_reports(
        output,
        coefficients=create_small_table(
            test.sparkSession, terms, "term string, coefficient double"
        ),
        test_roc=roc_summary(checkpoint_to_parquet(scored), OUTCOME, "margin").select(
            "roc_auc"
        ),
    )


def student_penalty_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    penalties: Sequence[str] = ("l1", "l2"),
    log10_cs: Sequence[int] = (-4, -3, -2, -1, 0, 1, 2),
    weightings: Sequence[str] = ("balanced", "given"),
    weights: Mapping[int, float] = CLASS_COSTS,
    folds: int = 5,
) -> DataFrame:
    """Run a cross-validated grid search over logistic regression penalty type, strength and class weighting.

    Preprocessing and class weights are refitted in each fold of the 70% training split. `is_best` marks the candidate
    with the highest mean ROC AUC. If `output` is set, that pipeline is refitted on the full training split and saved
    along with its coefficients and test ROC AUC. Load it with `PipelineModel.load` to score raw rows.
    """
    students = load_students(spark, source)
    pipeline = build_graduation_pipeline(get_numeric_columns(students), weights)
    students = checkpoint_to_parquet(split_students(students))
    training = students.filter(TRAINING).withColumn(
        "fold_no", (F.col("split_position") % folds).cast("int")
    )
    estimator = pipeline.getStages()[-1]
    settings = list(product(penalties, log10_cs, weightings))
    param_grid = [
        {
            estimator.penalty: penalty,
            estimator.c: 10.0**log10_c,
            estimator.weighting: weighting,
        }
        for penalty, log10_c, weighting in settings
    ]

    metrics = {
        "mean_auc": "roc_auc",
        "mean_log_loss": "log_loss",
        "mean_features": "features",
    }
    by_candidate = cross_validate_logistic(
        training, pipeline, param_grid, folds
    ).groupBy("candidate")
    mean_metrics = by_candidate.agg(
        *[F.avg(metric).alias(name) for name, metric in metrics.items()]
    )
    candidate_rows = [(index, *setting) for index, setting in enumerate(settings)]
    candidates = create_small_table(
        spark,
        candidate_rows,
        "candidate int, penalty string, log10_c int, weighting string",
    )
    cv_results = candidates.join(mean_metrics, "candidate", "left")
    cv_results = checkpoint_to_parquet(
        mark_best(cv_results, "is_best", F.desc("mean_auc"), "candidate")
    )
    if output:
        best_params = param_grid[cv_results.filter("is_best").first().candidate]
        _write_best_model_reports(
            pipeline.fit(training, best_params), students.filter(TEST), output
        )
    return cv_results.select(*_HYPERPARAMETERS, *metrics, "is_best")
