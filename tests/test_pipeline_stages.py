"""Tests for preprocessing and penalised logistic regression as MLlib stages: pipelines, tuning and persistence."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import functions as F

from sievelab.ml.classification import PenalisedLogistic
from sievelab.ml.features import (
    Assembler,
    MissingValueImputer,
    IndicatorEncoder,
    Scaler,
)
from sievelab.ml.search import SharedStagePipeline, cross_validate_logistic
from sievelab.plans import penalties, students
from sievelab.runtime import checkpoint_to_parquet, create_small_table
from tests.support import (
    to_pandas,
    mean_log_loss,
    reference_lasso,
    reference_logistic,
    read_report,
    roc_area,
    rows,
    read_stored_table,
)


@pytest.fixture(scope="module")
def loans(spark):
    rng = np.random.default_rng(2)
    income = rng.lognormal(size=300)
    region = rng.choice(["east", "north", "west"], 300)
    labels = (np.log(income) + (region == "west") + rng.logistic(size=300) > 0).astype(
        int
    )
    income_with_nans = np.where(rng.random(300) < 0.2, np.nan, income)
    records = zip(
        range(300), labels.tolist(), income_with_nans, region.tolist(), [0, 1] * 150
    )
    return checkpoint_to_parquet(
        create_small_table(
            spark,
            records,
            "id long, label int, income double, region string, fold_no int",
        )
    )


def make_loan_stages() -> list:
    inputs = {"inputCols": ["income", "region"]}
    encoder = IndicatorEncoder(inputCols=["region"], dropFirst=True)
    return [
        MissingValueImputer(**inputs),
        encoder,
        Assembler(**inputs),
        PenalisedLogistic(c=0.1),
    ]


def predict_probabilities(model, df, key_col: str) -> list[tuple]:
    return rows(
        model.transform(df).select(key_col, vector_to_array(F.col("probability"))[1])
    )


def reference_feature_matrix(students_pdf, train_mask) -> np.ndarray:
    """Build the student feature matrix, computing all statistics from the `train_mask` rows only."""
    raw = students_pdf.drop(columns=["student_id", "graduated", "hs_code"])
    raw = raw.assign(
        gpa_low=(raw.gpa < 2) * 1, admtest_low=(raw.admission_test < 80) * 1
    )
    columns = []
    for name, values in raw.loc[:, raw[train_mask].isna().mean() <= 0.3].items():
        train_values = values[train_mask].dropna()
        if name in ("professor", "classes_missed"):
            values = values.fillna(
                "prof_unknown"
                if name == "professor"
                else np.floor(train_values.median())
            )
            columns += [
                values == level for level in sorted(set(values[train_mask]))[1:]
            ]
        elif set(train_values) == {0, 1}:
            columns.append(values.fillna(int(train_values.mean() > 0.5)))
        else:
            values = values.fillna(train_values.median())
            scale = (
                values[train_mask].std(ddof=0) if train_values.nunique() > 1 else np.inf
            )
            columns.append((values - values[train_mask].mean()) / scale)
    return np.column_stack(columns).astype(float)


def test_param_grid_fit_matches_reference_l1_and_l2_solvers(spark):
    rng = np.random.default_rng(4)
    features = rng.standard_normal((400, 6)) * [1, 1, 0.1, 1, 1, 0]
    features[:, 2] += features[:, 0]
    labels = (features[:, 0] - features[:, 1] + rng.logistic(size=400) > 1).astype(int)
    df = create_small_table(
        spark,
        zip(labels.tolist(), features.tolist()),
        "label int, features array<double>",
    )
    lr = PenalisedLogistic(penalty="l1", c=0.05)
    grid = [
        {lr.penalty: "l2"},
        {},
        {lr.weighting: "balanced"},
        {lr.classWeights: [1, 4], lr.c: 10},
    ]
    models = lr.fit(df.withColumn("features", array_to_vector(F.col("features"))), grid)
    expected = [
        reference_logistic(features, labels, 20)[0],
        reference_lasso(features, labels, 20),
        reference_lasso(features, labels, 20, (200 / np.bincount(labels))[labels]),
        reference_lasso(features, labels, 0.1, 1 + 3 * labels),
    ]
    for model, reference in zip(models, expected, strict=True):
        assert [model["intercept"], *model["coefficients"]] == pytest.approx(
            reference, abs=1e-5
        )
        assert (np.array(model["coefficients"]) == 0).tolist() == (
            reference[1:] == 0
        ).tolist()
    assert [model["penalty"] for model in models] == [
        "l2",
        "l1",
        "l1",
        "l1",
    ] and models[1]["coefficients"].count(0) > 2


def test_mllib_cross_validator_tunes_stages_and_reloads_with_same_predictions(
    loans, output
):
    imputer, *_, lr = stages = make_loan_stages()
    grid = (
        ParamGridBuilder()
        .addGrid(imputer.maxMissing, [0.05, 0.5])
        .addGrid(lr.penalty, ["l1", "l2"])
        .build()
    )
    cv_params = {
        "evaluator": BinaryClassificationEvaluator(numBins=0),
        "numFolds": 2,
        "foldCol": "fold_no",
    }
    validator = CrossValidator(
        estimator=Pipeline(stages=stages),
        estimatorParamMaps=grid,
        parallelism=4,
        **cv_params,
    )
    cv_model = validator.fit(loans)
    shared_metrics = to_pandas(
        cross_validate_logistic(loans, SharedStagePipeline(stages=stages), grid, 2)
    )
    assert shared_metrics.groupby("candidate").roc_auc.mean().tolist() == pytest.approx(
        cv_model.avgMetrics
    )
    assert cv_model.bestModel.stages[-2].getInputCols() == [
        "income",
        "region=north",
        "region=west",
    ]
    cv_model.save(output)
    assert predict_probabilities(
        CrossValidatorModel.load(output), loans, "id"
    ) == predict_probabilities(cv_model, loans, "id")


def test_candidates_share_fitted_stages_until_params_differ(loans, output):
    *initial_stages, assembler, lr = make_loan_stages()
    scaler = Scaler(inputCols=["income"])
    grid = (
        ParamGridBuilder()
        .addGrid(scaler.method, ["standard", "min_max"])
        .addGrid(lr.c, [0.1, 10.0])
        .build()
    )
    pipeline = SharedStagePipeline(
        stages=[Pipeline(stages=initial_stages), scaler, assembler, lr]
    )
    fitted_stages = zip(
        *(model.stages for model in pipeline.fit(loans, grid)), strict=True
    )
    assert [len(set(map(id, stage))) for stage in fitted_stages] == [1, 1, 2, 2, 4]
    pipeline.save(output)
    assert SharedStagePipeline.load(output).getStages()[-1]["c"] == 0.1


def test_invalid_param_value_or_name_raises():
    with pytest.raises(ValueError, match="l1, l2"):
        PenalisedLogistic(penalty="lasso")
    with pytest.raises(AttributeError):
        Scaler(skip_binary=True)


def test_penalty_search_matches_reference_and_saves_best_model(spark, data, output):
    actual = to_pandas(penalties.student_penalty_search(spark, data, output)).set_index(
        ["penalty", "log10_c", "weighting"]
    )
    students_pdf = read_stored_table(data, "students").sort_values(
        "student_id", ignore_index=True
    )
    folds = to_pandas(
        students.student_stratified_split(spark, data), "student_id"
    ).fold_no
    labels = students_pdf.graduated.to_numpy()
    for log10_c, weighting in [(-1, "balanced"), (-2, "given")]:
        fold_metrics = []
        for fold in range(5):
            train_mask, validation_mask = (
                folds.notna() & (folds != fold)
            ).to_numpy(), (folds == fold).to_numpy()
            features = reference_feature_matrix(students_pdf, train_mask)
            y_train = labels[train_mask]
            sample_weights = (
                1 + 9 * y_train
                if weighting == "given"
                else (len(y_train) / 2 / np.bincount(y_train))[y_train]
            )
            intercept, *weights = reference_lasso(
                features[train_mask], y_train, 10.0**-log10_c, sample_weights
            )
            probabilities = 1 / (
                1
                + np.exp(-intercept - (features[validation_mask] * weights).sum(axis=1))
            )
            metrics = [
                metric_fn(labels[validation_mask], probabilities)
                for metric_fn in (roc_area, mean_log_loss)
            ]
            fold_metrics.append([*metrics, np.count_nonzero(weights)])
        assert actual.loc["l1", log10_c, weighting].tolist()[:3] == pytest.approx(
            np.mean(fold_metrics, axis=0), abs=1e-6
        )
    assert len(actual) == 28 and actual.mean_auc[actual.is_best].tolist() == [
        actual.mean_auc.max()
    ]
    assert actual.loc["l1", -4, "balanced"].tolist()[:3] == pytest.approx(
        [0.5, np.log(2), 0]
    )

    best_model = PipelineModel.load(f"{output}/model")
    scores = np.array(
        [
            score
            for _, score in predict_probabilities(
                best_model, students.load_students(spark, data), "student_id"
            )
        ]
    )
    (roc_report,) = read_report(f"{output}/test_roc")
    assert float(roc_report["roc_auc"]) == pytest.approx(
        roc_area(labels[folds.isna()], scores[folds.isna()])
    )
    assert len(read_report(f"{output}/coefficients")) == 1 + features.shape[1]


def test_penalty_search_returns_null_auc_for_single_class(spark, data, tmp_path):
    read_stored_table(data, "students").query("graduated == 1").head(30).to_parquet(
        tmp_path / "students.parquet", index=False
    )
    actual = to_pandas(penalties.student_penalty_search(spark, str(tmp_path)))
    assert (
        len(actual) == 28 and actual.mean_auc.isna().all() and actual.is_best.sum() == 1
    )
