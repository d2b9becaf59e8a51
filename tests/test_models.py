"""Tests for model operators on synthetic data with a known signal, against in-memory references where available."""

import numpy as np
import pandas as pd
import pytest

from sievelab.operators import learners, selection
from sievelab.operators.blocks import Blocks
from sievelab.operators.decomposition import pca, scree_table
from sievelab.operators.kernels import Kernel, kernel_pca
from sievelab.operators.logistic import (
    LogisticProblem,
    fit_logistic,
    exclude_fold,
    compute_wald_tests,
)
from sievelab.operators.sparse_logistic import OneHotModel
from sievelab.runtime import NoDataError, checkpoint
from tests.support import to_pandas, reference_logistic, make_points_df, rows

FEATURE_NAMES = ["strong", "weak", "noise"]


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    rng = np.random.default_rng(14)
    pdf = pd.DataFrame(rng.normal(size=(600, 3)), columns=FEATURE_NAMES)
    label = 3 * pdf.strong + pdf.weak + rng.logistic(size=600) > 0
    return pdf.assign(
        label=label.astype(int), ring=(pdf.strong**2 + pdf.weak**2 > 1.4).astype(int)
    )


@pytest.fixture(scope="module")
def examples(spark, planted):
    df = spark.createDataFrame(
        planted.assign(id=planted.index, fold_no=planted.index % 3)
    )
    return checkpoint(selection.assemble_features(df, FEATURE_NAMES).repartition(2))


def test_batched_logistic_fits_match_separate_fits(examples, planted):
    problems = {
        "all": LogisticProblem(range(3)),
        "some": LogisticProblem([0, 2], penalty=5.0, rows=exclude_fold(1)),
    }
    models = fit_logistic(Blocks(examples), 3, problems)
    expected, _ = reference_logistic(
        planted[FEATURE_NAMES].to_numpy(), planted.label.to_numpy(), 0.0
    )
    np.testing.assert_allclose(
        [models["all"].intercept, *models["all"].weights], expected, atol=1e-7
    )
    subset = planted[planted.index % 3 != 1]
    (_, strong, noise), _ = reference_logistic(
        subset[["strong", "noise"]].to_numpy(), subset.label.to_numpy(), 5.0
    )
    np.testing.assert_allclose(models["some"].weights, [strong, 0, noise], atol=1e-7)


def test_duplicate_feature_has_null_standard_error(examples):
    wald_df = compute_wald_tests(
        selection.assemble_features(examples, ["strong", "strong"]), ["a", "b"]
    )
    assert rows(wald_df.select("std_error", "significant").distinct()) == [
        (None, False)
    ]


def test_one_hot_model_converges_with_vector_and_table_weights(examples, planted):
    df = examples.selectExpr(
        "id", "label", "array(string(sign(strong)), string(sign(weak))) AS fields"
    )
    design = np.column_stack(
        [planted[name] * sign > 0 for name in ("strong", "weak") for sign in (1, -1)]
    )
    (intercept, *weights), _ = reference_logistic(
        design, planted.label.to_numpy(), 0.05 * len(planted)
    )
    for limit in (100, 0):
        scores = to_pandas(
            OneHotModel.fit(df, 0.05, 30, limit, shard_size=2).transform(df), "id"
        ).probability
        np.testing.assert_allclose(
            scores, 1 / (1 + np.exp(-intercept - design @ weights)), atol=1e-4
        )


@pytest.mark.parametrize(
    ("limit", "training"),
    [(1_000, "fold_no > 0"), (0, "fold_no > 0"), (1_000, "false")],
)
def test_fit_transform_matches_transform(examples, like_a_cluster, limit, training):
    fields = "CASE id WHEN 0 THEN null WHEN 3 THEN array('new') ELSE array(string(sign(weak)), string(id % 30)) END"
    df = examples.selectExpr("id", "fold_no", "label", f"{fields} AS fields")
    model, scored_df = OneHotModel.fit_transform(
        df, training, 0.05, 2, limit, shard_size=8
    )
    assert scored_df.columns == ["id", "fold_no", "label", "probability"]
    assert rows(scored_df) == rows(model.transform(df))


def test_levels_and_sample_weights_match_one_hot_columns_and_repeated_rows(
    examples, planted
):
    problem = LogisticProblem(range(3), 2.0, lambda block: 1 + 2 * block["label"])
    model = fit_logistic(
        Blocks(examples.withColumn("level", examples.id % 6 - 1)),
        3,
        {0: problem},
        levels=5,
    )[0]
    oversampled = planted.loc[planted.index.repeat(1 + 2 * planted.label)]
    design = np.column_stack(
        [oversampled[FEATURE_NAMES], np.eye(6)[oversampled.index % 6, 1:]]
    )
    expected, _ = reference_logistic(design, oversampled.label.to_numpy(), 2.0)
    np.testing.assert_allclose(
        [model.intercept, *model.weights, *model.effects], expected, atol=1e-7
    )


def test_single_split_separates_unordered_categories(examples):
    df = examples.selectExpr("string(id % 6) AS kind", "int(id % 2) AS label")
    df = selection.assemble_features(
        checkpoint(learners.encode_categoricals(df, {"kind": list("012345")})), ["kind"]
    )
    assert (
        learners.forest_classifier(1, depth=1)
        .fit(df)
        .transform(df)
        .where("prediction != label")
        .isEmpty()
    )


def test_selectors_find_informative_features(examples):
    steps = list(
        selection.backward_elimination(
            examples, FEATURE_NAMES, learners.logistic_classifier(0.01)
        )
    )
    assert [names for names, _ in steps] == [
        FEATURE_NAMES,
        ["strong", "weak"],
        ["strong"],
    ]
    forest = learners.forest_classifier(20).fit(examples.where("fold_no > 0"))
    assert selection.select_from_model(forest, FEATURE_NAMES, 0.5) == ["strong"]
    assert len(forest.model.trees) == 20
    ranking = to_pandas(
        selection.permutation_importance(
            examples.where("fold_no = 0"), "id", FEATURE_NAMES, forest
        ),
        "place",
    )
    assert (
        ranking.feature_name[0] == "strong"
        and ranking.importance[0] > 0.2 > ranking.importance[1]
    )


def test_batched_forest_importances_match_single_forest(examples):
    actual = dict(
        rows(
            selection.forest_importances(
                examples, FEATURE_NAMES, trees=200, depth=5
            ).drop("place")
        )
    )
    assert sum(actual.values()) == pytest.approx(1)
    assert actual == pytest.approx(
        learners.forest_classifier(200).fit(examples).importances(FEATURE_NAMES),
        abs=0.02,
    )


def test_fit_raises_on_empty_input(examples):
    with pytest.raises(NoDataError):
        learners.forest_classifier(5).fit(examples.where("id < 0"))


def test_pca_of_collinear_points(spark):
    points = np.arange(20.0).reshape(5, 4)
    df = make_points_df(spark, points)
    components = pca(df, "point")
    np.testing.assert_allclose(components.eigenvalues, [128, 0, 0, 0], atol=1e-9)
    columns = components.scores("point", 1, centred=False), components.reconstruction(
        "point", 1
    )
    scores, reconstructed = df.where("id = 0").select(*columns).first()
    np.testing.assert_allclose([*scores, *reconstructed], [3, 0, 1, 2, 3], atol=1e-9)


def test_standardized_pca_excludes_constant_features(spark):
    points = np.column_stack(
        [np.random.default_rng(15).normal(size=(50, 2)) * [1, 1e4], np.full(50, 0.3)]
    )
    scree = to_pandas(
        scree_table(
            spark, pca(make_points_df(spark, points), "point", standardize=True)
        )
    )
    assert len(scree) == 2 and scree.eigenvalue.sum() == pytest.approx(2)


def test_kernel_pca_is_exact_when_all_rows_are_landmarks(spark):
    points = np.random.default_rng(16).normal(size=(40, 3)) * [2, 1, 0.5]
    kernel = Kernel("rbf", 0.2)
    projection, variance_ratios = kernel_pca(
        make_points_df(spark, points), "point", kernel, 2
    )
    centring = np.eye(40) - 1 / 40
    eigenvalues = np.linalg.eigvalsh(
        centring @ kernel.between(points, points) @ centring
    )[::-1]
    np.testing.assert_allclose(
        (projection.apply(points) ** 2).sum(axis=0), eigenvalues[:2]
    )
    np.testing.assert_allclose(variance_ratios, eigenvalues[:2] / eigenvalues.sum())
