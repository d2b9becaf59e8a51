"""Test the model quality and Spark execution cost of random forests trained on binned rows."""

import numpy as np
import pandas as pd
import pytest

from sievelab.operators import learners, selection
from sievelab.runtime import checkpoint
from tests.support import to_pandas, rows

FEATURE_NAMES = ["strong", "weak", "noise"]


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(3_000, 3)), columns=FEATURE_NAMES)
    amount = np.rint(3 * pdf.strong + pdf.weak + rng.logistic(size=len(pdf)))
    pdf = pdf.assign(
        id=pdf.index,
        fold_no=pdf.index % 2,
        amount=amount,
        label=(amount > 0).astype(int),
    )
    return checkpoint(
        selection.assemble_features(
            spark.createDataFrame(pdf), FEATURE_NAMES
        ).repartition(2)
    )


def test_forest_scores_and_feature_importances_match_mllib(examples):
    binned_forest, mllib_forest = (
        learners.forest_classifier(100, **params).fit(examples)
        for params in ({}, {"maxBins": 32})
    )
    scores = [
        to_pandas(forest.transform(examples), "id").score
        for forest in (binned_forest, mllib_forest)
    ]
    assert np.abs(scores[0] - scores[1]).mean() < 0.03
    assert binned_forest.importances(FEATURE_NAMES) == pytest.approx(
        mllib_forest.importances(FEATURE_NAMES), abs=0.03
    )


def test_rows_with_identical_features_contribute_by_count_and_weight(spark):
    columns = (
        "array(double(id % 2)) AS features",
        "int(id % 8 < 2) AS label",
        "if(id % 8 = 1, 9, 1) AS weight",
    )
    df = spark.range(400_000).selectExpr(*columns)
    scored_df = (
        learners.forest_classifier(10, 2)
        .fit(df)
        .transform(df)
        .selectExpr("features[0]", "score")
    )
    assert dict(rows(scored_df.distinct())) == pytest.approx(
        {0: 0.25, 1: 0.75}, abs=0.005
    )
