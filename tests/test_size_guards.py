"""Tests that models with data-dependent size raise an error above their limit instead of silently truncating."""

import pytest

from sievelab.operators.bayes import NaiveBayes
from sievelab.operators.clustering import seeded_kmeans
from sievelab.operators.preparation import Indicators


@pytest.mark.parametrize(
    "kinds_kept",
    [
        lambda df, limit: len(
            NaiveBayes.fit(df, ["id"], "kind", max_classes=limit).classes
        ),
        lambda df, limit: len(Indicators.fit(df, ["kind"], max_levels=limit).names),
        lambda df, limit: seeded_kmeans(df, "kind", 1, max_classes=limit)
        .select("centre")
        .distinct()
        .count(),
    ],
    ids=["naive_bayes", "indicators", "seeded_kmeans"],
)
def test_raises_only_when_cardinality_exceeds_limit(spark, kinds_kept):
    df = spark.range(6).selectExpr(
        "id", "string(id % 3) AS kind", "array(double(id % 3)) AS point"
    )
    assert kinds_kept(df, 3) == 3
    with pytest.raises(ValueError, match="More than 2"):
        kinds_kept(df, 2)
