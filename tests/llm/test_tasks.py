import numpy as np
import pytest
from pyspark.sql import functions as F

from sievelab.llm.tasks import (
    VECTOR_ROWS_SCHEMA,
    repartition_by_load,
    vector_to_rows,
    sum_vectors,
    sanitize_text,
)
from tests.support import rows


@pytest.mark.parametrize("partitions", ["8", "400"])
def test_sum_vectors_is_independent_of_shuffle_partition_count(
    spark, settings, partitions
):
    def generate_partial_vectors(batches):
        return (
            vector_to_rows(np.arange(70_000) * row_id)
            for batch in batches
            for row_id in batch["id"].to_pylist()
        )

    settings({"spark.sql.shuffle.partitions": partitions})
    assert (
        sum_vectors(
            spark.range(5).mapInArrow(generate_partial_vectors, VECTOR_ROWS_SCHEMA),
            70_000,
        )
        == np.arange(70_000) * 10
    ).all()


def test_repartition_by_load_balances_hot_keys_and_retains_unweighted_keys(spark):
    skewed_df = spark.range(1200).selectExpr(
        "if(id < 800, id % 8, id) AS key", "1 AS load"
    )
    assignments = (
        repartition_by_load(skewed_df, skewed_df.where("key < 1192"), "key")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (
        len(assignments) == 1200
        and assignments.groupby("key").task.nunique().max() == 1
    )
    assert assignments.task.value_counts().between(145, 158).all()


def test_sanitize_text_replaces_nulls_and_invalid_utf8(spark):
    # The second text is deliberately invalid UTF-8.
    texts_df = spark.sql("VALUES (NULL), (string(X'61FF62')) AS texts(text)")
    assert rows(texts_df.select(sanitize_text("text"))) == [("",), ("a�b",)]
