import sys
from pathlib import Path
from urllib.parse import urlsplit

from sievelab.operators import sparse
from sievelab.operators.bagging import ForestConfig
from sievelab.operators.ordering import partition_by_range
from sievelab.operators.sparse import laid_out
from sievelab.runtime import broadcast_model, delete_checkpoints, checkpoint_to_parquet
from tests.support import rows, write_table


def test_delete_checkpoints_ignores_source_and_derived_dataframes(spark, tmp_path):
    source_df = spark.read.parquet(write_table(tmp_path, "given", "id int", [(1,)]))
    checkpoint_df = checkpoint_to_parquet(source_df)
    (checkpoint_file,) = (
        Path(urlsplit(uri).path) for uri in checkpoint_df.inputFiles()
    )
    delete_checkpoints(source_df, checkpoint_df.select("id"))
    assert checkpoint_file.exists()
    delete_checkpoints(checkpoint_df, checkpoint_df)
    assert not checkpoint_file.parent.exists() and rows(source_df) == [(1,)]


def test_broadcast_model_does_not_require_package_on_executors(spark):
    broadcast = broadcast_model(spark, ForestConfig(classes=3))
    rdd = spark.sparkContext.parallelize([0], 1).map(
        lambda _: (broadcast.value.outputs, type(broadcast.value).__module__)
    )
    assert rdd.mapValues(lambda module: module in sys.modules).collect() == [(3, False)]


def test_vectors_too_large_to_broadcast_are_joined_without_shuffling_entries(
    spark, like_a_cluster, capsys
):
    entries_df = spark.range(2_000).selectExpr(
        "if(id < 900, 0, id % 50) AS row", "id % 400 AS col", "id AS entry"
    )
    vectors_df = spark.range(400).selectExpr("id", "double(id) AS y")
    with laid_out(
        partition_by_range(entries_df, ["row", "col"]),
        vector_bytes=1,
        broadcast_bytes=0,
    ) as matrix:
        joined_df = matrix.with_vectors(vectors_df)
        assert rows(joined_df.select("entry", "y")) == [
            (entry, entry % 400) for entry in range(2_000)
        ]
        assert (
            joined_df.filter("row = 0")
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 1
        )
        joined_df.explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "ENSURE_REQUIREMENTS" in line
    ]
    assert shuffles and not any("_chunk" in line for line in shuffles)


def test_entries_per_task_are_bounded_regardless_of_matrix_size(spark, monkeypatch):
    monkeypatch.setattr(sparse, "_ENTRIES_PER_CHUNK", 500)
    entries_df = spark.range(10_000).selectExpr(
        "if(id < 4000, 0, id % 50) AS row", "id AS col"
    )
    with laid_out(
        sparse.partition_entries(entries_df, 10_000), vector_bytes=1, broadcast_bytes=0
    ) as matrix:
        joined_df = matrix.with_vectors(
            spark.range(10_000).selectExpr("id", "double(id) AS y")
        )
        partition_sizes = [
            size
            for _, size in rows(
                joined_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count()
            )
        ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 750
