"""Test listing and reading directory trees on the executors."""

import pytest

from sievelab.plans import factory
from sievelab.sources import files, readers, trees
from tests.support import rows, read_stored_table, write_files

CONTENTS = {
    "one/data/deep/er/a b+%20#?.csv": "é\r\n",
    "one/data/empty.csv": "",
    "one/data/.hidden": "x",
    "two/data/notes.gz": "not compressed",
    "two/other/skipped.csv": "y",
    "data": "a file where a folder is wanted",
}


def test_lists_and_reads_all_files_under_matching_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(trees, "_NAMES_PER_BATCH", 2)
    monkeypatch.setattr(trees, "_BYTES_PER_BATCH", 3)
    root = write_files(tmp_path / "odd [root] %41", CONTENTS)
    (tmp_path / "odd [root] %41/one/data/bare").mkdir()
    expected = sorted(
        (name, len(text.encode()), text.encode())
        for name, text in CONTENTS.items()
        if "/data/" in name
    )
    assert (
        rows(trees.read_file_contents(trees.list_tree(spark, root, "*/data"), root))
        == expected
    )
    assert [name for name, _ in rows(trees.list_tree(spark, root))] == sorted(CONTENTS)
    assert trees.list_tree(spark, root, "one/data/bare").isEmpty()


def test_large_directory_is_spread_across_partitions(spark, tmp_path):
    root = write_files(
        tmp_path, {f"hot/{number}": str(number) for number in range(400)}
    )
    partition_ids_df = trees.read_file_contents(
        trees.list_tree(spark, root), root
    ).selectExpr("spark_partition_id() AS task")
    counts = [count for _, count in rows(partition_ids_df.groupBy("task").count())]
    assert sum(counts) == 400 and max(counts) < 100


@pytest.mark.parametrize(
    ("path", "parts"),
    [
        ("file:/a b/", ("file", "", "/a b")),
        ("s3a://b", ("s3a", "b", "")),
        ("hdfs://h:9/x", ("hdfs", "h:9", "/x")),
    ],
)
def test_hadoop_paths_are_split_without_unescaping(path, parts):
    assert trees._split_uri(path) == parts


def test_falls_back_to_spark_scan_for_hadoop_only_filesystem(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(trees, "ARROW_SCHEMES", {})
    contents = {"top/a/one +1%.csv": "x\ny", "top/empty.csv": ""}
    root = write_files(tmp_path, contents)
    assert rows(readers.read_file_tree(spark, f"{root}/top", root)) == sorted(
        contents.items()
    )


def test_factory_jobs_match_on_tree_and_table_without_driver_listing(
    spark, data, tmp_path, monkeypatch
):
    monkeypatch.delattr(files, "scanned_files")
    root = write_files(
        tmp_path,
        read_stored_table(data, "run_files")
        .set_index("file_path")
        .csv_body.fillna("")
        .to_dict(),
    )
    for job in (
        factory.factory_file_inventory,
        factory.factory_report,
        factory.factory_failure_ranking,
    ):
        assert rows(job(spark, root)) == rows(job(spark, data))
    assert not any(
        root in path
        for path in factory.load_run_files(spark, root, for_bodies=True).inputFiles()
    )
