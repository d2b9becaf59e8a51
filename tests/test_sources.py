import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sievelab.runtime import (
    NoDataError,
    checkpoint,
    collect_bounded,
    get_shared_folder,
    create_small_table,
)
from sievelab.sources import readers, records, sinks
from tests.support import read_report, rows, write_files


def make_lines_df(spark, lines):
    return create_small_table(
        spark, enumerate(lines), "line_id bigint, raw_line string"
    )


def test_checkpoints_are_written_to_configured_directory(spark):
    assert checkpoint(spark.range(3)).count() == 3
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)
    assert list(Path(get_shared_folder(spark).removeprefix("file:")).glob("rdd-*"))


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="More than 2 things"):
        collect_bounded(spark.range(3), 2, "things")


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "200"})
    long_file_lines = [f"pré {number}" for number in range(150)]
    short_file_lines = ["", "x"]
    input_dir = write_files(
        tmp_path,
        {
            "a.txt": "\n".join(long_file_lines),
            "sub/b.txt": "\r\n".join(short_file_lines),
        },
        "latin-1",
    )
    numbered_df = readers.read_numbered_lines(spark, input_dir, readers.LATIN1)
    assert rows(numbered_df.select("line_id", "raw_line")) == list(
        enumerate(long_file_lines + short_file_lines, 1)
    )
    per_file_rows = rows(readers.read_file_lines(spark, input_dir, readers.LATIN1))
    assert [row[1:] for row in per_file_rows] == [
        *enumerate(long_file_lines, 1),
        *enumerate(short_file_lines, 1),
    ]


def test_read_file_tree_handles_empty_files_and_special_characters_in_paths(
    spark, tmp_path
):
    contents = {"top/a/one (copy) +1%.csv": "x\ny", "top/a/b/empty.csv": ""}
    root = write_files(tmp_path / "the root", contents)
    assert rows(readers.read_file_tree(spark, f"{root}/top", root)) == sorted(
        contents.items()
    )


def test_missing_table_raises_no_data_error(spark, tmp_path):
    with pytest.raises(NoDataError, match="no orders data"):
        readers.read_table(spark, str(tmp_path), "orders")


@pytest.mark.parametrize(
    ("sep", "encoding"), [("\t", readers.UTF8), (";", readers.LATIN1)]
)
def test_delimited_text_round_trips(spark, tmp_path, sep, encoding):
    schema = "id bigint, note string"
    df = create_small_table(
        spark, [(1, ' say "é";\tnow\n\\ '), (2, None), (2**40, "plain")], schema
    )
    sinks.write_delimited(df, f"{tmp_path}/out", sep=sep, encoding=encoding)
    reloaded_df = readers.read_delimited(
        spark, f"{tmp_path}/out", schema, sep=sep, encoding=encoding, multiline=True
    )
    assert rows(reloaded_df) == rows(df)


def test_read_delimited_resolves_columns_by_name_or_position(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": 'b,extra,a\n"1",x,oops\n2,y,3\n'})
    assert rows(readers.read_delimited(spark, input_dir, "a int, b int")) == [
        (None, 1),
        (3, 2),
    ]
    by_position_df = readers.read_delimited(
        spark, input_dir, "first int, second string", header=False
    )
    assert rows(by_position_df) == [(None, "extra"), (1, "x"), (2, "y")]


def test_write_reports_formats_decimals_and_does_not_overwrite(spark, tmp_path):
    df = create_small_table(
        spark, [(1 / 3, None, [1, 2])], "share double, gap double, list array<int>"
    )
    sinks.write_reports(str(tmp_path), decimals=2, shares=df)
    assert read_report(tmp_path / "shares") == [
        {"share": "0.33", "gap": "", "list": "[1,2]"}
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        sinks.write_reports(str(tmp_path), shares=df)


def test_json_keeps_null_fields(spark, tmp_path):
    sinks.write_json(
        create_small_table(spark, [(1, None)], "id int, note string"), f"{tmp_path}/out"
    )
    assert json.loads(
        "".join(path.read_text() for path in tmp_path.glob("out/*.json"))
    ) == {"id": 1, "note": None}


def test_append_new_rows_skips_existing_keys(spark, tmp_path):
    for row_count in (4, 6, 6):
        df = spark.range(row_count).withColumn("half", (F.col("id") % 2).cast("string"))
        sinks.append_new_rows(df, f"{tmp_path}/table", ["id"], partition_by=["half"])
    assert rows(spark.read.parquet(f"{tmp_path}/table").select("id")) == [
        (row_id,) for row_id in range(6)
    ]


def test_parse_records_rejects_lines_that_do_not_match_schema(spark):
    lines_df = make_lines_df(
        spark,
        [
            "1\tAda ",
            "2\tBo\t\t",
            "3\t",
            "\tCy",
            "x\tDi",
            "4\tEd\tmore",
            "",
            "9" * 20 + "\tFy",
        ],
    )
    parsed_df = records.parse_records(lines_df, "id bigint, name string")
    assert rows(parsed_df.filter("accepted").select("id", "name")) == [
        (1, "Ada "),
        (2, "Bo"),
    ]
    assert rows(parsed_df.filter("NOT accepted").select("id", "name").distinct()) == [
        (None, None)
    ]
    assert rows(records.profile_field_counts(lines_df, "\t")) == [
        (0, 1),
        (1, 1),
        (2, 5),
        (3, 1),
    ]


def test_point_parsers_return_null_for_malformed_lines(spark):
    labeled_df = records.parse_labeled_points(
        make_lines_df(spark, ["1987.0,0.5,1", "1987,null,1", ""]), 2
    )
    assert rows(labeled_df.select("label", "features")) == [
        (None, None),
        (None, None),
        (1987.0, [0.5, 1.0]),
    ]
    assert rows(records.count_parse_results(labeled_df, "label")) == [(3, 1, 2)]
    categorical_df = records.parse_categorical_points(
        make_lines_df(spark, ["1\ta,", "2\ta\tb", "0\ta"]), 2
    )
    assert rows(categorical_df.select("label", "fields").dropna()) == [(1, ["a", ""])]
    series_df = records.parse_keyed_series(
        make_lines_df(spark, [" 4  1 2 ", "4.5 1 2", "4 1 nan", "4 1"]), ("x",), 2
    )
    assert rows(series_df.select("x", "series").dropna(how="all")) == [(4, [1.0, 2.0])]


def test_section_headers_are_forward_filled_within_but_not_across_files(
    spark, like_a_cluster
):
    lines = [
        ("a", 1, "before any header"),
        ("a", 2, " [One]\r"),
        ("a", 3, "; comment"),
        ("a", 700_000, "\tfar  away\r"),
        ("a", 1_500_000, "[Two]"),
        ("a", 1_500_001, " \r"),
        ("a", 2**40, "end"),
        ("b", 9, "no header here"),
    ]
    tagged_df = records.tag_sections(
        create_small_table(
            spark, lines, "file_path string, line_no bigint, raw_line string"
        )
    )
    assert rows(tagged_df) == [
        ("a", 700_000, "[One]", "far  away", ["far", "away"]),
        ("a", 2**40, "[Two]", "end", ["end"]),
    ]
