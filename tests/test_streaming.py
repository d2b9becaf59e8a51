"""Tests for streaming tables with late data, duplicates, restarts and a crash. All runs and posts are synthetic."""

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from sievelab.streaming import tables
from sievelab.streaming.upserts import StreamingUpsertTable, read_parquet_stream
from tests.support import rows, write_table

NOW = datetime(2024, 5, 1)


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


def make_run_file_row(status: str, timestamp: str) -> tuple:
    return f"bench1/data/{status}/any/A1_{timestamp}.csv", NOW


def test_late_arriving_run_is_counted_without_changing_status(spark, tmp_path, output):
    batches = [
        [make_run_file_row("FAIL", "20240402_100000"), ("stray.txt", NOW)],
        [make_run_file_row("PASS", "20240101_100000")],
        [make_run_file_row("PASS", "20240402_100000")],
    ]
    for batch_no, (batch, expected_status) in enumerate(
        zip(batches, ["FAIL", "FAIL", "PASS"])
    ):
        source = write_table(
            tmp_path / "in", f"part{batch_no}", tables.RUN_FILE_SCHEMA, batch
        )
        status_rows = rows(tables.refresh_unit_status(spark, source, output))
        assert status_rows == [
            ("bench1", "A1", batch_no + 1, 1, datetime(2024, 4, 2, 10), expected_status)
        ]


def test_hashtag_counts_deduplicate_statuses_within_and_across_batches(
    spark, tmp_path, output
):
    def make_fetch_row(
        status_id: int, created_at: str = "Mon May 06 23:30:00 -0100 2024"
    ) -> tuple:
        tags = [{"text": text} for text in ("owl", "owl", "")]
        return (
            0,
            "#owl",
            NOW,
            json.dumps(
                {
                    "id": status_id,
                    "created_at": created_at,
                    "entities": {"hashtags": tags},
                }
            ),
        )

    for batch_no, batch in enumerate(
        [
            [make_fetch_row(1), make_fetch_row(1)],
            [make_fetch_row(1), make_fetch_row(2), make_fetch_row(3, "Mon May 06")],
        ]
    ):
        source = write_table(
            tmp_path / "in", f"part{batch_no}", tables.FETCH_SCHEMA, batch
        )
        assert rows(tables.refresh_hashtag_counts(spark, source, output)) == [
            (date(2024, 5, 7), "owl", batch_no + 1)
        ]


def test_readings_are_counted_exactly_once_after_crash_between_write_and_commit(
    spark, tmp_path, output
):
    class CrashingUpsertTable(StreamingUpsertTable):
        def upsert(self, updates_df, batch_no):
            super().upsert(updates_df, batch_no)
            if batch_no == 1:
                raise OSError("lost before the batch was marked as done")

    def write_batch_and_build_table(name: str, *lines: str) -> StreamingUpsertTable:
        source = write_table(
            tmp_path / "in",
            name,
            tables.TRAFFIC_LINE_SCHEMA,
            [(7, "counts", line) for line in lines],
        )
        stream_df = read_parquet_stream(
            spark, source, tables.TRAFFIC_LINE_SCHEMA, files_per_batch=1
        )
        return replace(
            tables.build_hourly_traffic_table(stream_df, output), snapshot_every=2
        )

    write_batch_and_build_table(
        "a", "3/12/2023 2:00,5", "3/12/2023 2:05,1", "3/12/2023 9:00,4"
    )
    table = write_batch_and_build_table(
        "b", "3/12/2023 2:00,5", "3/12/2023 2:05,8", "3/12/2023 2:10,-1"
    )
    with pytest.raises(StreamingQueryException):
        CrashingUpsertTable(
            table.totals, table.key, table.folder, table.snapshot_every
        ).catch_up()
    recovered_df = write_batch_and_build_table(
        "c", "3/12/2023 2:05,2", "3/12/2023 2:59,0"
    ).catch_up()
    assert rows(recovered_df) == [
        (7, datetime(2023, 3, 12, 2), 3, 13, 8),
        (7, datetime(2023, 3, 12, 9), 1, 4, 4),
    ]
    assert Path(output, "snapshots/batch_no=1/_SUCCESS").exists()


def test_empty_source_produces_empty_table(spark, tmp_path, output):
    (tmp_path / "in").mkdir()
    assert tables.refresh_hourly_traffic(spark, str(tmp_path / "in"), output).isEmpty()


def test_upsert_deletes_only_superseded_files_written_by_same_instance(
    spark, tmp_path, output
):
    def make_totals_df(batch_no: int):
        return spark.range(1).selectExpr(
            f"{batch_no % 3} AS key", f"{batch_no} AS total"
        )

    StreamingUpsertTable(make_totals_df(0), ["key"], output).upsert(
        make_totals_df(0), 0
    )
    table = StreamingUpsertTable(make_totals_df(0), ["key"], output, snapshot_every=2)
    for batch_no in range(1, 7):
        table.upsert(make_totals_df(batch_no), batch_no)
    assert rows(table.read()) == [(0, 6), (1, 4), (2, 5)]
    retained_batches = [
        sorted(path.name[-1] for path in Path(output, subdir).glob("batch*"))
        for subdir in ("changes", "snapshots")
    ]
    assert retained_batches == [list("0456"), list("35")]
