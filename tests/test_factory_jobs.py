import json
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from sievelab.cli import all_jobs, main
from sievelab.plans import factory
from tests.support import to_pandas, read_report, rows, write_files

HEADER = "TEST,STATUS,VALUE\n"
RULES = {
    "tests": [
        {"name": "rails", "prefix": ["V"], "pattern": []},
        {"name": "heat", "pattern": ["TEMP|BAT"]},
    ]
}

# Synthetic test data, including the truncated and malformed lines.
FILES = {
    "data/FAIL/20240401/A1_CODE_20240401_100000.csv": HEADER
    + "VBAT,1,2.\r\nlink lost\r\nOVERALL_TEST_RESULT,1,FAIL",
    "data/PASS/20240401/A1_20240401_100045.csv": HEADER
    + "VBAT,0,4\nVBAT,0,3.0\n\nTEMP,x,40\nVBAT,1,\n",
    "data/PASS/20240401/B2_20240401_110000.csv": "",
    "data/FAIL/20240402/B2_X_Y_20240402_110000.csv": HEADER + "USB,0,FAIL",
    "data/FAIL/20240402/C3_20240402_120000.csv": "VBAT,1,9",
    "data/PASS/20240402/C3_20240402_120000.csv": HEADER,
    "data/PASS/20240402/D4_20240231_120000.csv": HEADER,
    "data/PASS/20240402/D4_20240402_120000 (copy).csv": HEADER,
    "config/config.json": json.dumps(RULES, indent=2),
}


@pytest.fixture
def bench_folder(tmp_path) -> str:
    return write_files(tmp_path / "plant" / "bench1", FILES)


def test_report_runs_from_fixture_directory(spark, bench_folder, output):
    assert (
        main(
            [
                "factory_report",
                bench_folder,
                "--output",
                output,
                "--result",
                f"{output}/result",
            ]
        )
        == 0
    )
    (status,) = rows(spark.read.parquet(f"{output}/result"))
    assert status == ("bench1", 3, 6, 3, 3, 0.5, 0.5, 2, 1, 2 / 3, 1 / 3, 3, 6, 1)
    (log_dir,) = Path(output).glob("logs/fixture=bench1/logged_at=*")
    assert [row["test_name"] for row in read_report(log_dir / "report=failures")] == [
        "USB",
        "VBAT",
    ]
    assert read_report(log_dir / "report=hourly_summary")[0]["hours_mean"] == "2.00"
    assert {
        row["test_name"]
        for row in read_report(log_dir / "report=measurements/rule_name=heat")
    } == {"TEMP", "VBAT"}
    assert [
        row["median_value"]
        for row in read_report(log_dir / "report=measurements/rule_name=rails")
    ] == ["3.0"]
    reasons = {row["reason"] for row in read_report(f"{output}/set_aside")}
    assert reasons == {"impossible time", "not named like a run"}


@pytest.mark.parametrize(
    "contents", [{"notes.txt": "x"}, {"data/PASS/readme.txt": "x"}]
)
def test_report_exits_with_error_when_data_is_missing(
    spark, tmp_path, output, capsys, contents
):
    assert (
        main(
            [
                "factory_report",
                write_files(tmp_path / "idle", contents),
                "--output",
                output,
            ]
        )
        == 1
    )
    assert "idle" in capsys.readouterr().err
    assert main(["factory_report", str(tmp_path / "idle")]) == 1


def test_cli_help_lists_jobs(capsys):
    assert len(all_jobs()) > 90
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "transit_route" in capsys.readouterr().out


def test_any_pass_counts_a_unit_that_failed_later(spark, bench_folder):
    report = factory.factory_report(
        spark, str(Path(bench_folder).parent), any_pass=True
    ).first()
    assert (
        report.fixture,
        report.num_pass_units,
        report.num_units_overlapped_passfail,
    ) == ("bench1", 3, 0)


def test_incremental_ingest_adds_only_new_files(spark, bench_folder, output):
    factory.factory_measurement_ingest(spark, bench_folder, output)
    write_files(
        Path(bench_folder),
        {"data/PASS/20240403/E5_20240403_080000.csv": HEADER + "VBAT,0,3.9"},
    )
    measurements = factory.factory_measurement_ingest(spark, bench_folder, output)
    assert rows(
        spark.read.parquet(f"{output}/measurements").select(measurements.columns)
    ) == rows(measurements)
    assert Path(output, "measurements/fixture=bench1/run_date=2024-04-03").is_dir()
    assert rows(
        measurements.where("test_name = 'TEMP'").select("line_no", "test_status")
    ) == [(5, None)]
    assert spark.read.parquet(f"{output}/quarantine/files").count() == 2
    assert rows(
        spark.read.parquet(f"{output}/quarantine/lines").select("raw_line")
    ) == [("link lost\r",)]


def test_history_orders_fail_before_pass_on_timestamp_tie(spark, bench_folder):
    history = rows(
        factory.factory_retest_history(spark, bench_folder)
        .where("is_latest")
        .drop("file_path", "fixture")
    )
    assert history == [
        ("A1", "PASS", datetime(2024, 4, 1, 10, 0, 45), 2, 2, 45, True),
        ("B2", "FAIL", datetime(2024, 4, 2, 11), 2, 2, 86_400, True),
        ("C3", "PASS", datetime(2024, 4, 2, 12), 2, 2, 0, True),
    ]


def test_individual_reports_are_written(spark, bench_folder, output):
    factory.factory_hourly_throughput(spark, bench_folder, output)
    assert len(read_report(f"{output}/runs_by_date_and_hour")) == 4
    assert {row["std_runs"] for row in read_report(f"{output}/hourly_statistics")} == {
        "",
        "0.00",
    }
    factory.factory_measurement_stats(spark, bench_folder, output)
    assert len(list(Path(output).glob("measurement_stats/rule_name=*"))) == 2
    assert rows(
        factory.factory_measurement_pivot(spark, bench_folder).select("vbat").dropna()
    ) == [(2.0,), (4.0,)]


def test_approximate_quantiles_are_within_rank_error_bound(spark, data):
    readings_by_test = (
        to_pandas(factory.factory_measurement_ingest(spark, data))
        .dropna(subset="value_number")
        .groupby("test_name")
    )
    estimates = to_pandas(factory.factory_quantiles_approx(spark, data)).set_index(
        "test_name"
    )
    assert set(estimates.index) == set(readings_by_test.groups)
    for name, group in readings_by_test:
        sorted_values = np.sort(group.value_number)
        n = len(group)
        assert estimates.readings[name] == n
        for column, quantile in factory.REPORT_PERCENTILES.items():
            ranks = np.flatnonzero(sorted_values == estimates[column][name]) + 1
            assert np.abs(ranks - quantile * n).min() <= 0.001 * n + 1
