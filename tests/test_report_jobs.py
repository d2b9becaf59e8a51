"""Tests for the activity, operations and traffic jobs on small handwritten inputs."""

from datetime import datetime
from pathlib import Path

import pytest

from sievelab.plans import activity, operations, traffic
from tests.support import (
    to_pandas,
    read_report,
    roc_area,
    rows,
    write_files,
    write_table,
)


def test_each_kpi_is_exported_to_its_own_directory(spark, tmp_path, output):
    orders = [
        (1, datetime(2020, 3, 1), 1.0),
        (1, datetime(2021, 3, 1), 3.0),
        (2, datetime(2020, 2, 29), float("nan")),
        (3, datetime(2020, 3, 1), 9.0),
        (None, datetime(2030, 1, 1), 5.0),
        (4, None, None),
    ]
    schema = "o_custkey bigint, o_orderdate timestamp_ntz, o_totalprice double"
    source = write_table(tmp_path / "in", "orders", schema, orders)
    kpis_df = activity.user_activity_kpis(spark, source, output)
    assert rows(kpis_df.where("grain = 'month'").drop("grain")) == [
        ("02", 1, 1),
        ("03", 2, 3),
    ]
    assert len(list(Path(output).iterdir())) == 6
    assert read_report(f"{output}/new_users_by_year_month")[-1] == {
        "period_label": "2021-03",
        "new_users": "0",
    }
    assert activity.user_inactivity(spark, source).first()[:2] == (3, 1)
    assert activity.user_inactivity(spark, source, cutoff="2020-03-02").first()[:2] == (
        3,
        2,
    )
    top_user_stats = rows(activity.top_user_statistics(spark, source, n=1))
    assert top_user_stats == [
        ("average", 1, 1, 9.0, None),
        ("frequency", 1, 2, 2.0, 2**0.5),
    ]


def test_segment_balance_report_reads_semicolon_delimited_file(spark, tmp_path):
    csv_text = '"c_mktsegment";"c_nationkey";"c_acctbal"\n"a;b";2;-10\n"a;b";1;30\n;;40\n"c";1;NaN\n'
    report_df = operations.segment_balance_report(
        spark, write_files(tmp_path, {"accounts.csv": csv_text})
    )
    assert rows(report_df) == [
        (None, 1, 40, 20, "above", 0, 0, 100, None),
        ("a;b", 2, 10, 20, "below", 50, 50, 50, 1),
    ]


def test_cases_with_unparseable_timestamps_count_as_open(spark, tmp_path, output):
    csv_text = "category,opened_at,closed_at\nair,2023-03-11 12:00:00,2023-03-13\nair,2023-03-02,2023-03-01\nsoil,soon,\n"
    report_df = operations.case_resolution_times(
        spark, write_files(tmp_path / "in", {"cases.csv": csv_text}), output
    )
    assert rows(report_df) == [
        ("air", 2, 0, 0.25, 1.5, 0.25),
        ("soil", 1, 1, None, None, 0.25),
    ]
    assert [row["bin_no"] for row in read_report(f"{output}/duration_histogram")] == [
        "0",
        "9",
    ]


def test_after_hours_audit_parses_epoch_seconds(spark, tmp_path, output):
    csv_text = "event_id,user_id,ts\n1,7,1704150000\n2,7,1704150001\n3,0,\n"
    flagged_df = operations.after_hours_audit(
        spark, write_files(tmp_path / "in", {"events.csv": csv_text}), output
    )
    after_hours_ts = datetime(2024, 1, 1, 18, 0, 1)
    assert rows(flagged_df) == [
        (2, 7, after_hours_ts, "Monday", True, False),
        (3, 0, None, None, False, True),
    ]
    assert read_report(output) == [{"checked": "3", "after_hours": "1", "zero_id": "1"}]


@pytest.mark.parametrize(("folder", "site"), [("", 0), ("5000000000/", 5 * 10**9)])
def test_in_play_flag_spans_midnight_but_game_day_flag_does_not(
    spark, tmp_path, output, folder, site
):
    # Synthetic test data, including the truncated lines.
    counts_csv = "4/9/1995 20:55,1\n4/9/1995 21:00,2\n4/10/1995 0:30,3\n4/10/1995 1:30,4\n4/10/1995 2:00,-1\n4/10/19\n"
    games_csv = "04/09/95,22:00:00,00:30:00,41000,Owls,L 9-4 \n04/09/95,10:00:00,11:00:00,,Elks,suspended\n04/10/95,,\n"
    source = write_files(
        tmp_path / "in",
        {f"{folder}counts.csv": counts_csv, f"{folder}games.csv": games_csv},
    )
    impact_df = traffic.traffic_event_impact(spark, source, output).drop(
        "read_at", "month_name"
    )
    assert rows(impact_df) == [
        (site, 1, "Sunday", True, False, False, True, True, 41_000),
        (site, 2, "Sunday", True, False, True, True, True, 41_000),
        (site, 3, "Monday", False, True, True, False, False, None),
        (site, 4, "Monday", False, False, True, False, False, None),
    ]
    assert read_report(output) == [
        {"site_id": str(site), "readings": "4", "sensor_down": "1", "unreadable": "1"}
    ]


def test_game_classifier_achieves_high_auc_on_test_split(spark, data, output):
    scored_pdf = to_pandas(traffic.traffic_game_classifier(spark, data, output))
    assert (
        len(scored_pdf) == traffic.traffic_event_impact(spark, data).count()
        and scored_pdf.probability.between(0, 1).all()
    )
    for _, stratum in scored_pdf.groupby("near_play"):
        split_fractions = stratum.split_name.value_counts(normalize=True).to_dict()
        assert split_fractions == pytest.approx(
            {"test": 0.3, "validation": 0.21, "train": 0.49}, abs=0.01
        )
    test_pdf = scored_pdf[scored_pdf.split_name == "test"]
    assert roc_area(test_pdf.near_play, test_pdf.probability) > 0.85
    assert read_report(f"{output}/top_features")[0]["feature_name"] == "in_play"
