"""Hand-computed cases covering ties, nulls and boundary values for each job. All rows are synthetic test data."""

import json
import math
from datetime import datetime

import pytest

from sievelab.plans import clicks, passengers, scores, statuses, students, traffic
from tests.support import to_pandas, rows, write_files, write_table

PASSENGER_SCHEMA = "passenger_id bigint, pclass int, sex string, embarked string, age double, survived int"


def test_frequency_buckets_include_upper_bound(spark, tmp_path):
    lines = [
        f"0,seen {frequency}" + "," * 38
        for frequency in (1, 2, 3, 4, 5, 1024, 1025)
        for _ in range(frequency)
    ]
    actual_df = clicks.click_frequency_buckets(
        spark, write_files(tmp_path, {"log": "\n".join(lines)})
    )
    assert rows(actual_df) == [(1, 1), (2, 1), (4, 2), (8, 1), (1024, 1)]


def test_top_tokens_use_latest_fetch_and_break_ties_by_code_point(spark, tmp_path):
    def make_fetch_row(fetch_id: int, hour: int, text: str) -> tuple:
        tags = [{"text": tag} for tag in ("owl", "owl", "", None)]
        payload = {
            "id": 1,
            "text": text,
            "user": {"screen_name": ""},
            "entities": {"hashtags": tags},
        }
        return fetch_id, "#owl", datetime(2024, 5, 1, hour), json.dumps(payload)

    fetches = [
        make_fetch_row(9, 1, "old"),
        make_fetch_row(1, 2, "older id"),
        make_fetch_row(2, 2, "z\xa0z j i h g f e d c b a Z"),
    ]
    schema = (
        "fetch_id bigint, search_tag string, fetched_at timestamp_ntz, payload string"
    )
    actual = rows(
        statuses.status_top_tokens(
            spark, write_table(tmp_path, "statuses", schema, fetches)
        )
    )
    tied_word_rows = [
        ("word", rank, word, 1) for rank, word in enumerate("Zabcdefgh", 2)
    ]
    assert actual == [("hashtag", 1, "owl", 2), ("word", 1, "z", 2), *tied_word_rows]


@pytest.fixture
def stadium(tmp_path) -> str:
    """Write traffic counts and games lasting 186, 195 and 204 minutes.

    The mean is 195, so the first game is just inside the average_game cohort and the last is just outside it.
    """
    games = [
        "04/03/23,12:00:00,15:06:00,100,A,L 7-2",
        "04/03/23,12:00:00,15:06:00,100,A,L 7-2",
        "04/04/23,22:00:00,01:15:00,,B,suspended",
        "04/10/23,12:00:00,15:24:00,,C,W 6-2",
    ]
    counts = [
        "4/3/2023 10:59,1",
        "4/3/2023 11:00,30",
        "4/3/2023 15:06,31",
        "4/5/2023 2:15,8",
        "4/10/2023 0:00,50",
    ]
    counts.append("4/6/2023 1:00,-1")
    return write_files(
        tmp_path, {"games.csv": "\n".join(games), "counts.csv": "\n".join(counts)}
    )


def test_game_cohorts_at_boundary_values(spark, stadium):
    assert rows(traffic.traffic_game_cohorts(spark, stadium).drop("site_id")) == [
        ("average_game", 3, 62 / 3, 1),
        ("game_day", 4, 28.0, 2),
        ("in_play", 1, 31.0, 1),
        ("long_game", 1, 50.0, 1),
        ("near_play", 3, 23.0, 1),
        ("no_game", 1, 8.0, 0),
    ]


def test_weekday_summary_counts_distinct_games_by_start_day(spark, stadium):
    actual = rows(traffic.game_weekday_summary(spark, stadium).drop("site_id"))
    assert actual == [
        ("Monday", 2, 3.25, 100.0, 1, 1),
        ("Tuesday", 1, 3.25, None, 0, 0),
    ]


@pytest.fixture
def ship(tmp_path) -> str:
    records = [
        (1, 1, "male", "S", 10, 1),
        (2, 1, "male", "s", 30, 0),
        (3, 1, "male", "S", math.nan, None),
    ]
    records += [(4, 2, "female", None, 50, None), (5, 2, "male", "S", 50, 1)]
    return write_table(tmp_path, "passengers", PASSENGER_SCHEMA, records)


def test_zero_variance_class_has_no_age_density_but_extends_grid(spark, ship):
    actual_pdf = to_pandas(passengers.passenger_age_density(spark, ship), "grid_no")
    bandwidth = math.sqrt(200) * 2**-0.2
    assert actual_pdf.pclass.tolist() == [1] * 101 and actual_pdf.age_at[
        [0, 40, 100]
    ].tolist() == [0, 20, 50]
    midpoint_density = math.exp(-((10 / bandwidth) ** 2) / 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    assert (actual_pdf.bandwidth[40], actual_pdf.density[40]) == pytest.approx(
        (bandwidth, midpoint_density)
    )


def test_crosstab_keeps_null_category_and_excludes_unlabelled_rows_from_rate(
    spark, ship
):
    actual_df = (
        passengers.passenger_survival_crosstab(spark, ship)
        .where("field_name = 'embarked'")
        .drop("field_name")
    )
    assert rows(actual_df) == [
        (None, 1, 0.2, 0, 0, 1, None),
        ("S", 3, 0.6, 2, 0, 1, 100.0),
        ("s", 1, 0.2, 0, 1, 0, 0.0),
    ]


@pytest.fixture
def school(tmp_path) -> str:
    columns = {
        "rising": [1, 2, 3, 4],
        "double": [2, 4, 6, 8],
        "falling": [4, 3, 2, 1],
        "flat": [0, 0.4, 0.4, 0],
        "split": [0, math.inf, -1, -1],
        "gone": [None] * 4,
    }
    schema = "student_id bigint, graduated int, " + ", ".join(
        f"`{name}` double" for name in columns
    )
    return write_table(
        tmp_path,
        "students",
        schema,
        list(zip(range(4), [0, 0, 1, 1], *columns.values())),
    )


def test_pruning_keeps_last_correlated_feature_and_ignores_negative_correlation(
    spark, school
):
    assert rows(students.student_feature_pruning(spark, school)) == [
        ("double", pytest.approx(5), False, False, True),
        ("falling", pytest.approx(1.25), False, True, False),
        ("flat", pytest.approx(0.04), True, False, False),
        ("gone", None, True, False, False),
        ("rising", pytest.approx(1.25), False, True, False),
        ("split", pytest.approx(2 / 9), False, False, True),
    ]


def test_univariate_scores(spark, school):
    informative_scores = (pytest.approx(8), True, pytest.approx(math.log(2)), True)
    assert rows(students.student_univariate_selection(spark, school)) == [
        ("double", *informative_scores),
        ("falling", *informative_scores),
        ("flat", pytest.approx(0), True, pytest.approx(0), False),
        ("gone", None, False, 0, False),
        ("rising", *informative_scores),
        ("split", None, False, pytest.approx(math.log(2)), True),
    ]


def test_classification_report_includes_all_thresholds_and_labels_when_no_rows_are_scored(
    spark, tmp_path
):
    schema = "student_id bigint, graduated int, gpa double, admission_test double, classes_missed int"
    actual_df = scores.score_classification_report(
        spark, write_table(tmp_path, "students", schema, [(1, 1, None, 90, 0)])
    )
    assert rows(actual_df) == [
        (threshold, label, 0, 0, 0, None, None, None, None)
        for threshold in (0.5, 0.58)
        for label in (0, 1)
    ]


def test_histogram_bins_include_lower_edge_and_last_bin_includes_maximum(
    spark, tmp_path
):
    grades = [-5.0, -3.0, -3.001, 5.0, 13.0, 15.0, None, math.nan, math.inf]
    records = [
        (student_id, 1, grade, 7, None) for student_id, grade in enumerate(grades)
    ]
    schema = "student_id long, graduated int, gpa double, x01 int, x02 double"
    source = write_table(tmp_path, "students", schema, records)
    expected = [
        ("gpa", 0, -5.0, 2),
        ("gpa", 1, -3.0, 1),
        ("gpa", 5, 5.0, 1),
        ("gpa", 9, 13.0, 2),
        ("x01", 0, 7.0, 9),
    ]
    assert rows(students.student_histograms(spark, source)) == expected


def test_game_features_handle_midnight_rollover_attendance_boundaries_and_missing_scores(
    spark, tmp_path
):
    late_game = "12/31/99,23:30:00,01:00:00,40000,Owls,W 7-2x"
    early_game = "01/02/68,00:15:00,00:15:00,60000,Elks,L 10-6"
    lines = [
        late_game,
        late_game,
        early_game,
        "03/04/05,13:00:00,13:45:00,,Bees,suspended",
        "02/30/05,13:00:00,15:00:00,1,No,W 1-0",
    ]
    actual = rows(
        traffic.game_features(
            spark, write_files(tmp_path, {"games.csv": "\n".join(lines)})
        ).drop("site_id")
    )
    assert [
        [f"{timestamp:%Y-%m-%d %H:%M}" for timestamp in game[:4]] for game in actual
    ] == [
        [
            "1999-12-31 23:30",
            "2000-01-01 01:00",
            "1999-12-31 22:30",
            "2000-01-01 02:00",
        ],
        [
            "2005-03-04 13:00",
            "2005-03-04 13:45",
            "2005-03-04 12:00",
            "2005-03-04 14:45",
        ],
        [
            "2068-01-02 00:15",
            "2068-01-02 00:15",
            "2068-01-01 23:15",
            "2068-01-02 01:15",
        ],
    ]
    assert [game[4:] for game in actual] == [
        (1.5, 40_000, "40-50k", "Owls", "W", 7, 2, 5, True),
        (0.75, None, None, "Bees", None, None, None, None, None),
        (0.0, 60_000, None, "Elks", "L", 10, 6, 4, False),
    ]
