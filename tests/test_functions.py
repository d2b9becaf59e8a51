import hashlib
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sievelab.functions import hashing, numeric, parsing, text, times, vectors
from sievelab.functions.expressions import literal_array
from sievelab.runtime import create_small_table


@pytest.fixture
def apply(spark):
    """Return a function that evaluates an expression over column `v` for each input value, in order."""

    def evaluate(expression, values, data_type="string"):
        return [
            row[0]
            for row in create_small_table(spark, zip(values), f"v {data_type}")
            .select(expression)
            .collect()
        ]

    return evaluate


def test_parse_integer_rejects_malformed_and_overflowing_values(apply):
    texts = ["7", "-007", "+3", " 7", "7\n", "7.0", "", None, "9223372036854775808"]
    assert apply(parsing.parse_integer("v"), texts) == [7, -7, 3] + [None] * 6


def test_parse_decimal_rejects_malformed_and_non_finite_values(apply):
    texts = [
        "3.",
        "-.5",
        "1e3",
        "1d",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        ".",
        " 1",
        "9" * 8_000,
    ]
    assert apply(parsing.parse_decimal("v"), texts) == [3.0, -0.5, 1000.0] + [None] * 8


def test_parse_numbers_requires_all_fields_to_be_valid(apply):
    lines = [
        "1,2.5, 3",
        "1,2",
        "1,,3",
        "1,NaN,3",
        "1,2f,3",
        "1,1e999,3",
        "1,2.2.2,3",
        "",
    ]
    assert (
        apply(parsing.parse_numbers(F.split("v", ","), 3), lines)
        == [[1.0, 2.5, 3.0]] + [None] * 7
    )


@pytest.mark.parametrize("sep", ["\t", "||"])
def test_trailing_empty_fields_are_dropped(apply, sep):
    lines = [line.replace("/", sep) for line in ["a/b//", "/b", "", "//", "a /"]]
    assert apply(parsing.split_fields("v", sep), lines) == [
        ["a", "b"],
        ["", "b"],
        [],
        [],
        ["a "],
    ]


def test_parse_time_rejects_invalid_timestamps_but_allows_dst_gap(apply):
    texts = [
        "3/12/2023 2:30",
        "2/30/2023 0:00",
        "1/1/2023 24:00",
        "4/20/2023 17:1",
        "1/1/0000 0:00",
        "2023-01-01",
        "",
    ]
    assert (
        apply(parsing.parse_time("v", "M/d/yyyy H:mm"), texts)
        == [datetime(2023, 3, 12, 2, 30)] + [None] * 6
    )
    assert apply(parsing.parse_time("v", "yyyyMMdd_HHmmss"), ["20240401_060160"]) == [
        None
    ]


def test_two_digit_years_pivot_at_1969(apply):
    years = apply(
        F.year(parsing.parse_time("v", "MM/dd/yy")),
        ["01/01/69", "12/31/68", "02/29/00", "02/29/99"],
    )
    assert years == [1969, 2068, 2000, None]


def test_calendar_features_and_durations_use_wall_clock_time(apply):
    dst_gap_times = [datetime(2023, 3, 12, 2, 30, 5)]
    calendar = F.struct(
        *[value.alias(name) for name, value in times.calendar_features("v").items()]
    )
    assert apply(calendar, dst_gap_times, "timestamp_ntz") == [
        (dst_gap_times[0].date(), 2, 9_005.0, "Sunday", "March")
    ]
    assert apply(times.hour_start("v"), dst_gap_times, "timestamp_ntz") == [
        datetime(2023, 3, 12, 2)
    ]
    assert apply(
        times.duration(times.shift_minutes("v", -90), "v", "hour"),
        dst_gap_times,
        "timestamp_ntz",
    ) == [1.5]


def test_after_hours_uses_local_weekday(apply):
    closing_hours = dict.fromkeys(times.WEEKDAYS, 18) | {"Saturday": 21}
    friday_6pm = int((datetime(2024, 7, 5, 22) - datetime(1970, 1, 1)).total_seconds())
    seconds = [
        friday_6pm,
        friday_6pm + 1,
        friday_6pm + 5 * 3_600,
        friday_6pm + 7 * 3_600,
        friday_6pm + 93_600,
        None,
    ]
    is_after_hours = times.after_hours(
        times.to_local_time(times.from_epoch_seconds("v"), "America/New_York"),
        closing_hours,
    )
    assert apply(is_after_hours, seconds, "bigint") == [
        False,
        True,
        True,
        False,
        False,
        False,
    ]


def test_normalize_text_and_tokenize(apply):
    tokens = text.tokenize(text.normalize_text("v"))
    assert apply(tokens, [" * It's under_score,\tCafé\x0b42! "]) == [
        ["its", "underscore", "caf", "42"]
    ]
    assert apply(tokens, ["!", None]) == [[], None]
    assert apply(text.normalize_text("v", ascii_only=False), ["Café!"]) == ["café"]
    assert apply(text.tokenize("v", text.UNICODE_SPACE), ["a b \nc"]) == [
        ["a", "b", "c"]
    ]


def test_prefixes_are_anchored_and_patterns_are_not(apply):
    assert apply(
        text.matches_any("v", ["V|X"], ["P.R"]), ["VBAT", "AX", "A_PWR", "pwr"]
    ) == [True, False, True, False]


def test_extract_title(apply):
    names = [
        "Ash, Mr. Bo",
        "ASH, THE Lady . B. C",
        "Ash Jr., Bo",
        "A, B, Dr. C",
        "Ash,.",
        "No comma. Here",
    ]
    assert apply(text.extract_title("v"), names) == [
        "mr.",
        "the lady.",
        None,
        "b, dr.",
        ".",
        None,
    ]


def test_token_initials(apply):
    assert apply(text.token_initials("v", "U"), ["F  G63 ", " ", None]) == [
        ["F", "G"],
        ["U"],
        ["U"],
    ]


def test_score_features(apply):
    features = F.struct(*text.score_features("v").values())
    expected = [("W", 7, 2, 5, True), ("L", 10, 6, 4, False), (None,) * 5]
    assert apply(features, ["W 7-2 ", "L 10-6", "suspended"]) == expected


def test_bin_values_flag_and_finite_or_null(apply):
    values = [0.0, 1.0, 2.0, math.nan, None]
    assert apply(numeric.bin_values("v", [0, 1, 2], "ab"), values, "double") == [
        None,
        "a",
        "b",
        None,
        None,
    ]
    assert apply(
        numeric.bin_values("v", [0, 1, 2], "ab", "left"), values, "double"
    ) == ["a", "b", None, None, None]
    assert apply(numeric.flag(F.col("v") < 1), values, "double") == [1, 0, 0, 0, 0]
    assert apply(
        numeric.finite_or_null("v"), [1.0, math.inf, -math.inf, math.nan], "double"
    ) == [1.0, None, None, None]


def test_recode_raises_on_unknown_values_only_in_strict_mode(apply):
    codes = {"Yes": 1, "No": 0}
    assert apply(numeric.recode("v", codes), ["Yes", "No", None]) == [1, 0, None]
    assert apply(numeric.recode("v", codes, strict=False), ["Maybe"]) == [None]
    with pytest.raises(Exception, match="Unknown code 'Maybe'"):
        apply(numeric.recode("v", codes), ["Maybe"])


def test_logistic_clips_margin(apply):
    low, middle, missing = apply(numeric.logistic("v"), [-500.0, 0.0, None], "double")
    assert (low, middle, missing) == (pytest.approx(1 / (1 + math.exp(20))), 0.5, None)


def test_polar_angle_is_fraction_of_full_turn(apply):
    angle = numeric.to_polar(F.col("v")[0], F.col("v")[1])["angle"]
    assert apply(
        angle, [[1, 0], [0, -1], [-1, 0], [0, 1], [0, 0]], "array<double>"
    ) == [0, 0.25, 0.5, 0.75, None]


@pytest.mark.parametrize(
    ("build", "vector", "expected"),
    [
        (lambda: vectors.sum_by_phase("v", 2), range(6), [6, 9]),
        (lambda: vectors.sum_by_phase("v", 3), range(6), [3, 5, 7]),
        (lambda: vectors.sum_by_block("v", 3), range(6), [3, 12]),
        (lambda: vectors.sum_by_block("v", 2), range(6), [1, 5, 9]),
        (lambda: vectors.two_way_interactions("v"), [2, 3], [2, 3, 4, 6, 6, 9]),
        (lambda: vectors.fractional_change("v"), [1, 3], [-0.5, 0.5]),
        (lambda: vectors.fractional_change("v"), [-1, 1], None),
        (lambda: vectors.deviation("v"), [1, 5], 2),
        (lambda: vectors.dot("v", literal_array([1.0, 1.5])), [1, 0.5], 1.75),
        (lambda: vectors.distance("v", vectors.scale("v", 2.0)), [3, 4], 5),
        (lambda: vectors.subtract("v", literal_array([1.0, 1.0])), [3, 4], [2, 3]),
        (
            lambda: vectors.interpolate("v", literal_array([4.0, 0.0]), F.lit(0.25)),
            [0, 4],
            [1, 3],
        ),
    ],
)
def test_vector_arithmetic(apply, build, vector, expected):
    assert apply(build(), [list(vector)], "array<double>") == [expected]


@pytest.mark.parametrize("buckets", [4, 100, 32_768, 2**31 - 1])
def test_md5_bucket_uses_full_digest(apply, buckets):
    tokens = ["otter0", "", "naïve7"]
    expected = [
        int(hashlib.md5(token.encode()).hexdigest(), 16) % buckets for token in tokens
    ]
    assert apply(hashing.md5_bucket("v", buckets), tokens) == expected


def test_literal_array_preserves_special_characters_and_float_precision(apply):
    special_strings = ["it's", "back\\slash", "${name}", "ünï", ""]
    assert apply(literal_array(special_strings), ["x"]) == [special_strings]
    assert apply(literal_array([0.1 + 0.2, 1e-300, math.inf]), ["x"]) == [
        [0.1 + 0.2, 1e-300, math.inf]
    ]
