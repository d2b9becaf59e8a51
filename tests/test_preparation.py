import math

import pytest

from sievelab.operators import encoding
from sievelab.operators.preparation import (
    Flags,
    Imputation,
    Indicators,
    Preparation,
    Scaling,
    align_columns,
)
from sievelab.runtime import create_small_table
from tests.support import rows

SCHEMA = "id int, size double, flag int, colour string, rare double"
COLUMNS = ["size", "flag", "colour", "rare"]


@pytest.fixture
def training(spark):
    records = [
        (1, 1.0, 0, "red", None),
        (2, 1.0, 1, "it's blue", None),
        (3, 4.0, None, None, None),
        (4, 9.0, 0, "red", None),
        (5, math.nan, 1, "red", 1.0),
    ]
    return create_small_table(spark, records, SCHEMA)


@pytest.mark.parametrize(
    ("strategy", "fill"), [("median", 2.5), ("mean", 3.75), ("mode", 1.0)]
)
def test_imputation_fill_values_depend_on_column_type(training, strategy, fill):
    imputation = Imputation.fit(training, COLUMNS, strategy, max_missing=0.3)
    assert imputation.fills == {"size": fill, "flag": 0, "colour": "unknown"}
    assert imputation.dropped == ["rare"]


def test_saved_preparation_applies_fitted_transforms_to_new_rows(
    spark, training, tmp_path
):
    preparation = Preparation(
        (
            Flags({"small": "size < 2"}),
            Imputation.fit(training, COLUMNS, max_missing=0.3),
        )
    )
    preparation = preparation.then(
        Indicators.fit(preparation.transform(training), ["colour"])
    )
    preparation = preparation.then(
        Scaling.fit(preparation.transform(training), ["size", "flag"], skip_binary=True)
    )
    preparation.save(spark, f"{tmp_path}/fitted")

    new_df = create_small_table(
        spark, [(6, None, None, "green", 2.0), (7, 3.5, 1, "it's blue", None)], SCHEMA
    )
    prepared_df = Preparation.load(spark, f"{tmp_path}/fitted").transform(new_df)
    assert prepared_df.columns == [
        "id",
        "size",
        "flag",
        "small",
        "colour=it's blue",
        "colour=red",
        "colour=unknown",
    ]
    assert rows(prepared_df) == [
        (6, pytest.approx(-1 / math.sqrt(8.8)), 0, 0, 0, 0, 0),
        (7, 0.0, 1, 0, 1, 0, 0),
    ]


@pytest.mark.parametrize(
    ("method", "jointly", "expected"),
    [
        ("standard", False, [(-1, -1, 0), (1, 1, 0)]),
        ("min_max", False, [(0, 0, 0), (1, 1, 0)]),
        ("min_max", True, [(0, 0.5, 0.25), (0.25, 1, 0.25)]),
        ("centre", False, [(-1, -2, 0), (1, 2, 0)]),
        ("shift", False, [(0, 0, 0), (2, 4, 0)]),
    ],
)
def test_scaling_methods(spark, method, jointly, expected):
    df = create_small_table(spark, [(1, 5, 3), (3, 9, 3)], "a int, b int, constant int")
    assert (
        rows(Scaling.fit(df, df.columns, method, jointly=jointly).transform(df))
        == expected
    )


def test_encoding_handles_column_without_categories(training):
    fit_df = training.filter("id = 3")
    encoded_df = encoding.with_codes_and_indicators(
        training.filter("id IN (1, 3)"), fit_df, ["colour", "size"]
    )
    assert rows(encoded_df.select("colour_code", "size_code", "indicators")) == [
        (None, None, [0]),
        (None, 0, [1]),
    ]


def test_encoding_handles_high_cardinality_column(spark):
    names_df = spark.range(60_000).selectExpr("id", "format_string('%05d', id) AS name")
    encoded_row = encoding.with_codes_and_indicators(
        names_df.filter("id = 59990"), names_df, ["name"]
    ).first()
    assert (
        encoded_row.name_code == 59_990
        and encoded_row.indicators == [0] * 59_990 + [1] + [0] * 9
    )


def test_align_columns_matches_by_name(spark):
    aligned_df = align_columns(
        create_small_table(spark, [(1, 2, 3)], "id int, b int, extra int"),
        ["a=x.", "b"],
        keep=["id"],
    )
    assert (aligned_df.columns, rows(aligned_df)) == (["id", "a=x.", "b"], [(1, 0, 2)])


def test_dictionary_encoding_ignores_unseen_features(spark, like_a_cluster):
    records = [(1, ["owl", ""]), (2, ["elk", "owl"]), (3, ["yak", ""])]
    df = create_small_table(spark, records, "id int, fields array<string>")
    dictionary_df = encoding.one_hot_dictionary(df.filter("id < 3"))
    assert rows(dictionary_df) == [
        (0, "elk", 0, 1),
        (0, "owl", 1, 1),
        (1, "", 2, 1),
        (1, "owl", 3, 1),
    ]
    encoded_df = encoding.one_hot_encode(df, dictionary_df)
    assert rows(encoded_df) == [(1, [1, 2], 0), (2, [0, 3], 0), (3, [2], 1)]
    assert rows(encoding.density(encoded_df, "indices", 4)) == [(3, 5, 4, 5 / 12)]


def test_feature_hashing_deduplicates_tokens_and_sums_collisions(spark):
    # The value "11" in field 1 and the value "1" in field 11 both produce the token "111".
    fields = ["a", "11", *"bcdefghij", "1"]
    assert rows(
        encoding.hash_features(
            create_small_table(spark, [(fields,)], "fields array<string>"), 1
        )
    ) == [([0], [11])]
