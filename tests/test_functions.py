"""Tests for column expressions against hand-computed results."""

import datetime as dt
import math

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellmark import presets
from dwellmark.functions import geo, prices, statistics, text
from dwellmark.functions.conditions import Range
from dwellmark.functions.sql_text import string_array_literal
from dwellmark.operators.columns import (
    build_feature_array,
    create_local_df,
    union_by_name,
)
from dwellmark.sources.schemas import DATE, FLAG, NUMBER
from tests.builders import EDGE_CASE_STRINGS, NAN
from tests.support import collect_sorted


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression: Column, data_type: str, values: list) -> list:
        return [
            row[0]
            for row in create_local_df(spark, zip(values), f"x {data_type}")
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_range_is_inclusive_and_rejects_missing_values(evaluate):
    latitudes = {32.5: True, 42: True, 0: False, None: False, NAN: False}
    assert evaluate(Range("x", 32.5, 42).holds(), "double", list(latitudes)) == list(
        latitudes.values()
    )
    assert evaluate(Range("x", above=0).holds(), "double", [0, 0.1, NAN]) == [
        False,
        True,
        False,
    ]


def test_range_can_allow_missing_values(evaluate):
    garage_rule = Range("x", at_most=100, allow_missing=True)
    assert evaluate(garage_rule.holds(), "double", [None, NAN, 2, 400]) == [
        True,
        True,
        True,
        False,
    ]


def test_zip_prefix_must_be_digits_in_range(evaluate):
    codes = {
        "90210-1234": True,
        "96199": True,
        "96200": False,
        "CA": False,
        "9e2": False,
        " 90": False,
        None: False,
    }
    assert evaluate(
        text.prefix_between(text.zip_prefix("x"), 900, 961), "string", list(codes)
    ) == list(codes.values())


def test_levels_resolve_to_highest_priority_token(evaluate):
    levels = {
        "One,Two": "Two",
        "Two,ThreeOrMore": "ThreeOrMore",
        "Loft": "Other",
        "one": "Other",
        None: None,
    }
    matched_token = text.first_matching_token(
        F.col("x"), presets.LEVEL_PRIORITY, "Other"
    )
    assert evaluate(matched_token, "string", list(levels)) == list(levels.values())


def test_number_labels_have_a_decimal_and_no_exponent(evaluate):
    labels = evaluate(
        text.number_label(F.col("x")), "double", [2, 1.5, -0.0, 1e7, 0.0005, NAN, None]
    )
    assert labels == ["2.0", "1.5", "0.0", "10000000.0", "0.0005", None, None]


@pytest.mark.parametrize(
    "data_type, cases",
    [
        (
            NUMBER,
            {
                " 12.5 ": 12.5,
                "-.5": -0.5,
                "1e3": 1000.0,
                "3d": None,
                "1,850": None,
                "inf": None,
                "1e999": None,
            },
        ),
        (
            DATE,
            {
                "2026-01-31": dt.date(2026, 1, 31),
                "2026-02-30": None,
                "2026": None,
                "01/15/2026": None,
            },
        ),
        (FLAG, {"TRUE": True, "false": False, "n": None, "1": None}),
    ],
)
def test_parsing_is_strict(evaluate, data_type, cases):
    assert evaluate(
        text.parse_as(F.col("x"), data_type), "string", list(cases)
    ) == list(cases.values())


def test_string_array_literal_preserves_special_characters(evaluate):
    texts = [*EDGE_CASE_STRINGS, "line\nbreak", "\\u0041", "--", "`"]
    assert evaluate(string_array_literal(texts), "int", [1]) == [texts]


def test_great_circle_distance_for_one_degree_and_antipodes(evaluate):
    distance = geo.great_circle_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.col("x"))
    assert evaluate(distance, "double", [1, 180, None]) == pytest.approx(
        [111.194927, math.pi * 6371, None]
    )


def test_nearest_anchor_breaks_ties_by_number(spark):
    locations_df = create_local_df(
        spark,
        [(0, 0), (0, 0.9), (91, 0), (NAN, 0)],
        "latitude double, longitude double",
    )
    nearest_df = locations_df.select(
        geo.nearest_anchor([(0.0, -1.0), (0.0, 1.0)])["anchor_no"]
    )
    assert [row[0] for row in nearest_df.collect()] == [1, 2, None, None]


def test_to_dollars_defaults_to_exact_inverse_minus_one(evaluate):
    log_price = prices.log_price("x")
    assert evaluate(
        prices.to_dollars(log_price), "double", [100, 0, NAN]
    ) == pytest.approx([99, None, None])
    assert evaluate(
        prices.to_dollars(log_price, exact_inverse=True), "double", [100]
    ) == pytest.approx([100])


def test_price_bands_include_upper_bound(evaluate):
    bands = evaluate(
        prices.band_number("x", presets.PRICE_BAND_EDGES),
        "double",
        [0, 500_000, 500_001, 9e6, NAN],
    )
    assert bands == [None, 1, 2, 5, None]


def test_blends_require_all_predictions_and_stay_within_their_range(spark):
    predictions_df = create_local_df(
        spark,
        [(13, 12, 11), (13.3, 13.3, 13.3), (13, None, 11), (13, 12, NAN)],
        "log_boost_leaves double, log_boost_depth double, log_forest double",
    )
    unequal, equal, *incomplete = predictions_df.select(
        *map(prices.blend, presets.BLENDS.values())
    ).collect()
    assert tuple(unequal) == pytest.approx((12, 12.7))
    assert tuple(equal) == (13.3, 13.3)
    assert incomplete == [(None, None)] * 2


def test_pearson_and_r_squared_are_null_for_constant_column(spark):
    df = spark.range(1000, numPartitions=7).select(
        F.lit(0.1).alias("x"), F.col("id").cast("double").alias("y")
    )
    assert df.agg(
        statistics.pearson(df.x, df.y), statistics.r_squared(df.x, df.y)
    ).first() == (None, None)


def test_features_are_aligned_by_name(spark):
    df = create_local_df(
        spark, [(1, None, NAN, 9)], "a int, b double, c double, extra int"
    )
    feature_array = build_feature_array(
        df, ["z", "c", "b", "a", "y"], fill={"y": 5, "b": 2}
    )
    assert df.select(feature_array).first()[0] == [0, 0, 2, 1, 5]


def test_union_matches_columns_by_name(spark):
    dfs = [
        create_local_df(spark, [(1, 2)], "a int, b int"),
        create_local_df(spark, [(4, 3, 5)], "b int, a int, c int"),
    ]
    assert collect_sorted(union_by_name(dfs)) == [(1, 2, None), (3, 4, 5)]
