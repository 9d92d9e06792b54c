"""Test profiles, hypothesis tests, distributions, trends and accuracy on hand-computed cases and empty tables."""

import datetime as dt
import math

import numpy as np
import pytest
from dwellmark.catalog import discover_jobs
from dwellmark.operators.columns import create_local_df
from dwellmark.operators.correlation import compute_correlations
from dwellmark.operators.rank_tests import chi_square_tail, kruskal_wallis
from dwellmark.operators.trends import growth_rates
from dwellmark.sources.schemas import TABLE_SCHEMAS
from tests.builders import NAN, append_parquet_files
from tests.support import assert_same_rows


def test_kruskal_wallis_with_and_without_ties(spark):
    df = create_local_df(
        spark,
        zip("aaabbb", "aaaaaa", [1, 2, 3, 4, 5, 6], [1, 1, 2, 2, 3, 3], [5] * 6),
        "two string, one string, untied double, tied double, equal double",
    )
    expected_by_target = {
        "untied": (3.857143, 0.049535, "significant"),
        "tied": (3.333333, 0.067889, "marginal"),
        "equal": (None, None, None),
    }
    for target, expected in expected_by_target.items():
        result = kruskal_wallis(df, ["two", "one", "absent"], target, min_group_rows=3)
        assert_same_rows(result.collect(), [("two", 2, 6, *expected)], tolerance=1e-5)


@pytest.mark.parametrize(
    "statistic, freedom, tail",
    [
        (3.841459, 1, 0.05),
        (9.210340, 2, 0.01),
        (11.070498, 5, 0.05),
        (124.342113, 100, 0.05),
        (0, 3, 1),
        (1e6, 4, 0),
    ],
)
def test_chi_square_tail_matches_reference_values(statistic, freedom, tail):
    assert chi_square_tail(statistic, freedom) == pytest.approx(tail, rel=1e-6)


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [(1, 2, 7), (2, 4, 7), (3, 6, None), (None, 1, 8), (50, NAN, None)]
    df = create_local_df(spark, rows, "a double, b double, c double")
    result = compute_correlations(df, ["a", "b", "c"])
    assert [result["a", "b"], result["a", "c"], result["c", "c"]] == [
        (3, pytest.approx(1)),
        (2, None),
        (3, 1),
    ]


def test_first_growth_rate_is_counted_twice(spark):
    sales = [("a", 1, 100), ("a", 2, 110), ("a", 4, 140), ("a", 4, 146), ("b", 1, 100)]
    rows = [(prefix, dt.date(2025, month, 9), price) for prefix, month, price in sales]
    rates_df = growth_rates(
        create_local_df(
            spark, rows, "zip_prefix string, close_date date, close_price double"
        )
    )
    assert_same_rows(rates_df.collect(), [("a", 3, 0.5 / 3), ("b", 1, None)])


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    return append_parquet_files(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.mark.parametrize(
    "name, row_count",
    {
        "category_value_counts": 0,
        "cleaning_funnel": 0,
        "describe_category_columns": 13,
        "describe_numeric_columns": 15,
        "duplicate_listings": 0,
        "imputation_fallback_audit": 5,
        "impute_categories_by_prefix": 0,
        "ingest_new_months": 0,
        "load_undeclared_columns": 0,
        "missing_value_profile": 62,
        "nearest_shore_point": 0,
        "one_hot_zip_prefix": 0,
        "postal_code_size_summary": 1,
        "refresh_monthly_medians": 0,
        "request_vocabulary": 3,
        "standardize_sizes": 0,
        "stream_first_listings": 0,
        "stream_new_extracts": 0,
    }.items(),
)
def test_jobs_return_expected_row_counts_on_empty_tables(
    spark, empty_tables, name, row_count
):
    assert len(discover_jobs()[name](spark, empty_tables).collect()) == row_count
