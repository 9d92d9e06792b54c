"""Tests that sketch-based jobs stay within their error bounds on tables large enough to trigger sketch compression."""

import os

import pytest

from dwellmark import presets
from dwellmark.plans import cleaning, features, profiling, trends
from dwellmark.plans.cleaning_sql import IN_SEGMENT, WITH_SALES
from dwellmark.plans.profiling_sql import unpivot_sql
from dwellmark.sources.versions import get_published_version
from tests.support import is_near_quantile, run_sql, query_sorted_values


@pytest.fixture(params=["large", "odd"])
def data_dir(request, odd_tables) -> str:
    return (
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
        if request.param == "large"
        else odd_tables
    )


def test_price_trim(spark, data_dir, tmp_path):
    prices = query_sorted_values(
        data_dir,
        f"{WITH_SALES} SELECT split, close_price FROM sales WHERE {IN_SEGMENT}",
    )
    report = cleaning.approx_price_trim(spark, data_dir, str(tmp_path)).collect()
    assert len(report) == 2
    for row in report:
        values = prices[row.split,]
        assert is_near_quantile(row.lower_bound, values, 0.005, 0.0002)
        assert is_near_quantile(row.upper_bound, values, 0.995, 0.0002)
        assert row.rows_below == sum(value < row.lower_bound for value in values)
        assert row.rows_above == sum(value > row.upper_bound for value in values)
        assert (
            row.rows_below + row.rows_kept + row.rows_above
            == row.price_count
            == len(values)
        )
        assert (
            get_published_version(spark, str(tmp_path))
            .read_table(f"sales/split={row.split}")
            .count()
            == row.rows_kept
        )


def test_numeric_quartiles(spark, data_dir):
    unpivoted = unpivot_sql("sales", presets.NUMERIC_COLUMNS, "DOUBLE")
    values_by_column = query_sorted_values(
        data_dir, f"{WITH_SALES} SELECT column_name, value FROM {unpivoted}"
    )
    report = profiling.approx_numeric_quartiles(spark, data_dir).collect()
    assert len(report) == len(values_by_column)
    for row in report:
        values = values_by_column[row.column_name,]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert all(
            is_near_quantile(row[f"p{pct}"], values, pct / 100, 0.001)
            for pct in (25, 50, 75)
        )


def test_distinct_counts(spark, data_dir):
    report = profiling.approx_distinct_counts(spark, data_dir).collect()
    unpivoted = unpivot_sql(
        "sales",
        sorted({row.column_name for row in report}),
        "VARCHAR",
        keep="batch_month",
    )
    _, exact_rows = run_sql(
        data_dir,
        f"""{WITH_SALES} SELECT column_name, coalesce(batch_month::VARCHAR, 'all'), count(value), count(DISTINCT value)
        FROM {unpivoted} GROUP BY column_name, ROLLUP (batch_month)""",
    )
    for (*key, estimate), (*exact_key, exact_count) in zip(
        sorted(report), sorted(exact_rows), strict=True
    ):
        assert key == exact_key
        assert estimate == pytest.approx(exact_count, rel=0.05)


def test_prefix_fill_values(spark, data_dir):
    unpivoted = (
        unpivot_sql("sales", presets.MEDIAN_IMPUTED, "DOUBLE", keep="split, zip_prefix")
        + " WHERE split = 'train'"
    )
    prefix_sql = f"{WITH_SALES} SELECT zip_prefix, column_name, value FROM {unpivoted} AND zip_prefix NOTNULL"
    prefix_values = query_sorted_values(data_dir, prefix_sql)
    global_values = query_sorted_values(
        data_dir, f"{WITH_SALES} SELECT column_name, value FROM {unpivoted}"
    )
    report = features.approx_prefix_fill_values(spark, data_dir).collect()
    assert len(report) == len(prefix_values)
    assert any(row.uses_global for row in report)
    for row in report:
        values = prefix_values[row.zip_prefix, row.column_name]
        assert (row.value_count, row.uses_global) == (len(values), not values)
        assert is_near_quantile(
            row.fill_value, values or global_values[row.column_name,], 0.5, 0.001
        )


def test_monthly_growth(spark, data_dir):
    prices_by_group = query_sorted_values(
        data_dir,
        f"""{WITH_SALES} SELECT zip_prefix, date_trunc('month', close_date)::DATE AS month, close_price FROM sales
        WHERE {IN_SEGMENT} AND zip_prefix NOTNULL AND month NOTNULL AND close_price > 0""",
    )
    panel = sorted(trends.approx_monthly_growth(spark, data_dir).collect())
    assert [row[:3] for row in panel] == [
        (*key, len(prices_by_group[key])) for key in sorted(prices_by_group)
    ]
    last_medians = {}
    for row in panel:
        assert is_near_quantile(row.median_price, prices_by_group[row[:2]], 0.5, 0.001)
        prev_median, last_medians[row.zip_prefix] = (
            last_medians.get(row.zip_prefix),
            row.median_price,
        )
        assert row.growth == (
            prev_median and (row.median_price - prev_median) / prev_median
        )
