"""Tests for exact quantiles against NumPy, under both execution plans."""

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from dwellmark import limits
from dwellmark.operators.columns import create_local_df
from dwellmark.operators.quantiles import Quantile, median, summarize
from tests import support
from tests.builders import NAN

FRACTIONS = (0, 0.005, 0.5, 0.75, 0.995, 1)
QUANTILES = {
    f"q{i}": Quantile("value", fraction) for i, fraction in enumerate(FRACTIONS)
}


def test_interpolates_and_skips_missing_values(spark, either_plan):
    df = create_local_df(spark, zip([1, 2, 4, 10, None, NAN]), "value double")
    bounds_df = summarize(
        df,
        [],
        lower=Quantile("value", 0.005),
        rows=F.count("*"),
        upper=Quantile("value", 0.995),
    )
    assert bounds_df.columns == ["lower", "rows", "upper"]
    assert tuple(bounds_df.first()) == pytest.approx((1.015, 6, 9.91))


def test_matches_numpy_on_edge_case_distributions(spark, either_plan):
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.choice([-1, 1], 500) * 10 ** rng.uniform(-200, 200, 500),
        "narrow": 1e6 + rng.uniform(0, 1e-6, 500),
        "nested": 2.0 ** -np.arange(60),
        "mostly zero": np.where(rng.random(500) < 0.9, 0, rng.normal(size=500)),
        "single": np.array([7.0]),
        None: rng.normal(size=100),
    }
    rows = [
        (key, float(value)) for key, values in groups.items() for value in values
    ] + [("empty", None)]
    result_df = summarize(
        create_local_df(spark, rows, "key string, value double"), ["key"], **QUANTILES
    )
    expected = [
        (key, *np.quantile(values, FRACTIONS).tolist())
        for key, values in groups.items()
    ]
    support.assert_same_rows(
        result_df.collect(),
        [*expected, ("empty", *[None] * len(FRACTIONS))],
        tolerance=1e-14,
    )


def test_summarizes_multiple_columns(spark, either_plan):
    df = create_local_df(
        spark, [(1, 10.0), (2, None), (4, 30.0), (9, 35.0)], "a int, b double"
    )
    assert summarize(df, [], a=median("a"), b=median("b")).first() == (3, 30)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    values=strategies.lists(
        strategies.integers(-50, 50) | strategies.integers(-(10**9), 10**9), min_size=5
    )
)
def test_quantile_search_matches_builtin_exactly(spark, values):
    df = create_local_df(spark, [(value / 8,) for value in values], "value double")
    expected = summarize(df, [], **QUANTILES).first()
    with support.settings(spark, {limits.QUANTILE_VALUES.setting: 4}):
        assert summarize(df, [], **QUANTILES).first() == expected
