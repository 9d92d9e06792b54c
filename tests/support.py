"""Shared test helpers for comparing results."""

import io
import itertools
import math
import re
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from dwellmark.session import overridden

settings = overridden

# The JVM interprets methods with more bytecode than this instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_max_codegen_method_size(df: DataFrame) -> int:
    """Return the bytecode size of the largest whole-stage codegen method under Spark's default codegen settings."""
    defaults = {
        "spark.sql.codegen.maxFields": 100,
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(df.sparkSession, defaults), redirect_stdout(io.StringIO()) as plan:
        df.select("*").explain("codegen")
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan.getvalue())))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, optionally selecting only `columns`."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float columns first, since their values are identical across engines."""
    rows = [tuple(row) for row in rows]
    has_floats = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    column_order = sorted(range(len(has_floats)), key=has_floats.__getitem__)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that two results contain the same rows in any order, comparing floats with a relative tolerance."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert len(actual) == len(expected)
    scales = [
        max((abs(v) for v in column if isinstance(v, float)), default=0)
        for column in zip(*expected)
    ]
    for row, expected_row in zip(actual, expected):
        for value, expected_value, scale in zip(row, expected_row, scales, strict=True):
            if isinstance(value, float) and isinstance(expected_value, (int, float)):
                matches = math.isclose(
                    value,
                    expected_value,
                    rel_tol=tolerance,
                    abs_tol=1e-3 * tolerance * min(scale or 1, 1),
                )
            else:
                matches = value == expected_value and type(value) is type(
                    expected_value
                )
            assert matches, f"{value!r} != {expected_value!r} in\n{row}\n{expected_row}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a job's result has the same columns and rows as a DuckDB query."""
    columns, expected = run_sql(data_dir, sql)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected, tolerance=1e-8)


def query_sorted_values(data_dir: str, sql: str) -> dict[tuple, list[float]]:
    """Return the sorted non-null values of a query's last column, grouped by its other columns."""
    groups = {}
    for *key, value in run_sql(data_dir, sql)[1]:
        groups.setdefault(tuple(key), []).extend([] if value is None else [value])
    return {key: sorted(values) for key, values in groups.items()}


def is_near_quantile(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> bool:
    """Return whether the estimate's relative rank in the sorted `values` is within `rank_error` of `quantile`."""
    min_rank = max(math.floor((quantile - rank_error) * len(values)), 1)
    max_rank = min(math.ceil((quantile + rank_error) * len(values)) + 1, len(values))
    epsilon = 1e-12 * abs(estimate)
    return values[min_rank - 1] - epsilon <= estimate <= values[max_rank - 1] + epsilon


def r_squared(actual: np.ndarray, predicted: np.ndarray) -> float:
    """Return the coefficient of determination, 1 - SSE/SST."""
    return float(1 - np.mean((actual - predicted) ** 2) / np.var(actual))


def fail_on_calls(call_numbers: set[int], func: Callable) -> Callable:
    """Wrap `func` to raise OSError instead of running on the given 1-based call numbers."""
    counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(counter) in call_numbers:
            raise OSError("failure staged by the test")
        return func(*args, **kwargs)

    return wrapper
