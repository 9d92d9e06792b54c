"""Check that every job with an exact, deterministic result matches its DuckDB reference SQL."""

import importlib
import importlib.util

import pytest

from dwellmark.catalog import discover_jobs
from tests.support import assert_matches_sql

JOBS = discover_jobs()


def get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


EXACT_JOBS = [name for name in JOBS if get_reference_sql(name)]


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_sample_tables(spark, sample_tables, name):
    assert_matches_sql(
        JOBS[name](spark, sample_tables), sample_tables, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_edge_case_tables(spark, odd_tables, name):
    assert_matches_sql(
        JOBS[name](spark, odd_tables), odd_tables, get_reference_sql(name)
    )
