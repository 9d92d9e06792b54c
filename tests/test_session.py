"""Tests for Spark session tuning and concurrent actions."""

import pytest

from dwellmark.plans.profiling import zip_prefix_counts
from dwellmark.session import run_concurrently, apply_tuning
from dwellmark.streaming.aggregates import stream_first_listings
from tests.support import settings


def test_tuning_preserves_user_config(spark):
    with settings(spark, {"spark.sql.codegen.maxFields": 77}):
        assert apply_tuning(spark).conf.get("spark.sql.codegen.maxFields") == "77"


def test_jobs_preserve_external_session_config(spark, small_tables):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert (
        not stream_first_listings(session, small_tables).isEmpty()
        and not zip_prefix_counts(session, small_tables).isEmpty()
    )
    assert session.conf.getAll == original_conf


def test_concurrent_actions_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "pricing")
    try:
        assert run_concurrently(
            spark, [spark.range(5).count, lambda: sc.getLocalProperty("team")]
        ) == [5, "pricing"]
    finally:
        sc.setLocalProperty("team", None)


def test_concurrent_action_failure_propagates(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(5).count, lambda: 1 / 0])
