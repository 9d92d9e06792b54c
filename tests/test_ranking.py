"""Tests for row numbering, ranking, deduplication and fold assignment against a simple sort."""

import pytest
from pyspark.sql import functions as F

from dwellmark.models.folds import fold_number, with_folds
from dwellmark.operators.columns import create_local_df
from dwellmark.operators.duplicates import DuplicateKeys, deduplicate
from dwellmark.operators.ranking import compute_mid_ranks, with_position
from tests.builders import EDGE_CASE_STRINGS, NAN
from tests.support import collect_sorted

ORDER = ["batch_month", "row_id"]


@pytest.fixture
def reports(spark):
    rows = [
        ("a", 2, 1),
        ("a", 1, 9),
        (None, 1, 3),
        (None, 1, 4),
        ("b", 1, 5),
        ("a", 1, -7),
    ]
    return create_local_df(spark, rows, "key string, batch_month int, row_id long")


def test_deduplicate_keeps_first_row_in_load_order_and_groups_null_keys(reports):
    deduplicated_df = deduplicate(reports, ["key"], ORDER)
    assert collect_sorted(deduplicated_df, "key", "row_id") == [
        (None, 3),
        ("a", -7),
        ("b", 5),
    ]
    assert collect_sorted(
        deduplicate(deduplicated_df, ["key"], ORDER)
    ) == collect_sorted(deduplicated_df)


def test_duplicates_are_numbered_and_reference_first_row(reports, either_plan):
    duplicates = DuplicateKeys(reports, ["key"], ORDER)
    occurrences = collect_sorted(
        duplicates.occurrences(), "row_id", "occurrence_no", "occurrences"
    )
    assert occurrences == [(-7, 1, 3), (1, 3, 3), (3, 1, 2), (4, 2, 2), (9, 2, 3)]
    first_row_ids = dict(
        collect_sorted(duplicates.with_first_id("kept"), "row_id", "kept")
    )
    assert first_row_ids == {-7: None, 1: -7, 3: None, 4: 3, 5: None, 9: -7}


def test_positions_follow_code_point_order_within_each_group(spark):
    pairs = [(group, text) for group in ("x", None) for text in EDGE_CASE_STRINGS]
    df = create_local_df(spark, pairs, "g string, text string")
    expected = [
        (group, text, i)
        for group in (None, "x")
        for i, text in enumerate(sorted(EDGE_CASE_STRINGS), start=1)
    ]
    assert collect_sorted(with_position(df, "position", ["text"], by=["g"])) == expected


def test_ties_share_their_mean_rank(spark, either_plan):
    df = create_local_df(spark, zip([5, 0.0, -0.0, 9, 5, 5, None, NAN, -3]), "x double")
    ranks = collect_sorted(
        compute_mid_ranks(df, "x", {"every": F.lit(True)}).table,
        "x",
        "every.tie_count",
        "every.mid_rank",
    )
    assert sorted(ranks) == [(-3, 1, 1), (0, 2, 2.5), (5, 3, 5), (9, 1, 7)]


@pytest.mark.parametrize(
    "count, sizes", [(12, [3, 3, 2, 2, 2]), (3, [1, 1, 1]), (0, [])]
)
def test_remainder_rows_are_assigned_to_first_folds(spark, count, sizes):
    df = spark.range(count).selectExpr(
        "int(202501 + id % 2) AS batch_month", "id AS row_id"
    )
    rows = (
        with_folds(df).withColumn("compared", fold_number(df)).orderBy(*ORDER).collect()
    )
    assert [row.load_position for row in rows] == list(range(1, count + 1))
    assert [row.fold_no for row in rows] == [
        fold for fold, size in enumerate(sizes, start=1) for _ in range(size)
    ]
    assert all(row.compared == row.fold_no for row in rows)
