"""Check that lookups return the same rows with broadcast and shuffle joins."""

import pytest

from dwellmark.operators.columns import create_local_df
from dwellmark.operators.lookups import LookupTable
from tests.builders import NAN
from tests.support import collect_sorted


def test_join_keys_with_hash_collisions_stay_distinct(spark, either_plan):
    # Hashes skip nulls, so the first two keys collide.
    entries = [("a", None, 1), (None, "a", 2), (None, None, 3), ("", "", 4)]
    df = create_local_df(spark, entries, "first string, second string, value int")
    assert collect_sorted(
        LookupTable.of(df).attach(df.drop("value"), ["first", "second"])
    ) == collect_sorted(df)


@pytest.mark.parametrize(
    "how, expected", [("left_semi", [1, 2, 3]), ("left_anti", [4])]
)
def test_join_matches_signed_zero_nan_and_null_keys(spark, either_plan, how, expected):
    df = create_local_df(
        spark, [(1, -0.0), (2, NAN), (3, None), (4, 1.0)], "id int, key double"
    )
    lookup = LookupTable.of(create_local_df(spark, zip([0.0, NAN, None]), "key double"))
    assert collect_sorted(lookup.attach(df, ["key"], how), "id") == list(zip(expected))


def test_numeric_keys_of_different_types_match_by_value(spark, either_plan):
    lookup = LookupTable.of(
        create_local_df(
            spark,
            [(1.0, "one"), (2.5, "half"), (1e30, "huge")],
            "key double, name string",
        )
    )
    joined_df = lookup.attach(
        create_local_df(spark, zip([1, 2, None]), "key int"), ["key"]
    )
    assert collect_sorted(joined_df) == [(None, None), (1, "one"), (2, None)]


def test_size_check_does_not_collect_large_rows(spark, monkeypatch):
    df = spark.range(20).selectExpr("id", "repeat('x', 1000000) AS text")
    collected, to_arrow = [], type(df).toArrow
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda self: collected.append(to_arrow(self)) or collected[-1],
    )
    assert not LookupTable.of(df).is_small
    assert sum(arrow_table.nbytes for arrow_table in collected) < 10_000
