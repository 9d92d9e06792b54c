"""Shuffle helpers for salting skewed keys and cleaning up shuffle files."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellmark.session import overridden
from dwellmark.sources.workspace import ScratchSpace

SALT = "salt"


def with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add a `SALT` column that hashes `spread_by` into as many buckets as there are shuffle partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(SALT, F.pmod(F.xxhash64(spread_by), F.lit(num_partitions)))


def with_group_aggregate(
    df: DataFrame,
    key: str,
    name: str,
    agg_fn: Callable[[Column | str], Column],
    value: Column | str,
    spread_by: str,
) -> DataFrame:
    """Add the group's minimum, maximum or sum to every row as column `name`. Keys must not be null.

    To handle skew, rows are first aggregated by key and salt. The final aggregation then sees only one row per salt
    bucket, and each bucket is joined to its own copy of the result.
    """
    salted = with_salt(df, spread_by)
    partials = salted.groupBy(key, SALT).agg(agg_fn(value).alias(name))
    return salted.join(
        partials.withColumn(name, agg_fn(name).over(Window.partitionBy(key))),
        [key, SALT],
    ).drop(SALT)


class ShuffleStages(ScratchSpace):
    """Scratch tables for jobs with several large shuffles. Each table's shuffle files are deleted once it is written."""

    def table(self, df: DataFrame) -> DataFrame:
        with overridden(
            df.sparkSession,
            {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
        ):
            return super().table(df)
