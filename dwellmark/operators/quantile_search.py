"""Exact quantiles of groups that are too large for one task.

Each group's values are bucketed and counted. Only buckets that contain a target rank are kept, and these are refined
until each holds one distinct value. Every pass is a scan with map-side aggregation, so input rows are never shuffled,
and three passes are enough for a trillion prices.

A bucket row has a count (`_size`), bounds (`_low`, `_high`), a count of smaller values (`_below`) and a group `_total`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellmark.functions.sql_text import double_literal
from dwellmark.operators.columns import unpivot_numeric
from dwellmark.operators.lookups import LookupTable

# Initial buckets are equal-width bands on a log scale, which avoids an extra pass to find the value range.
BANDS_PER_LOG_UNIT = 128
BUCKETS_PER_REFINEMENT = 4096

BUCKET_COLUMNS = ("_band", "_low", "_high", "_size", "_below", "_total")


def search_quantiles(
    df: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, tuple[str, float]],
    max_values: int,
) -> DataFrame:
    """Compute the named (column, fraction) quantiles per group. No task holds more than `max_values` of a group's values."""
    columns = sorted({column for column, _ in quantiles.values()})
    targets = {
        name: (columns.index(column), fraction)
        for name, (column, fraction) in quantiles.items()
    }
    contains_target = " OR ".join(
        _contains_quantile_sql(*target, rounding)
        for target in targets.values()
        for rounding in ("floor", "ceil")
    )

    group_keys = [*by, "_column"]
    band = F.floor(F.signum("_value") * F.log(1 + F.abs("_value")) * BANDS_PER_LOG_UNIT)
    values_df = unpivot_numeric(df, columns, by, "_column", "_value").withColumn(
        "_band", band
    )

    # Keep the empty bucket of a group whose values are all missing, so the group still appears in the result.
    buckets_df = _build_initial_buckets(values_df, group_keys).where(
        f"{contains_target} OR _total = 0"
    )
    while True:
        bucket_lookup = LookupTable.of(buckets_df)
        buckets_df = bucket_lookup.table.where("_low <=> _high")
        unresolved_buckets = bucket_lookup.where(F.col("_low") < F.col("_high"))
        if not unresolved_buckets.table.isEmpty():
            buckets_df = buckets_df.union(
                _refine_buckets(
                    values_df, unresolved_buckets, group_keys, max_values
                ).where(contains_target)
            )
        if unresolved_buckets.table.where(F.col("_size") > max_values).isEmpty():
            return buckets_df.groupBy(*by).agg(
                *(_interpolate(*target).alias(name) for name, target in targets.items())
            )


def _build_initial_buckets(
    values_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    buckets_df = _count(values_df, group_keys, "_band").withColumnRenamed(
        "_before", "_below"
    )
    return buckets_df.withColumn(
        "_total", F.sum("_size").over(Window.partitionBy(*group_keys))
    ).select(*group_keys, *BUCKET_COLUMNS)


def _refine_buckets(
    values_df: DataFrame,
    bucket_lookup: LookupTable,
    group_keys: Sequence[str],
    max_values: int,
) -> DataFrame:
    """Split each bucket into distinct values if it fits in one task, or into narrower buckets otherwise."""
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    range_index = F.floor((value - low) / (high - low) * BUCKETS_PER_REFINEMENT)
    sub_bucket = F.when(F.col("_size") <= max_values, value).otherwise(range_index)
    in_range_df = bucket_lookup.attach(
        values_df, [*group_keys, "_band"], "inner"
    ).where(value.between(low, high))
    refined_df = _count(
        in_range_df.withColumn("_part", sub_bucket),
        [*group_keys, "_band", "_below", "_total"],
        "_part",
    )
    return refined_df.withColumn("_below", F.col("_below") + F.col("_before")).select(
        *group_keys, *BUCKET_COLUMNS
    )


def _count(
    values_df: DataFrame, parent_keys: Sequence[str], bucket_column: str
) -> DataFrame:
    """Count the values per bucket, adding `_before`, the cumulative count of preceding buckets in the same parent."""
    buckets_df = values_df.groupBy(*parent_keys, bucket_column).agg(
        F.count("_value").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    return buckets_df.withColumn(
        "_before",
        F.sum("_size").over(Window.partitionBy(*parent_keys).orderBy(bucket_column))
        - F.col("_size"),
    )


def _position(fraction: float) -> str:
    """Build SQL for a quantile's 0-based position in the sorted values."""
    return f"(_total - 1) * {double_literal(fraction)}"


def _contains_quantile_sql(column_index: int, fraction: float, rounding: str) -> str:
    """Build SQL that checks whether a bucket contains the value at the 'floor' or 'ceil' of a quantile's position."""
    return f"(_column = {column_index} AND {rounding}({_position(fraction)}) BETWEEN _below AND _below + _size - 1)"


def _interpolate(column_index: int, fraction: float) -> Column:
    """Build an aggregate that interpolates a quantile from single-value buckets, matching Spark's `percentile`."""
    lower, upper = (
        F.expr(
            f"max(_low) FILTER (WHERE {_contains_quantile_sql(column_index, fraction, rounding)})"
        )
        for rounding in ("floor", "ceil")
    )
    position = F.expr(
        f"max({_position(fraction)}) FILTER (WHERE _column = {column_index})"
    )
    interpolated = (F.ceil(position) - position) * lower + (
        position - F.floor(position)
    ) * upper
    return F.when(lower == upper, lower).otherwise(interpolated)
