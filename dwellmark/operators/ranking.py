"""Distributed row numbering and ranking that avoids sorting a whole table or group in a single task.

Rows are split into range buckets and ranked within each bucket in parallel. Each bucket is then offset by the
total of the preceding buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dwellmark.functions.conditions import has_number
from dwellmark.functions.sql_text import quoted
from dwellmark.operators.columns import with_expressions
from dwellmark.operators.lookups import LookupTable
from dwellmark.sources.workspace import materialize

BUCKET_COLUMN = "_slice"

# Buckets are hash-partitioned, so an even distribution requires several buckets per partition.
BUCKETS_PER_PARTITION = 8


def bucket_by_value(df: DataFrame, column: str) -> DataFrame:
    """Add `BUCKET_COLUMN` with ascending, approximate quantile buckets of a numeric column without missing values."""
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    num_buckets = BUCKETS_PER_PARTITION * num_partitions
    quantiles = df.approxQuantile(
        column, [i / num_buckets for i in range(1, num_buckets)], 0.5 / num_buckets
    )
    # Always split at zero because Bucketizer needs at least one interior boundary, even for an empty table.
    splits = sorted({float("-inf"), 0.0, *quantiles, float("inf")})
    bucketed_df = Bucketizer(
        splits=splits, inputCol=column, outputCol=BUCKET_COLUMN
    ).transform(df)
    return bucketed_df.withColumn(BUCKET_COLUMN, F.col(BUCKET_COLUMN).cast("int"))


def bucket_by_order(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add `BUCKET_COLUMN` for any sort order. The result is materialized to keep the sampled range boundaries stable."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            BUCKET_COLUMN, F.spark_partition_id()
        )
    )


def with_running_totals(
    df: DataFrame,
    weights: Sequence[str],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    slices: Sequence[str] = (BUCKET_COLUMN,),
) -> DataFrame:
    """Add each group's inclusive running sum as `<weight>_so_far` and its total as `<weight>_total`.

    `order_by` must be unique within a group and consistent with the order of the bucket columns in `slices`.
    """
    bucket_keys = [*by, *slices]
    group_window = Window.partitionBy(*by).orderBy(*slices)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def sum_weights(suffix: str, window: WindowSpec) -> dict[str, Column]:
        return {f"{weight}_{suffix}": F.sum(weight).over(window) for weight in weights}

    offsets = sum_weights("offset", preceding_window)
    bucket_totals_df = (
        df.groupBy(*bucket_keys).sum(*weights).toDF(*bucket_keys, *weights)
    )
    offset_lookup = LookupTable.of(
        bucket_totals_df.withColumns(offsets | sum_weights("total", total_window)).drop(
            *weights
        )
    )
    joined_df = offset_lookup.attach(
        df.withColumns(sum_weights("so_far", bucket_window)), bucket_keys
    )
    running_totals = {
        f"{weight}_so_far": f"{weight}_so_far + coalesce({weight}_offset, 0)"
        for weight in weights
    }
    return with_expressions(joined_df, running_totals, drop=[*offsets, BUCKET_COLUMN])


def with_position(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group. `order_by` must be unique within a group."""
    bucketed_df = bucket_by_order(df, [*by, *order_by]).withColumn("_rows", F.lit(1))
    numbered_df = with_running_totals(bucketed_df, ["_rows"], order_by, by)
    return numbered_df.select(*df.columns, F.col("_rows_so_far").alias(output_column))


def compute_mid_ranks(
    df: DataFrame, column: str, subsets: Mapping[str, Column]
) -> LookupTable:
    """Rank a column's values within each of `subsets`, a mapping of names to filter conditions.

    The result has one row per distinct value and one struct per subset, holding the value's `tie_count`, its
    1-based `mid_rank`, and the subset's `size`. Ties are aggregated before sorting, so even a heavily skewed value
    is reduced to one row, and all subsets share a single sort.
    """
    count_exprs = (
        F.count_if(condition).alias(name) for name, condition in subsets.items()
    )
    counts_df = materialize(
        df.where(has_number(column))
        .groupBy(column)
        .agg(F.count("*").alias("_rows"), *count_exprs)
    )
    totals_df = with_running_totals(
        bucket_by_value(counts_df, column), list(subsets), [column]
    )
    rank_exprs = (
        f"struct({name} AS tie_count, {name}_so_far - ({name} - 1) / 2 AS mid_rank, {name}_total AS size) AS {name}"
        for name in subsets
    )
    return LookupTable.of_stored(
        materialize(totals_df.selectExpr(quoted(column), "_rows", *rank_exprs))
    ).with_busiest("_rows")
