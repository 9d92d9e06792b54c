"""Column profiling. The number of passes over the data does not depend on the number of columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellmark.functions.conditions import Range
from dwellmark.functions.sql_text import quoted, string_array_literal
from dwellmark.functions.statistics import (
    mode_from_counts,
    percentage,
    has_multiple_values,
)
from dwellmark.operators.columns import (
    create_local_df,
    nan_to_null,
    unpivot,
    unpivot_categorical,
    unpivot_numeric,
    union_by_name,
)
from dwellmark.operators.quantiles import Quantile, summarize
from dwellmark.operators.splits import HOLDOUT, TRAIN, is_train

# Each HyperLogLog sketch has 2**14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def profile_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, Column | Quantile]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the same aggregates for several numeric columns, returning one row per group and `column_name`."""
    unpivoted_df = unpivot_numeric(df, columns, by, "column_name", "value")
    if not by:
        unpivoted_df = unpivoted_df.union(
            create_local_df(
                df.sparkSession, enumerate([None] * len(columns)), unpivoted_df.schema
            )
        )
    profile_df = summarize(
        unpivoted_df, [*by, "column_name"], **build_aggregates("value")
    )
    return profile_df.withColumn(
        "column_name", F.get(string_array_literal(columns), "column_name")
    )


def _pad_with_null_rows(unpivoted_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls per column, so that every column is reported even for an empty table."""
    return union_by_name(
        [
            unpivoted_df,
            create_local_df(
                unpivoted_df.sparkSession, zip(columns), "column_name string"
            ),
        ]
    )


def moment_aggregates(column: str) -> dict[str, Column]:
    """Return aggregates for the mean, sample standard deviation, minimum and maximum."""
    return {
        "mean_value": F.avg(column),
        "std_value": F.when(
            has_multiple_values(F.col(column)), F.stddev_samp(column)
        ).when(F.count(column) > 1, 0.0),
        "min_value": F.min(column),
        "max_value": F.max(column),
    }


def quartile_aggregates(
    column: str, accuracy: int | None = None
) -> dict[str, Quantile]:
    """Return aggregates for `p25`, `p50` and `p75`."""
    return {f"p{pct}": Quantile(column, pct / 100, accuracy) for pct in (25, 50, 75)}


def describe_numeric(
    df: DataFrame, columns: Sequence[str], accuracy: int | None = None
) -> DataFrame:
    """Return each column's non-missing count, mean, standard deviation, minimum, quartiles and maximum."""
    profile_df = profile_columns(
        df,
        columns,
        lambda column: {
            "value_count": F.count(column),
            **moment_aggregates(column),
            **quartile_aggregates(column, accuracy),
        },
    )
    return profile_df.select(
        "column_name",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    )


def describe_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, missing percentage, distinct count and mode, treating values as strings."""
    category = F.col("category")
    count = F.col("row_count")
    non_null_count = F.when(category.isNotNull(), count)
    value_count = F.coalesce(F.sum(non_null_count), F.lit(0))
    return (
        _pad_with_null_rows(value_counts(df, columns), columns)
        .groupBy("column_name")
        .agg(
            value_count.alias("value_count"),
            percentage(F.sum(count) - value_count, F.sum(count)).alias("missing_pct"),
            F.count(category).alias("distinct_count"),
            mode_from_counts(category, count).alias("top_value"),
            F.max(non_null_count).alias("top_count"),
        )
    )


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Report each column's type, null or NaN count and percentage, and `worst_rank` (1 for the most missing values)."""
    count_exprs = [f"count({quoted(name)})" for name in df.columns]
    total, *non_null_counts = (
        nan_to_null(df).selectExpr("count(*)", *count_exprs).first()
    )
    profile_rows = [
        (
            name,
            data_type,
            count,
            total - count,
            100 * (total - count) / total if total else None,
            rank,
        )
        for rank, (count, (name, data_type)) in enumerate(
            sorted(zip(non_null_counts, df.dtypes)), start=1
        )
    ]
    return create_local_df(
        df.sparkSession,
        profile_rows,
        "column_name string, data_type string, non_null_count long, null_count long, "
        "missing_pct double, worst_rank int",
    )


def flag_sparse_columns(df: DataFrame, max_missing_pct: float) -> DataFrame:
    """Flag a column as `dropped` if its missing percentage, rounded to two decimals, exceeds `max_missing_pct`."""
    is_sparse = F.coalesce(F.bround("missing_pct", 2) > max_missing_pct, F.lit(False))
    return profile_missing_values(df).select(
        "column_name", "null_count", "missing_pct", is_sparse.alias("dropped")
    )


def get_dropped_columns(sparse_report_df: DataFrame) -> list[str]:
    """Return the sorted names of the columns that `flag_sparse_columns` flagged as dropped."""
    return sorted(
        row.column_name for row in sparse_report_df.where("dropped").collect()
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each `category` of each column, including null."""
    return (
        unpivot_categorical(df, columns)
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("row_count"))
    )


def count_rows_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return the `row_count` for each non-null key."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
    )


def get_top_and_bottom_groups(
    df: DataFrame, key: str, top_n: int, bottom_n: int
) -> DataFrame:
    """Return the most and least frequent keys, ranked separately for each `side`; ties go to the smaller key."""
    counts_df = count_rows_by_key(df, key)
    top_df = (
        counts_df.orderBy(F.desc("row_count"), key)
        .limit(top_n)
        .withColumn("side", F.lit("top"))
    )
    bottom_df = (
        counts_df.orderBy("row_count", key)
        .limit(bottom_n)
        .withColumn("side", F.lit("bottom"))
    )
    sort_key = F.when(F.col("side") == "top", -F.col("row_count")).otherwise(
        F.col("row_count")
    )
    rank = F.row_number().over(Window.partitionBy("side").orderBy(sort_key, key))
    return top_df.union(bottom_df).select(
        "side", rank.alias("count_rank"), key, "row_count"
    )


def count_out_of_range(df: DataFrame, ranges: Sequence[Range]) -> DataFrame:
    """Count the rows for each `bad_value` outside its column's `Range`. Missing values are grouped under null."""
    checks = {
        valid_range.column: F.struct(
            F.col(valid_range.column).cast("double").alias("bad_value"),
            valid_range.holds().alias("ok"),
        )
        for valid_range in ranges
    }
    violations_df = (
        unpivot(df, checks)
        .where(~F.col("value.ok"))
        .select("column_name", "value.bad_value")
    )
    return (
        nan_to_null(violations_df)
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("row_count"))
    )


def find_split_exclusive_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the categories that occur in only one split, with that split (`only_in`) and their row counts."""
    counts_df = (
        unpivot_categorical(df, columns, keep=["split"])
        .where(F.col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(
            F.count("*").alias("row_count"), F.count_if(is_train()).alias("train_count")
        )
    )
    only_in = F.when(F.col("train_count") == 0, HOLDOUT).when(
        F.col("train_count") == F.col("row_count"), TRAIN
    )
    return counts_df.select(
        "column_name", "category", only_in.alias("only_in"), "row_count"
    ).dropna(subset=["only_in"])


def audit_imputation_fallbacks(
    df: DataFrame, group_key: str, columns: Sequence[str]
) -> DataFrame:
    """Count each column's missing values, and those needing a fallback because their group is null or has no values."""
    group_counts_df = (
        nan_to_null(df)
        .groupBy(group_key)
        .agg(
            F.count("*").alias("_rows"),
            *(F.count(name).alias(name) for name in columns),
        )
    )
    observed_df = unpivot(
        group_counts_df,
        {name: F.col(name) for name in columns},
        [group_key, "_rows"],
        value="_observed",
    )
    null_count = F.coalesce(F.col("_rows") - F.col("_observed"), F.lit(0))
    fallback_count = F.when(
        F.col(group_key).isNull() | (F.col("_observed") == 0), null_count
    ).otherwise(0)
    totals_df = (
        _pad_with_null_rows(observed_df, columns)
        .groupBy("column_name")
        .agg(
            F.sum(null_count).alias("null_count"),
            F.sum(fallback_count).alias("fallback_count"),
        )
    )
    fallback_pct = percentage(F.col("fallback_count"), F.col("null_count"))
    return totals_df.withColumn("fallback_pct", F.coalesce(fallback_pct, F.lit(0.0)))


def estimate_distinct_counts(
    df: DataFrame, columns: Sequence[str], period: str
) -> DataFrame:
    """Return `value_count` and a HyperLogLog `distinct_estimate` for each column and period.

    A null period marks the total over all periods. It merges the per-period sketches, so the input is read only once.
    """
    category = F.col("category")
    # Hash the values first because the sketch ignores empty strings.
    category_hash = F.when(category.isNotNull(), F.xxhash64(category))
    sketches_df = (
        unpivot_categorical(df, columns, keep=[period])
        .groupBy("column_name", period)
        .agg(
            F.count(category).alias("value_count"),
            F.hll_sketch_agg(category_hash, SKETCH_BITS).alias("sketch"),
        )
    )
    return sketches_df.groupingSets(
        [["column_name", period], ["column_name"]], "column_name", period
    ).agg(
        F.sum("value_count").alias("value_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )
