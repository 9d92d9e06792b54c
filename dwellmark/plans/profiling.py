"""Profiling jobs for the raw sales data, before cleaning and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark import presets
from dwellmark.functions.conditions import has_number
from dwellmark.functions.text import prefix_between, zip_prefix
from dwellmark.operators import profiling
from dwellmark.operators.quantiles import summarize
from dwellmark.operators.ranking import compute_mid_ranks, with_position
from dwellmark.plans.inputs import read_split_sales
from dwellmark.sources.tables import read_sales

__all__ = [
    "approx_distinct_counts",
    "approx_numeric_quartiles",
    "category_drift",
    "category_value_counts",
    "describe_category_columns",
    "describe_numeric_columns",
    "missing_value_profile",
    "postal_code_extremes",
    "postal_code_size_summary",
    "price_mid_ranks",
    "zip_prefix_counts",
]


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and missing percentage, ranked from most to least missing."""
    return profiling.profile_missing_values(read_sales(spark, data_dir))


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profiling.describe_numeric(
        read_sales(spark, data_dir), presets.NUMERIC_COLUMNS
    )


def approx_numeric_quartiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2_000
) -> DataFrame:
    """Compute each numeric column's approximate quartiles and exact count, min and max in a single pass."""
    stats_df = profiling.describe_numeric(
        read_sales(spark, data_dir), presets.NUMERIC_COLUMNS, accuracy
    )
    return stats_df.drop("mean_value", "std_value")


def describe_category_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, missing percentage, exact distinct count and mode of each categorical column."""
    return profiling.describe_categories(
        read_sales(spark, data_dir), presets.CATEGORY_COLUMNS
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of listing, location and target-encoded columns per batch month and overall ('all')."""
    columns = [
        "listing_id",
        "unparsed_address",
        "postal_code",
        "city",
        "mls_area_major",
        *presets.TARGET_ENCODED,
    ]
    estimates_df = profiling.estimate_distinct_counts(
        read_sales(spark, data_dir), columns, "batch_month"
    )
    month_label = F.coalesce(F.col("batch_month").cast("string"), F.lit("all"))
    return estimates_df.select(
        "column_name",
        month_label.alias("month_label"),
        "value_count",
        "distinct_estimate",
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the values of the closing month and of each column to be encoded, including nulls."""
    sales_df = read_sales(spark, data_dir).withColumn(
        "close_month", F.date_format("close_date", "yyyy-MM")
    )
    counts = profiling.value_counts(
        sales_df, [*presets.TARGET_ENCODED, "levels", "close_month"]
    )
    return with_position(
        counts,
        "count_rank",
        [F.desc("row_count"), F.asc_nulls_last("category")],
        by=["column_name"],
    )


def postal_code_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sale counts per postal code, to check whether full codes are too sparse to use as a grouping key."""
    return summarize(
        profiling.count_rows_by_key(read_sales(spark, data_dir), "postal_code"),
        [],
        code_count=F.count("*"),
        mean_rows=F.avg("row_count"),
        std_rows=F.stddev_samp("row_count"),
        min_rows=F.min("row_count"),
        **profiling.quartile_aggregates("row_count"),
        max_rows=F.max("row_count"),
    )


def postal_code_extremes(
    spark: SparkSession, data_dir: str, top_n: int = 20, bottom_n: int = 10
) -> DataFrame:
    """Return the postal codes with the most and the fewest sales."""
    return profiling.get_top_and_bottom_groups(
        read_sales(spark, data_dir), "postal_code", top_n, bottom_n
    )


def zip_prefix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales and distinct postal codes per ZIP prefix, and flag in-state prefixes."""
    code_counts_df = read_sales(spark, data_dir).groupBy("postal_code").count()
    prefix_counts_df = code_counts_df.groupBy(zip_prefix().alias("zip_prefix")).agg(
        F.sum("count").alias("row_count"), F.count("postal_code").alias("code_count")
    )
    return prefix_counts_df.withColumn(
        "in_range", prefix_between(F.col("zip_prefix"), *presets.STATE_ZIP_PREFIX_RANGE)
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that appear in only one split. Encoders treat holdout-only categories as unknown."""
    sales_df = read_split_sales(spark, data_dir).withColumn("zip_prefix", zip_prefix())
    return profiling.find_split_exclusive_categories(
        sales_df,
        ["zip_prefix", *presets.TARGET_ENCODED, "levels", "association_fee_frequency"],
    )


def price_mid_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sales by price, excluding missing prices. Ties get their average rank, as rank tests require."""
    prices_df = (
        read_sales(spark, data_dir)
        .where(has_number("close_price"))
        .select("row_id", "close_price")
    )
    ranks_df = compute_mid_ranks(
        prices_df, "close_price", {"overall": F.lit(True)}
    ).attach(prices_df, ["close_price"])
    return ranks_df.select(
        "row_id", "close_price", "overall.tie_count", "overall.mid_rank"
    )
