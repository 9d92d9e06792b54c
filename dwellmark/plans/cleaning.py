"""Jobs that split and clean the sales data, and report on what cleaning removes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark import presets
from dwellmark.functions.conditions import has_number, has_values
from dwellmark.functions.statistics import percentage
from dwellmark.operators import profiling
from dwellmark.operators.cleaning import DEDUP_KEYS, CleaningPipeline
from dwellmark.operators.columns import nan_to_null
from dwellmark.operators.duplicates import DuplicateKeys, deduplicate
from dwellmark.operators.outliers import QuantileBounds
from dwellmark.operators.splits import HOLDOUT, TRAIN, is_train, split_for_training
from dwellmark.plans.inputs import read_split_sales
from dwellmark.session import run_concurrently
from dwellmark.sources.csv_files import export_csv, read_csv
from dwellmark.sources.tables import read_sales
from dwellmark.sources.versions import publish
from dwellmark.sources.workspace import materialize, resolve_output_folder

__all__ = [
    "approx_price_trim",
    "clean_listings",
    "cleaning_funnel",
    "duplicate_listings",
    "export_clean_csv",
    "first_row_per_listing",
    "invalid_coordinate_counts",
    "price_trim_report",
    "rejected_listings",
    "rule_range_audit",
    "sparse_column_report",
    "split_train_holdout",
]

CLEANED_COLUMNS = (
    "row_id",
    "split",
    "batch_month",
    "listing_id",
    "close_date",
    "close_price",
    presets.LABEL,
    "zip_prefix",
    "postal_code",
    *presets.NUMERIC_COLUMNS[1:],
    *presets.TEXT_COLUMNS,
    *presets.FLAG_COLUMNS,
)


def split_train_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_month: int | None = None,
) -> DataFrame:
    """Write `holdout_month` (default: the latest) as holdout and earlier months as train, and return a monthly summary.

    Splits on batch month rather than close date, without cleaning. Fails before writing if a split would be empty.
    """
    sales_df = split_for_training(read_sales(spark, data_dir), holdout_month)
    with publish(spark, output_dir, "splits") as folder:
        written_df = folder.write_table("sales", sales_df, partition_by=["split"])
    return written_df.groupBy("batch_month", "split").agg(
        F.count("*").alias("row_count"),
        F.min("close_date").alias("first_close_date"),
        F.max("close_date").alias("last_close_date"),
    )


def clean_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_month: int | None = None,
) -> DataFrame:
    """Write the cleaned single-family sales, partitioned by split, along with counts of the rows removed.

    A sale is kept if it is in the segment, is not a price outlier, has a valid area, coordinates and counts, is
    the first record for its listing, and has an in-state ZIP prefix.
    """
    pipeline = CleaningPipeline(
        split_for_training(read_sales(spark, data_dir), holdout_month)
    )
    with publish(spark, output_dir, "cleaned") as folder:
        write_tasks = [
            lambda: folder.write_table(
                "sales", pipeline.cleaned(), partition_by=["split"]
            ),
            lambda: folder.write_table("funnel", pipeline.funnel()),
        ]
        cleaned_df, _ = run_concurrently(spark, write_tasks)
    return cleaned_df.select(*CLEANED_COLUMNS)


def export_clean_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned sales as CSV, one directory per split, and return the main columns read back from the files.

    Leakage and identity columns are excluded. `<output_dir>/current` always holds the latest run's files.
    """
    cleaned_df = (
        CleaningPipeline(split_for_training(read_sales(spark, data_dir)))
        .cleaned()
        .drop(*presets.IDENTITY_COLUMNS)
    )
    csv_export = export_csv(
        cleaned_df,
        resolve_output_folder(spark, output_dir, "cleaned_csv"),
        "split",
        (TRAIN, HOLDOUT),
    )
    return read_csv(spark, csv_export.path, cleaned_df.schema).select(
        "row_id",
        "split",
        "listing_id",
        "close_date",
        "close_price",
        presets.LABEL,
        "latitude",
        "longitude",
        "association_fee",
        "postal_code",
        "city",
        "mls_area_major",
        "high_school_district",
        "flooring",
        "view_yn",
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, output and removed rows for each cleaning step and split."""
    return CleaningPipeline(read_split_sales(spark, data_dir)).funnel()


def rejected_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each rejected row with all its columns and the first cleaning step it fails, so that it can be corrected."""
    with publish(spark, output_dir, "rejected") as folder:
        rejected_df = folder.write_table(
            "sales", CleaningPipeline(read_split_sales(spark, data_dir)).rejected()
        )
    return rejected_df.select(
        "row_id", "split", "listing_id", "step_no", "reason", "kept_row_id"
    )


def price_trim_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's exact outlier thresholds and the number of sales in the segment that fall outside them."""
    segment_df = read_split_sales(spark, data_dir).where(has_values(presets.SEGMENT))
    report_df = QuantileBounds.measure(
        segment_df, "close_price", presets.PRICE_QUANTILES
    ).report(segment_df)
    return report_df.select(
        "split",
        F.col("row_count").alias("segment_rows"),
        (F.col("row_count") - F.col("value_count")).alias("null_prices"),
        "lower_bound",
        "upper_bound",
        "rows_below",
        "rows_above",
        percentage(F.col("rows_below") + F.col("rows_above"), F.col("row_count")).alias(
            "removed_pct"
        ),
    )


def approx_price_trim(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """Trim price outliers using a single-pass quantile sketch, write the remaining sales, and return exact counts."""
    priced_df = read_split_sales(spark, data_dir).where(
        has_values(presets.SEGMENT) & has_number("close_price")
    )
    bounds = QuantileBounds.measure(
        priced_df, "close_price", presets.PRICE_QUANTILES, accuracy
    )
    with publish(spark, output_dir, "trimmed") as folder:
        folder.write_table(
            "sales", priced_df.where(bounds.hold()), partition_by=["split"]
        )
    report_df = bounds.report(priced_df).withColumnRenamed("value_count", "price_count")
    return report_df.select(
        "split",
        "price_count",
        "lower_bound",
        "upper_bound",
        "rows_below",
        "rows_above",
        "rows_kept",
    )


def invalid_coordinate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per out-of-state latitude and longitude value, to diagnose zero, missing or swapped coordinates."""
    return profiling.count_out_of_range(
        read_sales(spark, data_dir), presets.STATE_BOUNDING_BOX
    )


def rule_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the min and max of the range-checked columns and the unchecked `garage_spaces` after the validity filters."""
    return profiling.profile_columns(
        CleaningPipeline(read_split_sales(spark, data_dir)).plausible(),
        [*(rule.column for rule in presets.VALID_RANGES), "garage_spaces"],
        lambda value: {"min_value": F.min(value), "max_value": F.max(value)},
        by=["split"],
    )


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with a duplicate `listing_id`, numbered in load order within each listing."""
    detail_columns = (
        "close_price",
        "close_date",
        "city",
        "living_area",
        "bedrooms_total",
        "bathrooms_total_integer",
    )
    sales_df = nan_to_null(
        read_sales(spark, data_dir).select(
            *presets.LOAD_ORDER, "listing_id", *detail_columns
        )
    )
    duplicates_df = DuplicateKeys(
        sales_df, ["listing_id"], presets.LOAD_ORDER
    ).occurrences()
    return duplicates_df.select(
        "row_id",
        "listing_id",
        "occurrences",
        "occurrence_no",
        "batch_month",
        *detail_columns,
    )


def first_row_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first record per listing and split, without any other cleaning. Later corrections are discarded."""
    deduplicated_df = deduplicate(
        read_split_sales(spark, data_dir), DEDUP_KEYS, presets.LOAD_ORDER
    )
    detail_columns = (
        "batch_month",
        "close_date",
        "close_price",
        "postal_code",
        "living_area",
    )
    return nan_to_null(
        deduplicated_df.select("row_id", "split", "listing_id", *detail_columns)
    )


def sparse_column_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag columns with too many missing values in the deduplicated training data, and write both splits without them."""
    sales_df = materialize(
        CleaningPipeline(read_split_sales(spark, data_dir)).deduplicated()
    )
    train_df = sales_df.where(is_train()).drop("split", *presets.LOAD_ORDER)
    report_df = profiling.flag_sparse_columns(train_df, presets.MAX_MISSING_PCT)
    with publish(spark, output_dir, "dense") as folder:
        folder.write_table(
            "sales",
            sales_df.drop(*profiling.get_dropped_columns(report_df)),
            partition_by=["split"],
        )
    return report_df
