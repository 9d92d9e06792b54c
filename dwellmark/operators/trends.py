"""Price trends: a panel of monthly median prices per area, and growth between consecutive observed months.

Window functions run on the aggregated panel (at most one row per area and calendar month), never on individual sales.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellmark import presets
from dwellmark.functions.conditions import has_number, has_values
from dwellmark.functions.text import zip_prefix
from dwellmark.operators.quantiles import median, summarize

PANEL_KEYS = ("zip_prefix", "close_month")


def with_close_month(sales_df: DataFrame) -> DataFrame:
    """Drop sales with a null `close_date` and add `close_month`, the date truncated to the first of the month."""
    return sales_df.where(F.col("close_date").isNotNull()).withColumn(
        "close_month", F.trunc("close_date", "month")
    )


def select_market_sales(sales_df: DataFrame) -> DataFrame:
    """Select the panel keys and price of raw sales in the segment, dropping rows missing either. Supports streaming."""
    eligible_df = sales_df.where(
        has_values(presets.SEGMENT)
        & F.col("postal_code").isNotNull()
        & has_number("close_price")
    )
    return with_close_month(eligible_df).select(
        zip_prefix().alias("zip_prefix"), "close_month", "close_price"
    )


def monthly_medians(
    sales_df: DataFrame,
    group_keys: Sequence[str] = PANEL_KEYS,
    price_column: str = "close_price",
    accuracy: int | None = None,
) -> DataFrame:
    """Compute `sale_count` and `median_price` per non-empty group. The median is exact unless `accuracy` is given."""
    return summarize(
        sales_df,
        group_keys,
        sale_count=F.count("*"),
        median_price=median(price_column, accuracy),
    )


def backfill(column: str, partition_by: str, order_by: str) -> Column:
    """Return `column` with each null replaced by the next non-null value in its group."""
    descending_window = (
        Window.partitionBy(partition_by)
        .orderBy(F.desc(order_by))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.last(column, ignorenulls=True).over(descending_window)


def with_growth(
    panel_df: DataFrame,
    area_column: str = "zip_prefix",
    month_column: str = "close_month",
) -> DataFrame:
    """Add `prev_median`, the `growth` relative to it, and `growth_filled`, which is backfilled from later months."""
    prev_median = F.col("prev_median")
    return (
        panel_df.withColumn(
            "prev_median",
            F.lag("median_price").over(
                Window.partitionBy(area_column).orderBy(month_column)
            ),
        )
        .withColumn(
            "growth", F.try_divide(F.col("median_price") - prev_median, prev_median)
        )
        .withColumn("growth_filled", backfill("growth", area_column, month_column))
    )


def growth_rates(
    sales_df: DataFrame, area_column: str = "zip_prefix", accuracy: int | None = None
) -> DataFrame:
    """Compute `month_count` and the mean monthly growth, `zip_growth_rate`, for each area.

    The first month is backfilled with the second's growth, so that value counts twice. Single-month areas get a null rate.
    """
    panel_df = with_growth(
        monthly_medians(
            with_close_month(sales_df), [area_column, "close_month"], accuracy=accuracy
        ),
        area_column,
    )
    return panel_df.groupBy(area_column).agg(
        F.count("*").alias("month_count"),
        F.avg("growth_filled").alias("zip_growth_rate"),
    )
