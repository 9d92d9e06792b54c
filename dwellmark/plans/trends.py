"""Month-over-month price trends by ZIP prefix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.operators import trends
from dwellmark.plans.inputs import build_train_cleaning
from dwellmark.sources.tables import read_sales
from dwellmark.sources.workspace import materialize

__all__ = ["approx_monthly_growth", "monthly_price_growth", "prefix_growth_rate"]


def _load_training_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned_df = build_train_cleaning(spark, data_dir).cleaned()
    return materialize(cleaned_df.select("zip_prefix", "close_date", "close_price"))


def monthly_price_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly median prices and their growth per ZIP prefix from the cleaned training sales."""
    return trends.with_growth(
        trends.monthly_medians(
            trends.with_close_month(_load_training_prices(spark, data_dir))
        )
    )


def prefix_growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean monthly growth rate of the median single-family price for each ZIP prefix."""
    return trends.growth_rates(_load_training_prices(spark, data_dir))


def approx_monthly_growth(
    spark: SparkSession, data_dir: str, accuracy: int = 2_000
) -> DataFrame:
    """Compute monthly growth in one pass from approximate medians of the segment's uncleaned positive prices."""
    sales_df = trends.select_market_sales(read_sales(spark, data_dir)).where(
        F.col("close_price") > 0
    )
    return trends.with_growth(trends.monthly_medians(sales_df, accuracy=accuracy)).drop(
        "prev_median", "growth_filled"
    )
