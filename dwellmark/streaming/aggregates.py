"""Streaming aggregations over sales and estimates that may arrive out of order.

Every metric supports partial aggregation, so a hot key is combined in each task before the shuffle and its state
is no larger than that of any other key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark import presets
from dwellmark.operators.accuracy import judged_per_model, mergeable_measures
from dwellmark.operators.columns import nan_to_null
from dwellmark.operators.quantiles import median, summarize
from dwellmark.operators.trends import PANEL_KEYS, select_market_sales
from dwellmark.sources.tables import stream_table
from dwellmark.sources.workspace import resolve_output_folder
from dwellmark.streaming.running import run_streaming_upsert

__all__ = ["stream_first_listings", "stream_model_errors", "stream_monthly_medians"]

# The approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1_000


def stream_first_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Maintain each listing's record count and its first record in load order, even if that record arrives late."""
    sales = nan_to_null(stream_table(spark, data_dir, "sold_listings", files_per_batch))
    first_record = F.min(F.struct(*presets.LOAD_ORDER, "close_date", "close_price"))
    record_columns = ("row_id", "batch_month", "close_date", "close_price")
    listings = (
        sales.groupBy("listing_id")
        .agg(first_record.alias("first"), F.count("*").alias("occurrences"))
        .select(
            "listing_id", *(f"first.{name}" for name in record_columns), "occurrences"
        )
    )
    return run_streaming_upsert(
        listings,
        ["listing_id"],
        resolve_output_folder(spark, output_dir, "first_listings"),
        poll_every,
    )


def stream_monthly_medians(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Maintain the segment's exact sale count, mean price and approximate median per ZIP prefix and closing month."""
    monthly_stats = summarize(
        select_market_sales(
            stream_table(spark, data_dir, "sold_listings", files_per_batch)
        ),
        PANEL_KEYS,
        sale_count=F.count("*"),
        mean_price=F.avg("close_price"),
        median_price=median("close_price", MEDIAN_ACCURACY),
    )
    return run_streaming_upsert(
        monthly_stats,
        PANEL_KEYS,
        resolve_output_folder(spark, output_dir, "streamed_medians"),
        poll_every,
    )


def stream_model_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Maintain each model's R-squared and MAPE per scored month as estimates with known prices arrive."""
    keys = ["batch_month", "model"]
    estimates = stream_table(spark, data_dir, "past_estimates", files_per_batch)
    errors = summarize(
        judged_per_model(estimates, presets.MODELS, keep=["batch_month"]),
        keys,
        **mergeable_measures(),
    )
    return run_streaming_upsert(
        errors,
        keys,
        resolve_output_folder(spark, output_dir, "model_errors"),
        poll_every,
    )
