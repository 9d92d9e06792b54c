"""Time-based train/holdout split, so that models are evaluated on a month later than all their training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.errors import UnusableDataError

TRAIN, HOLDOUT = "train", "holdout"


def with_split(df: DataFrame, holdout_month: int | None = None) -> DataFrame:
    """Add `split`: 'holdout' for `holdout_month` (default: the latest batch month) and 'train' for earlier months.

    Months after the holdout are dropped. Either split may be empty; see `split_for_training`.
    """
    month = F.col("batch_month")
    if holdout_month is None:
        holdout_month = df.agg(F.max(month)).first()[0]
    else:
        df = df.where(month <= holdout_month)
    return df.withColumn(
        "split", F.when(month < holdout_month, TRAIN).otherwise(HOLDOUT)
    )


def split_for_training(df: DataFrame, holdout_month: int | None = None) -> DataFrame:
    """Apply `with_split`, raising `UnusableDataError` if either split would be empty."""
    months = get_batch_months(df)
    if not months:
        raise UnusableDataError("There are no sales to split into train and holdout")
    holdout_month = holdout_month or months[-1]
    if holdout_month not in months:
        raise UnusableDataError(
            f"There are no sales in the holdout month {holdout_month}"
        )
    if holdout_month == months[0]:
        raise UnusableDataError(
            f"Two months are needed, but none comes before the holdout month {holdout_month}"
        )
    return with_split(df, holdout_month)


def get_batch_months(df: DataFrame) -> list[int]:
    """Return the distinct batch months in ascending order. Months have low cardinality, so collecting them is safe."""
    return sorted(month for (month,) in df.select("batch_month").distinct().collect())


def is_train() -> Column:
    """Return a predicate that matches rows in the training split."""
    return F.col("split") == TRAIN
