"""Unshuffled k-fold cross-validation. Folds follow load order, so each covers a contiguous time range."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark import presets
from dwellmark.models.linear import measure_moments
from dwellmark.operators.columns import create_local_df
from dwellmark.operators.ranking import (
    BUCKET_COLUMN,
    bucket_by_value,
    with_running_totals,
)

FOLDS = 5


def with_folds(
    df: DataFrame,
    num_folds: int = FOLDS,
    order_cols: Sequence[str] = presets.LOAD_ORDER,
) -> DataFrame:
    """Add 1-based `load_position` and `fold_no` columns. If rows divide unevenly, the first folds each get one extra.

    The last of `order_cols` must be a unique numeric row ID. `df` is scanned three times.
    """
    *period_cols, id_col = order_cols
    bucketed_df = bucket_by_value(df, id_col).withColumn("_rows", F.lit(1))
    numbered_df = with_running_totals(
        bucketed_df, ["_rows"], order_cols, slices=[*period_cols, BUCKET_COLUMN]
    )
    position = F.col("_rows_so_far")
    fold_size = F.expr(f"_rows_total DIV {num_folds}")
    remainder = F.col("_rows_total") % num_folds
    fold_ends = (
        fold_size * fold + F.least(remainder, F.lit(fold))
        for fold in range(1, num_folds)
    )
    fold_no = sum(((position > end).cast("int") for end in fold_ends), F.lit(1))
    return numbered_df.select(
        *df.columns, position.alias("load_position"), fold_no.alias("fold_no")
    )


def fold_number(
    df: DataFrame,
    num_folds: int = FOLDS,
    order_cols: Sequence[str] = presets.LOAD_ORDER,
) -> Column:
    """Compute the `fold_no` of `with_folds` by comparing with each fold's lower bound, to avoid shuffling wide rows."""
    fold_starts = (
        with_folds(df.select(*order_cols), num_folds, order_cols)
        .groupBy("fold_no")
        .agg(F.min(F.struct(*order_cols)))
        .collect()
    )
    lower_bounds = (
        F.struct(*(F.lit(start[name]).alias(name) for name in order_cols))
        for _, start in sorted(fold_starts)
    )
    return sum(
        ((F.struct(*order_cols) >= bound).cast("int") for bound in lower_bounds),
        F.lit(0),
    )


def cross_validate_least_squares(
    train_df: DataFrame, features: Sequence[str], label_col: str, num_folds: int = FOLDS
) -> DataFrame:
    """Return each fold's R-squared for a linear model fitted to the other folds. The features are scanned once."""
    moments_by_fold = measure_moments(
        train_df, features, label_col, fold_number(train_df, num_folds)
    )
    scores = []
    for fold_no in range(1, num_folds + 1):
        test_moments = moments_by_fold.get(fold_no)
        train_moments = [
            moments for fold, moments in moments_by_fold.items() if fold != fold_no
        ]
        score = (
            test_moments.r_squared(reduce(operator.add, train_moments).least_squares())
            if test_moments and train_moments
            else None
        )
        scores.append(
            (
                fold_no,
                sum(moments.count for moments in train_moments),
                test_moments.count if test_moments else 0,
                score,
            )
        )
    return create_local_df(
        train_df.sparkSession,
        scores,
        "fold_no int, fit_rows long, scored_rows long, r2_log double",
    )
