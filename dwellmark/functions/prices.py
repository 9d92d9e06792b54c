"""Price expressions: log transforms, prediction blending, price bands and error metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellmark.functions.conditions import Range, all_of, has_number


def log_price(price_col: str) -> Column:
    """Return the training label: the natural log of the price, or null if the price is not positive."""
    return F.when(Range(price_col, above=0).holds(), F.log(price_col))


def to_dollars(log_prediction: Column | str, exact_inverse: bool = False) -> Column:
    """Convert a log-scale prediction to dollars.

    Published predictions use exp(x) - 1, one dollar below the inverse of `log_price`. Set `exact_inverse` for exp(x).
    """
    return F.exp(log_prediction) if exact_inverse else F.exp(log_prediction) - 1


def to_whole_dollars(log_prediction: Column | str) -> Column:
    """Convert a log-scale prediction to the quoted price, rounded to whole dollars."""
    return F.rint(to_dollars(log_prediction))


def blend(weights: Mapping[str, float]) -> Column:
    """Return the weighted mean of the prediction columns, or null if any of them is missing."""
    mean = sum(F.col(column) * weight for column, weight in weights.items()) / sum(
        weights.values()
    )
    predictions = F.array(*weights)
    # Clamp to the input range so floating-point error cannot shift the blend of identical predictions.
    clamped_mean = F.greatest(
        F.array_min(predictions), F.least(F.array_max(predictions), mean)
    )
    return F.when(all_of(has_number(column) for column in weights), clamped_mean)


def band_number(price_col: str, upper_edges: Sequence[float]) -> Column:
    """Return the 1-based band of a positive price. Upper edges are inclusive, with an overflow band above the last."""
    num_edges_exceeded = sum(
        (F.col(price_col) > edge).cast("int") for edge in upper_edges
    )
    return F.when(Range(price_col, above=0).holds(), num_edges_exceeded + 1)


def percentage_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute percentage error, or null if the actual price is not positive."""
    return F.when(actual > 0, 100 * F.abs(actual - predicted) / actual)
