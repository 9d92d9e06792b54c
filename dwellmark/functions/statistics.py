"""Statistical expressions that stay defined, or become null, where the built-in ones would raise an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(part: Column, whole: Column) -> Column:
    """`part` as a percentage of `whole`, null when that is 0."""
    return F.try_divide(100.0 * part, whole)


def has_multiple_values(value: Column) -> Column:
    """Aggregate: whether a group holds two different values. A computed variance is not reliably 0 when it does not."""
    return F.min(value) < F.max(value)


def r_squared(actual: Column, predicted: Column) -> Column:
    """Aggregate: 1 - SSE/SST about the group's own mean, null when `actual` is constant.

    The two columns must be null on the same rows.
    """
    error = actual - predicted
    return F.when(
        has_multiple_values(actual),
        1 - F.try_divide(F.avg(error * error), F.var_pop(actual)),
    )


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: Pearson's coefficient, null when a side is constant. The columns must be null on the same rows."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(coefficient),
    )


def mode_from_counts(value: Column, count: Column) -> Column:
    """Aggregate over a table of value counts: the non-null value with the greatest count, ties to the smallest."""
    return F.min(
        F.when(
            value.isNotNull(), F.struct((-count).alias("rarity"), value.alias("value"))
        )
    )["value"]
