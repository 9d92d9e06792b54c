"""Aggregation with exact quantiles, for groups of any size.

Spark's `percentile` holds all of a group's distinct values in one task, so it is used only on inputs known to be
small. Larger inputs use `quantile_search`, which returns identical results.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark import limits
from dwellmark.functions.sql_text import double_literal, quoted
from dwellmark.operators.columns import union_by_name
from dwellmark.operators.quantile_search import search_quantiles


@dataclass(frozen=True)
class Quantile:
    """A quantile of a numeric column, ignoring null and NaN.

    By default it is exact and linearly interpolated at position `fraction * (n - 1)`. With `accuracy` it is
    approximated from a sketch in one pass, with a rank error of at most n / accuracy.
    """

    column: str
    fraction: float
    accuracy: int | None = None


def median(column: str, accuracy: int | None = None) -> Quantile:
    """Return a median aggregate. For an even count, the exact median is the mean of the two middle values."""
    return Quantile(column, 0.5, accuracy)


def summarize(
    rows: DataFrame, by: Sequence[str], /, **aggregates: Column | Quantile
) -> DataFrame:
    """Run `groupBy(*by).agg(...)`, accepting `Quantile` aggregates as well as column expressions.

    Exact quantiles read `rows` more than once, so the input must be deterministic.
    """
    exact_quantiles = {
        name: (aggregate.column, aggregate.fraction)
        for name, aggregate in aggregates.items()
        if isinstance(aggregate, Quantile) and aggregate.accuracy is None
    }
    max_values = limits.QUANTILE_VALUES.of(rows.sparkSession)
    if not exact_quantiles or _has_at_most_rows(rows, max_values):
        return _aggregate(rows, by, aggregates)

    quantiles_df = search_quantiles(rows, by, exact_quantiles, max_values)
    other_aggregates = {
        name: aggregate
        for name, aggregate in aggregates.items()
        if name not in exact_quantiles
    }
    if not other_aggregates:
        return quantiles_df
    combined_df = union_by_name([quantiles_df, _aggregate(rows, by, other_aggregates)])
    return combined_df.groupBy(*by).agg(
        *(F.any_value(name, ignoreNulls=True).alias(name) for name in aggregates)
    )


def _has_at_most_rows(rows: DataFrame, max_rows: int) -> bool:
    """Check the row count without a shuffle, launching no more tasks once it exceeds `max_rows`."""
    return not rows.select().offset(max_rows).limit(1).collect()


def _aggregate(
    rows: DataFrame, by: Sequence[str], aggregates: Mapping[str, Column | Quantile]
) -> DataFrame:
    """Compute all aggregates with Spark's built-in functions. Quantiles of the same column share one buffer."""
    fractions_by_buffer = defaultdict(list)
    for aggregate in aggregates.values():
        if isinstance(aggregate, Quantile):
            fractions_by_buffer[aggregate.column, aggregate.accuracy].append(
                aggregate.fraction
            )

    def build_percentile_expr(quantile: Quantile) -> Column:
        fractions = fractions_by_buffer[quantile.column, quantile.accuracy]
        arguments = f"nanvl(double({quoted(quantile.column)}), NULL), array({', '.join(map(double_literal, fractions))})"
        percentile_sql = (
            f"percentile_approx({arguments}, {quantile.accuracy})"
            if quantile.accuracy
            else f"percentile({arguments})"
        )
        return F.expr(f"{percentile_sql}[{fractions.index(quantile.fraction)}]")

    agg_exprs = (
        (
            build_percentile_expr(aggregate)
            if isinstance(aggregate, Quantile)
            else aggregate
        )
        for aggregate in aggregates.values()
    )
    return rows.groupBy(*by).agg(*agg_exprs).toDF(*by, *aggregates)
