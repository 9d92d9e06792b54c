"""Quantile-based outlier trimming, with separate thresholds for train and holdout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.conditions import Range, has_number
from dwellmark.operators.quantiles import Quantile, summarize


@dataclass(frozen=True)
class QuantileBounds:
    """Inclusive lower and upper bounds for each split that has non-missing values."""

    column: str
    lower: Mapping[str, float]
    upper: Mapping[str, float]

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        column: str,
        fractions: tuple[float, float],
        accuracy: int | None = None,
    ) -> QuantileBounds:
        """Compute the lower and upper quantiles for each split. They are exact unless `accuracy` is given."""
        lower, upper = (Quantile(column, fraction, accuracy) for fraction in fractions)
        bounds = summarize(
            df.where(has_number(column)), ["split"], lower=lower, upper=upper
        ).collect()
        return cls(
            column,
            {row.split: row.lower for row in bounds},
            {row.split: row.upper for row in bounds},
        )

    def hold(self) -> Column:
        """Return a predicate for rows within their split's bounds. The overall range allows predicate pushdown."""
        if not self.lower:
            return F.lit(False)
        overall_range = Range(
            self.column, min(self.lower.values()), max(self.upper.values())
        )
        return overall_range.holds() & F.col(self.column).between(
            _get_value_for_split(self.lower), _get_value_for_split(self.upper)
        )

    def report(self, df: DataFrame) -> DataFrame:
        """Report each split's bounds and row counts: total, non-missing, and below, above and within the bounds."""
        value = F.when(has_number(self.column), F.col(self.column))
        counts_df = df.groupBy("split").agg(
            F.count("*").alias("row_count"),
            F.count(value).alias("value_count"),
            F.count_if(value < _get_value_for_split(self.lower)).alias("rows_below"),
            F.count_if(value > _get_value_for_split(self.upper)).alias("rows_above"),
            F.count_if(self.hold()).alias("rows_kept"),
        )
        return counts_df.withColumns(
            {
                "lower_bound": _get_value_for_split(self.lower),
                "upper_bound": _get_value_for_split(self.upper),
            }
        )


def _get_value_for_split(values_by_split: Mapping[str, float]) -> Column:
    cases = (
        F.when(F.col("split") == split, value)
        for split, value in values_by_split.items()
    )
    return F.coalesce(*cases, F.lit(None).cast("double"))
