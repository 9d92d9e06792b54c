"""Null-safe predicates. Missing values (null or NaN) evaluate to false rather than null, so negation is safe."""

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellmark.functions.sql_text import double_literal, quoted


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def has_number(column: str) -> Column:
    """Check that a numeric column is neither null nor NaN."""
    return Range(column).holds()


def has_values(expected_values: Mapping[str, object]) -> Column:
    """Check that each column equals its expected value, using null-safe equality."""
    return all_of(
        F.col(column).eqNullSafe(value) for column, value in expected_values.items()
    )


@dataclass(frozen=True)
class Range:
    """Valid range for a numeric column. `at_least` and `at_most` are inclusive bounds; `above` is exclusive."""

    column: str
    at_least: float | None = None
    at_most: float | None = None
    above: float | None = None
    allow_missing: bool = False

    def holds(self) -> Column:
        """Check that the value is in range. Compares the column directly to allow predicate pushdown."""
        col_sql = quoted(self.column)
        bounds = {">=": self.at_least, "<=": self.at_most, ">": self.above}
        is_present = f"({col_sql} IS NOT NULL AND NOT isnan({col_sql}))"
        comparisons = (
            f"{col_sql} {op} {double_literal(bound)}"
            for op, bound in bounds.items()
            if bound is not None
        )
        in_range = " AND ".join([is_present, *comparisons])
        return F.expr(
            f"{in_range} OR NOT {is_present}" if self.allow_missing else in_range
        )


def within_ranges(ranges: Iterable[Range]) -> Column:
    """Check that the row satisfies every range constraint."""
    return all_of(valid_range.holds() for valid_range in ranges)
