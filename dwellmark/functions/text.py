"""String expressions: ZIP prefixes, category labels and strict type parsing."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    StringType,
)

DECIMAL_NUMBER = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def zip_prefix(postal_code_col: str = "postal_code", length: int = 3) -> Column:
    """Extract the postal code prefix without trimming. Full codes have too few sales to group by."""
    return F.substring(F.col(postal_code_col).cast("string"), 1, length)


def prefix_between(prefix: Column, lower_bound: int, upper_bound: int) -> Column:
    """Check that a prefix contains only digits and is within the inclusive bounds. Never returns null."""
    return (
        prefix.isNotNull()
        & prefix.rlike(r"\A\d+\z")
        & prefix.try_cast("double").between(lower_bound, upper_bound)
    )


def snake_case(names: Column) -> Column:
    """Convert names to snake case, e.g. 'MLSAreaMajor' to 'mls_area_major'."""
    word_boundary = r"(?<=[a-z\d])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"
    return F.lower(F.regexp_replace(names, word_boundary, "_"))


def first_matching_token(text: Column, tokens: Sequence[str], other: str) -> Column:
    """Return the first of `tokens` that the text contains, or `other` if none match. Nulls are preserved."""
    return F.coalesce(
        *(F.when(text.contains(token), token) for token in tokens),
        F.when(text.isNotNull(), other)
    )


def number_label(number: Column) -> Column:
    """Format a number as a category label with at least one decimal and no exponent, e.g. '2.0'. NaN becomes null."""
    normalized = (
        F.nanvl(number, F.lit(None)) + 0.0
    )  # Adding 0.0 normalizes -0.0 to 0.0.
    default_str = normalized.cast("string")
    fixed_point_str = F.call_function(
        "format_number", normalized, F.lit("0.0" + "#" * 30)
    )
    return F.when(default_str.contains("E"), fixed_point_str).otherwise(default_str)


def category_label(value: Column, data_type: DataType) -> Column:
    """Convert a value to a string label so columns of different types can be counted in one aggregation."""
    return (
        number_label(value)
        if isinstance(data_type, (DoubleType, FloatType))
        else value.cast("string")
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as `data_type`, returning null if it is invalid. Input is trimmed only for non-string types.

    This is stricter than a cast, which would accept '3d' as a number, '2026' as a date and 'n' as a boolean.
    """
    if isinstance(data_type, StringType):
        return text
    trimmed = F.trim(text)
    value = trimmed.try_cast(data_type)
    if isinstance(data_type, DoubleType):
        return F.when(
            trimmed.rlike(DECIMAL_NUMBER) & (F.abs(value) <= sys.float_info.max), value
        )
    if isinstance(data_type, DateType):
        return F.when(trimmed.rlike(ISO_DATE), value)
    if isinstance(data_type, BooleanType):
        return F.when(is_boolean_string(trimmed), value)
    return value


def is_boolean_string(text: Column) -> Column:
    """Check whether the string is 'true' or 'false' (case-insensitive)."""
    return F.lower(text).isin("true", "false")
