"""Helpers for rendering SQL identifiers and literals.

Each `Column` operation is a JVM call, so expressions repeated across many columns are built as SQL strings.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Always-true predicate that excludes a projection from whole-stage codegen, so Spark splits it into short methods.
CODEGEN_BARRIER = "exists(array(true), holds -> holds)"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(number: float) -> str:
    """Render a finite number as a SQL double literal that round-trips exactly."""
    return f"{float(number)!r}D"


def text_literal(text: str) -> str:
    """Render a SQL string literal, hex-encoding it if SQL parsing or variable substitution could alter it."""
    is_safe = text.isprintable() and not set(text) & set("'\\$")
    return f"'{text}'" if is_safe else f"string(X'{text.encode().hex()}')"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a literal `array<string>` column."""
    return F.expr(
        f"CAST(array({', '.join(map(text_literal, values))}) AS array<string>)"
    )
