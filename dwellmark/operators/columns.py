"""Column-level DataFrame transformations."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dwellmark.functions.sql_text import (
    CODEGEN_BARRIER,
    double_literal,
    quoted,
    string_array_literal,
)
from dwellmark.functions.text import category_label


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Arrow gives the planner size statistics and avoids a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns. Spark would otherwise treat NaN as the largest value."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    return with_expressions(
        df, {name: f"nanvl({quoted(name)}, NULL)" for name in float_columns}
    )


def unpivot(
    df: DataFrame,
    values: Mapping[str, Column],
    keep: Sequence[str] = (),
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and entry of `values`, so one aggregation can cover any number of columns."""
    exploded_df = df.select(
        *keep, F.posexplode(F.array(*values.values())).alias(name, value)
    )
    return exploded_df.withColumn(name, F.get(string_array_literal(values), name))


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str], index: str, value: str
) -> DataFrame:
    """Unpivot numeric columns, replacing NaN with null. Columns get a 0-based index, a cheaper key than a name."""
    values_sql = ", ".join(f"nanvl(double({quoted(name)}), NULL)" for name in columns)
    return df.selectExpr(
        *map(quoted, keep),
        f"posexplode(array({values_sql})) AS ({quoted(index)}, {quoted(value)})",
    )


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns of mixed types into `column_name` and a string `category`."""
    labels = {
        column: category_label(F.col(column), df.schema[column].dataType)
        for column in columns
    }
    return unpivot(df, labels, keep, value="category")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_expressions(
    df: DataFrame, expressions: Mapping[str, str], drop: Collection[str] = ()
) -> DataFrame:
    """Add or replace columns using SQL expressions, and remove the input columns listed in `drop`."""
    existing_exprs = {name: quoted(name) for name in df.columns if name not in drop}
    new_exprs = {
        name: f"{expression} AS {quoted(name)}"
        for name, expression in expressions.items()
    }
    return df.selectExpr(*(existing_exprs | new_exprs).values())


def build_double_array(expressions: Iterable[str]) -> Column:
    """Build an array of doubles from any number of SQL expressions.

    Whole-stage codegen fuses a plain array and its surrounding operators into one method, which becomes too large for
    the JVM to compile at a few dozen elements. A projection with a higher-order function is never fused, and its code
    is split into short methods. The always-true condition forces this regardless of the session configuration.
    """
    return F.expr(f"if({CODEGEN_BARRIER}, array({', '.join(expressions)}), NULL)").cast(
        "array<double>"
    )


def build_feature_array(
    df: DataFrame, feature_names: Sequence[str], fill: Mapping[str, float] | None = None
) -> Column:
    """Assemble a model's features into an array of doubles, in the order of `feature_names`.

    A missing, null or NaN feature defaults to its value in `fill`, or to 0 if it has none.
    """
    available_columns = set(df.columns)

    def build_feature_sql(name: str) -> str:
        default = double_literal((fill or {}).get(name) or 0)
        return (
            f"coalesce(nanvl(double({quoted(name)}), NULL), {default})"
            if name in available_columns
            else default
        )

    return build_double_array(map(build_feature_sql, feature_names))
