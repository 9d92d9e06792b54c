"""Many-to-one joins that choose a join strategy from the measured size of the lookup table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark import limits
from dwellmark.functions.sql_text import quoted
from dwellmark.operators.columns import with_expressions
from dwellmark.sources.workspace import materialize

# With this many hot keys broadcast, no remaining key can account for more than 0.1% of the rows.
MAX_HOT_KEYS = 1_000

# The initial size probe collects rows only up to this size, and only as many as fit within the broadcast limit.
PROBED_ROW_BYTES = 4_096


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping only the left side's key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _build_hashed_key_exprs(
    left: DataFrame, keys: Sequence[str]
) -> tuple[dict[str, str], str, str, str]:
    """Return the right-side key aliases, and SQL for the left hash, the right hash and the key equality check.

    Equality is written as a range predicate so that Spark does not add the key columns to the equi-join key.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    left_types = dict(left.dtypes)
    left_key = f"struct({', '.join(map(quoted, keys))})"
    right_key = f"struct({', '.join(f'{quoted(key_aliases[key])} AS {quoted(key)}' for key in keys)})"
    # Cast to the left side's types, since equal numbers of different types can hash differently.
    cast_right_keys = ", ".join(
        f"try_cast({quoted(key_aliases[key])} AS {left_types[key]})" for key in keys
    )
    keys_equal = f"{left_key} BETWEEN {right_key} AND {right_key}"
    return (
        key_aliases,
        f"xxhash64({left_key})",
        f"xxhash64({cast_right_keys})",
        keys_equal,
    )


def _broadcast_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe broadcast join on the key hash. Probing by one long is several times faster than by the keys."""
    key_aliases, left_hash, right_hash, keys_equal = _build_hashed_key_exprs(left, keys)
    condition = F.expr(f"{left_hash} = {right_hash} AND {keys_equal}")
    return left.join(
        F.broadcast(right.withColumnsRenamed(key_aliases)), condition, how
    ).drop(*key_aliases.values())


def _get_variable_width_columns(df: DataFrame) -> dict[str, str]:
    """Return the names and data types of the variable-width columns."""
    return {
        name: data_type
        for name, data_type in df.dtypes
        if data_type in ("string", "binary") or "<" in data_type
    }


def _row_size_sql(df: DataFrame) -> str:
    """Build SQL that estimates row size: 8 bytes per column plus the string length of each variable-width column."""
    lengths = (
        f"coalesce(octet_length(string({quoted(name)})), 0)"
        for name in _get_variable_width_columns(df)
    )
    return " + ".join([f"{8 * len(df.columns)}L", *lengths])


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table whose size has been measured.

    A small table is broadcast, so the other side is not shuffled and skew has no effect. A large table is stored
    in the shared folder and uses a shuffle join. Its hot keys (`busiest`), if known, are still broadcast, and
    adaptive query execution handles any remaining skew.
    """

    table: DataFrame
    is_small: bool
    busiest: LookupTable | None = None

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        """Build a lookup from a typically small DataFrame, writing it to storage if it exceeds the probe limits."""
        spark = df.sparkSession
        max_rows = min(
            limits.BROADCAST_ROWS.of(spark),
            limits.BROADCAST_BYTES.of(spark) // PROBED_ROW_BYTES,
        )
        flagged_df = df.selectExpr(
            "*", f"{_row_size_sql(df)} <= {PROBED_ROW_BYTES} AS _fits"
        )
        variable_width_columns = _get_variable_width_columns(df).items()
        null_if_oversized = {
            name: f"CAST(if(_fits, {quoted(name)}, NULL) AS {data_type})"
            for name, data_type in variable_width_columns
        }
        probe = (
            with_expressions(flagged_df, null_if_oversized)
            .limit(max_rows + 1)
            .toArrow()
        )
        if len(probe) > max_rows or not all(probe["_fits"].to_numpy()):
            return cls.of_stored(materialize(df))
        return cls(
            spark.createDataFrame(probe.drop_columns("_fits"), df.schema), is_small=True
        )

    @classmethod
    def of_stored(cls, df: DataFrame) -> LookupTable:
        """Measure an already materialized table and collect it if small. Use for lookups that grow with the data."""
        spark = df.sparkSession
        row_count, size_bytes = df.selectExpr(
            "count(*)", f"coalesce(sum({_row_size_sql(df)}), 0)"
        ).first()
        if row_count > limits.BROADCAST_ROWS.of(
            spark
        ) or size_bytes > limits.BROADCAST_BYTES.of(spark):
            return cls(df, is_small=False)
        return cls(spark.createDataFrame(df.toArrow(), df.schema), is_small=True)

    def with_busiest(self, count_column: str) -> LookupTable:
        """Return this lookup with hot keys identified by `count_column`, the number of rows each key will match."""
        if self.is_small:
            return self
        max_keys = min(MAX_HOT_KEYS, limits.BROADCAST_ROWS.of(self.table.sparkSession))
        hot_keys = LookupTable.of(
            self.table.orderBy(F.desc(count_column)).limit(max_keys)
        )
        return replace(self, busiest=hot_keys if hot_keys.is_small else None)

    def select(self, *columns: Column | str) -> LookupTable:
        """Select a subset of columns. The result cannot be larger, so it is not measured again."""
        return self._changed(lambda df: df.select(*columns))

    def rename(self, column_mapping: Mapping[str, str]) -> LookupTable:
        """Return this lookup with its columns renamed."""
        return self._changed(lambda df: df.withColumnsRenamed(column_mapping))

    def where(self, condition: Column) -> LookupTable:
        """Filter the rows. The result cannot be larger, so it is not measured again."""
        return self._changed(lambda df: df.where(condition))

    def _changed(self, transform: Callable[[DataFrame], DataFrame]) -> LookupTable:
        return LookupTable(
            transform(self.table),
            self.is_small,
            self.busiest and self.busiest._changed(transform),
        )

    def attach(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        absent: Column | None = None,
    ) -> DataFrame:
        """Join this lookup's non-key columns to `df`, which may be a streaming DataFrame.

        In a left join, `absent` flags rows whose key is known to be missing from the lookup, such as a placeholder
        value shared by a large fraction of rows.
        """
        if self.is_small:
            return _broadcast_join(df, self.table, keys, how)
        if how == "left" and absent is not None:
            return self._spread_join(df, keys, absent)
        if self.busiest and how in ("left", "inner"):
            remaining_df = self.busiest.attach(df, keys, "left_anti")
            return self.busiest.attach(df, keys, "inner").union(
                null_safe_join(remaining_df, self.table, keys, how)
            )
        return null_safe_join(df, self.table, keys, how)

    def _spread_join(
        self, df: DataFrame, keys: Sequence[str], absent: Column
    ) -> DataFrame:
        """Run a left shuffle join. Rows already matched by broadcast or flagged `absent` are salted to avoid skew."""
        value_columns = [name for name in self.table.columns if name not in keys]
        struct_lookup = self.select(
            *keys, F.struct(*map(quoted, value_columns)).alias("_values")
        )
        if struct_lookup.busiest:
            prejoined_df = struct_lookup.busiest.rename({"_values": "_known"}).attach(
                df, keys
            )
        else:
            prejoined_df = df.withColumn("_known", F.lit(None))
        key_aliases, left_hash, right_hash, keys_equal = _build_hashed_key_exprs(
            df, keys
        )
        is_resolved = F.col("_known").isNotNull() | absent
        hashable_columns = [
            quoted(name) for name, data_type in df.dtypes if "map<" not in data_type
        ]
        salted_hash = F.xxhash64(F.spark_partition_id(), *hashable_columns)
        salted_df = prejoined_df.withColumn(
            "_route", F.when(is_resolved, salted_hash).otherwise(F.expr(left_hash))
        )
        condition = F.expr(f"_route = {right_hash} AND {keys_equal}")
        joined_df = salted_df.join(
            struct_lookup.table.withColumnsRenamed(key_aliases), condition, "left"
        )
        matched_values = F.coalesce("_known", "_values")
        return joined_df.select(
            *map(quoted, df.columns),
            *(matched_values[name].alias(name) for name in value_columns),
        )
