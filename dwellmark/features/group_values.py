"""Fitted per-group statistics, stored as a lookup table with global defaults for unmatched keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dwellmark.operators.columns import create_local_df, unpivot
from dwellmark.operators.lookups import LookupTable
from dwellmark.sources.files import Folder

IS_GLOBAL = "is_global"

# Optional per-group row count column. If an aggregate includes it, its hot keys are broadcast regardless of table size.
GROUP_ROWS = "group_rows"


def with_global_group(df: DataFrame, key: str) -> DataFrame:
    """Emit each row once for its own group (unless its key is null) and once for the global group.

    Aggregating the result by `IS_GLOBAL` and `key` computes the per-group values and the global default in one pass.
    """
    exploded_df = df.withColumn(IS_GLOBAL, F.explode(F.lit([False, True])))
    filtered_df = exploded_df.where(F.col(IS_GLOBAL) | F.col(key).isNotNull())
    return filtered_df.withColumn(key, F.when(~F.col(IS_GLOBAL), F.col(key)))


@dataclass(frozen=True)
class GroupValueLookup:
    """Per-group values with global defaults. `lookup` has the join column `key` and a column per `defaults` entry."""

    key: str
    lookup: LookupTable
    defaults: Mapping[str, Any]

    @classmethod
    def of(
        cls, aggregated_df: DataFrame, key: str, columns: Sequence[str]
    ) -> GroupValueLookup:
        """Build a lookup by materializing an aggregate of `with_global_group` output."""
        lookup = LookupTable.of(aggregated_df)
        global_row = lookup.table.where(IS_GLOBAL).first()
        defaults = {name: global_row[name] if global_row else None for name in columns}
        count_cols = [GROUP_ROWS] if GROUP_ROWS in aggregated_df.columns else []
        return cls(
            key,
            _with_hot_keys(
                lookup.where(~F.col(IS_GLOBAL)).select(key, *columns, *count_cols)
            ),
            defaults,
        )

    def attach(self, df: DataFrame, keep_present: bool = False) -> DataFrame:
        """Join the group values onto `df`, falling back to the defaults. With `keep_present`, only fill nulls."""
        aliases = {name: f"_group_{name}" for name in self.defaults}
        aliased_lookup = self.lookup.select(
            self.key, *(F.col(name).alias(alias) for name, alias in aliases.items())
        )
        fill_exprs = {
            name: F.coalesce(
                *([name] if keep_present else []), alias, F.lit(self.defaults[name])
            )
            for name, alias in aliases.items()
        }
        joined_df = aliased_lookup.attach(
            df, [self.key], absent=F.col(self.key).isNull()
        )
        return joined_df.withColumns(fill_exprs).drop(*aliases.values())

    def entries(self, value_col: str, data_type: str) -> DataFrame:
        """Unpivot to one row per non-null value by `column_name` and `group_key`, plus defaults with an empty key."""
        group_key = F.col(self.key).alias("group_key")
        groups_df = self.lookup.table.select(
            F.lit(False).alias(IS_GLOBAL), group_key, *self.defaults
        )
        global_df = create_local_df(
            groups_df.sparkSession,
            [(True, "", *self.defaults.values())],
            groups_df.schema,
        )
        columns = {name: F.col(name).cast(data_type) for name in self.defaults}
        unpivoted_df = unpivot(
            groups_df.union(global_df),
            columns,
            [IS_GLOBAL, "group_key"],
            value=value_col,
        )
        return unpivoted_df.where(F.col(IS_GLOBAL) | F.col(value_col).isNotNull())

    def save(self, folder: Folder, name: str) -> None:
        df = self.lookup.table
        folder.write_table(name, df.coalesce(1) if self.lookup.is_small else df)
        metadata = {
            "key": self.key,
            "defaults": self.defaults,
            "schema": df.schema.jsonValue(),
        }
        folder.write_json(f"{name}.json", metadata)

    @classmethod
    def load(cls, folder: Folder, name: str) -> GroupValueLookup:
        metadata = folder.read_json(f"{name}.json")
        df = folder.read_table(name, StructType.fromJson(metadata["schema"]))
        return cls(
            metadata["key"],
            _with_hot_keys(LookupTable.of_stored(df)),
            metadata["defaults"],
        )


def _with_hot_keys(lookup: LookupTable) -> LookupTable:
    return (
        lookup.with_busiest(GROUP_ROWS)
        if GROUP_ROWS in lookup.table.columns
        else lookup
    )
