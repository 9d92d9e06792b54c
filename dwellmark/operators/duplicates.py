"""Duplicate detection and removal. Null keys compare as equal, and keys may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellmark.operators.lookups import LookupTable
from dwellmark.operators.ranking import BUCKET_COLUMN, bucket_by_value
from dwellmark.sources.workspace import materialize


def deduplicate(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key according to `order`.

    Spark also applies the `row_number` limit map-side, so a hot key shuffles only one row per task.
    Rows are sorted by the keys, which is fastest with the highest-cardinality key first.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .where(F.col("_position") == 1)
        .drop("_position")
    )


class DuplicateKeys:
    """Keys that occur more than once. `order` must end in a numeric column that uniquely identifies a row.

    Each key's rows are counted per bucket of the sort order. The counts are always joined back on both key and
    bucket, which spreads a hot key across as many tasks as there are buckets.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        *period_columns, self._id = order
        bucket_columns = [*period_columns, BUCKET_COLUMN]
        self._cell = [*keys, *bucket_columns]
        self._rows = bucket_by_value(rows, self._id)
        buckets_df = self._rows.groupBy(*self._cell).agg(
            F.count("*").alias("_rows"), F.min(self._id).alias("_least_id")
        )
        running_window = Window.partitionBy(*keys).orderBy(*bucket_columns)
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        counts_df = buckets_df.select(
            *self._cell,
            F.sum("_rows").over(full_window).alias("occurrences"),
            (F.sum("_rows").over(running_window) - F.col("_rows")).alias("_earlier"),
            F.first("_least_id").over(running_window).alias("_first_id"),
        )
        self._repeated = LookupTable.of_stored(
            materialize(counts_df.where(F.col("occurrences") > 1))
        )

    def occurrences(self) -> DataFrame:
        """Return all rows with a duplicate key, adding the key's `occurrences` and a 1-based `occurrence_no`."""
        bucket_row_number = F.row_number().over(
            Window.partitionBy(*self._cell).orderBy(self._id)
        )
        duplicates_df = self._repeated.attach(self._rows, self._cell, "inner")
        return duplicates_df.withColumn(
            "occurrence_no", F.col("_earlier") + bucket_row_number
        ).drop(BUCKET_COLUMN, "_earlier", "_first_id")

    def with_first_id(self, output_column: str) -> DataFrame:
        """Return all rows, adding the id of the first row with the same key, or null for that first row itself."""
        joined_df = self._repeated.select(*self._cell, "_first_id").attach(
            self._rows, self._cell
        )
        return joined_df.withColumn(
            output_column, F.nullif("_first_id", self._id)
        ).drop(BUCKET_COLUMN, "_first_id")
