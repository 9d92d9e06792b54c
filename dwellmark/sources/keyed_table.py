"""A versioned table that supports upserts by key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dwellmark.operators.columns import create_local_df, union_by_name
from dwellmark.operators.duplicates import deduplicate
from dwellmark.operators.lookups import null_safe_join
from dwellmark.sources.files import Folder
from dwellmark.sources.versions import VersionedOutput

SNAPSHOT, CHANGES = "snapshot", "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table with one row per key.

    Each upsert writes only its own rows as a change set, which reads merge with the latest snapshot. After
    `max_changes` change sets, the next upsert compacts them into a new snapshot to keep reads cheap.
    """

    versions: VersionedOutput
    schema: StructType
    keys: Sequence[str]
    max_changes: int = 16

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._merge(self._layers())

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        also: Callable[[Folder], None] | None = None,
    ) -> None:
        """Upsert `df` by key and commit it as `version`, which defaults to the next version number.

        `df` is evaluated exactly once, as stateful streaming micro-batches require. Anything the `also` callback
        writes to the version folder is part of the same commit.
        """
        layers = self._layers()
        with self.versions.new(version) as version_dir:
            written_df = version_dir.write_table(
                CHANGES if layers else SNAPSHOT, df.select(self.schema.names)
            )
            if len(layers) > self.max_changes:
                version_dir.write_table(SNAPSHOT, self._merge([written_df, *layers]))
            if also:
                also(version_dir)

    def _layers(self) -> list[DataFrame]:
        """Return the change sets since the latest snapshot, newest first, followed by that snapshot."""
        layers = []
        for _, version_dir in self.versions.newest_first():
            is_snapshot = (version_dir / SNAPSHOT).exists()
            layers.append(
                version_dir.read_table(
                    SNAPSHOT if is_snapshot else CHANGES, self.schema
                )
            )
            if is_snapshot:
                break
        return layers

    def _merge(self, layers: Sequence[DataFrame]) -> DataFrame:
        if len(layers) < 2:
            return (
                layers[0]
                if layers
                else create_local_df(self.versions.folder.spark, [], self.schema)
            )
        *change_sets, snapshot_df = layers
        changes_df = union_by_name(
            layer.withColumn("_age", F.lit(age))
            for age, layer in enumerate(change_sets)
        )
        unchanged_df = null_safe_join(
            snapshot_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(
            deduplicate(changes_df, self.keys, ["_age"]).drop("_age")
        )
