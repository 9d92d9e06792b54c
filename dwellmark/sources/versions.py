"""Atomic, versioned outputs on a plain file system.

A job writes to a new version folder and adds a commit marker once all writes succeed. Readers see only committed
versions, so a failed run exposes no partial output and a rerun needs no cleanup. Assumes a single writer at a time.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dwellmark.errors import MissingOutputError
from dwellmark.functions.sql_text import quoted
from dwellmark.operators.columns import create_local_df
from dwellmark.sources.files import Folder
from dwellmark.sources.workspace import resolve_output_folder

COMMIT_MARKER = "_COMMITTED"
VERSION_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")


@dataclass(frozen=True)
class VersionedOutput:
    """A versioned output. Each version supersedes the earlier ones or, for append-only tables, adds to them."""

    folder: Folder

    def newest_first(self) -> Iterator[tuple[int, Folder]]:
        """Yield the number and folder of each committed version, newest first."""
        matches = filter(None, map(VERSION_PATTERN.fullmatch, self.folder.names()))
        for version, name in sorted(
            ((int(match[1]), match[0]) for match in matches), reverse=True
        ):
            if (self.folder / name / COMMIT_MARKER).exists():
                yield version, self.folder / name

    def latest_number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return next((version for version, _ in self.newest_first()), 0)

    def latest(self) -> Folder:
        """Return the folder of the latest committed version."""
        for _, version_dir in self.newest_first():
            return version_dir
        raise MissingOutputError(f"No finished output lies in {self.folder.path}")

    @contextmanager
    def new(self, version: int | None = None) -> Iterator[Folder]:
        """Yield a new version folder and commit it if the block exits without an error."""
        version_dir = (
            self.folder
            / f"v{version or self.latest_number() + 1:06d}-{uuid.uuid4().hex[:8]}"
        )
        yield version_dir
        version_dir.write_json(COMMIT_MARKER, {})

    def read_appended(self, name: str, schema: StructType) -> DataFrame:
        """Read the append-only table `name` across all committed versions in a single scan."""
        spark = self.folder.spark
        paths = [
            version_dir.require(name).path for _, version_dir in self.newest_first()
        ]
        if not paths:
            return create_local_df(spark, [], schema)
        # Each version has its own partition folders, which Spark would otherwise reject as conflicting.
        reader = spark.read.schema(schema).option("ignoreInvalidPartitionPaths", True)
        return reader.parquet(*paths).selectExpr(*map(quoted, schema.names))


def publish(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> AbstractContextManager[Folder]:
    """Start a new version of a job's output; see `VersionedOutput.new` and `resolve_output_folder`."""
    return VersionedOutput(resolve_output_folder(spark, output_dir, job_name)).new()


def get_published_version(spark: SparkSession, output_dir: str) -> Folder:
    """Return the latest committed version in `output_dir`."""
    return VersionedOutput(Folder(spark, output_dir)).latest()
