"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dwellmark.errors import MissingOutputError
from dwellmark.functions.sql_text import quoted
from dwellmark.session import run_concurrently


@dataclass(frozen=True)
class Folder:
    """A folder of Parquet tables and small JSON metadata files. Writes never overwrite existing data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{str(self.path).rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self.locate()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self.locate()
        return file_system.isFile(path)

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        file_system, path = self.locate()
        return file_system.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        file_system, path = self.locate()
        return (
            sorted(entry.getPath().getName() for entry in file_system.listStatus(path))
            if self.exists()
            else []
        )

    def require(self, name: str) -> Folder:
        """Return the child `name`, raising `MissingOutputError` if it does not exist."""
        if not (self / name).exists():
            raise MissingOutputError(f"'{name}' is missing from {self.path}")
        return self / name

    def move_to(self, target: Folder) -> None:
        """Move the folder to `target`, which must not already exist."""
        file_system, path = self.locate()
        if target.exists() or not file_system.rename(path, target.locate()[1]):
            raise OSError(f"{self.path} could not be moved to {target.path}")

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a DataFrame as Parquet and read it back, truncating its lineage."""
        path = (self / name).path
        df.write.partitionBy(*partition_by).parquet(path)
        return (
            self.spark.read.schema(df.schema)
            .parquet(path)
            .selectExpr(*map(quoted, df.columns))
        )

    def write_reports(
        self, reports: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent reports concurrently, and return the written tables by name."""

        def write(name: str) -> DataFrame:
            return self.write_table(name, reports[name]())

        return dict(
            zip(
                reports,
                run_concurrently(
                    self.spark, [partial(write, name) for name in reports]
                ),
            )
        )

    def read_table(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.require(name).path)

    def write_json(self, name: str, content: Any) -> None:
        file_system, path = (self / name).locate()
        with closing(file_system.create(path, False)) as stream:
            stream.write(json.dumps(content, indent=1).encode())

    def read_json(self, name: str) -> Any:
        file_system, path = self.require(name).locate()
        with closing(file_system.open(path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def locate(self) -> tuple[Any, Any]:
        """Return the folder's Hadoop `FileSystem` and `Path`."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(str(self.path))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
