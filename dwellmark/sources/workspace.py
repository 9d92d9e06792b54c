"""Shared workspace for intermediate tables that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from dwellmark.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the configured checkpoint folder, falling back to a temporary one in local mode only.

    Also sets the SparkContext checkpoint directory if unset, for Spark's own checkpoints (e.g. random forests).
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="dwellmark-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> Folder:
    """Return a job's output folder: `output_dir` if given, otherwise a unique path under the shared folder."""
    return (
        Folder(spark, output_dir)
        if output_dir
        else get_shared_folder(spark) / f"{job_name}-{uuid.uuid4().hex}"
    )


@contextmanager
def checkpointed(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint a DataFrame to the shared folder to truncate its lineage, and delete the checkpoint on exit.

    Partitions and their ordering are preserved.
    """
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    try:
        yield checkpointed_df
    finally:
        checkpoint_path = (
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        file_system, path = Folder(rows.sparkSession, checkpoint_path).locate()
        file_system.delete(path, True)


class ScratchSpace:
    """A temporary folder for intermediate tables, created under the shared folder.

    The folder is deleted when the `with` block exits, or otherwise on application exit.
    """

    def __init__(self, spark: SparkSession):
        self._folder = get_shared_folder(spark) / f"scratch-{uuid.uuid4().hex}"
        file_system, path = self._folder.locate()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet, so it is computed once and each consumer benefits from column pruning."""
        return self._folder.write_table(uuid.uuid4().hex, rows)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        file_system, path = self._folder.locate()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and keep it until application exit, so lazily evaluated results can still read it."""
    return ScratchSpace(rows.sparkSession).table(rows)
