"""Input table readers. Each table is a Parquet file or folder at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from dwellmark.sources.files import Folder
from dwellmark.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales records."""
    return read_table(spark, data_dir, "sold_listings")


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader, optionally limited to `files_per_batch` new files per micro-batch."""
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    reader = create_stream_reader(spark, files_per_batch).schema(TABLE_SCHEMAS[name])
    table = Folder(spark, f"{data_dir}/{name}.parquet")
    # The streaming file source rejects a single-file path, but accepts a glob that matches only that file.
    return reader.parquet(
        f"{data_dir}/{name}[.]parquet" if table.is_file() else table.path
    )
