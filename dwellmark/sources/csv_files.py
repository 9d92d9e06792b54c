"""Export tables as CSV for other teams, and read those files back."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dwellmark.sources.files import Folder

# RFC 4180 quoting, with whitespace preserved. Empty strings and nulls are both written as empty fields.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Marker file that identifies a folder written by `export_csv`. CSV readers skip names starting with an underscore.
EXPORT_MARKER = "_EXPORTED"


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame to a new folder as CSV files with headers."""
    df.write.options(**CSV_DIALECT).partitionBy(*partition_by).csv(path)


def export_csv(
    df: DataFrame,
    folder: Folder,
    partition_column: str,
    partition_values: Sequence[str],
) -> Folder:
    """Export a DataFrame as partitioned CSV to the stable path `<folder>/current`.

    Each of `partition_values` gets a partition, even if empty. Files are staged and moved into place once complete.
    The previous export is kept intact under a name starting with `superseded`. Raises `FileExistsError` if `current`
    exists but is not an export.
    """
    run_id = uuid.uuid4().hex[:8]
    current_dir = folder / "current"
    if current_dir.exists() and not (current_dir / EXPORT_MARKER).exists():
        raise FileExistsError(
            f"{current_dir.path} is not an earlier export, so it is left as it is"
        )
    staging_dir = folder / f"unfinished-{run_id}"
    write_csv(df, staging_dir.path, partition_by=[partition_column])
    for value in partition_values:
        if not (partition_dir := staging_dir / f"{partition_column}={value}").exists():
            write_csv(df.drop(partition_column).limit(0), partition_dir.path)
    staging_dir.write_json(EXPORT_MARKER, df.schema.jsonValue())
    if current_dir.exists():
        current_dir.move_to(folder / f"superseded-by-{run_id}")
    staging_dir.move_to(current_dir)
    return current_dir


def read_csv_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of CSV files that share a header, followed by their partition columns."""
    return spark.read.options(**CSV_DIALECT).csv(path).columns


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files that share a header. Fail if it does not match `schema`; infer types if no schema is given."""
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return (
        reader.schema(schema) if schema else reader.option("inferSchema", True)
    ).csv(path)
