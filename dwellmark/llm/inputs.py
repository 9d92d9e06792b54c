"""Corpus table readers, tokenizer file paths and the held-out split used for model evaluation."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.sources.files import Folder

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

# Spark's minimum input split size. A table with less data than this per core would leave cores idle.
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents. A table too small to split is repartitioned across cores, as text processing is CPU-heavy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, f"{data_dir}/documents.parquet").size()
        < n_cores * MIN_SPLIT_BYTES
    )
    return docs.repartition(n_cores) if is_small else docs


def tokenizer_path(file: str) -> str:
    """Resolve `file` against the TOKENIZER_DIR environment variable. Absolute paths are returned unchanged."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), file)


def is_held_out() -> Column:
    """Return whether a row's `doc_id` falls in the 20% held out from all model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
