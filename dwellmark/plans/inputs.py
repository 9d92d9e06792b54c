"""Input helpers shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from dwellmark.features.preparation import PreparedData
from dwellmark.models.stored_trees import StoredTrees
from dwellmark.operators.cleaning import CleaningPipeline
from dwellmark.operators.splits import is_train, split_for_training, with_split
from dwellmark.sources.tables import read_sales, read_table


def read_split_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uncleaned sales and add the `split` column."""
    return with_split(read_sales(spark, data_dir))


def build_train_cleaning(spark: SparkSession, data_dir: str) -> CleaningPipeline:
    """Build the cleaning pipeline for the training split only."""
    return CleaningPipeline(read_split_sales(spark, data_dir).where(is_train()))


def build_preparation(spark: SparkSession, data_dir: str) -> PreparedData:
    """Clean the sales and fit the feature model on the training split, for use within the calling job."""
    return PreparedData.fit(split_for_training(read_sales(spark, data_dir)))


def load_serving_model(spark: SparkSession, data_dir: str) -> StoredTrees:
    """Load the current serving model from the `model_trees` table."""
    return StoredTrees(read_table(spark, data_dir, "model_trees"))
