"""Check that per-row expressions support code generation and are not recomputed on each scan during fitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmark import presets
from dwellmark.functions.geo import great_circle_km, nearest_anchor
from dwellmark.operators.cleaning import CleaningPipeline
from dwellmark.plans.inputs import build_preparation, read_split_sales
from tests.support import collect_sorted


def get_optimized_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString().lower()


def test_reading_prepared_sales_does_not_reparse_postal_codes(spark, odd_tables):
    cleaned_df = build_preparation(spark, odd_tables).cleaned
    columns = ("row_id", "split", "zip_prefix")
    assert "rlike" not in get_optimized_plan(cleaned_df)
    expected_df = CleaningPipeline(read_split_sales(spark, odd_tables)).cleaned()
    assert set(cleaned_df.columns) <= set(expected_df.columns)
    assert collect_sorted(cleaned_df, *columns) == collect_sorted(expected_df, *columns)


def test_coast_distance_avoids_interpreted_array_transform(spark):
    locations_df = spark.range(50).selectExpr(
        "32 + id / 5 AS latitude", "-124 + id % 9 / 1 AS longitude"
    )
    nearest_df = locations_df.select(
        nearest_anchor(presets.COAST_ANCHORS)["distance_km"].alias("km")
    )
    assert "transform(" not in get_optimized_plan(nearest_df)
    distances = (
        great_circle_km(*map(F.col, locations_df.columns), *map(F.lit, anchor))
        for anchor in presets.COAST_ANCHORS
    )
    assert (
        nearest_df.collect()
        == locations_df.select(F.least(*distances).alias("km")).collect()
    )
