"""The preprocessing job, plus standalone jobs for each of its stages.

Standalone stages run on the uncleaned sales so that their effect can be inspected row by row. All estimators are
fitted on the training months and applied to both splits.
"""

from pyspark.ml import Estimator, Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dwellmark import presets
from dwellmark.features.encoders import IndicatorEncoder, TargetMeanEncoder
from dwellmark.features.home_features import (
    MODELLED_CATEGORIES,
    HomeFeaturesModel,
    levels_final,
    stories_label,
)
from dwellmark.features.imputers import GroupMedianImputer, GroupModeImputer
from dwellmark.features.preparation import PreparedData
from dwellmark.features.scaler import Standardizer
from dwellmark.functions.geo import nearest_anchor
from dwellmark.functions.sql_text import quoted, string_array_literal
from dwellmark.functions.text import prefix_between, zip_prefix
from dwellmark.operators import profiling
from dwellmark.operators.cleaning import CleaningRules
from dwellmark.operators.columns import nan_to_null, unpivot
from dwellmark.operators.nearest import with_nearest_point
from dwellmark.operators.splits import HOLDOUT, TRAIN, is_train, split_for_training
from dwellmark.plans.inputs import build_preparation, read_split_sales
from dwellmark.session import run_concurrently
from dwellmark.sources.csv_files import read_csv_columns, export_csv, read_csv
from dwellmark.sources.files import Folder
from dwellmark.sources.held_sales import HeldSales
from dwellmark.sources.tables import read_sales, read_table
from dwellmark.sources.versions import publish
from dwellmark.sources.workspace import resolve_output_folder

__all__ = [
    "approx_prefix_fill_values",
    "coast_distance",
    "export_prepared_csv",
    "feature_health_check",
    "imputation_fallback_audit",
    "impute_categories_by_prefix",
    "impute_numeric_by_prefix",
    "nearest_shore_point",
    "one_hot_small_categories",
    "one_hot_zip_prefix",
    "prepare_features",
    "standardize_sizes",
    "store_fitted_state",
    "target_encode_categories",
]

ROW_KEY = ("row_id", "split")
PREPARED_NUMERIC_COLUMNS = ("close_price", presets.LABEL, *presets.NAMED_FEATURES)
PREFIX_INDICATOR = "zip_prefix_"

# An absolute mean below this threshold is floating-point noise from centring the column.
ZERO_MEAN_TOLERANCE = 1e-9


def write_prepared(
    sales_df: DataFrame,
    folder: Folder,
    holdout_month: int | None = None,
    accuracy: int | None = None,
) -> DataFrame:
    """Write `features` partitioned by split, the fitted `state` and the `feature_nulls` report; return the features."""
    split_df = split_for_training(sales_df, holdout_month)
    prepared = PreparedData.fit(
        split_df,
        CleaningRules(price_accuracy=accuracy),
        accuracy,
        keep_other_columns=True,
    )
    write_tasks = [
        lambda: folder.write_table(
            "features", prepared.features(), partition_by=["split"]
        ),
        lambda: prepared.state.save(folder / "state"),
    ]
    features_df, _ = run_concurrently(folder.spark, write_tasks)
    null_profile_df = profiling.profile_missing_values(
        features_df.select(prepared.state.feature_names())
    )
    folder.write_table("feature_nulls", null_profile_df.coalesce(1))
    return features_df


def prepare_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_month: int | None = None,
    ingest_dir: str | None = None,
    accuracy: int | None = None,
) -> DataFrame:
    """Split, clean, impute, encode and scale the sales, add trend and distance features, and write the feature tables.

    Both splits share a schema, which has one column per ZIP prefix indicator and excludes leakage, identifier and
    sparse columns. In the returned DataFrame, `zip_feature` replaces those indicators with the name of the active one.

    Set `ingest_dir` to the output of `ingest_new_months` to include the ingested months. If `accuracy` is set,
    quantiles and medians are approximated with sketches, which saves one or two passes over a very large table.
    """
    sales_df = read_sales(spark, data_dir)
    if ingest_dir:
        sales_df = HeldSales.open(sales_df, ingest_dir).read()
    with publish(spark, output_dir, "prepared") as folder:
        features_df = write_prepared(sales_df, folder, holdout_month, accuracy)
    return features_df.select(
        *ROW_KEY, *PREPARED_NUMERIC_COLUMNS, "zip_feature", "zip_growth_rate"
    )


def export_prepared_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the features as CSV, partitioned by split with one column per ZIP prefix, and return the reloaded data.

    `<output_dir>/current` always holds the latest run's files, along with `_sizes.json`, which records the row, column
    and null cell counts of each reloaded split.
    """
    prepared = build_preparation(spark, data_dir)
    indicator_cols = prepared.state.indicators.names("zip_prefix")
    features_df = prepared.features().select(
        *ROW_KEY, *PREPARED_NUMERIC_COLUMNS, *indicator_cols, "zip_growth_rate"
    )
    folder = export_csv(
        features_df,
        resolve_output_folder(spark, output_dir, "prepared_csv"),
        "split",
        (TRAIN, HOLDOUT),
    )

    exported_df = read_prepared_csv(spark, folder.path)
    data_cols = [name for name in exported_df.columns if name != "split"]
    null_count = F.expr(
        f"sum({len(data_cols)} - size(array_compact(array({', '.join(map(quoted, data_cols))}))))"
    )
    sizes_df = exported_df.groupBy("split").agg(
        F.count("*").alias("rows"), null_count.alias("null_cells")
    )
    folder.write_json(
        "_sizes.json",
        [
            row.asDict() | {"columns": len(data_cols)}
            for row in sorted(sizes_df.collect())
        ],
    )

    zip_cols = [name for name in data_cols if name.startswith(PREFIX_INDICATOR)]
    active_position = F.expr(
        f"int(array_position(array({', '.join([*map(quoted, zip_cols), '1'])}), 1))"
    )
    return exported_df.select(
        *ROW_KEY,
        *PREPARED_NUMERIC_COLUMNS,
        F.try_element_at(string_array_literal(zip_cols), active_position).alias(
            "zip_feature"
        ),
        "zip_growth_rate",
        F.lit(len(zip_cols)).alias("zip_column_count"),
    )


def read_prepared_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `export_prepared_csv` as typed model input, taking ZIP prefix indicators from the header."""

    def get_data_type(name: str) -> str:
        is_indicator = name in presets.FLAG_COLUMNS or name.startswith(
            (PREFIX_INDICATOR, *MODELLED_CATEGORIES)
        )
        return {"row_id": "long", "split": "string"}.get(
            name, "int" if is_indicator else "double"
        )

    schema_ddl = ", ".join(
        f"{quoted(name)} {get_data_type(name)}"
        for name in read_csv_columns(spark, path)
    )
    return read_csv(spark, path, StructType.fromDDL(schema_ddl))


def store_fitted_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the fitted preprocessing state so that scoring needs no sales data, and return its reloaded entries."""
    feature_model = build_preparation(spark, data_dir).state
    with publish(spark, output_dir, "fitted_state") as folder:
        feature_model.save(folder / "state")
    return HomeFeaturesModel.load(folder / "state").entries()


def feature_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each prepared column's null count, mean, stddev and range per split to detect drift before training."""
    profile_df = profiling.profile_columns(
        build_preparation(spark, data_dir).features(),
        [*PREPARED_NUMERIC_COLUMNS, "zip_growth_rate"],
        lambda column: {
            "null_count": F.count_if(F.isnull(column)),
            **profiling.moment_aggregates(column),
        },
        by=["split"],
    )
    return profile_df.withColumn(
        "mean_value",
        F.when(F.abs("mean_value") < ZERO_MEAN_TOLERANCE, 0.0).otherwise(
            F.col("mean_value")
        ),
    )


def _read_sales_with_zip_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_split_sales(spark, data_dir).withColumn("zip_prefix", zip_prefix())


def _fit_transform(spark: SparkSession, data_dir: str, *stages: Estimator) -> DataFrame:
    sales_df = _read_sales_with_zip_prefix(spark, data_dir)
    return (
        Pipeline(stages=list(stages))
        .fit(sales_df.where(is_train()))
        .transform(sales_df)
    )


def imputation_fallback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing training values that have no ZIP prefix median and would fall back to the global median."""
    train_df = _read_sales_with_zip_prefix(spark, data_dir).where(is_train())
    return profiling.audit_imputation_fallbacks(
        train_df, "zip_prefix", presets.MEDIAN_IMPUTED
    )


def impute_numeric_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric columns with the exact training median per ZIP prefix, falling back to the global median."""
    imputed_df = _fit_transform(
        spark, data_dir, GroupMedianImputer(presets.MEDIAN_IMPUTED, "zip_prefix")
    )
    return imputed_df.select(*ROW_KEY, *presets.MEDIAN_IMPUTED)


def approx_prefix_fill_values(
    spark: SparkSession, data_dir: str, accuracy: int = 2_000
) -> DataFrame:
    """Fit the numeric imputer with approximate medians and return the fill value per training ZIP prefix and column."""
    train_df = nan_to_null(
        _read_sales_with_zip_prefix(spark, data_dir).where(is_train())
    )
    medians = (
        GroupMedianImputer(presets.MEDIAN_IMPUTED, "zip_prefix", accuracy)
        .fit(train_df)
        .values
    )
    count_exprs = (
        F.count(name).alias(f"{name}_count") for name in presets.MEDIAN_IMPUTED
    )
    prefix_stats_df = medians.attach(
        train_df.dropna(subset=["zip_prefix"]).groupBy("zip_prefix").agg(*count_exprs)
    )
    stats_by_column = {
        name: F.struct(
            F.col(f"{name}_count").alias("value_count"), F.col(name).alias("fill_value")
        )
        for name in presets.MEDIAN_IMPUTED
    }
    uses_global = (F.col("value.value_count") == 0).alias("uses_global")
    return unpivot(prefix_stats_df, stats_by_column, ["zip_prefix"]).select(
        "zip_prefix",
        "column_name",
        "value.value_count",
        uses_global,
        "value.fill_value",
    )


def impute_categories_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute categorical and flag columns with the training mode per ZIP prefix, falling back to the global mode."""
    imputed_df = _fit_transform(
        spark, data_dir, GroupModeImputer(presets.MODE_IMPUTED, "zip_prefix")
    )
    return imputed_df.select(*ROW_KEY, *presets.MODE_IMPUTED)


def target_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the high-cardinality school district and flooring columns with their mean training price."""
    encoders = (
        TargetMeanEncoder(name, "close_price") for name in presets.TARGET_ENCODED
    )
    encoded_df = _fit_transform(spark, data_dir, *encoders)
    return encoded_df.select(
        *ROW_KEY, *(f"{name}_target_mean" for name in presets.TARGET_ENCODED)
    )


def standardize_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize living area, lot size and association fee, which span orders of magnitude."""
    scaled_df = _fit_transform(spark, data_dir, Standardizer(presets.STANDARDIZED))
    return scaled_df.select(*ROW_KEY, *(f"{name}_std" for name in presets.STANDARDIZED))


def one_hot_small_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the simplified levels, fee frequency and number of stories as indicator arrays."""
    category_exprs = {"levels_final": levels_final(), "stories_label": stories_label()}
    sales_df = read_split_sales(spark, data_dir).withColumns(category_exprs)
    model = IndicatorEncoder([*category_exprs, "association_fee_frequency"]).fit(
        sales_df.where(is_train())
    )
    return sales_df.select(
        *ROW_KEY,
        *category_exprs,
        model.as_array("levels_final").alias("levels_indicators"),
        model.as_array("association_fee_frequency").alias("frequency_indicators"),
        model.as_array("stories_label").alias("stories_indicators"),
    )


def one_hot_zip_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode in-state ZIP prefixes as indicator arrays. Prefixes unseen in training encode as all zeros."""
    in_state_prefix = F.when(
        prefix_between(zip_prefix(), *presets.STATE_ZIP_PREFIX_RANGE), zip_prefix()
    )
    sales_df = read_split_sales(spark, data_dir).withColumn(
        "zip_prefix", in_state_prefix
    )
    model = IndicatorEncoder(["zip_prefix"]).fit(sales_df.where(is_train()))
    seen_in_train = F.coalesce(
        F.col("zip_prefix").isin(model.categories("zip_prefix")), F.lit(False)
    )
    indicators = model.as_array("zip_prefix")
    return sales_df.select(
        *ROW_KEY,
        "zip_prefix",
        seen_in_train.alias("seen_in_train"),
        indicators.alias("indicators"),
    )


def coast_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home's distance to the nearest of five coastal anchor points, along with that anchor's number."""
    nearest_df = read_sales(spark, data_dir).select(
        "row_id", nearest_anchor(presets.COAST_ANCHORS).alias("nearest")
    )
    return nearest_df.select(
        "row_id",
        F.col("nearest.distance_km").alias("dist_to_coast_km"),
        "nearest.anchor_no",
    )


def nearest_shore_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each home's nearest point on the full shoreline, which is more precise than `coast_distance`."""
    homes_df = read_sales(spark, data_dir).select("row_id", "latitude", "longitude")
    matched_df = with_nearest_point(
        homes_df, read_table(spark, data_dir, "shore_points")
    )
    return matched_df.select("row_id", "point_id", "distance_km")
