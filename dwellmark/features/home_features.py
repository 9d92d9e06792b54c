"""End-to-end feature pipeline for cleaned sales, including persistence of the fitted model."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark import presets
from dwellmark.features.encoders import (
    IndicatorEncoder,
    IndicatorModel,
    TargetMeanEncoder,
    TargetMeanModel,
)
from dwellmark.features.group_values import GroupValueLookup
from dwellmark.features.imputers import (
    GroupImputerModel,
    GroupMedianImputer,
    GroupModeImputer,
)
from dwellmark.features.scaler import Standardizer, StandardizerModel
from dwellmark.functions.geo import nearest_anchor
from dwellmark.functions.sql_text import string_array_literal
from dwellmark.functions.text import first_matching_token, number_label
from dwellmark.operators import requests
from dwellmark.operators.columns import create_local_df, union_by_name
from dwellmark.operators.lookups import LookupTable
from dwellmark.operators.trends import growth_rates
from dwellmark.session import run_concurrently
from dwellmark.sources.files import Folder

# Fixed vocabularies for low-cardinality columns. Other values map to the baseline, regardless of the training data.
MODELLED_CATEGORIES = {
    "levels_final": ["One", "Two", "ThreeOrMore"],
    "association_fee_frequency": ["Monthly", "Quarterly", "SemiAnnually"],
    "stories": ["2.0"],
}

# Names of the fitted lookup tables, used both in memory and on disk.
TABLE_NAMES = (
    "medians",
    "modes",
    "growth_rates",
    *(f"{column}_means" for column in presets.TARGET_ENCODED),
)

ENTRY_SCHEMA = "kind string, column_name string, is_global boolean, group_key string, number_value double, text_value string"


def levels_final() -> Column:
    """Reduce the list in `levels` to its highest-priority level."""
    return first_matching_token(F.col("levels"), presets.LEVEL_PRIORITY, other="Other")


def stories_label() -> Column:
    """Convert the number of stories to a category label."""
    return F.coalesce(number_label(F.col("stories")), F.lit("Missing"))


class HomeFeatures(Estimator):
    """Fits imputers, target encoders, the scaler, ZIP prefix indicators and growth rates on cleaned training sales.

    Medians are exact unless `accuracy` is set. The input is scanned several times, so pass a materialized DataFrame.
    """

    def __init__(self, accuracy: int | None = None):
        super().__init__()
        self.accuracy = accuracy

    def _fit(self, dataset: DataFrame) -> HomeFeaturesModel:
        spark = dataset.sparkSession
        median_model, mode_model, prefix_model, growth_lookup = run_concurrently(
            spark,
            [
                partial(
                    GroupMedianImputer(
                        presets.MEDIAN_IMPUTED, "zip_prefix", self.accuracy
                    ).fit,
                    dataset,
                ),
                partial(
                    GroupModeImputer(presets.MODE_IMPUTED, "zip_prefix").fit, dataset
                ),
                partial(IndicatorEncoder(["zip_prefix"]).fit, dataset),
                lambda: LookupTable.of(
                    growth_rates(dataset, accuracy=self.accuracy).drop("month_count")
                ),
            ],
        )
        # Fit the target encoders and the scaler on imputed values.
        encoders = (
            TargetMeanEncoder(column, "close_price")
            for column in presets.TARGET_ENCODED
        )
        mode_imputed_df = mode_model.transform(dataset)
        scaler, *target_mean_models = run_concurrently(
            spark,
            [
                lambda: Standardizer(presets.STANDARDIZED).fit(
                    median_model.transform(dataset)
                ),
                *(partial(encoder.fit, mode_imputed_df) for encoder in encoders),
            ],
        )
        tables = {
            "medians": median_model.values,
            "modes": mode_model.values,
            "growth_rates": GroupValueLookup(
                "zip_prefix", growth_lookup, {"zip_growth_rate": None}
            ),
            **{
                f"{model.values.key}_means": model.values
                for model in target_mean_models
            },
        }
        indicators = IndicatorModel(
            {**MODELLED_CATEGORIES, **prefix_model.vocabularies}, prefix_model.baselines
        )
        return HomeFeaturesModel(tables, scaler, indicators)


class HomeFeaturesModel(Model):
    """Feature pipeline fitted on the training sales. Encodes both sales and pricing requests."""

    def __init__(
        self,
        tables: dict[str, GroupValueLookup],
        scaler: StandardizerModel,
        indicators: IndicatorModel,
    ):
        super().__init__()
        self.tables = tables
        self.scaler = scaler
        self.indicators = indicators
        self._spark = tables["medians"].lookup.table.sparkSession

    def feature_names(self) -> list[str]:
        """Return the feature names in model input order."""
        return [*presets.NAMED_FEATURES, *self.indicators.names("zip_prefix")]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        imputed_df = dataset
        for name in ("medians", "modes"):
            imputed_df = GroupImputerModel(self.tables[name]).transform(imputed_df)
        enriched_df = (
            self.tables["growth_rates"]
            .attach(imputed_df)
            .withColumns(
                {
                    "levels_final": levels_final(),
                    "stories": stories_label(),
                    "age": presets.AGE_REFERENCE_YEAR - F.col("year_built"),
                    "dist_to_coast_km": nearest_anchor(presets.COAST_ANCHORS)[
                        "distance_km"
                    ],
                }
            )
        )
        return self.indicators.transform(
            self._encode(enriched_df, presets.FLAG_COLUMNS)
        ).drop(*MODELLED_CATEGORIES)

    def encode_requests(self, validated_df: DataFrame) -> DataFrame:
        """Add the features that a request can supply. 'Not specified' gets the overall mean and is not imputed."""
        category_exprs = {
            name: F.nullif(name, F.lit(requests.NOT_SPECIFIED))
            for name in requests.CATEGORICAL_INPUTS
        }
        numeric_exprs = {
            bounds.column: F.col(bounds.column).cast("double")
            for bounds in requests.NUMERIC_INPUTS
        }
        encoded_df = self._encode(
            validated_df.withColumns(category_exprs | numeric_exprs),
            requests.FLAG_INPUTS,
        )
        return IndicatorModel(
            {"zip_prefix": self.indicators.vocabularies["zip_prefix"]}
        ).transform(encoded_df)

    def request_choices(self) -> dict[str, LookupTable]:
        """Return the allowed request values: the districts, flooring types and ZIP prefixes seen in training."""
        prefixes_df = create_local_df(
            self._spark,
            zip(self.indicators.categories("zip_prefix")),
            "zip_prefix string",
        )
        lookups = {
            column: self.tables[f"{column}_means"].lookup
            for column in presets.TARGET_ENCODED
        }
        return {**lookups, "zip_prefix": LookupTable(prefixes_df, is_small=True)}

    def _encode(self, df: DataFrame, flag_cols: tuple[str, ...]) -> DataFrame:
        """Apply the encoding shared by sales and requests. `zip_feature` names the active ZIP prefix indicator."""
        for column in presets.TARGET_ENCODED:
            df = TargetMeanModel(self.tables[f"{column}_means"]).transform(df)
        prefix = F.col("zip_prefix")
        has_indicator = F.array_contains(
            string_array_literal(self.indicators.vocabularies["zip_prefix"]), prefix
        )
        return self.scaler.transform(df).withColumns(
            {
                **{flag: F.col(flag).cast("int") for flag in flag_cols},
                "zip_feature": F.when(
                    has_indicator, F.concat(F.lit("zip_prefix_"), prefix)
                ),
            }
        )

    def save(self, folder: Folder) -> None:
        """Save the fitted state as Parquet and JSON. The round trip through `load` is lossless."""
        run_concurrently(
            folder.spark,
            [
                partial(lookup.save, folder, name)
                for name, lookup in self.tables.items()
            ],
        )
        folder.write_json(
            "scaler.json", {"means": self.scaler.means, "scales": self.scaler.scales}
        )
        folder.write_json(
            "indicators.json",
            {
                "vocabularies": self.indicators.vocabularies,
                "baselines": self.indicators.baselines,
            },
        )

    @classmethod
    def load(cls, folder: Folder) -> HomeFeaturesModel:
        """Load a model written by `save`. Does not require the sales data."""
        tables = run_concurrently(
            folder.spark,
            [partial(GroupValueLookup.load, folder, name) for name in TABLE_NAMES],
        )
        return cls(
            dict(zip(TABLE_NAMES, tables)),
            StandardizerModel(**folder.read_json("scaler.json")),
            IndicatorModel(**folder.read_json("indicators.json")),
        )

    def entries(self) -> DataFrame:
        """Return one row per fitted value, for inspection. Global values have `is_global` and an empty `group_key`."""
        scaler_rows = [
            (kind, column, True, "", value, None)
            for kind, values in {
                "mean": self.scaler.means,
                "scale": self.scaler.scales,
            }.items()
            for column, value in values.items()
        ]
        growth_df = self.tables["growth_rates"].attach(
            self.request_choices()["zip_prefix"].table
        )
        entry_dfs = [
            create_local_df(self._spark, scaler_rows, ENTRY_SCHEMA),
            self.tables["medians"]
            .entries("number_value", "double")
            .withColumn("kind", F.lit("median")),
            self.tables["modes"]
            .entries("text_value", "string")
            .withColumn("kind", F.lit("mode")),
            growth_df.toDF("group_key", "number_value").withColumns(
                {
                    "kind": F.lit("growth"),
                    "column_name": F.lit("close_price"),
                    "is_global": F.lit(False),
                }
            ),
        ]
        for column in presets.TARGET_ENCODED:
            means_df = self.tables[f"{column}_means"].entries("number_value", "double")
            entry_dfs.append(
                means_df.withColumns(
                    {"kind": F.lit("target_mean"), "column_name": F.lit(column)}
                )
            )
        return union_by_name(entry_dfs)
