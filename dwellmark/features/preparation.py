"""Prepare training and evaluation datasets from sales that have been assigned a split."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dwellmark import presets
from dwellmark.errors import UnusableDataError
from dwellmark.features.home_features import HomeFeatures, HomeFeaturesModel
from dwellmark.operators.cleaning import (
    ACCEPTED_PREFIX,
    CleaningPipeline,
    CleaningRules,
)
from dwellmark.operators.profiling import get_dropped_columns, flag_sparse_columns
from dwellmark.operators.splits import is_train
from dwellmark.session import run_concurrently
from dwellmark.sources.workspace import materialize

# Raw columns used to derive the label and the model features.
MODEL_INPUTS = (
    "close_price",
    "living_area",
    "latitude",
    "longitude",
    "bedrooms_total",
    "bathrooms_total_integer",
    "lot_size_square_feet",
    "parking_total",
    *presets.MEDIAN_IMPUTED,
    "postal_code",
    *presets.TARGET_ENCODED,
    "levels",
    "association_fee_frequency",
    *presets.FLAG_COLUMNS,
)

# Columns required to fit and apply the feature pipeline.
FITTED_COLUMNS = sorted(
    {*presets.LOAD_ORDER, "split", "close_date", *MODEL_INPUTS, *presets.MODE_IMPUTED}
)


@dataclass(frozen=True)
class PreparedData:
    """Cleaned sales for both splits, with the feature pipeline fitted on the training split."""

    cleaned: DataFrame
    state: HomeFeaturesModel
    sparse: list[str]

    @classmethod
    def fit(
        cls,
        sales_df: DataFrame,
        rules: CleaningRules | None = None,
        accuracy: int | None = None,
        keep_other_columns: bool = False,
        materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    ) -> PreparedData:
        """Clean sales that have a `split` column and fit the feature pipeline on the training split.

        `materialize_fn` writes the deduplicated rows once, so each statistic scans only the columns it needs.
        Medians are exact unless `accuracy` is set. Raises `UnusableDataError` if a model input is too sparse.
        """
        pipeline = CleaningPipeline(sales_df, rules)
        df = pipeline.deduplicated().drop(*presets.IDENTITY_COLUMNS)
        df = materialize_fn(
            pipeline.with_accepted_prefix(
                df if keep_other_columns else df.select(*FITTED_COLUMNS)
            )
        )
        cleaned_df, df = pipeline.finish(df), df.drop(ACCEPTED_PREFIX)
        feature_model, sparse_cols = run_concurrently(
            sales_df.sparkSession,
            [
                lambda: HomeFeatures(accuracy).fit(cleaned_df.where(is_train())),
                lambda: get_dropped_columns(
                    flag_sparse_columns(df.where(is_train()), presets.MAX_MISSING_PCT)
                ),
            ],
        )
        if sparse_inputs := [name for name in sparse_cols if name in MODEL_INPUTS]:
            raise UnusableDataError(
                f"Models need {', '.join(sparse_inputs)}, but over {presets.MAX_MISSING_PCT}% of the training values are missing"
            )
        return cls(cleaned_df, feature_model, sparse_cols)

    def features(self) -> DataFrame:
        """Return both splits with the label and all model features, dropping the sparse columns."""
        return self.state.transform(self.cleaned).drop(*self.sparse)
