"""Distributed training of decision trees, random forests and boosted trees."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.ml import PredictionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark import presets
from dwellmark.errors import UnusableDataError
from dwellmark.functions.conditions import has_number
from dwellmark.functions.sql_text import quoted
from dwellmark.functions.statistics import r_squared
from dwellmark.models.boosting import BoostedModel, boost, boost_on_bins, cached_vectors
from dwellmark.models.deep_forest import (
    DeepForestModel,
    fit_deep_forest,
    score_deep_forests,
)
from dwellmark.models.folds import fold_number
from dwellmark.models.settings import (
    MAX_TREE_DEPTH,
    SETTINGS_CLASS_BY_NAME,
    SHALLOW_DEPTH,
    BoostingSettings,
    ForestSettings,
    ModelSettings,
)
from dwellmark.models.shared_rounds import fit_in_shared_rounds, score_in_shared_rounds
from dwellmark.operators.columns import build_feature_array
from dwellmark.sources.files import Folder
from dwellmark.sources.workspace import checkpointed

# Every level of every tree runs a job over all partitions. Partitions are just large enough to justify the task
# overhead until there are `TARGET_PARTITIONS` of them; beyond that they grow, up to what fits in memory.
MIN_PARTITION_ROWS = 15_000
MAX_PARTITION_ROWS = 500_000
TARGET_PARTITIONS = 256

# Maximum number of configurations that share data passes. Each adds a residual to every cached row.
SETTINGS_PER_BATCH = 30

# MLlib aggregates every node in every partition and collects them all. Above `FEW_ROWS`, deep forests are
# therefore trained by `deep_forest`, and boosted trees that subsample rows or features by `shared_rounds`.
FEW_ROWS = 75_000


def _values(
    df: DataFrame,
    features: Sequence[str],
    fill_values: Mapping[str, float] | None = None,
) -> Column:
    """Build a single-precision feature array, so rounding noise in a fitted statistic cannot change a split."""
    return build_feature_array(df, features, fill_values).cast("array<float>")


@dataclass(frozen=True)
class TreeModel:
    """A fitted MLlib tree or forest with its settings and feature names."""

    settings: ModelSettings
    features: Sequence[str]
    fitted: PredictionModel

    def predict(
        self,
        df: DataFrame,
        output_col: str,
        fill_values: Mapping[str, float] | None = None,
    ) -> DataFrame:
        """Add predictions as `output_col`. Features missing from `df` default to `fill_values`, or 0."""
        vectors_df = df.withColumn(
            "features", array_to_vector(_values(df, self.features, fill_values))
        )
        return (
            self.fitted.transform(vectors_df)
            .withColumnRenamed("prediction", output_col)
            .drop("features")
        )

    def save(self, folder: Folder) -> None:
        self.fitted.save((folder / "trees").path)
        metadata = {
            "kind": self.settings.name,
            "settings": asdict(self.settings),
            "features": list(self.features),
        }
        folder.write_json("model.json", metadata)


FittedTrees = TreeModel | DeepForestModel | BoostedModel


def load_model(folder: Folder) -> FittedTrees:
    """Load a saved model of any kind."""
    metadata = folder.read_json("model.json")
    settings_cls = SETTINGS_CLASS_BY_NAME[metadata["kind"]]
    if issubclass(settings_cls, BoostingSettings):
        return BoostedModel.load(folder)
    if metadata.get("in_parcels"):
        return DeepForestModel.load(folder)
    model = settings_cls.fitted_class.load(folder.require("trees").path)
    return TreeModel(settings_cls.of(metadata["settings"]), metadata["features"], model)


@dataclass(frozen=True)
class TrainingSet:
    """Materialized training data that can be reused across model fits; see `training_set`."""

    rows: DataFrame
    vectors: DataFrame
    features: Sequence[str]
    fold_rows: Mapping[int, int]

    def fit(
        self, settings: ModelSettings, holdout_fold: int | None = None
    ) -> FittedTrees:
        """Fit a model on all rows, excluding `holdout_fold` if given."""
        train_filter = (
            F.lit(True) if holdout_fold is None else F.col("fold_no") != holdout_fold
        )
        if self._is_deep_forest(settings):
            return fit_deep_forest(
                self.rows.where(train_filter), self.features, settings
            )
        if not isinstance(settings, BoostingSettings):
            return TreeModel(
                settings,
                self.features,
                settings.estimator().fit(self.vectors.where(train_filter)),
            )
        if not settings.draws():
            return boost_on_bins(self.rows.where(train_filter), self.features, settings)
        if sum(self.fold_rows.values()) > FEW_ROWS:
            return fit_in_shared_rounds(
                self.rows.where(train_filter), self.features, [settings]
            )[0]
        return boost(self.vectors.where(train_filter), self.features, settings)

    def score_fold(self, settings: ModelSettings, fold_no: int) -> float | None:
        """Fit on the other folds and return the R-squared on `fold_no`.

        Return None if there are no other folds or the validation label is constant.
        """
        if len(self.fold_rows) < 2:
            return None
        feature_exprs = (
            f"values[{i}] AS {quoted(name)}" for i, name in enumerate(self.features)
        )
        validation_df = self.rows.where(F.col("fold_no") == fold_no).selectExpr(
            "label", *feature_exprs
        )
        predictions_df = self.fit(settings, fold_no).predict(validation_df, "predicted")
        return predictions_df.agg(
            r_squared(F.col("label"), F.col("predicted"))
        ).first()[0]

    def teams(self, candidates: Iterable[ModelSettings]) -> list[list[ModelSettings]]:
        """Batch the configurations that can share data passes. Every other configuration gets its own batch."""
        groups = {}
        for settings in candidates:
            is_deep = self._is_deep_forest(settings)
            can_batch = is_deep or self._shares_rounds(settings)
            groups.setdefault(
                (is_deep, settings.split_bins) if can_batch else settings, []
            ).append(settings)
        return [
            group[start : start + SETTINGS_PER_BATCH]
            for group in groups.values()
            for start in range(0, len(group), SETTINGS_PER_BATCH)
        ]

    def score_team(
        self, settings_batch: Sequence[ModelSettings], fold_no: int
    ) -> list[float | None]:
        """Return the `score_fold` result for each configuration in a batch from `teams`."""
        in_fold = F.col("fold_no") == fold_no
        if len(self.fold_rows) > 1 and self._is_deep_forest(settings_batch[0]):
            return score_deep_forests(
                self.rows.where(~in_fold), self.rows.where(in_fold), settings_batch
            )
        if not self._shares_rounds(settings_batch[0]):
            return [self.score_fold(settings, fold_no) for settings in settings_batch]
        return score_in_shared_rounds(
            self.rows.where(~in_fold),
            self.rows.where(in_fold),
            self.features,
            settings_batch,
        )

    def _is_deep_forest(self, settings: ModelSettings) -> bool:
        is_deep = (
            isinstance(settings, ForestSettings)
            and (settings.max_depth or MAX_TREE_DEPTH) > SHALLOW_DEPTH
        )
        return is_deep and sum(self.fold_rows.values()) > FEW_ROWS

    def _shares_rounds(self, settings: ModelSettings) -> bool:
        """Return whether to use shared boosting rounds.

        Single-partition data uses MLlib: it is small, and only then does MLlib break ties deterministically.
        """
        is_multi_partition = (
            _get_num_partitions(sum(self.fold_rows.values()), len(self.fold_rows)) > 1
        )
        return (
            is_multi_partition
            and len(self.fold_rows) > 1
            and isinstance(settings, BoostingSettings)
            and settings.draws()
        )


@contextmanager
def training_set(
    train: DataFrame, features: Sequence[str], folds: int | None = None
) -> Iterator[TrainingSet]:
    """Materialize the labelled rows of `train`, with optional fold assignments, until the context exits.

    MLlib sampling depends on partitioning and row order. The layout is therefore derived only from the row count and
    `row_id`, then checkpointed: a lost partition is recovered identically, and the model depends on neither the input's
    storage layout nor the cluster size.
    """
    labelled_df = _labelled(train, features, folds)
    fold_counts = dict(sorted(labelled_df.groupBy("fold_no").count().collect()))
    if not fold_counts:
        raise UnusableDataError("There are no labelled training rows")
    num_partitions = _get_num_partitions(sum(fold_counts.values()), len(fold_counts))
    partitioned_df = labelled_df.repartition(
        num_partitions, "row_id"
    ).sortWithinPartitions("row_id")
    with checkpointed(partitioned_df) as df, cached_vectors(df) as vectors_df:
        yield TrainingSet(df, vectors_df, features, fold_counts)


def _labelled(
    train: DataFrame, features: Sequence[str], folds: int | None = None
) -> DataFrame:
    folds_df = train.withColumn(
        "fold_no", fold_number(train, folds) if folds else F.lit(1)
    )
    return folds_df.where(has_number(presets.LABEL)).select(
        "row_id",
        "fold_no",
        F.col(presets.LABEL).alias("label"),
        _values(train, features).alias("values"),
    )


def _get_num_partitions(row_count: int, folds: int) -> int:
    """Choose a partition count. Folds are fitted concurrently, so fewer partitions give the same parallelism."""
    preferred_partitions = min(
        math.ceil(row_count / (folds * MIN_PARTITION_ROWS)), TARGET_PARTITIONS
    )
    return max(math.ceil(row_count / MAX_PARTITION_ROWS), preferred_partitions)


def fit_trees(
    train: DataFrame, features: Sequence[str], settings: ModelSettings
) -> FittedTrees:
    """Fit one model on all labelled rows of `train`. Boosting without subsampling needs no fixed partitioning."""
    if isinstance(settings, BoostingSettings) and not settings.draws():
        return boost_on_bins(_labelled(train, features), features, settings)
    with training_set(train, features) as dataset:
        return dataset.fit(settings)
