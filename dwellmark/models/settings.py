"""Tree model hyperparameters, their search spaces, and their mapping to MLlib parameters."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from typing import Any, ClassVar, Self

from pyspark.ml import Estimator
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)

from dwellmark import presets
from dwellmark.errors import UnsupportedSettingError

# MLlib's maximum supported tree depth, used in place of unlimited depth.
MAX_TREE_DEPTH = 30

# Trees up to this depth have few nodes. In deeper trees, the node count grows with the row count.
SHALLOW_DEPTH = 10

# Defaults for `split_bins`, the maximum number of bins per feature during split finding. Each node shuffles
# statistics for every bin, and a forest's deep trees have thousands of nodes, so forests use fewer bins.
SPLIT_BINS = 128
FOREST_SPLIT_BINS = 64

# Per-task memory budget for one fit's node histograms. Several fits run concurrently.
HISTOGRAM_MEMORY_MB = 96

# Shared candidate values for hyperparameter search. Each model type adds its own in `search_space`.
TREE_COUNTS = (100, 200, 300, 400, 500, 600, 800, 1000)
SAMPLING_FRACTIONS = (0.5, 0.6, 0.7, 0.8, 0.9, 1.0)
BOOSTING_SEARCH_SPACE = {
    "trees": TREE_COUNTS,
    "max_depth": (3, 4, 5, 6, 7, 8, 9, 10, None),
    "learning_rate": (0.01, 0.03, 0.05, 0.08, 0.1, 0.15, 0.2, 0.3),
    "row_share": SAMPLING_FRACTIONS,
    "feature_share": SAMPLING_FRACTIONS,
}


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise UnsupportedSettingError(message)


class ModelSettings(ABC):
    """Base class for model hyperparameters. Unsupported values raise `UnsupportedSettingError` on construction."""

    name: ClassVar[str]
    fitted_class: ClassVar[type]
    search_space: ClassVar[Mapping[str, tuple]]
    search_draws: ClassVar[int]

    max_depth: int | None
    min_leaf_rows: int
    split_bins: int

    @classmethod
    def of(cls, params: Self | Mapping[str, Any] | None) -> Self:
        """Build settings from saved or user-supplied values, using defaults for any that are omitted."""
        if isinstance(params, cls):
            return params
        unknown_keys = sorted(
            set(params or {}) - {setting.name for setting in fields(cls)}
        )
        _require(
            not unknown_keys,
            f"The model '{cls.name}' has no setting {', '.join(unknown_keys)}",
        )
        return cls(**(params or {}))

    def __post_init__(self) -> None:
        if self.max_depth is not None:
            _require(
                1 <= self.max_depth <= MAX_TREE_DEPTH,
                f"max_depth must be from 1 to {MAX_TREE_DEPTH}",
            )
        _require(self.min_leaf_rows >= 1, "min_leaf_rows must be at least 1")
        _require(self.split_bins >= 2, "split_bins must be at least 2")

    def _tree_parameters(self, max_depth: int) -> dict[str, Any]:
        return {
            "maxDepth": max_depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "maxBins": self.split_bins,
            "maxMemoryInMB": HISTOGRAM_MEMORY_MB,
            "seed": presets.SEED,
        }


@dataclass(frozen=True)
class TreeSettings(ModelSettings):
    """Settings for a single regression tree."""

    name = "tree"
    fitted_class = DecisionTreeRegressionModel

    max_depth: int | None = 10
    min_leaf_rows: int = 10
    split_bins: int = field(default=SPLIT_BINS, kw_only=True)

    def estimator(self) -> Estimator:
        return DecisionTreeRegressor(
            **self._tree_parameters(self.max_depth or MAX_TREE_DEPTH)
        )


@dataclass(frozen=True)
class ForestSettings(ModelSettings):
    """Random forest settings. `split_features` is the feature subset strategy: 'sqrt', 'log2', 'all' or a fraction.

    MLlib has no equivalent of `min_split_rows`, so it is accepted only when `min_leaf_rows` implies it and is not tuned.
    """

    name = "forest"
    fitted_class = RandomForestRegressionModel
    search_draws = 10
    search_space = {
        "trees": TREE_COUNTS,
        "max_depth": (8, 10, 12, 15, 18, 20, 30, None),
        "min_leaf_rows": (1, 2, 5, 10, 15, 20),
        "split_features": ("sqrt", "log2", "0.3", "0.5", "0.7", "0.8", "all"),
        "bootstrap": (True, False),
    }

    trees: int = 20
    max_depth: int | None = 10
    min_split_rows: int | None = None
    min_leaf_rows: int = 5
    split_features: str = "0.5"
    bootstrap: bool = True
    split_bins: int = field(default=FOREST_SPLIT_BINS, kw_only=True)

    def __post_init__(self) -> None:
        super().__post_init__()
        _require(self.trees >= 1, "trees must be at least 1")
        _require(
            (self.min_split_rows or 0) <= 2 * self.min_leaf_rows,
            "min_split_rows above twice min_leaf_rows is not supported; raise min_leaf_rows instead",
        )
        strategy = str(self.split_features)
        is_fraction = (
            strategy.count(".") == 1
            and strategy.replace(".", "").isdigit()
            and 0 < float(strategy) <= 1
        )
        _require(
            strategy in ("sqrt", "log2", "all") or is_fraction,
            "split_features must be sqrt, log2, all or a share",
        )

    def features_per_split(self, feature_count: int) -> int:
        """Return the number of candidate features for each split."""
        count_by_strategy = {
            "sqrt": math.sqrt(feature_count),
            "log2": math.log2(feature_count) or 1,
            "all": feature_count,
        }
        return math.ceil(
            count_by_strategy.get(self.split_features)
            or float(self.split_features) * feature_count
        )

    def estimator(self) -> Estimator:
        return RandomForestRegressor(
            numTrees=self.trees,
            featureSubsetStrategy=str(self.split_features),
            bootstrap=self.bootstrap,
            # Cache each row's node IDs to avoid resending deep trees to the executors at every level.
            cacheNodeIds=True,
            **self._tree_parameters(self.max_depth or MAX_TREE_DEPTH),
        )


@dataclass(frozen=True)
class BoostingSettings(ModelSettings, ABC):
    """Settings for gradient boosting with squared error loss.

    The model is initialized with the mean label, and each tree fits the residuals and is scaled by `learning_rate`.
    Rows are subsampled per tree (`row_share`) and features per split (`feature_share`). MLlib trees have no leaf
    regularization, so `l1` and `l2` must be None or 0 and are not tuned.
    """

    trees: int = 20
    max_depth: int | None = None
    learning_rate: float = 0.3
    row_share: float = 1.0
    feature_share: float = 1.0
    split_bins: int = field(default=SPLIT_BINS, kw_only=True)

    def __post_init__(self) -> None:
        super().__post_init__()
        _require(self.trees >= 1, "trees must be at least 1")
        for param_name in ("learning_rate", "row_share", "feature_share"):
            _require(
                0 < getattr(self, param_name) <= 1,
                f"{param_name} must be above 0 and at most 1",
            )
        _require(
            not (self.l1 or self.l2), "The leaf penalties l1 and l2 are not supported"
        )

    @abstractmethod
    def depth_limit(self) -> int:
        """Return the maximum tree depth."""

    @abstractmethod
    def leaf_limit(self) -> int:
        """Return the maximum number of leaves per tree."""

    def draws(self) -> bool:
        """Return whether row or feature subsampling is enabled."""
        return min(self.row_share, self.feature_share) < 1

    def estimator(self, iteration: int, depth: int) -> Estimator:
        """Build the estimator for one iteration: a single-tree forest, which supports row and feature subsampling."""
        return RandomForestRegressor(
            numTrees=1,
            bootstrap=False,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            **self._tree_parameters(depth) | {"seed": presets.SEED + iteration},
        )


@dataclass(frozen=True)
class DepthBoostingSettings(BoostingSettings):
    """Depth-limited boosting settings (default depth 6). A split must reduce squared error by more than `min_gain`."""

    name = "boost_depth"
    search_draws = 30
    search_space = {
        **BOOSTING_SEARCH_SPACE,
        "min_leaf_rows": (1, 3, 5, 7, 10),
        "min_gain": (0.0, 0.1, 0.2, 0.3),
    }

    min_leaf_rows: int = 5
    min_gain: float = 0.0
    l2: float | None = None
    l1: float | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        _require(self.min_gain >= 0, "min_gain must not be negative")

    def depth_limit(self) -> int:
        return self.max_depth or 6

    def leaf_limit(self) -> int:
        return 2 ** self.depth_limit()


@dataclass(frozen=True)
class LeafBoostingSettings(BoostingSettings):
    """Leaf-wise boosting settings. Trees grow best-first up to `max_leaves`. A `max_depth` of None is unlimited."""

    name = "boost_leaves"
    search_draws = 30
    search_space = {
        **BOOSTING_SEARCH_SPACE,
        "max_leaves": (10, 20, 31, 40, 50, 60, 70, 80, 90, 100),
        "min_leaf_rows": (10, 20, 30, 40, 50),
    }
    min_gain = 0.0

    max_depth: int | None = 6
    max_leaves: int = 31
    min_leaf_rows: int = 20
    l2: float | None = None
    l1: float | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        _require(self.max_leaves >= 2, "max_leaves must be at least 2")

    def depth_limit(self) -> int:
        return min(self.max_depth or MAX_TREE_DEPTH, self.max_leaves - 1)

    def leaf_limit(self) -> int:
        return self.max_leaves


TUNED_SETTINGS_CLASSES = (ForestSettings, DepthBoostingSettings, LeafBoostingSettings)
SETTINGS_CLASS_BY_NAME = {
    settings_cls.name: settings_cls
    for settings_cls in (TreeSettings, *TUNED_SETTINGS_CLASSES)
}

# Many trees with a low learning rate, used for the error curve and for released models.
GRADUAL_BOOSTING = LeafBoostingSettings(trees=100, max_leaves=31, learning_rate=0.1)
