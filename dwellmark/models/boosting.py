"""Gradient boosting with squared error loss.

MLlib's GBT implementation gives the first tree full weight and cannot limit the leaf count or set a minimum total gain.
This model is initialized with the mean label instead. Each iteration fits a tree to the residuals across the cluster,
keeps its highest-gain splits, and scales its leaf values by the learning rate.

Without row or feature subsampling, the rows are binned once for all iterations (`binned`). With subsampling, each tree
is trained by MLlib for small datasets, and otherwise by `shared_rounds` using the same seeded samples.
"""

from __future__ import annotations

import heapq
import json
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark import presets
from dwellmark.errors import UnusableDataError
from dwellmark.functions.conditions import has_number
from dwellmark.functions.sql_text import double_literal
from dwellmark.models.binned import BinnedRows, Split, binned_rows
from dwellmark.models.settings import SETTINGS_CLASS_BY_NAME, BoostingSettings
from dwellmark.models.stored_trees import (
    Tree,
    get_split_features,
    make_leaf_finder,
    leaf_sum,
)
from dwellmark.operators.columns import build_feature_array, create_local_df
from dwellmark.sources.files import Folder
from dwellmark.sources.schemas import TABLE_SCHEMAS
from dwellmark.sources.workspace import checkpointed

# The residual expression grows with each tree. Checkpoint after this many trees to keep it short.
TREES_PER_CHECKPOINT = 7

# A leaf-limited tree starts this many levels deeper than a balanced tree, and deepens by the same step as needed.
EXTRA_DEPTH = 3


@dataclass(frozen=True)
class BoostedModel:
    """A model that predicts `start` plus the sum of `trees`. `gains` holds the squared error reduction per feature."""

    settings: BoostingSettings
    features: Sequence[str]
    start: float
    trees: Sequence[Tree]
    gains: Mapping[str, float]

    def predict(
        self,
        rows: DataFrame,
        output_col: str,
        defaults: Mapping[str, float] | None = None,
        condition: Column | None = None,
    ) -> DataFrame:
        """Add the prediction as `output_col`; see `stored_trees.leaf_sum`."""
        return rows.withColumn(
            output_col, self.start + leaf_sum(rows, self.trees, defaults, condition)
        )

    def errors_by_tree_count(self, rows: DataFrame) -> list[float | None]:
        """Compute the MSE of the first 0, 1, 2, ... trees in one pass. Entries are None if no rows are labelled."""
        find_leaf_values = make_leaf_finder(self.trees)
        base_score = self.start

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                residuals = batch[0].to_numpy() - base_score
                sse = [residuals @ residuals]
                for leaf_values in find_leaf_values(batch[1]):
                    residuals -= leaf_values
                    sse.append(residuals @ residuals)
                yield pa.record_batch(
                    {
                        "trees": range(len(sse)),
                        "rows": [len(batch)] * len(sse),
                        "error": sse,
                    }
                )

        feature_array = (
            build_feature_array(rows, get_split_features(self.trees))
            .cast("array<double>")
            .alias("values")
        )
        labelled_df = rows.where(has_number(presets.LABEL)).select(
            presets.LABEL, feature_array
        )
        batch_errors_df = labelled_df.mapInArrow(
            sum_squared_errors, "trees long, rows long, error double"
        )
        mse_by_tree_count = dict(
            batch_errors_df.groupBy("trees")
            .agg(F.sum("error") / F.sum("rows"))
            .collect()
        )
        return [
            mse_by_tree_count.get(tree_count)
            for tree_count in range(len(self.trees) + 1)
        ]

    def gain_shares(self) -> dict[str, float]:
        """Return feature importances as fractions of the total split gain."""
        total_gain = sum(self.gains.values()) or 1
        return {feature: gain / total_gain for feature, gain in self.gains.items()}

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the model in the `model_trees` schema, with `start` added to the first tree's leaf values."""
        if not self.trees:
            raise UnusableDataError(
                "The training rows allow no split, so there is no tree to release"
            )
        first, *rest = self.trees
        trees = [
            first._replace(
                leaf_value=[self.start + value for value in first.leaf_value]
            ),
            *rest,
        ]
        return create_local_df(
            spark,
            [(tree_no, *tree) for tree_no, tree in enumerate(trees, 1)],
            TABLE_SCHEMAS["model_trees"],
        )

    def save(self, folder: Folder) -> None:
        folder.write_json("trees", [tree._asdict() for tree in self.trees])
        metadata = {
            "kind": self.settings.name,
            "settings": asdict(self.settings),
            "features": list(self.features),
        }
        folder.write_json(
            "model.json", metadata | {"start": self.start, "gains": self.gains}
        )

    @classmethod
    def load(cls, folder: Folder) -> BoostedModel:
        metadata = folder.read_json("model.json")
        trees = [Tree(**tree) for tree in folder.read_json("trees")]
        return cls(
            SETTINGS_CLASS_BY_NAME[metadata["kind"]].of(metadata["settings"]),
            metadata["features"],
            metadata["start"],
            trees,
            metadata["gains"],
        )


@contextmanager
def cached_vectors(stored: DataFrame) -> Iterator[DataFrame]:
    """Assemble `values` into a `features` vector column and lazily cache the result until the context exits.

    VectorAssembler emits sparse vectors when most values are 0, as the prefix indicators are. This speeds up the three
    passes that MLlib makes before each tree to validate every stored value.
    """
    dense_df = stored.withColumn("dense", array_to_vector("values"))
    vectors_df = (
        VectorAssembler(inputCols=["dense"], outputCol="features")
        .transform(dense_df)
        .drop("dense")
        .persist()
    )
    try:
        yield vectors_df
    finally:
        vectors_df.unpersist()


@contextmanager
def stored_vectors(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint rows with a `values` column and yield their `cached_vectors` for the duration of the context."""
    with checkpointed(rows.drop("features")) as checkpointed_df, cached_vectors(
        checkpointed_df
    ) as vectors_df:
        yield vectors_df


def boost_on_bins(
    rows: DataFrame, features: Sequence[str], settings: BoostingSettings
) -> BoostedModel:
    """Fit a model without subsampling, stopping at the first iteration that finds no split.

    `rows` must have `row_id`, `label` and float32 `values`, and may be in any order. The labels are scanned twice.
    """
    base_score, row_count = rows.agg(F.avg("label"), F.count("*")).first()
    if not row_count:
        raise UnusableDataError("There are no labelled training rows")
    trees, gains = [], dict.fromkeys(features, 0.0)
    with binned_rows(
        rows.withColumn("label", F.col("label") - base_score),
        row_count,
        settings.split_bins,
    ) as residuals:
        while (
            len(trees) < settings.trees
            and (
                fitted_tree := _grow_tree_on_bins(residuals, row_count, settings)
            ).splits
        ):
            trees.append(fitted_tree.tree(features, settings.learning_rate))
            for feature, gain in zip(trees[-1].split_feature, fitted_tree.gains):
                gains[feature] += gain
            residuals.subtract(
                [leaf["path"] for leaf in fitted_tree.leaves], trees[-1].leaf_value
            )
    return BoostedModel(settings, features, base_score, trees, gains)


def apply_split(node: dict, split: Split) -> list[dict]:
    """Split a node in place using MLlib's node format and return its two children. The node must have a `path`."""
    node["gain"] = split.gain / sum(split.rows)
    node["impurityStats"] = {"rawCount": sum(split.rows)}
    node["split"] = {"featureIndex": split.feature, "threshold": split.threshold}
    for is_right, child_key, row_count, mean in zip(
        (False, True), ("leftChild", "rightChild"), split.rows, split.means
    ):
        path = (*node["path"], (split.feature, split.last_bin, is_right))
        node[child_key] = {
            "path": path,
            "prediction": mean,
            "impurityStats": {"rawCount": row_count},
            "parent": node,
        }
    return [node["leftChild"], node["rightChild"]]


def _grow_tree_on_bins(
    residuals: BinnedRows, row_count: int, settings: BoostingSettings
) -> BestFirstTree:
    """Grow a tree level by level, searching only below the best splits found so far.

    Uses histogram subtraction: only the smaller sibling is aggregated, and the larger is derived from the parent.
    """

    def try_split(node: dict, histogram: np.ndarray) -> None:
        if split := residuals.bins.best_split(histogram, settings.min_leaf_rows):
            node["sums"] = histogram
            apply_split(node, split)

    def sort_children_by_size(parent: dict) -> list[dict]:
        return sorted(
            (parent["leftChild"], parent["rightChild"]),
            key=lambda node: node["impurityStats"]["rawCount"],
        )

    root = {"path": (), "impurityStats": {"rawCount": row_count}}
    try_split(root, *residuals.sums([()]))
    while True:
        tree = BestFirstTree(root, settings)
        splittable = [
            node
            for node in tree.opened
            if 0 < len(node["path"]) < settings.depth_limit()
        ]
        pending_parents = {
            node["path"][:-1]: node["parent"]
            for node in splittable
            if "sums" in node["parent"]
        }
        if not pending_parents:
            return tree
        histograms = residuals.sums(
            [
                sort_children_by_size(parent)[0]["path"]
                for parent in pending_parents.values()
            ]
        )
        for parent, histogram in zip(pending_parents.values(), histograms):
            smaller, larger = sort_children_by_size(parent)
            try_split(smaller, histogram)
            try_split(larger, parent.pop("sums") - histogram)


def boost(
    rows: DataFrame, features: Sequence[str], settings: BoostingSettings
) -> BoostedModel:
    """Fit a model to the output of `stored_vectors`, which must have a `label` and float32 values.

    An iteration that finds no split adds no tree. Without subsampling, training then stops, since later iterations
    would find no split either.
    """
    base_score = rows.agg(F.avg("label")).first()[0]
    residuals_df = rows.withColumn("label", F.col("label") - base_score)
    trees, gains = [], dict.fromkeys(features, 0.0)
    depth = initial_depth(settings)
    with ExitStack() as stack:
        for iteration in range(settings.trees):
            while True:
                fitted_tree = BestFirstTree(
                    _root_node(settings.estimator(iteration, depth).fit(residuals_df)),
                    settings,
                )
                if not fitted_tree.deepest_open_leaf == depth < settings.depth_limit():
                    break
                depth = min(depth + EXTRA_DEPTH, settings.depth_limit())
            if not fitted_tree.splits:
                if not settings.draws():
                    break
                continue

            trees.append(fitted_tree.tree(features, settings.learning_rate))
            for feature, gain in zip(trees[-1].split_feature, fitted_tree.gains):
                gains[feature] += gain
            residuals_df = residuals_df.withColumn(
                "label", F.col("label") - _traverse_tree(trees[-1], features, depth)
            )
            if (
                len(trees) % TREES_PER_CHECKPOINT == 0
                and iteration + 1 < settings.trees
            ):
                with stack.pop_all():
                    residuals_df = stack.enter_context(stored_vectors(residuals_df))
    return BoostedModel(settings, features, base_score, trees, gains)


def initial_depth(settings: BoostingSettings) -> int:
    """Return the initial max depth for a tree with row or feature subsampling. Training increases it as needed."""
    return min(settings.depth_limit(), settings.leaf_limit().bit_length() + EXTRA_DEPTH)


def _root_node(model: RandomForestRegressionModel) -> dict:
    """Return the first tree as nested dicts. PySpark does not expose nodes, so the JVM serializes them to JSON."""
    jackson = SparkSession.active()._jvm.com.fasterxml.jackson
    mapper = jackson.databind.ObjectMapper().registerModule(
        jackson.module.scala.DefaultScalaModule()
    )
    return json.loads(mapper.writeValueAsString(model._java_obj.trees()[0].rootNode()))


class BestFirstTree:
    """The subtree selected by best-first (leaf-wise) growth, which repeatedly splits the highest-gain leaf.

    `opened` holds every node considered for splitting, whether or not the source tree has a split for it.
    `deepest_open_leaf` is the maximum depth of those nodes.
    """

    def __init__(self, root: dict, settings: BoostingSettings):
        self.leaves = [root]
        self.splits = []
        self.gains = []
        self.children = []
        self.deepest_open_leaf = 0
        self.opened = []
        heap = []
        new_leaves = [(0, 0, None)]
        while len(self.leaves) < settings.leaf_limit():
            for leaf_idx, depth, parent in new_leaves:
                self.opened.append(self.leaves[leaf_idx])
                self.deepest_open_leaf = max(self.deepest_open_leaf, depth)
                gain = (
                    self.leaves[leaf_idx].get("gain", 0)
                    * self.leaves[leaf_idx]["impurityStats"]["rawCount"]
                )
                if gain > settings.min_gain:
                    heapq.heappush(heap, (-gain, leaf_idx, depth, parent))
            if not heap:
                break
            neg_gain, leaf_idx, depth, parent = heapq.heappop(heap)
            node = self.leaves[leaf_idx]
            split_idx = len(self.splits)
            new_leaf_idx = len(self.leaves)
            if parent:
                self.children[parent[0]][parent[1]] = split_idx
            self.splits.append(node["split"])
            self.gains.append(-neg_gain)
            self.children.append([-leaf_idx - 1, -new_leaf_idx - 1])
            self.leaves[leaf_idx] = node["leftChild"]
            self.leaves.append(node["rightChild"])
            new_leaves = [
                (leaf_idx, depth + 1, (split_idx, 0)),
                (new_leaf_idx, depth + 1, (split_idx, 1)),
            ]

    def tree(self, features: Sequence[str], learning_rate: float) -> Tree:
        """Convert to a serializable `Tree`, scaling each leaf's mean residual by the learning rate."""
        return Tree(
            [features[split["featureIndex"]] for split in self.splits],
            [_to_float64_threshold(split["threshold"]) for split in self.splits],
            *map(list, zip(*self.children)),
            [learning_rate * leaf["prediction"] for leaf in self.leaves],
        )


def to_float32_threshold(threshold: float) -> np.float32:
    """Return the largest float32 less than or equal to `threshold`."""
    nearest = np.float32(threshold)
    return (
        np.nextafter(nearest, np.float32(-np.inf))
        if float(nearest) > threshold
        else nearest
    )


def _to_float64_threshold(threshold: float) -> float:
    """Return a threshold that splits float64 values the same way `threshold` splits them after a cast to float32."""
    lower = to_float32_threshold(threshold)
    midpoint = (float(lower) + float(np.nextafter(lower, np.float32(np.inf)))) / 2
    return (
        midpoint
        if np.float32(midpoint) == lower
        else math.nextafter(midpoint, -math.inf)
    )


def _traverse_tree(tree: Tree, features: Sequence[str], depth: int) -> Column:
    """Build a tree traversal expression over array literals. Nested conditionals would need codegen for every tree."""
    index_arrays = (
        map(features.index, tree.split_feature),
        tree.left_child,
        tree.right_child,
    )
    feature, left, right = (
        f"array({', '.join(map(str, values))})[node]" for values in index_arrays
    )
    thresholds, leaves = (
        ", ".join(map(double_literal, values))
        for values in (tree.threshold, tree.leaf_value)
    )
    child = f"if(node < 0, node, if(values[{feature}] <= array({thresholds})[node], {left}, {right}))"
    return F.expr(
        f"aggregate(sequence(1, {depth}), 0, (node, level) -> {child}, node -> array({leaves})[-node - 1])"
    )
