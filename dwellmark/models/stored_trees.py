"""Score with an additive ensemble of regression trees, held in memory or stored as a table.

Each tree is one row. The arrays `split_feature`, `threshold`, `left_child` and `right_child` have one entry per split,
and split 0 is the root. A child c >= 0 refers to split c; a negative child refers to `leaf_value[-c - 1]`. A row goes
left when its feature value is at most the threshold, and its prediction is the sum of its leaf values.

As SQL, even a hundred trees are too large for whole-stage code generation, so they are applied to Arrow batches.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark import limits
from dwellmark.errors import UnusableDataError
from dwellmark.operators.columns import build_feature_array
from dwellmark.sources.workspace import materialize


class Tree(NamedTuple):
    """A regression tree in its storage format."""

    split_feature: list[str]
    threshold: list[float]
    left_child: list[int]
    right_child: list[int]
    leaf_value: list[float]


@dataclass(frozen=True)
class StoredTrees:
    """A tree ensemble backed by a table with one row per tree."""

    table: DataFrame

    def predict(
        self,
        df: DataFrame,
        output_col: str,
        fill_values: Mapping[str, float] | None = None,
        condition: Column | None = None,
    ) -> DataFrame:
        """Add predictions as `output_col`; see `leaf_sum`.

        A model too large to send to the executors at once is applied in chunks, with one data pass per chunk.
        """
        split_count = self.table.agg(F.sum(F.size("threshold"))).first()[0]
        if not split_count:
            raise UnusableDataError("The stored model has no trees")
        chunk_count = math.ceil(split_count / limits.MODEL_SPLITS.of(df.sparkSession))
        scored_df = df.withColumn(output_col, F.lit(0.0))
        for chunk_idx in range(chunk_count):
            chunk_df = self.table.where(
                F.pmod(F.xxhash64("tree_id"), chunk_count) == chunk_idx
            )
            trees = [
                Tree(*row[1:])
                for row in sorted(chunk_df.select("tree_id", *Tree._fields).collect())
            ]
            if chunk_idx and not df.isStreaming:
                scored_df = materialize(scored_df)
            if trees:
                scored_df = scored_df.withColumn(
                    output_col,
                    F.col(output_col) + leaf_sum(df, trees, fill_values, condition),
                )
        return scored_df


def leaf_sum(
    df: DataFrame,
    trees: Sequence[Tree],
    fill_values: Mapping[str, float] | None = None,
    condition: Column | None = None,
) -> Column:
    """Sum each row's leaf values across all trees. Features missing from `df` default to `fill_values`, or 0.

    Rows that do not satisfy `condition` are skipped and get null.
    """
    features = get_split_features(trees)
    find_leaf_values = make_leaf_finder(trees)

    @F.arrow_udf("double")
    def sum_leaf_values(batch: pa.Array) -> pa.Array:
        is_valid = batch.is_valid().to_numpy(zero_copy_only=False)
        total = np.zeros(len(batch))
        total[is_valid] = sum(find_leaf_values(batch.drop_null()))
        return pa.array(total, mask=~is_valid)

    values = build_feature_array(df, features, fill_values).cast("array<double>")
    return sum_leaf_values(values if condition is None else F.when(condition, values))


def get_split_features(trees: Sequence[Tree]) -> list[str]:
    """Return the features that the trees split on, in the order expected by `make_leaf_finder`."""
    return sorted({feature for tree in trees for feature in tree.split_feature})


def make_leaf_finder(
    trees: Sequence[Tree],
) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """Build an executor-side function that yields each tree's leaf values for a batch of feature arrays."""
    features = get_split_features(trees)
    model = [
        (_splits_bottom_up(tree, features), np.array(tree.leaf_value)) for tree in trees
    ]

    def find_leaf_values(batch: pa.Array) -> Iterator[np.ndarray]:
        values = batch.flatten().to_numpy().reshape(len(batch), len(features)).T.copy()
        for splits, leaf_values in model:
            # Evaluate every split for the whole batch without branching, using the smallest integer dtype.
            index_type = np.min_scalar_type(-len(leaf_values)).type
            leaf_indices = {-i - 1: index_type(i) for i in range(len(leaf_values))}
            for split, feature, threshold, left, right in splits:
                left_leaf = leaf_indices.pop(left)
                right_leaf = leaf_indices.pop(right)
                leaf_indices[split] = right_leaf + (values[feature] <= threshold).view(
                    np.int8
                ) * (left_leaf - right_leaf)
            yield leaf_values.take(leaf_indices[0])

    return find_leaf_values


def _splits_bottom_up(
    tree: Tree, features: Sequence[str]
) -> list[tuple[int, int, float, int, int]]:
    """Return (split, feature index, threshold, left, right) tuples, with children before their parents."""
    top_down = [0]
    for split in top_down:
        top_down.extend(
            child
            for child in (tree.left_child[split], tree.right_child[split])
            if child >= 0
        )
    return [
        (
            i,
            features.index(tree.split_feature[i]),
            tree.threshold[i],
            tree.left_child[i],
            tree.right_child[i],
        )
        for i in reversed(top_down)
    ]
