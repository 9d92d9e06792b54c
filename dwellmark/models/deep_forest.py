"""Random forests whose trees have about as many nodes as there are training rows.

Building a histogram for every node in every partition costs O(nodes * rows), so only the large nodes near the root (the
top tree) are split that way. Rows are then shuffled into bounded-size partitions by the frontier node they reach, and
one task grows each partition's subtrees. The subtrees stay in a table, and rows are shuffled to them for prediction.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.statistics import r_squared
from dwellmark.models.binned import (
    FAN_IN,
    NODES_PER_PASS,
    STORAGE_LEVEL,
    Bins,
    Block,
    Path,
    fit_bins_from_sample,
    build_value_blocks,
)
from dwellmark.models.settings import MAX_TREE_DEPTH, ForestSettings
from dwellmark.models.subtrees import TreeSpec, Subtrees
from dwellmark.operators.columns import build_feature_array, union_by_name
from dwellmark.sources.files import Folder
from dwellmark.sources.workspace import ScratchSpace, materialize

# Maximum number of rows that a single task grows subtrees from at once.
PARCEL_ROWS = 75_000

# Number of trees that share top-tree histogram passes and one shuffle. The shuffle holds every row once per tree.
TREES_PER_SHUFFLE = 10

SUBTREE_SCHEMA = ", ".join(
    ["parcel long", *(f"{name} binary" for name in Subtrees._fields)]
)
ROW_NO = "_row_no"


class FrontierNode(NamedTuple):
    """A terminal node of a top tree. Unless it is a leaf, its subtree is at index `root` in partition `parcel`."""

    path: Path
    rows: float
    mean: float
    parcel: int = -1
    root: int = 0

    def place(self) -> int:
        return reduce(lambda node_id, step: 2 * node_id + step[2], self.path, 1)


class TopTree(NamedTuple):
    """The upper levels of a tree. `forest` is the index of its forest and `stems` holds its frontier nodes."""

    forest: int
    stems: list[FrontierNode]

    def parcels(
        self, block: Block, row_indices: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Group rows by partition, yielding its ID, the row indices, and their frontier nodes' `root` and `mean`."""
        paths, _, *columns = zip(*self.stems)
        node_indices = block.reached(paths).take(row_indices)
        means, partition_ids, roots = (
            np.take(column, node_indices) for column in columns
        )
        order = np.argsort(partition_ids, kind="stable")
        for group in filter(
            len, np.split(order, np.flatnonzero(np.diff(partition_ids[order])) + 1)
        ):
            yield int(partition_ids[group[0]]), row_indices[group], roots[group].astype(
                np.int32
            ), means[group]


@dataclass(frozen=True)
class Forests:
    """One or more forests that share `bins`, stored as top trees (`crowns`) and per-partition `subtrees`."""

    bins: Bins
    crowns: Sequence[TopTree]
    subtrees: DataFrame

    @classmethod
    def grow(
        cls,
        df: DataFrame,
        settings_list: Sequence[ForestSettings],
        materialize_fn: Callable[[DataFrame], DataFrame],
    ) -> Forests:
        """Fit one forest per settings object. `df` must be materialized, with `row_id`, `label` and float32 `values`."""
        (split_bins,) = {settings.split_bins for settings in settings_list}
        root = FrontierNode((), *df.agg(F.count("*"), F.avg("label")).first())
        bins = fit_bins_from_sample(df, root.rows, split_bins)
        trees = [
            (forest_id, spec)
            for forest_id, settings in enumerate(settings_list)
            for spec in _build_tree_specs(settings, bins)
        ]
        # Keep 53 bits of the row hash, the most that a double represents exactly.
        keyed_df = df.select(
            "label",
            F.shiftrightunsigned(F.xxhash64("row_id"), 11).alias("key"),
            "values",
        )
        value_blocks = build_value_blocks(
            keyed_df,
            root.rows,
            lambda batch: np.array([batch["label"], batch["key"]], float),
        )
        blocks = bins.blocks(value_blocks).persist(STORAGE_LEVEL)
        top_trees = []
        subtree_dfs = []
        partition_count = 0
        try:
            for start in range(0, len(trees), TREES_PER_SHUFFLE):
                forest_ids, specs = zip(*trees[start : start + TREES_PER_SHUFFLE])
                partitions = []
                for forest_id, spec, frontier in zip(
                    forest_ids, specs, _grow_top_trees(blocks, bins, specs, root)
                ):
                    top_trees.append(
                        TopTree(
                            forest_id,
                            _assign_partitions(
                                frontier, spec, partitions, partition_count
                            ),
                        )
                    )
                subtree_dfs.append(
                    materialize_fn(
                        _grow_partition_subtrees(
                            blocks,
                            bins,
                            list(zip(top_trees[start:], specs)),
                            partitions,
                            partition_count,
                        )
                    )
                )
                partition_count += len(partitions)
        finally:
            blocks.unpersist()
        return cls(bins, top_trees, union_by_name(subtree_dfs))

    def estimates(self, df: DataFrame) -> DataFrame:
        """Predict an `estimate` per `ROW_NO` and `forest`. `df` must be materialized and have feature `values`."""
        top_trees = self.crowns
        feature_count = len(self.bins.cuts)
        bin_type = self.bins.bin_type

        def route_rows(block: Block) -> Iterator[tuple]:
            row_ids = block.residuals.view(np.int64)
            binned = block.lines(bin_type)
            for top_tree in top_trees:
                for partition_id, indices, roots, means in top_tree.parcels(
                    block, np.arange(len(row_ids))
                ):
                    if partition_id < 0:
                        # Rows in top-tree leaves need no subtree. Use a separate key per block to avoid skew.
                        yield -1 - int(row_ids[0]), top_tree.forest, row_ids[
                            indices
                        ].tobytes(), b"", b"", means.tobytes()
                    else:
                        yield partition_id, top_tree.forest, row_ids[
                            indices
                        ].tobytes(), roots.tobytes(), binned[indices].tobytes(), b""

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            subtrees = None
            for record in (record for batch in batches for record in batch.to_pylist()):
                if record["forest"] is None:
                    subtrees = Subtrees.unpacked(*map(record.get, Subtrees._fields))
                    continue
                row_ids = np.frombuffer(record["numbers"], np.int64)
                leaf_values = np.frombuffer(record["leaves"])
                if record["parcel"] >= 0:
                    binned = np.frombuffer(record["binned"], bin_type).reshape(
                        -1, feature_count
                    )
                    leaf_values = subtrees.estimates(
                        np.frombuffer(record["roots"], np.int32), binned
                    )
                forest_ids = np.full_like(row_ids, record["forest"])
                yield pa.record_batch(
                    {ROW_NO: row_ids, "forest": forest_ids, "leaf": leaf_values}
                )

        value_blocks = build_value_blocks(
            df.select(ROW_NO, "values"),
            df.count(),
            lambda batch: batch[ROW_NO].to_numpy(),
        )
        blocks = self.bins.blocks(value_blocks)
        routed_df = blocks.flatMap(route_rows).toDF(
            "parcel long, forest long, numbers binary, roots binary, binned binary, leaves binary"
        )
        # A partition's subtrees have a null `forest` and sort first, so its rows can be streamed without buffering.
        colocated_df = (
            union_by_name([routed_df, self.subtrees])
            .repartition("parcel")
            .sortWithinPartitions("parcel", "forest")
        )
        leaf_values_df = colocated_df.mapInArrow(
            predict_batches, f"{ROW_NO} long, forest long, leaf double"
        )
        # Decimal sums are exact, so identical features get identical predictions regardless of summation order.
        mean = F.sum(F.col("leaf").cast("decimal(28, 16)")).cast("double") / F.count(
            "*"
        )
        return leaf_values_df.groupBy(ROW_NO, "forest").agg(mean.alias("estimate"))


@dataclass(frozen=True)
class DeepForestModel:
    """A fitted forest with its settings and feature names."""

    settings: ForestSettings
    features: Sequence[str]
    trees: Forests

    def predict(
        self,
        df: DataFrame,
        output_col: str,
        defaults: Mapping[str, float] | None = None,
    ) -> DataFrame:
        """Add the prediction as `output_col`. Features missing from `df` use their value in `defaults`, or 0."""
        indexed_df = materialize(df.withColumn(ROW_NO, F.monotonically_increasing_id()))
        feature_array = build_feature_array(indexed_df, self.features, defaults).cast(
            "array<float>"
        )
        estimates_df = self.trees.estimates(
            indexed_df.select(ROW_NO, feature_array.alias("values"))
        )
        predictions_df = estimates_df.select(
            ROW_NO, F.col("estimate").alias(output_col)
        )
        return indexed_df.join(
            predictions_df.hint("shuffle_merge"), ROW_NO, "left"
        ).drop(ROW_NO)

    def save(self, folder: Folder) -> None:
        folder.write_table("subtrees", self.trees.subtrees)
        cuts = [points.tolist() for points in self.trees.bins.cuts]
        folder.write_json("crowns.json", {"cuts": cuts, "crowns": self.trees.crowns})
        metadata = {
            "kind": self.settings.name,
            "settings": asdict(self.settings),
            "features": list(self.features),
        }
        folder.write_json("model.json", metadata | {"in_parcels": True})

    @classmethod
    def load(cls, folder: Folder) -> DeepForestModel:
        metadata = folder.read_json("model.json")
        tree_data = folder.read_json("crowns.json")
        top_trees = [
            TopTree(forest_id, [FrontierNode(*node) for node in frontier])
            for forest_id, frontier in tree_data["crowns"]
        ]
        trees = Forests(
            Bins(list(map(np.array, tree_data["cuts"]))),
            top_trees,
            folder.read_table("subtrees"),
        )
        return cls(ForestSettings.of(metadata["settings"]), metadata["features"], trees)


def fit_deep_forest(
    df: DataFrame, features: Sequence[str], settings: ForestSettings
) -> DeepForestModel:
    """Fit one forest; see `Forests.grow`. Its subtrees stay materialized until the application ends."""
    return DeepForestModel(
        settings, features, Forests.grow(df, [settings], materialize)
    )


def score_deep_forests(
    train_df: DataFrame,
    validation_df: DataFrame,
    settings_list: Sequence[ForestSettings],
) -> list[float | None]:
    """Fit one forest per settings object on `train_df` and return each forest's R-squared on `validation_df`.

    Both DataFrames must be materialized. Each is binned once for all forests.
    """
    indexed_df = validation_df.select(
        "label", "values", F.monotonically_increasing_id().alias(ROW_NO)
    )
    with ScratchSpace(train_df.sparkSession) as scratch:
        estimates_df = Forests.grow(train_df, settings_list, scratch.table).estimates(
            indexed_df
        )
        labelled_df = estimates_df.join(
            indexed_df.drop("values").hint("shuffle_hash"), ROW_NO
        )
        scores = dict(
            labelled_df.groupBy("forest")
            .agg(r_squared(F.col("label"), F.col("estimate")))
            .collect()
        )
    return [scores.get(forest_id) for forest_id in range(len(settings_list))]


def _build_tree_specs(settings: ForestSettings, bins: Bins) -> list[TreeSpec]:
    limits = (
        settings.max_depth or MAX_TREE_DEPTH,
        settings.min_leaf_rows,
        settings.features_per_split(len(bins.cuts)),
    )
    return [
        TreeSpec(tree_no, *limits, settings.bootstrap)
        for tree_no in range(settings.trees)
    ]


def _grow_top_trees(
    blocks: RDD, bins: Bins, specs: Sequence[TreeSpec], root: FrontierNode
) -> list[list[FrontierNode]]:
    """Return each tree's frontier, splitting nodes with distributed histograms until they fit in a partition."""
    frontiers, pending = [[] for _ in specs], [[root] for _ in specs]
    while any(pending):
        batch = [nodes[:NODES_PER_PASS] for nodes in pending]
        pending = [nodes[NODES_PER_PASS:] for nodes in pending]
        indexed_nodes = [
            (tree_idx, node) for tree_idx, nodes in enumerate(batch) for node in nodes
        ]
        for (tree_idx, node), histogram in zip(
            indexed_nodes,
            _compute_histograms(blocks, bins, list(zip(specs, batch))),
            strict=True,
        ):
            spec = specs[tree_idx]
            candidate_features = np.flatnonzero(
                spec.tried(np.array([node.place()]), len(bins.cuts))
            )
            row_count, label_sum = histogram[:, : bins.bounds[1]].sum(axis=1).tolist()
            mean = label_sum / row_count if row_count else node.mean
            if not (
                split := bins.best_split(
                    histogram - [[0], [mean]] * histogram[0],
                    spec.min_leaf_rows,
                    candidate_features,
                )
            ):
                frontiers[tree_idx].append(FrontierNode(node.path, 0, mean))
                continue
            for is_right, row_count, mean_offset in zip(
                (False, True), split.rows, split.means
            ):
                child = FrontierNode(
                    (*node.path, (split.feature, split.last_bin, is_right)),
                    row_count,
                    mean + mean_offset,
                )
                is_large = row_count > PARCEL_ROWS and spec.may_split(
                    child.place(), row_count
                )
                (pending if is_large else frontiers)[tree_idx].append(child)
    return frontiers


def _compute_histograms(
    blocks: RDD,
    bins: Bins,
    nodes_by_tree: Sequence[tuple[TreeSpec, Sequence[FrontierNode]]],
) -> np.ndarray:
    """Compute the row count and label sum per bin for the given nodes of each tree."""
    trees = [
        (spec, [node.path for node in nodes]) for spec, nodes in nodes_by_tree if nodes
    ]

    def aggregate_block(
        block: Block, spec: TreeSpec, paths: Sequence[Path]
    ) -> np.ndarray:
        labels, keys = block.residuals
        node_indices = block.reached(paths)
        weights = spec.copies(keys)
        row_indices = np.flatnonzero((node_indices >= 0) & (weights > 0))
        sample = block._replace(residuals=labels).take(row_indices)
        weights = weights.take(row_indices).astype(float)
        return sample.weighted_sums(
            node_indices.take(row_indices),
            len(paths),
            bins.bounds,
            [weights, weights * sample.residuals],
        )

    histograms = blocks.map(
        lambda block: np.concatenate([aggregate_block(block, *tree) for tree in trees])
    )
    return histograms.treeReduce(
        operator.add, 1 + (blocks.getNumPartitions() * len(trees) > 4 * FAN_IN)
    )


def _assign_partitions(
    frontier: Iterable[FrontierNode],
    spec: TreeSpec,
    partitions: list[tuple],
    partition_offset: int,
) -> list[FrontierNode]:
    """Bin-pack splittable nodes into partitions, appending each new one to `partitions` as (spec, root node IDs)."""
    assigned_nodes, remaining_capacity = [], 0
    for node in sorted(frontier, key=lambda node: node.rows):
        if spec.may_split(node.place(), node.rows):
            if node.rows > remaining_capacity:
                remaining_capacity, node_ids = PARCEL_ROWS, []
                partitions.append((spec, node_ids))
            node = node._replace(
                parcel=partition_offset + len(partitions) - 1, root=len(node_ids)
            )
            node_ids.append(node.place())
            remaining_capacity -= node.rows
        assigned_nodes.append(node)
    return assigned_nodes


def _grow_partition_subtrees(
    blocks: RDD,
    bins: Bins,
    trees: Sequence[tuple[TopTree, TreeSpec]],
    partitions: Sequence[tuple],
    partition_offset: int,
) -> DataFrame:
    """Shuffle each tree's sampled rows to their partitions and grow each partition's subtrees in one task."""

    def route_rows(block: Block) -> Iterator[tuple[int, tuple]]:
        (labels, keys), binned = block.residuals, block.lines(bins.bin_type)
        for top_tree, spec in trees:
            weights = spec.copies(keys)
            for partition_id, indices, roots, _ in top_tree.parcels(
                block, np.flatnonzero(weights)
            ):
                if partition_id >= 0:
                    yield partition_id - partition_offset, (
                        roots,
                        binned.take(indices, axis=0),
                        labels[indices],
                        weights[indices],
                    )

    def grow_subtrees(
        partition_idx: int, records: Iterable[tuple[int, tuple]]
    ) -> Iterator[tuple]:
        if columns := [
            np.concatenate(column) for column in zip(*(chunk for _, chunk in records))
        ]:
            spec, node_ids = partitions[partition_idx]
            yield partition_offset + partition_idx, *Subtrees.grow(
                spec, bins, np.array(node_ids), *columns
            ).packed()

    shuffled_rdd = blocks.flatMap(route_rows).partitionBy(len(partitions) or 1, int)
    return shuffled_rdd.mapPartitionsWithIndex(grow_subtrees).toDF(SUBTREE_SCHEMA)
