"""Pre-binned training data for histogram-based boosting, so each tree level needs only one short aggregation.

Binned rows are cached in blocks across the cluster. Tasks build histograms of row counts and residual sums per node,
feature and bin. Spark merges them, and each node's best split is computed from its histogram alone.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dwellmark import presets
from dwellmark.sources.workspace import checkpointed

# Cut points are quantiles of a sample of about `split_bins**2` rows, or this many if that is larger.
MIN_QUANTILE_ROWS = 10_000

# A block is processed as a unit. Use one task per core, provided the rows per task stay within these limits.
BLOCK_ROWS = 130_000
MIN_TASK_ROWS = 50_000
MAX_TASK_ROWS = 2_000_000

# A task holds histograms for at most this many nodes. With more than `FAN_IN` tasks, they are reduced in two stages.
NODES_PER_PASS = 64
FAN_IN = 64

# Each pass subtracts the latest trees' predictions on the fly. After this many trees, the residuals are re-cached from
# the previous cache, or periodically from the labels, which keeps the lineage short without a checkpoint.
TREES_PER_CACHE = 4
TREES_PER_LINEAGE = 64
STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK

# Features with at most `BUNDLING_BIN_THRESHOLD` bins share one byte per row, as long as their observed combinations fit.
BUNDLING_BIN_THRESHOLD = 32
MAX_BUNDLE_CODES = 256

# Up to this many paths, every split is evaluated on all rows. Above it, partitioning the rows at each split is cheaper.
PATH_COUNT_THRESHOLD = 32

# Relative tolerance below which a difference between means or between gains is treated as floating-point noise.
NOISE_TOLERANCE = 1e-11

# One batch packed into a single row. Values are stored column by column, so indicator features compress very well.
PACKED_SCHEMA = "size long, width long, residuals binary, columns binary"

# One (feature, last bin on the left, whether to go right) tuple per split from the root to a node.
Path = tuple[tuple[int, int, bool], ...]


class FeatureBundle(NamedTuple):
    """Features aggregated together. `codes` holds one code per row, and `bins` maps each code to each feature's bin."""

    codes: np.ndarray
    features: list[int]
    bins: np.ndarray

    def joined(self, feature: int, column: np.ndarray) -> Self | None:
        """Return the bundle with `feature` added, given its bin per row, or None if that needs too many codes."""
        num_bins = int(column.max()) + 1
        pair_codes = (self.codes.astype(np.uint16) * num_bins + column).astype(np.intp)
        is_observed = np.zeros(self.bins.shape[1] * num_bins, bool)
        is_observed[pair_codes] = True
        old_codes, new_bins = np.divmod(np.flatnonzero(is_observed), num_bins)
        if len(new_bins) > MAX_BUNDLE_CODES:
            return None
        codes = (is_observed.cumsum() - 1).astype(np.uint8).take(pair_codes)
        return FeatureBundle(
            codes,
            [*self.features, feature],
            np.vstack([self.bins[:, old_codes], new_bins.astype(np.uint8)]),
        )

    def spread(
        self, code_sums: np.ndarray, histograms: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Expand per-code sums into per-bin sums for each feature, writing them to `histograms` in place."""
        widths = np.diff(bounds)[self.features]
        starts = widths.cumsum() - widths
        code_to_bin = np.zeros((self.bins.shape[1], widths.sum()))
        code_to_bin[np.arange(len(code_to_bin)), starts[:, None] + self.bins] = 1
        histograms[..., _histogram_indices(bounds, self.features)] = (
            code_sums[..., : len(code_to_bin)] @ code_to_bin
        )


class Block(NamedTuple):
    """Residuals and bins for a block of rows. High-cardinality features are stored in `alone`, the rest in `bundles`.

    Before binning, a block holds raw feature values, and its paths use thresholds instead of bin indices.
    """

    residuals: np.ndarray
    alone: dict[int, np.ndarray]
    bundles: list[FeatureBundle]

    @classmethod
    def of(cls, residuals: np.ndarray, bins: np.ndarray) -> Self:
        empty_bundle = FeatureBundle(
            np.zeros(bins.shape[1], np.uint8), [], np.zeros((0, 1), np.uint8)
        )
        unbundled, bundles = {}, []
        # Bundle the sparsest features first, since they add the fewest combinations.
        for feature, column in sorted(
            enumerate(bins), key=lambda item: np.count_nonzero(item[1])
        ):
            if (
                column.max() >= BUNDLING_BIN_THRESHOLD
                or column.min() < 0
                or ((int_column := column.astype(np.uint8)) != column).any()
            ):
                unbundled[feature] = column
            elif bundles and (
                extended_bundle := bundles[-1].joined(feature, int_column)
            ):
                bundles[-1] = extended_bundle
            else:
                bundles.append(empty_bundle.joined(feature, int_column))
        return cls(residuals, unbundled, bundles)

    def take(self, rows: np.ndarray) -> Self:
        """Select rows by index. The indices must be strictly ascending."""
        return self if len(rows) == len(self.residuals) else self.picked(rows)

    def picked(self, rows: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        unbundled = {feature: bins.take(rows) for feature, bins in self.alone.items()}
        bundles = [
            bundle._replace(codes=bundle.codes.take(rows)) for bundle in self.bundles
        ]
        return Block(self.residuals.take(rows), unbundled, bundles)

    def reached(self, paths: Sequence[Path]) -> np.ndarray:
        """Return each row's path index, or -1 if none matches. Paths must lead to non-nested nodes of one tree."""
        if len(paths) > PATH_COUNT_THRESHOLD:
            node_ids = np.full(self.residuals.shape[-1], -1, np.int32)
            for path_id, rows in enumerate(
                self.divided(paths, np.arange(len(node_ids)))
            ):
                node_ids[rows] = path_id
            return node_ids
        index_type = np.min_scalar_type(-2 * len(paths)).type

        def traverse(path_ids: Sequence[int], depth: int) -> np.ndarray:
            if not path_ids or len(paths[path_ids[0]]) == depth:
                return index_type(path_ids[0] if path_ids else -1)
            left, right = (
                traverse([i for i in path_ids if paths[i][depth][2] == side], depth + 1)
                for side in (0, 1)
            )
            return left + self._beyond(*paths[path_ids[0]][depth][:2]).view(np.int8) * (
                right - left
            )

        return np.broadcast_to(traverse(range(len(paths)), 0), self.residuals.shape[-1])

    def divided(self, paths: Sequence[Path], rows: np.ndarray) -> list[np.ndarray]:
        """Partition `rows` by the path they follow. Each split is evaluated only on the rows that reach it."""
        rows_by_path = [rows[:0]] * len(paths)
        stack = [(range(len(paths)), 0, rows)]
        while stack:
            path_ids, depth, rows = stack.pop()
            if not path_ids or not len(rows):
                continue
            if len(paths[path_ids[0]]) == depth:
                rows_by_path[path_ids[0]] = rows
                continue
            goes_right = self._beyond(*paths[path_ids[0]][depth][:2], rows)
            for side, mask in enumerate((~goes_right, goes_right)):
                stack.append(
                    (
                        [i for i in path_ids if paths[i][depth][2] == side],
                        depth + 1,
                        rows.compress(mask),
                    )
                )
        return rows_by_path

    def lines(self, bin_type: np.dtype) -> np.ndarray:
        """Return the bins of all features as a row-major (rows, features) matrix."""
        columns = dict(self.alone)
        for codes, features, bins in self.bundles:
            columns.update(zip(features, bins.take(codes, axis=1)))
        return np.array(
            [columns[feature] for feature in range(len(columns))], bin_type
        ).T.copy()

    def less(self, trees: Iterable[tuple[Sequence[Path], np.ndarray]]) -> Self:
        """Return a block with the predictions of `trees` subtracted from its residuals."""
        residuals = self.residuals.copy()
        for paths, values in trees:
            residuals -= values.take(self.reached(paths))
        return self._replace(residuals=residuals)

    def sums(
        self,
        paths: Sequence[Path],
        bounds: np.ndarray,
        trees: Iterable[tuple[Sequence[Path], np.ndarray]] = (),
    ) -> np.ndarray:
        """Build a histogram of row counts and residual sums per path, after subtracting the predictions of `trees`."""
        node_ids = self.reached(paths)
        rows = np.flatnonzero(node_ids >= 0)
        active_block = self.take(rows).less(trees)
        return active_block.weighted_sums(
            node_ids.take(rows), len(paths), bounds, [None, active_block.residuals]
        )

    def weighted_sums(
        self,
        node_ids: np.ndarray,
        node_count: int,
        bounds: np.ndarray,
        weights: Sequence[np.ndarray | None],
    ) -> np.ndarray:
        """Build a histogram per node and weight; a None weight counts rows. `bounds` holds each feature's bin offsets."""
        stride = max(MAX_BUNDLE_CODES, np.diff(bounds).max())
        node_offsets = node_ids.astype(np.intp) * stride
        histograms = np.zeros((len(weights), node_count, bounds[-1]))
        flat_idx = np.empty_like(node_offsets)

        def sum_by_code(codes: np.ndarray) -> np.ndarray:
            np.add(node_offsets, codes, out=flat_idx)
            sums = [
                np.bincount(flat_idx, weight, node_count * stride) for weight in weights
            ]
            return np.reshape(sums, (len(weights), node_count, stride))

        for feature, bins in self.alone.items():
            start, end = bounds[feature : feature + 2]
            histograms[..., start:end] = sum_by_code(bins)[..., : end - start]
        for bundle in self.bundles:
            bundle.spread(sum_by_code(bundle.codes), histograms, bounds)
        return histograms.swapaxes(0, 1)

    def _beyond(
        self, feature: int, last_bin: int, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        if feature in self.alone:
            return self.alone[feature][rows] > last_bin
        codes, features, bins = next(
            bundle for bundle in self.bundles if feature in bundle.features
        )
        return (bins[features.index(feature)] > last_bin).take(codes[rows])


class Split(NamedTuple):
    """A node's best split, with its reduction in squared error and each child's row count and mean residual."""

    feature: int
    last_bin: int
    threshold: float
    gain: float
    rows: tuple[float, float]
    means: tuple[float, float]


class Bins:
    """Per-feature bins defined by the cut points `cuts`. `bounds` holds each feature's offsets in a node's histogram."""

    def __init__(self, cuts: Sequence[np.ndarray]):
        self.cuts = cuts
        self.widths = np.array([len(points) + 1 for points in cuts])
        self.bounds, self.bin_type = np.cumsum([0, *self.widths]), np.min_scalar_type(
            self.widths.max()
        )

    def blocks(self, values: RDD) -> RDD:
        """Bin the blocks returned by `build_value_blocks`. Bundles are binned per code rather than per row."""
        cuts, bin_type = self.cuts, self.bin_type

        def bin_column(feature: int, column: np.ndarray) -> np.ndarray:
            return cuts[feature].searchsorted(column).astype(bin_type)

        def bin_block(block: Block) -> Block:
            unbundled = {
                feature: bin_column(feature, column)
                for feature, column in block.alone.items()
            }
            bundles = [
                bundle._replace(
                    bins=np.array([*map(bin_column, bundle.features, bundle.bins)])
                )
                for bundle in block.bundles
            ]
            return Block(block.residuals, unbundled, bundles)

        return values.map(bin_block)

    def best_split(
        self,
        histogram: np.ndarray,
        min_leaf_rows: int,
        feature_subset: Sequence[int] | None = None,
    ) -> Split | None:
        """Return the split that most reduces a node's squared error, if any. Ties go to the first candidate.

        If `feature_subset` is given, only those features are evaluated, in order, and the others' bins may be left at 0.
        """
        features = np.repeat(np.arange(len(self.cuts)), self.widths)
        totals = np.add.reduceat(histogram, self.bounds[:-1], axis=1)
        increments = histogram.copy()
        increments[:, self.bounds[1:-1]] -= totals[:, :-1]
        left_sums = increments.cumsum(axis=1)
        counts, residual_sums = np.stack(
            [left_sums, totals[:, features] - left_sums], axis=1
        )
        candidate_idx = (
            np.arange(len(features))
            if feature_subset is None
            else _histogram_indices(self.bounds, feature_subset)
        )
        valid_idx = candidate_idx[counts.min(axis=0)[candidate_idx] >= min_leaf_rows]
        counts, means = (
            counts[:, valid_idx],
            residual_sums[:, valid_idx] / counts[:, valid_idx],
        )
        mean_diffs = np.abs(means[0] - means[1])
        row_count = totals[0].max()
        gains = (
            counts.prod(axis=0)
            / row_count
            * mean_diffs**2
            * (mean_diffs > NOISE_TOLERANCE * np.abs(means).max(axis=0))
        )
        if gains.max(initial=0) <= row_count * np.finfo(float).eps:
            return None
        best = np.argmax(gains >= gains.max() * (1 - NOISE_TOLERANCE))
        feature = int(features[valid_idx[best]])
        last_bin = int(valid_idx[best] - self.bounds[feature])
        child_stats = (tuple(values[:, best].tolist()) for values in (counts, means))
        return Split(
            feature,
            last_bin,
            float(self.cuts[feature][last_bin]),
            float(gains[best]),
            *child_stats,
        )


class BinnedRows:
    """Context manager that bins the blocks from `build_value_blocks` and caches them with their labels until exit."""

    def __init__(self, values: RDD, bins: Bins):
        self.bins = bins
        self._labelled = self._cached = bins.blocks(values).persist(STORAGE_LEVEL)
        self._stale = None
        self._trees = []
        self._trees_cached = 0

    def sums(self, paths: Sequence[Path]) -> Iterator[np.ndarray]:
        """Yield a histogram of row counts and residual sums for the node at the end of each path."""
        pending_trees = self._trees[self._trees_cached :]
        reduce_depth = 1 + (self._cached.getNumPartitions() > FAN_IN)
        for start in range(0, len(paths), NODES_PER_PASS):
            path_batch = paths[start : start + NODES_PER_PASS]
            build_histograms = partial(
                Block.sums,
                paths=path_batch,
                bounds=self.bins.bounds,
                trees=pending_trees,
            )
            histograms = self._cached.map(build_histograms).treeReduce(
                operator.add, reduce_depth
            )
            self._release_stale()
            yield from histograms

    def subtract(self, paths: Sequence[Path], values: Sequence[float]) -> None:
        """Subtract a tree's predictions from the residuals, given its leaf paths and leaf values."""
        self._trees.append((paths, np.array(values)))
        if len(self._trees) % TREES_PER_CACHE == 0:
            extend_lineage = len(self._trees) % TREES_PER_LINEAGE
            base_rdd, num_applied = (
                (self._cached, self._trees_cached)
                if extend_lineage
                else (self._labelled, 0)
            )
            updated_rdd = base_rdd.map(
                partial(Block.less, trees=self._trees[num_applied:])
            ).persist(STORAGE_LEVEL)
            self._stale, self._cached, self._trees_cached = (
                self._cached,
                updated_rdd,
                len(self._trees),
            )

    def _release_stale(self) -> None:
        if self._stale not in (None, self._labelled):
            self._stale.unpersist()
        self._stale = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._release_stale()
        self._cached.unpersist()
        self._labelled.unpersist()


@contextmanager
def binned_rows(
    rows: DataFrame, row_count: int, split_bins: int
) -> Iterator[BinnedRows]:
    """Bin a DataFrame of `row_count` rows with `row_id`, `label` and feature `values`, cached until the context exits.

    Feature values are computed once and checkpointed in packed form, along with the sample used for the cut points.
    """

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sample = batch["values"].filter(batch["sampled"])
            packed_sample = pa.ListArray.from_arrays([0, len(sample)], sample)
            yield pa.record_batch(
                _pack_batch(batch, batch["label"].to_numpy())
                | {"sample": packed_sample}
            )

    flagged_df = rows.select(
        "label", "values", _is_sampled(row_count, split_bins).alias("sampled")
    )
    with checkpointed(
        flagged_df.mapInArrow(
            pack_batches, f"{PACKED_SCHEMA}, sample array<array<float>>"
        )
    ) as packed_df:
        bins = Bins(
            compute_cut_points(
                packed_df.select(F.explode("sample").alias("values")), split_bins
            )
        )
        values = (
            packed_df.drop("sample")
            .repartition(_task_count(rows, row_count))
            .rdd.mapPartitions(_unpack_blocks)
        )
        with BinnedRows(values, bins) as binned:
            yield binned


def build_value_blocks(
    rows: DataFrame,
    row_count: int,
    compute_residuals: Callable[[pa.RecordBatch], np.ndarray],
) -> RDD:
    """Convert rows to blocks of float32 `values`. `compute_residuals` returns one or more residual vectors per batch."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(_pack_batch(batch, compute_residuals(batch)))
            for batch in batches
            if len(batch)
        )

    return (
        rows.coalesce(_task_count(rows, row_count))
        .mapInArrow(pack_batches, PACKED_SCHEMA)
        .rdd.mapPartitions(_unpack_blocks)
    )


def quantile_sample_size(split_bins: int) -> int:
    """Return the target number of rows to sample for computing cut points."""
    return max(split_bins**2, MIN_QUANTILE_ROWS)


def fit_bins_from_sample(rows: DataFrame, row_count: int, split_bins: int) -> Bins:
    """Fit bins on a deterministic sample of the `row_count` rows, selected by hashing `row_id` and `values`."""
    return Bins(
        compute_cut_points(rows.where(_is_sampled(row_count, split_bins)), split_bins)
    )


def compute_cut_points(
    sample_df: DataFrame, split_bins: int, expected_rows: float | None = None
) -> list[np.ndarray]:
    """Compute per-feature thresholds that divide `values` into at most `split_bins` roughly equal-frequency bins.

    If `expected_rows` is given, it is used as the total count, and zeros are counted as that total minus the nonzeros.
    """

    def compute_feature_cuts(value_counts: pa.Table) -> pa.Table:
        count_by_value = dict(
            zip(value_counts["value"].to_pylist(), value_counts["count"].to_pylist())
        )
        total = expected_rows or sum(count_by_value.values())
        count_by_value.pop(0.0, None)
        if round(zero_count := total - sum(count_by_value.values())) > 0:
            count_by_value[0.0] = zero_count
        values, counts = np.array(sorted(count_by_value.items()), float).T
        cut_idx = range(len(values) - 1)
        if len(values) > split_bins:
            stride = target = total / split_bins
            cut_idx, cumulative_counts = [], counts.cumsum().tolist()
            for i in range(len(values) - 1):
                if abs(cumulative_counts[i] - target) < abs(
                    cumulative_counts[i + 1] - target
                ):
                    cut_idx.append(i)
                    target += stride
        points = pa.array(
            [[(values[i] + values[i + 1]) / 2 for i in cut_idx]], pa.list_(pa.float64())
        )
        return pa.table({"feature": value_counts["feature"][:1], "points": points})

    value_counts_df = (
        sample_df.select(F.posexplode("values").alias("feature", "value"))
        .groupBy("feature", "value")
        .count()
    )
    feature_cuts = (
        value_counts_df.groupBy("feature")
        .applyInArrow(compute_feature_cuts, "feature int, points array<double>")
        .collect()
    )
    return [np.array(points, float) for _, points in sorted(feature_cuts)]


def _histogram_indices(bounds: np.ndarray, features: Sequence[int]) -> np.ndarray:
    """Return the indices of the given features' bins in a node's histogram."""
    widths = np.diff(bounds).take(features)
    return np.repeat(
        bounds.take(features) - (widths.cumsum() - widths), widths
    ) + np.arange(widths.sum())


def _is_sampled(row_count: int, split_bins: int) -> Column:
    return F.pmod(
        F.xxhash64("row_id", "values", F.lit(presets.SEED)), F.lit(row_count)
    ) < quantile_sample_size(split_bins)


def _task_count(rows: DataFrame, row_count: int) -> int:
    target_parallelism = min(
        math.ceil(row_count / MIN_TASK_ROWS),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return max(math.ceil(row_count / MAX_TASK_ROWS), target_parallelism, 1)


def _pack_batch(batch: pa.RecordBatch, residuals: np.ndarray) -> dict[str, list]:
    """Serialize a batch's feature `values` and residuals into the columns of `PACKED_SCHEMA`."""
    columns = (
        batch["values"]
        .flatten()
        .to_numpy()
        .reshape(len(batch), -1)
        .T.astype(np.float32, order="C")
    )
    if not np.isfinite(columns).all():
        raise ValueError(
            "Trees cannot be fitted to features with missing or infinite values"
        )
    compressed = pa.compress(columns, "lz4", asbytes=True)
    return {
        "size": [len(batch)],
        "width": [len(columns)],
        "residuals": [residuals.tobytes()],
        "columns": [compressed],
    }


def _unpack_blocks(packed: Iterable[Row]) -> Iterator[Block]:
    residuals, values = [], []
    for batch in packed:
        batch_residuals = np.frombuffer(batch.residuals).reshape(-1, batch.size)
        residuals.append(
            batch_residuals if len(batch_residuals) > 1 else batch_residuals[0]
        )
        columns = pa.decompress(
            batch.columns, batch.width * batch.size * np.float32().nbytes, "lz4"
        )
        values.append(
            np.frombuffer(columns, np.float32).reshape(batch.width, batch.size)
        )
        if sum(chunk.shape[1] for chunk in values) >= BLOCK_ROWS:
            yield Block.of(np.hstack(residuals), np.hstack(values))
            residuals, values = [], []
    if values:
        yield Block.of(np.hstack(residuals), np.hstack(values))
