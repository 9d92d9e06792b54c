"""Fit and score boosting configurations that subsample rows or features, sharing data passes between them.

A boosting round uses the same seed, and therefore the same bins, in every configuration. Rows are read once for several
rounds and binned once per round, with one residual per configuration. A single distributed aggregation then finds the
splits for one level of all their trees.

Samples and trees match those of `boosting.boost`, except where floating-point rounding breaks a tie between splits or
determines whether a node's residuals are all equal. In MLlib, that depends on the order in which partition sums arrive.
Deeper than `SHALLOW_DEPTH`, features are sampled only for nodes that may be retained, so a tree with few leaves never
needs many nodes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import compress, groupby, islice, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmark import presets
from dwellmark.functions.statistics import r_squared
from dwellmark.models.binned import (
    NODES_PER_PASS,
    STORAGE_LEVEL,
    Bins,
    Block,
    Path,
    Split,
    build_value_blocks,
)
from dwellmark.models.boosting import (
    EXTRA_DEPTH,
    TREES_PER_CHECKPOINT,
    BestFirstTree,
    BoostedModel,
    apply_split,
    initial_depth,
    to_float32_threshold,
)
from dwellmark.models.draws import drawn_bins, drawn_features, row_lot
from dwellmark.models.settings import (
    HISTOGRAM_MEMORY_MB,
    SHALLOW_DEPTH,
    BoostingSettings,
)
from dwellmark.models.stored_trees import Tree
from dwellmark.session import run_concurrently
from dwellmark.sources.workspace import checkpointed

# Maximum histogram bins a task may hold at once. Each stores a row count, a residual sum and a sum of squares.
BINS_PER_PASS = HISTOGRAM_MEMORY_MB * 2**20 // 24

# A query is a node's path and candidate features. The result is its split and whether each child's residuals vary.
SplitQuery = tuple[Path, tuple[int, ...]]
SplitResult = tuple[Split, list[bool]] | None


class _SplitRequest(NamedTuple):
    """A batch of split queries for the tree whose residuals are at index `line` in each block."""

    line: int
    settings: BoostingSettings
    questions: Sequence[SplitQuery]


def fit_in_shared_rounds(
    train_df: DataFrame,
    features: Sequence[str],
    settings_batch: Sequence[BoostingSettings],
) -> list[BoostedModel]:
    """Fit one model per configuration on a materialized DataFrame with `label` and `values` columns."""
    label_mean, row_count = train_df.agg(F.avg("label"), F.count("*")).first()
    states = [_FitState(settings, features) for settings in settings_batch]
    rounds = range(max(settings.trees for settings in settings_batch))
    rows = train_df.select(
        "values", F.array(F.col("label") - label_mean).alias("residuals")
    )
    with ExitStack() as stack:
        for start in rounds[::TREES_PER_CHECKPOINT]:
            if start:
                residuals_df = _with_updated_residuals(
                    rows, [state.take_latest() for state in states], features, "values"
                )
                with stack.pop_all():
                    rows = stack.enter_context(checkpointed(residuals_df))
            _grow_rounds(
                rows, row_count, states, rounds[start : start + TREES_PER_CHECKPOINT]
            )
    return [
        BoostedModel(state.settings, features, label_mean, state.trees, state.gains)
        for state in states
    ]


def score_in_shared_rounds(
    train_df: DataFrame,
    validation_df: DataFrame,
    features: Sequence[str],
    settings_batch: Sequence[BoostingSettings],
) -> list[float | None]:
    """Fit each configuration on `train_df` and return its R-squared on `validation_df`.

    Both DataFrames must be materialized and have `label` and `values` columns.
    """
    models = fit_in_shared_rounds(train_df, features, settings_batch)
    rows = validation_df.select(
        "label", "values", F.array(F.col("label") - models[0].start).alias("residuals")
    )
    residuals_df = _with_updated_residuals(
        rows, [model.trees for model in models], features, "label"
    )
    scores = (
        r_squared(F.col("label"), F.col("label") - F.col("residuals")[i])
        for i in range(len(settings_batch))
    )
    return list(residuals_df.agg(*scores).first())


class _FitState:
    """Training state for one configuration.

    Trees not yet applied to the checkpointed residuals are also tracked in `latest`, for use by `Block.less`.
    """

    def __init__(self, settings: BoostingSettings, features: Sequence[str]):
        self.settings = settings
        self.features = features
        self.depth = initial_depth(settings)
        self.trees: list[Tree] = []
        self.latest: list[tuple[list[Path], np.ndarray]] = []
        self.gains = dict.fromkeys(features, 0.0)
        self.answers: dict[SplitQuery, SplitResult] = {}

    def take_latest(self) -> list[Tree]:
        """Return the pending trees and clear `latest`. The caller must apply them to the checkpointed residuals."""
        trees, self.latest = self.trees[len(self.trees) - len(self.latest) :], []
        return trees

    def add_tree(
        self, bins: Bins, sample_features: Callable[[float], Iterator[tuple[int, ...]]]
    ) -> Iterator[list[SplitQuery]]:
        """Grow one round's tree, yielding split queries whose results must be in `answers` before resuming."""
        while True:
            candidate = yield from self._grow(
                bins, sample_features(self.settings.feature_share)
            )
            if (
                not candidate.deepest_open_leaf
                == self.depth
                < self.settings.depth_limit()
            ):
                break
            self.depth = min(self.depth + EXTRA_DEPTH, self.settings.depth_limit())
        if candidate.splits:
            self.trees.append(
                candidate.tree(self.features, self.settings.learning_rate)
            )
            for name, gain in zip(self.trees[-1].split_feature, candidate.gains):
                self.gains[name] += gain
            steps = {step for leaf in candidate.leaves for step in leaf["path"]}
            threshold_steps = {
                step: (
                    step[0],
                    to_float32_threshold(bins.cuts[step[0]][step[1]]),
                    step[2],
                )
                for step in steps
            }
            paths = [
                tuple(map(threshold_steps.get, leaf["path"]))
                for leaf in candidate.leaves
            ]
            self.latest.append((paths, np.array(self.trees[-1].leaf_value)))
        self.answers.clear()

    def _grow(
        self, bins: Bins, feature_subsets: Iterator[tuple[int, ...]]
    ) -> Iterator[list[SplitQuery]]:
        """Expand nodes, sampling features in LIFO order, until no pending node can be among the best splits.

        Other nodes matter only because their children consume feature samples, so they are not aggregated if their
        children would consume none.
        """
        root = {"path": (), "impurityStats": {"rawCount": 0}}
        pending = [root]
        while True:
            candidate = BestFirstTree(root, self.settings)
            opened_ids = set(map(id, candidate.opened))
            if opened_ids.isdisjoint(map(id, pending)):
                return candidate
            pending = [
                node
                for node in pending
                if id(node) in opened_ids or len(node["path"]) < SHALLOW_DEPTH
            ]
            nodes_by_query, bin_budget, node = {}, BINS_PER_PASS, None
            while pending:
                feature_subset = next(feature_subsets)
                bin_budget -= bins.widths.take(feature_subset).sum()
                if node and bin_budget < 0:
                    break
                node = pending.pop()
                too_small = (
                    node is not root
                    and node["impurityStats"]["rawCount"]
                    < 2 * self.settings.min_leaf_rows
                )
                if not too_small and (
                    id(node) in opened_ids
                    or len(node["path"]) + 1 < min(self.depth, SHALLOW_DEPTH)
                ):
                    nodes_by_query[node["path"], feature_subset] = node
            if unresolved := [
                query for query in nodes_by_query if query not in self.answers
            ]:
                yield unresolved
            for query, node in nodes_by_query.items():
                if result := self.answers[query]:
                    children = compress(apply_split(node, result[0]), result[1])
                    pending.extend(
                        child for child in children if len(child["path"]) < self.depth
                    )


def _grow_rounds(
    rows: DataFrame, row_count: int, states: Sequence[_FitState], rounds: range
) -> None:
    """Run several boosting rounds from one cache of feature values, residuals and per-round random draws."""
    (split_bins,), seeds = {state.settings.split_bins for state in states}, [
        presets.SEED + round_no for round_no in rounds
    ]
    bins_by_round = run_concurrently(
        rows.sparkSession,
        [partial(drawn_bins, rows, row_count, split_bins, s) for s in seeds],
    )

    def stack_draws_and_residuals(batch: pa.RecordBatch) -> np.ndarray:
        return np.vstack(
            [
                batch[name].flatten().to_numpy().reshape(len(batch), -1).T
                for name in ("lots", "residuals")
            ]
        )

    def prepare_block(
        block: Block, round_idx: int, pending_trees: Sequence[Sequence]
    ) -> Block:
        draws, stored_residuals = np.split(block.residuals, [len(seeds)])
        model_residuals = np.broadcast_to(
            stored_residuals, (len(pending_trees), stored_residuals.shape[1])
        )
        updated = (
            block._replace(residuals=residuals).less(trees).residuals
            for residuals, trees in zip(model_residuals, pending_trees)
        )
        return block._replace(residuals=np.array([*updated, draws[round_idx]]))

    value_blocks = build_value_blocks(
        rows.withColumn("lots", F.array(*map(row_lot, seeds))),
        row_count,
        stack_draws_and_residuals,
    ).persist(STORAGE_LEVEL)
    try:
        for round_idx, bins in enumerate(bins_by_round):
            round_blocks = value_blocks.map(
                partial(
                    prepare_block,
                    round_idx=round_idx,
                    pending_trees=[state.latest.copy() for state in states],
                )
            )
            sample_features = partial(
                drawn_features, rows.sparkSession, len(bins.cuts), seed=seeds[round_idx]
            )
            _grow_round(
                bins.blocks(round_blocks),
                bins,
                sample_features,
                states,
                rounds[round_idx],
            )
    finally:
        value_blocks.unpersist()


def _grow_round(
    blocks: RDD,
    bins: Bins,
    sample_features: Callable,
    states: Sequence[_FitState],
    round_no: int,
) -> None:
    tree_builders = [
        state.add_tree(bins, sample_features) if round_no < state.settings.trees else ()
        for state in states
    ]
    requests_per_pass = max(BINS_PER_PASS // (NODES_PER_PASS * bins.bounds[-1]), 1)
    blocks.persist(STORAGE_LEVEL)
    try:
        for level in zip_longest(*tree_builders, fillvalue=()):
            requests = [
                _SplitRequest(
                    model_idx,
                    states[model_idx].settings,
                    queries[start : start + NODES_PER_PASS],
                )
                for model_idx, queries in enumerate(level)
                for start in range(0, len(queries), NODES_PER_PASS)
            ]
            for start in range(0, len(requests), requests_per_pass):
                for request_idx, results in _answers(
                    blocks, bins, requests[start : start + requests_per_pass]
                ):
                    model_idx, _, queries = requests[start + request_idx]
                    states[model_idx].answers.update(zip(queries, results))
    finally:
        blocks.unpersist()


def _answers(
    blocks: RDD, bins: Bins, requests: Sequence[_SplitRequest]
) -> list[tuple[int, list[SplitResult]]]:
    """Return (request index, split results) pairs.

    Histograms are merged and searched on the executors; only the splits are collected to the driver.
    """

    def build_histograms(block: Block) -> Iterator[np.ndarray]:
        *residuals, draws = block.residuals
        for (model_idx, settings), tree_requests in groupby(
            requests, lambda request: request[:2]
        ):
            query_batches = [request.questions for request in tree_requests]
            paths = [path for queries in query_batches for path, _ in queries]
            rows_by_node = iter(
                block.divided(paths, np.flatnonzero(draws < settings.row_share))
            )
            for queries in query_batches:
                rows = list(islice(rows_by_node, len(queries)))
                nodes = np.repeat(
                    np.arange(len(rows)), [len(node_rows) for node_rows in rows]
                )
                sample = block._replace(residuals=residuals[model_idx]).picked(
                    np.concatenate(rows)
                )
                yield sample.weighted_sums(
                    nodes,
                    len(rows),
                    bins.bounds,
                    [None, sample.residuals, sample.residuals**2],
                )

    def aggregate_partition(
        partition: Iterable[Block],
    ) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
        """Emit only the non-empty bins of candidate features, which keeps the shuffle small for small nodes."""
        totals = {}
        for block in partition:
            for request_idx, sums in enumerate(build_histograms(block)):
                totals[request_idx] = (
                    totals[request_idx] + sums if request_idx in totals else sums
                )
        for request_idx, sums in totals.items():
            feature_mask = np.zeros((len(sums), len(bins.cuts)), bool)
            np.put_along_axis(
                feature_mask,
                np.array(
                    [
                        feature_subset
                        for _, feature_subset in requests[request_idx].questions
                    ]
                ),
                True,
                axis=1,
            )
            cells = np.flatnonzero(
                (sums[:, 0] > 0) & feature_mask.repeat(bins.widths, axis=1)
            )
            yield request_idx, (
                cells.astype(np.int32),
                sums.swapaxes(0, 1).reshape(3, -1).take(cells, axis=1),
            )

    def find_split(
        sums: np.ndarray, feature_subset: Sequence[int], min_leaf_rows: int
    ) -> SplitResult:
        if not (split := bins.best_split(sums[:2], min_leaf_rows, feature_subset)):
            return None
        cumulative = sums[
            :, bins.bounds[split.feature] : bins.bounds[split.feature + 1]
        ].cumsum(axis=1)
        left_sums = cumulative[:, split.last_bin]
        counts, totals, squares = np.stack(
            [left_sums, cumulative[:, -1] - left_sums], axis=1
        )
        return (
            split,
            (
                np.abs(squares - totals * totals / counts) / counts
                >= np.finfo(float).eps
            ).tolist(),
        )

    def merge_and_find_splits(
        partials: Iterable[tuple[int, tuple[np.ndarray, np.ndarray]]],
    ) -> Iterator[tuple[int, list[SplitResult]]]:
        totals = {}
        for request_idx, (cells, sums) in partials:
            if request_idx not in totals:
                totals[request_idx] = np.zeros(
                    (3, len(requests[request_idx].questions), bins.bounds[-1])
                )
            for total, partial_sum in zip(totals[request_idx].reshape(3, -1), sums):
                np.add.at(total, cells, partial_sum)
        for request_idx, sums in totals.items():
            _, settings, queries = requests[request_idx]
            by_node = zip(sums.swapaxes(0, 1), queries)
            yield request_idx, [
                find_split(node_sums, feature_subset, settings.min_leaf_rows)
                for node_sums, (_, feature_subset) in by_node
            ]

    node_count = sum(len(request.questions) for request in requests)
    num_partitions = min(
        1 + node_count // (4 * NODES_PER_PASS), len(requests), blocks.getNumPartitions()
    )
    return (
        blocks.mapPartitions(aggregate_partition)
        .partitionBy(num_partitions)
        .mapPartitions(merge_and_find_splits)
        .collect()
    )


def _with_updated_residuals(
    rows: DataFrame,
    models: Sequence[Sequence[Tree]],
    features: Sequence[str],
    keep: str,
) -> DataFrame:
    """Subtract each model's predictions from `residuals`, returning only that column and the `keep` column."""
    update_residuals = _make_residual_updater(models, features)

    def update_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            residuals = pa.FixedSizeListArray.from_arrays(
                update_residuals(batch).T.ravel(), len(models)
            )
            yield pa.record_batch(
                {keep: batch[keep], "residuals": residuals.cast(pa.list_(pa.float64()))}
            )

    return rows.mapInArrow(
        update_batches, f"{keep} {dict(rows.dtypes)[keep]}, residuals array<double>"
    )


def _make_residual_updater(
    models: Sequence[Sequence[Tree]], features: Sequence[str]
) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Build an executor-side function that returns a batch's updated `residuals`, with shape (models, rows).

    Trees are traversed level by level because they may have a thousand splits. A single input residual is broadcast to
    all models.
    """
    feature_indices = {name: i for i, name in enumerate(features)}
    tree_arrays = [
        (
            model_idx,
            np.array([feature_indices[name] for name in names]),
            np.array(thresholds),
            np.ravel(children, "F"),
            np.array(leaves),
        )
        for model_idx, trees in enumerate(models)
        for names, thresholds, *children, leaves in trees
    ]
    model_count = len(models)

    def update_residuals(batch: pa.RecordBatch) -> np.ndarray:
        values = batch["values"].flatten().to_numpy()
        residuals = np.empty((model_count, len(batch)))
        residuals[:] = batch["residuals"].flatten().to_numpy().reshape(len(batch), -1).T
        for model_idx, feature, threshold, children, leaves in tree_arrays:
            rows = np.arange(len(batch))
            nodes = np.zeros(len(batch), np.intp)
            while len(rows):
                goes_right = values.take(
                    rows * len(feature_indices) + feature.take(nodes)
                ) > threshold.take(nodes)
                nodes = children.take(2 * nodes + goes_right)
                if (is_leaf := nodes < 0).any():
                    residuals[model_idx, rows[is_leaf]] -= leaves.take(
                        -nodes[is_leaf] - 1
                    )
                    rows, nodes = rows[~is_leaf], nodes[~is_leaf]
        return residuals

    return update_residuals
