"""Executor-side deep forest training: sample rows and features, and grow the subtrees of small nodes locally.

Sampling hashes the seed, the tree and the row or node, so it does not depend on where or when a node is grown. Nodes
are identified by their heap position: the root is 1, and the children of p are 2p and 2p + 1.
"""

from __future__ import annotations

import math
from typing import NamedTuple, Self

import numpy as np

from dwellmark import presets
from dwellmark.models.binned import Bins

# Probability that a row appears at most 0, 1, 2, ... times in a bootstrap sample.
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])

# Gains come from cumulative sums over a whole level. Treat gains within this relative tolerance as tied and choose
# the first.
TIE_TOLERANCE = 1e-9


class TreeSpec(NamedTuple):
    """Training parameters for one tree in a forest. Each split considers `split_features` candidate features."""

    tree_no: int
    max_depth: int
    min_leaf_rows: int
    split_features: int
    bootstrap: bool

    def copies(self, row_keys: np.ndarray) -> np.ndarray:
        """Return the number of times each row appears in the tree's sample."""
        if not self.bootstrap:
            return np.ones(len(row_keys), np.uint8)
        return POISSON_CDF.searchsorted(self._lots(row_keys) / 2.0**64).astype(np.uint8)

    def may_split(self, node_ids: np.ndarray, row_counts: np.ndarray) -> np.ndarray:
        """Return a mask of nodes that are shallow enough and have enough rows to split."""
        return (node_ids < 2**self.max_depth) & (row_counts >= 2 * self.min_leaf_rows)

    def tried(self, node_ids: np.ndarray, feature_count: int) -> np.ndarray:
        """Return a (nodes, features) mask of the candidate features sampled for each node."""
        hashes = _splitmix64(
            self._lots(node_ids)[:, None] + np.arange(feature_count, dtype=np.uint64)
        )
        return (
            hashes
            <= np.partition(hashes, self.split_features - 1)[
                :, [self.split_features - 1]
            ]
        )

    def _lots(self, keys: np.ndarray) -> np.ndarray:
        return _splitmix64(
            keys.astype(np.uint64)
            + _splitmix64(np.array([(presets.SEED << 32) + self.tree_no], np.uint64))
        )


class Subtrees(NamedTuple):
    """Nodes in breadth-first order. `left` is the left child's index, or -1 for a leaf; the right child follows it."""

    feature: np.ndarray
    last_bin: np.ndarray
    left: np.ndarray
    mean: np.ndarray

    @classmethod
    def grow(
        cls,
        spec: TreeSpec,
        bins: Bins,
        node_ids: np.ndarray,
        roots: np.ndarray,
        binned: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> Self:
        """Grow the full subtrees rooted at `node_ids`. Each row has a root index, binned features, label and weight.

        Only non-empty bins are visited, so the cost of a level depends on its row count rather than its node count.
        """
        feature_count = len(bins.cuts)
        total_bins = bins.bounds[-1]
        nodes = roots.astype(np.intp)
        sample_weights = sample_weights.astype(float)
        active_rows = np.arange(len(roots))
        # Skip each feature's first bin, which is never right of a split. This drops most flag and indicator values.
        row_idx, feature_idx = np.divmod(np.flatnonzero(binned > 0), feature_count)
        bin_idx = bins.bounds.take(feature_idx) + binned[row_idx, feature_idx]
        levels, node_count = [], 0
        while len(node_ids):
            row_counts = np.bincount(nodes[active_rows], sample_weights[active_rows])
            means = (
                np.bincount(
                    nodes[active_rows],
                    sample_weights[active_rows] * labels[active_rows],
                )
                / row_counts
            )
            splittable = np.flatnonzero(spec.may_split(node_ids, row_counts))
            # The extra mask row is a sentinel for samples that have reached a leaf, whose node index is -1.
            feature_mask = np.zeros((len(node_ids) + 1, feature_count), bool)
            feature_mask[splittable] = spec.tried(node_ids[splittable], feature_count)
            selected = np.flatnonzero(
                feature_mask.take((nodes * feature_count).take(row_idx) + feature_idx)
            )
            selected_rows = row_idx.take(selected)
            weights = (sample_weights, sample_weights * (labels - means.take(nodes)))
            sums = _aggregate_nonempty_cells(
                (nodes * total_bins).take(selected_rows) + bin_idx.take(selected),
                len(node_ids) * total_bins,
                selected_rows,
                weights,
            )
            split_nodes, *best_splits = _find_best_splits(
                *sums, row_counts, bins, spec.min_leaf_rows
            )

            feature, last_bin, left = np.full((3, len(node_ids)), -1, np.int32)
            feature[split_nodes], last_bin[split_nodes], left[split_nodes] = (
                *best_splits,
                2 * np.arange(len(split_nodes)),
            )
            node_count += len(node_ids)
            levels.append(
                (feature, last_bin, np.where(left < 0, left, left + node_count), means)
            )
            node_ids = (2 * node_ids[split_nodes, None] + [0, 1]).ravel()
            active_rows = active_rows[left.take(nodes[active_rows]) >= 0]
            parents = nodes[active_rows]
            nodes = np.full_like(nodes, -1)
            nodes[active_rows] = left[parents] + (
                binned[active_rows, feature[parents]] > last_bin[parents]
            )
            if 2 * np.count_nonzero(is_active := (nodes >= 0).take(row_idx)) < len(
                row_idx
            ):
                row_idx = row_idx[is_active]
                feature_idx = feature_idx[is_active]
                bin_idx = bin_idx[is_active]
        return cls(*map(np.concatenate, zip(*levels)))

    def estimates(self, roots: np.ndarray, binned: np.ndarray) -> np.ndarray:
        """Return the mean of the leaf that each row reaches from its root."""
        nodes = roots.astype(np.intp)
        rows = np.arange(len(roots))
        while len(rows := rows[self.left[nodes[rows]] >= 0]):
            parents = nodes[rows]
            nodes[rows] = self.left[parents] + (
                binned[rows, self.feature[parents]] > self.last_bin[parents]
            )
        return self.mean[nodes]

    def packed(self) -> list[bytes]:
        return [array.tobytes() for array in self]

    @classmethod
    def unpacked(cls, *buffers: bytes) -> Self:
        return cls(*map(np.frombuffer, buffers, (np.int32, np.int32, np.int32, float)))


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each value."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ values >> np.uint64(shift)) * np.uint64(factor)
    return values ^ values >> np.uint64(31)


def _aggregate_nonempty_cells(
    cells: np.ndarray,
    cell_count: int,
    row_idx: np.ndarray,
    weights: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, ...]:
    """Return the sorted non-empty cells and their summed row weights. Sparse histograms use sort-based aggregation."""
    if cell_count <= 2 * len(cells):
        sums = [np.bincount(cells, weight.take(row_idx)) for weight in weights]
        nonempty = np.flatnonzero(sums[0] > 0)
        return nonempty, *(totals.take(nonempty) for totals in sums)
    row_bits = len(weights[0]).bit_length()
    sorted_keys = np.sort(cells << row_bits | row_idx)
    cells, row_idx = sorted_keys >> row_bits, sorted_keys & (2**row_bits - 1)
    is_first = np.diff(cells, prepend=-1) > 0
    group_ids = is_first.cumsum() - 1
    return cells[is_first], *(
        np.bincount(group_ids, weight.take(row_idx)) for weight in weights
    )


def _find_best_splits(
    cells: np.ndarray,
    counts: np.ndarray,
    residuals: np.ndarray,
    row_counts: np.ndarray,
    bins: Bins,
    min_leaf_rows: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes with positive gain, along with the feature and last left bin of each node's best split.

    `residuals` holds the per-cell sums of deviations from the node mean.
    """
    nodes = cells // bins.bounds[-1]
    bin_idx = cells - nodes * bins.bounds[-1]
    features = np.repeat(np.arange(len(bins.cuts)), bins.widths).take(bin_idx)
    is_first = np.diff(nodes * len(bins.cuts) + features, prepend=-1) > 0
    group_offsets = np.append(np.flatnonzero(is_first), len(cells))

    def compute_suffix_sums(sums: np.ndarray) -> np.ndarray:
        cumulative = sums.cumsum()
        return (
            np.repeat(cumulative.take(group_offsets[1:] - 1), np.diff(group_offsets))
            - cumulative
            + sums
        )

    right_counts = compute_suffix_sums(counts)
    total_counts = row_counts.take(nodes)
    candidates = np.flatnonzero(
        (right_counts >= min_leaf_rows) & (total_counts - right_counts >= min_leaf_rows)
    )
    nodes = nodes.take(candidates)
    right_counts = right_counts.take(candidates)
    total_counts = total_counts.take(candidates)
    gains = compute_suffix_sums(residuals).take(candidates) ** 2 / (
        right_counts * (total_counts - right_counts)
    )
    max_gains = np.full(len(row_counts), np.finfo(float).eps)
    np.maximum.at(max_gains, nodes, gains)
    tied = np.flatnonzero(gains >= max_gains.take(nodes) * (1 - TIE_TOLERANCE))
    first = tied[np.diff(nodes[tied], prepend=-1) > 0]
    best = candidates[first]
    return (
        nodes[first],
        features[best],
        np.where(is_first[best], 0, bin_idx[best - 1] - bins.bounds[features[best]]),
    )
