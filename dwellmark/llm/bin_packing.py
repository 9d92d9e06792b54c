"""Best-fit-decreasing bin packing over a histogram of sizes, so that equal-sized items are placed in bulk."""

from __future__ import annotations

import random
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

# (remaining capacity, bin id)
Bin = tuple[int, int]


@dataclass(slots=True)
class _Node:
    key: Bin
    priority: float
    left: _Node | None = None
    right: _Node | None = None


class OpenBins:
    """Open bins ordered by remaining capacity in a treap (a binary search tree balanced by random priorities)."""

    def __init__(self):
        self._root = None
        self._priorities = random.Random(0)

    def add(self, remaining: int, bin_id: int) -> None:
        smaller, larger = _split(self._root, (remaining, bin_id))
        self._root = _join(
            _join(smaller, _Node((remaining, bin_id), self._priorities.random())),
            larger,
        )

    def take_tightest(self, size: int) -> Bin | None:
        """Remove and return the best-fit bin for `size`, or None if no bin fits. Ties go to the lowest bin id."""
        smaller, candidates = _split(self._root, (size, 0))
        best = candidates
        while best and best.left:
            best = best.left
        if best:
            remaining, bin_id = best.key
            _, candidates = _split(candidates, (remaining, bin_id + 1))
        self._root = _join(smaller, candidates)
        return best and best.key


def _split(node: _Node | None, key: Bin) -> tuple[_Node | None, _Node | None]:
    """Split a treap into one with the keys below `key` and one with the rest."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _join(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _join(left.right, right)
        return left
    right.left = _join(left, right.left)
    return right


def best_fit(
    sizes: Sequence[int], counts: Sequence[int], capacity: int
) -> Iterator[tuple[int, int, int]]:
    """Pack `counts[i]` items of each of the descending `sizes`, yielding (i, number of items placed, bin id).

    The best-fit bin remains the best fit until it runs out of space, so it is filled with equal-sized items in one
    step. An item larger than `capacity` gets its own bin.
    """
    bins, n_bins = OpenBins(), 0
    for i, (size, count) in enumerate(zip(sizes, counts)):
        while count:
            remaining, bin_id = bins.take_tightest(size) or (capacity, n_bins)
            n_bins = max(n_bins, bin_id + 1)
            n_placed = max(min(count, remaining // size), 1)
            if remaining > n_placed * size:
                bins.add(remaining - n_placed * size, bin_id)
            count -= n_placed
            yield i, n_placed, bin_id


def find_min_capacity(
    sizes: Sequence[int], counts: Sequence[int], max_bins: int
) -> int:
    """Find a capacity at which `best_fit` uses at most `max_bins` bins, searching up from the average load per bin."""
    load = sum(size * count for size, count in zip(sizes, counts))
    n_bins = max_bins
    for size, count in zip(sizes, counts):
        if size * n_bins <= load or count >= n_bins:
            break
        load, n_bins = load - size * count, n_bins - count

    def is_feasible(capacity: int) -> bool:
        return all(
            bin_id < max_bins for _, _, bin_id in best_fit(sizes, counts, capacity)
        )

    lower_bound = max(-(-load // n_bins), 1)
    margin = 0
    while not is_feasible(lower_bound + margin):
        margin = 4 * margin + 1
    return lower_bound + bisect_left(
        range(lower_bound, lower_bound + margin), True, key=is_feasible
    )
