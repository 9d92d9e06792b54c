"""Candidate passage verification: find the spans of a text that are near-duplicates of spans in a source text."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from dwellmark.llm.batches import sizes_to_offsets, stable_argsort
from dwellmark.llm.words import Words, rolling_hashes, permute_hashes

PASSAGE_SCHEMA = (
    "doc_id long, text_hash long, source_doc_id long, start_byte long, end_byte long, "
    "source_start_byte long, source_end_byte long, n_words long, similarity double"
)


class Match(NamedTuple):
    """A target range aligned with a source range, and the number of items matched between them."""

    start: int
    stop: int
    source_start: int
    source_stop: int
    shared: int

    @property
    def similarity(self) -> float:
        """The Jaccard similarity of the two ranges, or a lower bound if equal items were left unmatched."""
        return self.shared / (
            self.stop - self.start + self.source_stop - self.source_start - self.shared
        )


class RegionBatch:
    """The target or source regions of a candidate batch: their words, indexed batch-wide, and their byte offsets."""

    def __init__(self, texts: pa.Array, offsets: pa.Array):
        self.words = Words(texts)
        self.offsets = offsets.to_numpy()
        self.hashes = self.words.hashes()

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle start indices and a key per word position. Equal shingles within a candidate share a key."""
        starts = self.words.run_starts(size)
        keys = np.zeros(len(self.hashes), np.uint64)
        candidate_salts = permute_hashes(
            np.arange(len(self.offsets), dtype=np.uint64), seed=0
        )
        keys[starts] = (
            rolling_hashes(self.hashes, size)[starts]
            + candidate_salts[self.words.docs[starts]]
        )
        return starts, keys

    def spans(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to start and end byte offsets within their documents."""
        offsets = self.offsets[self.words.docs[starts]]
        return offsets + self.words.starts[starts], offsets + self.words.ends[stops - 1]


def find_matching_runs(
    target: RegionBatch, source: RegionBatch, shingle_size: int
) -> np.ndarray:
    """Group the shingles a region shares with its source into contiguous runs, returned as rows of `Match` fields.

    A shingle that occurs more than once in the source reuses the shift of the nearest unambiguous shingle before or
    after it where possible. Otherwise its occurrences are matched round-robin.
    """
    (starts, keys), (source_starts, source_keys) = target.shingles(
        shingle_size
    ), source.shingles(shingle_size)
    codes, uniques = pd.factorize(
        np.concatenate([source_keys[source_starts], keys[starts]])
    )
    source_codes, codes = np.split(codes, [len(source_starts)])
    counts = np.bincount(source_codes, minlength=len(uniques))
    starts = starts[counts[codes] > 0]
    codes = codes[counts[codes] > 0]
    rows = target.words.docs[starts]

    ambiguous = np.flatnonzero(counts[codes] > 1)
    anchors = np.flatnonzero(counts[codes] == 1)
    slots = sizes_to_offsets(counts)[codes]
    slots[ambiguous] += (
        pd.Series(ambiguous).groupby(codes[ambiguous]).cumcount().to_numpy()
        % counts[codes[ambiguous]]
    )
    shifts = source_starts[stable_argsort(source_codes)[slots]] - starts
    for side in (0, -1) if len(anchors) else ():
        nearest = anchors.take(np.searchsorted(anchors, ambiguous) + side, mode="clip")
        positions = starts[ambiguous] + shifts[nearest]
        is_aligned = (
            (rows[nearest] == rows[ambiguous])
            & (positions >= 0)
            & (positions < len(source_keys))
        )
        is_aligned &= (
            source_keys.take(positions, mode="clip") == keys[starts[ambiguous]]
        )
        shifts[ambiguous[is_aligned]] = shifts[nearest[is_aligned]]

    continues_run = (
        (np.diff(starts) == 1) & (np.diff(shifts) == 0) & (np.diff(rows) == 0)
    )
    heads = np.flatnonzero(np.concatenate([[True], ~continues_run])[: len(starts)])
    target_pos = starts[heads]
    source_pos = starts[heads] + shifts[heads]
    lengths = np.diff(heads, append=len(starts))
    return np.column_stack(
        [target_pos, target_pos + lengths, source_pos, source_pos + lengths, lengths]
    )


def find_similar_spans(
    runs: Sequence[Match], min_length: int, threshold: float
) -> Iterator[Match]:
    """Yield the longest spans of runs with at least `min_length` items and `threshold` similarity, left to right.

    A span never crosses a gap larger than half of `min_length`, so a long duplicate cannot absorb unrelated text.
    """
    weight = 1 + 1 / threshold
    gaps = [
        (curr.start - prev.stop, curr.source_start - prev.source_stop)
        for prev, curr in pairwise(runs)
    ]
    breaks = [
        i for i, gap in enumerate(gaps, 1) if min(gap) < 0 or 2 * max(gap) > min_length
    ]
    for first, end in pairwise([0, *breaks, len(runs)]):
        chain = runs[first:end]
        if chain[-1].stop - chain[0].start < min_length:
            continue
        cum_shared = [0, *accumulate(run.shared for run in chain)]
        # A span meets the threshold if and only if its end score is at least its start score.
        start_scores = [
            weight * total - run.start - run.source_start
            for run, total in zip(chain, cum_shared)
        ]
        end_scores = [
            weight * total - run.stop - run.source_stop
            for run, total in zip(chain, cum_shared[1:])
        ]
        neg_suffix_max = [-score for score in accumulate(reversed(end_scores), max)][
            ::-1
        ]
        left = 0
        while left < len(chain):
            right = max(
                bisect_right(neg_suffix_max, 1e-6 - start_scores[left]) - 1, left
            )
            head = chain[left]
            tail = chain[right]
            shared = cum_shared[right + 1] - cum_shared[left]
            if tail.stop - head.start >= min_length:
                yield Match(
                    head.start, tail.stop, head.source_start, tail.source_stop, shared
                )
                left = right
            left += 1


def find_reordered_spans(
    runs: Sequence[Match],
    keys: np.ndarray,
    source_keys: np.ndarray,
    min_length: int,
    threshold: float,
) -> Iterator[Match]:
    """Like `find_similar_spans`, but use the order-independent Jaccard similarity of the items' `keys`."""
    for group in _group_nearby_runs(runs, min_length):
        starts, stops, source_starts, source_stops, _ = np.array(group).T
        base, source_base = starts[0], source_starts.min()
        target = keys[base : stops[-1]]
        source = source_keys[source_base : source_stops.max()]
        codes, uniques = pd.factorize(np.concatenate([source, target]))
        source, target = np.split(codes, [len(source)])
        cum_hits = sizes_to_offsets(target <= source.max())
        left = 0
        while left < len(group) and stops[-1] - starts[left] >= min_length:
            start, ends = starts[left], stops[left:]
            lows = np.minimum.accumulate(source_starts[left:])
            highs = np.maximum.accumulate(source_stops[left:])
            # Prune spans using an upper bound on the overlap. Each exact count also bounds the shorter spans.
            bound = np.minimum(
                cum_hits[ends - base] - cum_hits[start - base], highs - lows
            ) * (ends - start >= min_length)
            while len(
                candidates := np.flatnonzero(
                    Match(start, ends, lows, highs, bound).similarity >= threshold
                )
            ):
                last = candidates[-1]
                span = target[start - base : ends[last] - base]
                source_span = source[
                    lows[last] - source_base : highs[last] - source_base
                ]
                shared = np.minimum(
                    *(
                        np.bincount(side, minlength=len(uniques))
                        for side in (span, source_span)
                    )
                ).sum()
                if (
                    match := Match(start, ends[last], lows[last], highs[last], shared)
                ).similarity >= threshold:
                    yield match
                    left += last
                    break
                bound[: last + 1] = np.minimum(bound[: last + 1], shared)
            left += 1


def _group_nearby_runs(runs: Sequence[Match], min_length: int) -> Iterator[list[Match]]:
    """Yield groups of runs spanning at least `min_length` items, with no gap over half of that in either sequence."""

    def split_at_gaps(
        group: Sequence[Match], get_span: Callable[[Match], tuple[int, int]]
    ) -> list[list[Match]]:
        ordered = sorted(group, key=get_span)
        starts, stops = zip(*map(get_span, ordered))
        gaps = (
            start - max_stop
            for start, max_stop in zip(starts[1:], accumulate(stops, max))
        )
        breaks = [i for i, gap in enumerate(gaps, 1) if 2 * gap > min_length]
        return [
            ordered[first:end] for first, end in pairwise([0, *breaks, len(ordered)])
        ]

    pending, target_span, source_span = (
        [runs],
        attrgetter("start", "stop"),
        attrgetter("source_start", "source_stop"),
    )
    while pending:
        parts = [
            part
            for group in split_at_gaps(pending.pop(), source_span)
            for part in split_at_gaps(group, target_span)
        ]
        long_enough = [
            part for part in parts if part[-1].stop - part[0].start >= min_length
        ]
        if len(parts) == 1:
            yield from long_enough
        else:
            pending += long_enough


def _find_matching_spans(
    runs: Sequence[Match],
    keys: np.ndarray,
    source_keys: np.ndarray,
    min_length: int,
    threshold: float,
) -> Iterator[Match]:
    """Yield the in-order similar spans, then any reordered spans that contain a run they did not cover."""
    ordered = list(find_similar_spans(runs, min_length, threshold))
    yield from ordered
    if all(curr.source_start >= prev.source_stop for prev, curr in pairwise(runs)):
        return
    edges = [edge for match in ordered for edge in (match.start, match.stop)]
    if uncovered_starts := [
        run.start for run in runs if bisect_right(edges, run.start) % 2 == 0
    ]:
        for match in find_reordered_spans(
            runs, keys, source_keys, min_length, threshold
        ):
            if bisect_left(uncovered_starts, match.start) < bisect_left(
                uncovered_starts, match.stop
            ):
                yield match


def verify_candidate_passages(
    candidates: pa.RecordBatch, min_words: int, shingle_words: int, threshold: float
) -> pa.Table:
    """Return the passages of each candidate's `text` that have an exact or near-duplicate in its `source_text`."""
    target = RegionBatch(candidates["text"], candidates["start"])
    source = RegionBatch(candidates["source_text"], candidates["source_start"])
    rows = target.words.docs
    min_length = min_words - shingle_words + 1
    shingles = [rolling_hashes(side.hashes, shingle_words) for side in (target, source)]

    runs = map(Match._make, find_matching_runs(target, source, shingle_words).tolist())
    by_row = groupby(runs, key=lambda run: rows[run.start])
    near = [
        match
        for _, group in by_row
        for match in _find_matching_spans(list(group), *shingles, min_length, threshold)
    ]

    # Short shingles can misalign runs in repetitive text, so find exact duplicates in a separate pass. Of the matches
    # starting in the same bucket of `min_words` words, keep only the first and last, which cover all the others.
    exact = find_matching_runs(target, source, min_words)
    buckets = (
        exact[:, 0] - (exact[:, 0] - target.words.bounds[rows[exact[:, 0]]]) % min_words
    )
    exact = exact[
        (np.diff(buckets, prepend=-1) != 0) | (np.diff(buckets, append=-1) != 0)
    ]

    def to_passage_table(matches: np.ndarray, shingle_size: int) -> pa.Table:
        match = Match(*matches.T)
        keys = (
            candidates.select(["doc_id", "text_hash", "source_id"])
            .take(rows[match.start])
            .columns
        )
        target_spans = target.spans(match.start, match.stop + shingle_size - 1)
        source_spans = source.spans(
            match.source_start, match.source_stop + shingle_size - 1
        )
        columns = [
            *keys,
            *target_spans,
            *source_spans,
            match.stop - match.start + shingle_size - 1,
            match.similarity,
        ]
        return pa.table(
            columns, names=[field.split()[0] for field in PASSAGE_SCHEMA.split(",")]
        )

    near = np.array(near, np.int64).reshape(-1, len(Match._fields))
    return pa.concat_tables(
        [to_passage_table(near, shingle_words), to_passage_table(exact, min_words)]
    )
