"""Prune candidate sources before alignment when they cannot add to or improve a region's known passages.

The positions of the shingles shared by two texts give an upper bound on the similarity of every span. A source is
aligned only if that bound allows a passage that no known passage contains, or one that would replace a known passage.
The bound never underestimates, so screening does not affect results.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from dwellmark.llm.alignment import Match, RegionBatch
from dwellmark.llm.batches import (
    sizes_to_offsets,
    cuts,
    list_parent_indices,
    offsets_to_group_ids,
)
from dwellmark.llm.words import rolling_hashes

# Approximate number of probes or shingles that a task looks up at a time.
MAX_LOOKUPS = 100_000

# Sentinel positions for a shingle that is missing from the source or occurs in it more than once.
ABSENT, REPEATED = -1, -2

# Parallel arrays of region row indices and source row indices.
Pairs = tuple[np.ndarray, np.ndarray]


class CandidateFilter:
    """Filters candidate sources for a block of regions, using the passages already `known` in their documents."""

    def __init__(
        self,
        regions: pa.RecordBatch,
        min_words: int,
        shingle_words: int,
        min_similarity: float,
    ):
        self.size = shingle_words
        self.length = min_words - shingle_words + 1
        self.similarity = min_similarity
        batch = RegionBatch(regions["text"], regions["start"])
        self.ids = regions["doc_id"].to_numpy()
        self.words = batch.words
        self.firsts = batch.words.run_starts(shingle_words)
        self.codes, unique_hashes = pd.factorize(
            rolling_hashes(batch.hashes, shingle_words)[self.firsts]
        )
        self.shingles = pd.Index(unique_hashes)
        # Pack the row index into the high bits of each offset so that a single search covers all regions.
        base_offsets = (batch.words.docs << 32) + batch.offsets[batch.words.docs]
        self.starts = base_offsets + batch.words.starts
        self.ends = base_offsets + batch.words.ends
        self.learn(regions["known"])

    def learn(self, known_passages: pa.ListArray) -> None:
        """Replace each region's known passages, which must be sorted and not nested."""
        passages = known_passages.flatten()
        base_offsets = list_parent_indices(known_passages) << 32
        # Prepend a sentinel at offset -1 to represent "no passage".
        starts, ends = (
            np.append(-1, base_offsets + passages.field(f"{end}_byte").to_numpy())
            for end in ("start", "end")
        )
        self.latest = np.searchsorted(starts, self.starts, "right") - 1
        self.opens = starts[self.latest] == self.starts
        self.known_stops = np.searchsorted(self.ends, ends, "right") - self.size + 1
        self.known_similarities = np.append(0, passages.field("similarity").to_numpy())
        self.known_sources = np.append(0, passages.field("source_doc_id").to_numpy())

    def hopeful(
        self, sources: pa.RecordBatch, candidates: Iterable[Pairs]
    ) -> Iterator[Pairs]:
        """Filter each chunk of candidates to the pairs that could produce a new or better passage."""
        source_batch = RegionBatch(sources["text"], sources["start"])
        source_ids = sources["doc_id"].to_numpy()
        source_positions = source_batch.words.run_starts(self.size)
        num_shingles = len(self.shingles)
        codes = self.shingles.get_indexer(
            rolling_hashes(source_batch.hashes, self.size)[source_positions]
        )
        source_positions = source_positions[codes >= 0]
        codes = codes[codes >= 0]
        key_codes, keys = pd.factorize(
            source_batch.words.docs[source_positions] * num_shingles + codes
        )
        index = pd.Index(keys)
        position_by_key = np.full(len(keys) + 1, ABSENT)
        position_by_key[key_codes] = np.where(
            np.bincount(key_codes)[key_codes] > 1, REPEATED, source_positions
        )

        in_sources = np.bincount(codes, minlength=num_shingles)[self.codes] > 0
        positions = self.firsts[in_sources]
        codes = self.codes[in_sources]
        offsets = np.searchsorted(positions, self.words.bounds)
        for rows, source_rows in candidates:
            sizes = np.diff(offsets)[rows]
            is_viable = np.zeros(len(rows), bool)
            for chunk in cuts(sizes, MAX_LOOKUPS):
                pair_ids, shingle_idx = _expand_ranges(
                    offsets[rows[chunk]], sizes[chunk]
                )
                match_positions = position_by_key[
                    index.get_indexer(
                        (source_rows[chunk] * num_shingles)[pair_ids]
                        + codes[shingle_idx]
                    )
                ]
                if len(shared := np.flatnonzero(match_positions != ABSENT)):
                    runs = _find_shared_runs(
                        pair_ids[shared],
                        positions[shingle_idx[shared]],
                        match_positions[shared],
                        self.length,
                    )
                    is_viable[chunk][
                        self._adding(*runs, source_ids[source_rows[chunk]])
                    ] = True
            yield rows[is_viable], source_rows[is_viable]

    def candidates(
        self, probe_rows: np.ndarray, probes: np.ndarray, sources: pa.RecordBatch
    ) -> Iterator[Pairs]:
        """Yield chunks of (region, earlier source) pairs that share a probe. `probe_rows` must be sorted."""
        source_probes = sources["probes"].flatten().to_numpy()
        source_ids = sources["doc_id"].to_numpy()
        order = np.argsort(source_probes)
        postings = list_parent_indices(sources["probes"])[order]
        starts, ends = (
            np.searchsorted(source_probes[order], probes, side)
            for side in ("left", "right")
        )
        for region_slice in cuts(
            np.bincount(probe_rows, ends - starts).astype(np.int64), MAX_LOOKUPS
        ):
            chunk = slice(
                *np.searchsorted(probe_rows, [region_slice.start, region_slice.stop])
            )
            probe_idx, posting_idx = _expand_ranges(
                starts[chunk], ends[chunk] - starts[chunk]
            )
            pair_keys = pd.unique(
                probe_rows[chunk][probe_idx] * len(sources) + postings[posting_idx]
            )
            rows, source_rows = np.divmod(pair_keys, len(sources))
            is_earlier = source_ids[source_rows] < self.ids[rows]
            yield rows[is_earlier], source_rows[is_earlier]

    def _adding(
        self,
        pair_ids: np.ndarray,
        chain_ids: np.ndarray,
        runs: Match,
        source_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the ids of the pairs in which a run could start a new or better passage."""
        shared_before = sizes_to_offsets(runs.shared)
        match_weight = 1 + 1 / self.similarity
        start_scores = (
            match_weight * shared_before[:-1] - runs.start - runs.source_start
        )
        end_scores = match_weight * shared_before[1:] - runs.stop - runs.source_stop
        suffix_max = (
            pd.Series(end_scores[::-1])
            .groupby(chain_ids[::-1], sort=False)
            .cummax()
            .to_numpy()[::-1]
        )
        known_idx = self.latest[runs.start]
        known_stops = self.known_stops[known_idx]

        def find_first_run_reaching(stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            run_idx = np.searchsorted(
                (chain_ids << 32) + runs.stop, (chain_ids << 32) + stops
            ).clip(max=len(chain_ids) - 1)
            return run_idx, (chain_ids[run_idx] == chain_ids) & (
                runs.stop[run_idx] >= stops
            )

        last, exists = find_first_run_reaching(
            np.maximum(runs.start + self.length, known_stops + 1)
        )
        is_new = exists & (suffix_max[last] >= start_scores - 1e-5)

        last, exists = find_first_run_reaching(known_stops)
        first = np.flatnonzero(
            exists & self.opens[runs.start] & (runs.stop[last] == known_stops)
        )
        last, known_idx = last[first], known_idx[first]
        spans = (
            runs.start[first],
            runs.stop[last],
            runs.source_start[first],
            runs.source_stop[last],
        )
        similarity_gain = (
            Match(*spans, shared_before[last + 1] - shared_before[first]).similarity
            - self.known_similarities[known_idx]
        )
        is_better = (similarity_gain > 0) | (
            (similarity_gain == 0)
            & (source_ids[pair_ids[first]] <= self.known_sources[known_idx])
        )
        return np.append(pair_ids[is_new], pair_ids[first[is_better]])


def _find_shared_runs(
    pair_ids: np.ndarray,
    positions: np.ndarray,
    source_positions: np.ndarray,
    min_shingles: int,
) -> tuple[np.ndarray, np.ndarray, Match]:
    """Return the pair id, chain id and span of each run of shared shingles. A passage never crosses chains.

    Unless a chain's shingles occur in the source exactly once each and in order, they are treated as contiguous there.
    """
    is_contiguous = (np.diff(source_positions) == 1) | (
        (source_positions[1:] == REPEATED) & (source_positions[:-1] == REPEATED)
    )
    run_starts = np.flatnonzero(
        np.append(
            True,
            ~is_contiguous
            | (np.diff(positions) != 1)
            | (pair_ids[1:] != pair_ids[:-1]),
        )
    )
    sizes = np.diff(run_starts, append=len(pair_ids))
    pair_ids = pair_ids[run_starts]
    positions = positions[run_starts]
    source_positions = source_positions[run_starts]
    is_chain_start = np.append(
        True,
        (np.diff(pair_ids) != 0)
        | (2 * (np.diff(positions) - sizes[:-1]) > min_shingles),
    )
    chain_ids = is_chain_start.cumsum() - 1
    is_ambiguous = (source_positions == REPEATED) | (
        ~is_chain_start & np.append(False, np.diff(source_positions) < sizes[:-1])
    )
    source_positions = np.where(
        np.bincount(chain_ids, is_ambiguous)[chain_ids] > 0,
        run_starts,
        source_positions,
    )
    return (
        pair_ids,
        chain_ids,
        Match(
            positions,
            positions + sizes,
            source_positions,
            source_positions + sizes,
            sizes,
        ),
    )


def _expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand (start, size) ranges into parallel arrays of range indices and values."""
    offsets = sizes_to_offsets(sizes)
    return offsets_to_group_ids(offsets), np.arange(offsets[-1]) + np.repeat(
        starts - offsets[:-1], sizes
    )
