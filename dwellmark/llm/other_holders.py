"""Find additional sources for frequent passages that the earliest occurrences of their signatures do not cover.

A repeated passage starts and ends with a shingle from its source, and most shingles in between occur in earlier
documents. Every possible source of such a span therefore contains the rarer of its two endpoints, which is used as the
probe. Only spans with words not yet covered by a passage are probed, so neither a common line nor a resolved passage
triggers an all-pairs comparison of the documents that contain it.

Shingles that occur in the same set of regions are represented by one shingle group (the `circle` column). Region pairs
are never shuffled: probed regions are partitioned into blocks, each candidate source is replicated to the blocks that
probe one of its groups, and within a block only the pairs that pass `screening` are aligned.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellmark.llm.alignment import PASSAGE_SCHEMA, verify_candidate_passages
from dwellmark.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    cuts,
    list_parent_indices,
    slice_batches,
    to_bytes,
)
from dwellmark.llm.screening import Pairs, CandidateFilter
from dwellmark.llm.shuffles import with_group_aggregate
from dwellmark.llm.words import Words

KNOWN_FIELDS = ["start_byte", "end_byte", "similarity", "source_doc_id"]
PROBED_SCHEMA = (
    "doc_id long, text_hash long, start int, stop int, text binary, "
    "held array<struct<start: int, holders: short, circle: long>>, "
    "known array<struct<start_byte: long, end_byte: long, similarity: double, source_doc_id: long>>, probes array<long>"
)

# A shingle is rare if its frequency is at most this fraction of the local median, as is typical of edited text.
RARE_FRACTION = 0.25

# Approximate size of the probed text per block, and of each batch of source text. Does not affect results.
BLOCK_BYTES = 1_500_000


def with_probes(
    regions: DataFrame, passages: DataFrame, rules: tuple[int, int, float]
) -> DataFrame:
    """Return the regions that may have repeats beyond `passages`, with the shingle groups to probe, largest first.

    The groups are added as `probes`. `held` lists the shingles of a region's `text` that occur in an earlier document.
    Passages must not be nested. `rules` is (minimum words per passage, words per shingle, minimum similarity).
    """

    def add_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            rows, probes = _select_probe_groups(batch, *rules)
            yield batch.append_column(
                "probes", _build_list_array(rows, pa.array(probes), len(batch))
            ).take(np.unique(rows))

    join_keys = ["doc_id", "text_hash"]
    known_passages = passages.groupBy(join_keys).agg(
        F.sort_array(F.collect_list(F.struct(*KNOWN_FIELDS))).alias("known")
    )
    joined = regions.select(*join_keys, "start", "stop", "text", "held").join(
        known_passages.hint("shuffle_hash"), join_keys, "left"
    )
    return joined.mapInArrow(add_probes, PROBED_SCHEMA)


def rank_candidate_sources(
    regions: DataFrame, shared_shingles: DataFrame, probed_regions: DataFrame
) -> DataFrame:
    """Rank the regions in each probed shingle group by document id, keeping only the first of any exact duplicates.

    `shared_shingles` lists each region's shingle groups in its `circles` column.
    """
    region_cols = ["doc_id", "start", "stop"]
    unique_regions = regions.groupBy(F.xxhash64("text").alias("form")).agg(
        F.min(F.struct(*region_cols)).alias("first")
    )
    with_groups = unique_regions.select("form", "first.*").join(
        shared_shingles, ["doc_id", "stop"]
    )
    memberships = with_groups.select(
        *region_cols, "form", F.explode("circles").alias("circle")
    )
    sources = memberships.join(
        probed_regions.select(F.explode("probes").alias("circle")).distinct(),
        "circle",
        "left_semi",
    )
    return sources.distinct().withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("circle").orderBy("doc_id"))
    )


def assign_blocks(probed_regions: DataFrame, text_bytes: int) -> DataFrame:
    """Add a `block` id, co-locating regions with the same largest shingle group because they need similar sources."""
    keyed = probed_regions.withColumn("family", F.col("probes")[0])
    with_sizes = with_group_aggregate(
        keyed,
        "family",
        "size",
        F.sum,
        F.col("stop") - F.col("start"),
        spread_by="doc_id",
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("size") / BLOCK_BYTES))
    block = F.pmod(
        F.shiftright("family", 1) + salt, F.lit(text_bytes // BLOCK_BYTES + 1)
    )
    return with_sizes.withColumn("block", block.cast("int")).drop("family", "size")


def select_candidate_sources(blocks: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each source once per `attempt` and block in which a later document shares one of its `probes`.

    Variants of a passage share many shingle groups, so a source's blocks are deduplicated across groups before it is
    replicated.
    """
    probes = blocks.select("block", "doc_id", F.explode("probes").alias("circle"))
    requests = probes.groupBy("circle", "block").agg(F.max("doc_id").alias("last_id"))
    requests_by_group = requests.groupBy("circle").agg(
        F.collect_list(F.struct("block", "last_id")).alias("askers")
    )
    target_blocks = F.filter(
        "askers", lambda request: F.col("doc_id") < request["last_id"]
    )["block"]
    requested = sources.join(requests_by_group, "circle").where(
        F.col("doc_id") < F.array_max("askers.last_id")
    )
    source_keys = ["attempt", "doc_id", "stop", "form"]
    grouped = requested.groupBy(source_keys).agg(
        F.collect_set(target_blocks).alias("blocks"),
        F.collect_list("circle").alias("probes"),
    )
    return grouped.select(
        F.explode(F.array_distinct(F.flatten("blocks"))).alias("block"),
        *source_keys,
        "probes",
    )


def find_additional_passages(
    blocks: DataFrame,
    candidate_sources: DataFrame,
    regions: DataFrame,
    rules: tuple[int, int, float],
) -> DataFrame:
    """Find new or better passages in `blocks` that repeat `candidate_sources`, whose text is read from `regions`."""
    slice_bytes = BLOCK_BYTES

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, attempt), attempt_batches in groupby(
            _split_by_attempt(batches), key=_get_attempt_key
        ):
            if not attempt:
                search = _BlockSearch(
                    pa.Table.from_batches(attempt_batches)
                    .combine_chunks()
                    .to_batches()[0],
                    rules,
                )
            else:
                yield from search.attempt(
                    slice_batches(attempt_batches, "text", limit=slice_bytes)
                )

    sources = regions.withColumn("form", F.xxhash64("text")).join(
        candidate_sources.hint("merge"), ["doc_id", "stop", "form"]
    )
    sources = sources.select("block", "attempt", "doc_id", "start", "text", "probes")
    combined = blocks.withColumn("attempt", F.lit(0)).unionByName(
        sources, allowMissingColumns=True
    )
    # Cost scales with the number of pairs rather than bytes, so even a small block gets its own task.
    partitioned = combined.repartitionById(
        candidate_sources.agg(F.max("block")).first()[0] + 1, "block"
    )
    return partitioned.sortWithinPartitions("block", "attempt", "doc_id").mapInArrow(
        search_partition, PASSAGE_SCHEMA
    )


class _BlockSearch:
    """Incremental search of one block's candidate sources. Each region is retried until it is resolved."""

    def __init__(self, regions: pa.RecordBatch, rules: tuple[int, int, float]):
        self.regions = regions
        self.rules = rules
        self.screen = CandidateFilter(regions, *rules)
        self.probe_rows = list_parent_indices(regions["probes"])
        self.probes = regions["probes"].flatten().to_numpy()

    def attempt(
        self, source_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield new or better passages matched against `source_batches`, then drop the probes they resolve."""
        changed = np.zeros(len(self.regions), bool)
        for sources in source_batches:
            is_probed = np.isin(sources["probes"].flatten().to_numpy(), self.probes)
            sources = sources.take(
                np.unique(list_parent_indices(sources["probes"])[is_probed])
            )
            if not len(sources):
                continue
            viable_pairs = self.screen.hopeful(
                sources, self.screen.candidates(self.probe_rows, self.probes, sources)
            )
            for candidates in self._side_by_side(sources, viable_pairs):
                if len(
                    new_passages := self._added(
                        verify_candidate_passages(candidates, *self.rules)
                    )
                ):
                    rows = new_passages["doc_id"].to_numpy()
                    changed[rows] = True
                    yield from new_passages.set_column(
                        0, "doc_id", self.regions["doc_id"].take(rows)
                    ).to_batches()
            self.screen.learn(self.regions["known"])
        if changed.any():
            rows, probes = _select_probe_groups(
                self.regions.filter(changed), *self.rules
            )
            unchanged = ~changed[self.probe_rows]
            rows = np.append(self.probe_rows[unchanged], np.flatnonzero(changed)[rows])
            self.probe_rows, self.probes = (
                np.sort(rows),
                np.append(self.probes[unchanged], probes)[np.argsort(rows)],
            )

    def _side_by_side(
        self, sources: pa.RecordBatch, pairs: Iterable[Pairs]
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of (region, source) candidate pairs, with the region's row index as `doc_id`."""
        left = self.regions.select(["text_hash", "start", "text"])
        right = sources.select(["doc_id", "start", "text"])
        names = [
            "doc_id",
            *left.schema.names,
            "source_id",
            "source_start",
            "source_text",
        ]
        sizes, source_sizes = (
            np.diff(to_bytes(side["text"])[1]) for side in (left, right)
        )
        for rows, source_rows in pairs:
            for chunk in cuts(sizes[rows] + source_sizes[source_rows], SLICE_BYTES):
                columns = [
                    rows[chunk],
                    *left.take(rows[chunk]).columns,
                    *right.take(source_rows[chunk]).columns,
                ]
                yield pa.record_batch(columns, names=names)

    def _added(self, matches: pa.Table) -> pa.Table:
        """Merge `matches` into the known passages and return those that no other passage contains or outranks."""
        if not len(matches):
            return matches
        known = self.regions["known"]
        rows = np.append(list_parent_indices(known), matches["doc_id"].to_numpy())
        fields = [
            np.append(known.flatten().field(name).to_numpy(), matches[name].to_numpy())
            for name in KNOWN_FIELDS
        ]
        starts, ends, similarities, source_ids = fields
        num_known = len(rows) - len(matches)
        source_starts = np.append(
            np.full(num_known, np.inf), matches["source_start_byte"].to_numpy()
        )
        order = np.lexsort(
            [source_starts, source_ids, -similarities, -ends, starts, rows]
        )
        keep_idx = order[
            np.diff(np.maximum.accumulate(((rows << 32) + ends)[order]), prepend=-1) > 0
        ]
        passages = pa.StructArray.from_arrays(
            [values[keep_idx] for values in fields], KNOWN_FIELDS
        )
        merged = _build_list_array(rows[keep_idx], passages, len(known))
        self.regions = self.regions.drop_columns("known").append_column("known", merged)
        return matches.take(keep_idx[keep_idx >= num_known] - num_known)


def _get_attempt_key(part: pa.RecordBatch) -> tuple[int, int]:
    return part["block"][0].as_py(), part["attempt"][0].as_py()


def _split_by_attempt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the batches wherever `block` or `attempt` changes."""
    for batch in batches:
        block_diffs, attempt_diffs = (
            np.diff(batch[name].to_numpy(), prepend=-1) for name in ("block", "attempt")
        )
        starts = np.flatnonzero(block_diffs | attempt_diffs).tolist()
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _build_list_array(
    rows: np.ndarray, values: pa.Array, num_rows: int
) -> pa.ListArray:
    """Group `values` into `num_rows` lists by their row indices in `rows`, which must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(num_rows + 1)).astype(np.int32), values
    )


def _select_probe_groups(
    regions: pa.RecordBatch, min_words: int, shingle_words: int, min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and shingle group of each distinct probe, sorted by row and then descending frequency."""

    # Pack the row index into the high bits of each offset so that a single search covers all regions.
    def pack_offsets(column: str, field: str) -> np.ndarray:
        return (list_parent_indices(regions[column]) << 32) + regions[
            column
        ].flatten().field(field).to_numpy()

    words = Words(regions["text"])
    shingle_offsets = pack_offsets("held", "start")
    word_offsets = (
        (words.docs << 32) + regions["start"].to_numpy()[words.docs] + words.starts
    )
    positions = np.searchsorted(word_offsets, shingle_offsets)
    is_word = np.append(word_offsets, -1)[positions] == shingle_offsets
    counts, group_ids = (
        regions["held"].flatten().field(name).to_numpy()[is_word]
        for name in ("holders", "circle")
    )
    positions = positions[is_word]
    frequencies = np.zeros(len(word_offsets), np.int64)
    np.maximum.at(frequencies, positions, counts.astype(int))

    num_started, num_ended = (
        np.sort(pack_offsets("known", field)).searchsorted(word_offsets, "right")
        for field in ("start_byte", "end_byte")
    )
    starts = words.run_starts(shingle_words)
    uncovered_before = sizes_to_offsets(num_started == num_ended)
    unresolved = starts[
        uncovered_before[starts + shingle_words] > uncovered_before[starts]
    ]
    shared = starts[frequencies[starts] > 0]
    is_probe = np.zeros(len(word_offsets), bool)
    is_probe[
        _select_probes(
            shared,
            words.docs[shared],
            frequencies[shared],
            unresolved,
            min_words - shingle_words + 1,
            min_similarity,
        )
    ] = True
    probes = pd.DataFrame(
        {"row": words.docs[positions], "fewer": -counts, "circle": group_ids}
    )[is_probe[positions]]
    probes = probes.drop_duplicates().sort_values(["row", "fewer", "circle"])
    return probes["row"].to_numpy(), probes["circle"].to_numpy()


def _select_probes(
    shared: np.ndarray,
    rows: np.ndarray,
    frequencies: np.ndarray,
    unresolved: np.ndarray,
    min_shingles: int,
    min_similarity: float,
) -> np.ndarray:
    """Select `shared` shingles so that the source of any repeat spanning an `unresolved` shingle has at least one.

    Shrinking `unresolved` never adds a probe, so a search can resume where it stopped in each list of sources.
    """
    breaks = (
        np.flatnonzero((np.diff(rows) > 0) | (2 * (np.diff(shared) - 1) > min_shingles))
        + 1
    )
    probes = [np.empty(0, np.int64)]
    for start, end in pairwise([0, *breaks.tolist(), len(shared)]):
        if end - start < min_similarity * min_shingles - 1e-6:
            continue
        chain = shared[start:end]
        counts = frequencies[start:end]
        chain_unresolved = unresolved[
            slice(*np.searchsorted(unresolved, [chain[0], chain[-1] + 1]))
        ]
        if len(chain_unresolved):
            is_common = counts > np.median(counts) * RARE_FRACTION
            endpoints = _find_rarer_endpoints(
                chain, counts, chain_unresolved, min_shingles, min_similarity
            )
            if is_common[np.searchsorted(chain, endpoints)].any():
                # A source either contains a rare shingle or meets the similarity threshold on common ones alone.
                endpoints = np.append(
                    chain[~is_common],
                    _find_rarer_endpoints(
                        chain[is_common],
                        counts[is_common],
                        chain_unresolved,
                        min_shingles,
                        min_similarity,
                    ),
                )
            probes.append(endpoints)
    return np.unique(np.concatenate(probes))


def _find_rarer_endpoints(
    chain: np.ndarray,
    frequencies: np.ndarray,
    unresolved: np.ndarray,
    min_shingles: int,
    min_similarity: float,
) -> np.ndarray:
    """Return the rarer endpoint of each span of `chain` that could be a repeat and includes an `unresolved` shingle."""
    rarer_ends = -_find_rarer_starts(
        -chain[::-1], frequencies[::-1], -unresolved[::-1], min_shingles, min_similarity
    )
    return np.append(
        _find_rarer_starts(
            chain, frequencies, unresolved, min_shingles, min_similarity
        ),
        rarer_ends,
    )


def _find_rarer_starts(
    chain: np.ndarray,
    frequencies: np.ndarray,
    unresolved: np.ndarray,
    min_shingles: int,
    min_similarity: float,
) -> np.ndarray:
    """Return the shingles that may start an unresolved repeat whose last shingle is at least as frequent."""
    next_unresolved = np.append(unresolved, chain[-1] + 1)[
        np.searchsorted(unresolved, chain)
    ]
    earliest_ends = np.searchsorted(
        chain, np.maximum(chain + min_shingles - 1, next_unresolved)
    )
    # A span has enough shared shingles if and only if this surplus drops by at most 1 - min_similarity across it.
    surplus = np.arange(len(chain)) - min_similarity * chain
    neg_suffix_max = -np.maximum.accumulate(surplus[::-1])[::-1]
    end_limits = np.searchsorted(
        neg_suffix_max, 1 - min_similarity + 1e-6 - surplus, "right"
    )
    starts = np.flatnonzero(earliest_ends < end_limits)
    max_frequencies = np.maximum.reduceat(
        np.append(frequencies, 0),
        np.column_stack([earliest_ends, end_limits])[starts].ravel(),
    )[::2]
    return chain[starts[frequencies[starts] <= max_frequencies]]
