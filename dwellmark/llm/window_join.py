"""Find pairs of text regions that share enough window signatures, using two shuffles.

Windows are small and numerous, so they are shuffled as blocks of packed records. The first shuffle groups them by
signature and assigns each a source: the first window in the corpus with that signature. The second groups them by
their original text slice, where an interval join merges them into regions.

Only the first window per signature in a slice is sent to that signature's bucket. The rest are routed by slice and copy
their source from it afterwards. This avoids skew: a passage found in most documents is never collected in one task.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from dwellmark.llm.batches import (
    SLICE_BYTES,
    from_bytes,
    slice_batches,
    stable_argsort,
    to_bytes,
)
from dwellmark.llm.words import permute_hashes

# A window represents the minimum-length passages starting in the byte range [`start`, `until`); the last ends at `stop`.
WINDOW_DTYPE = np.dtype(
    [
        ("signature", "u8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("until", "i4"),
        ("stop", "i4"),
    ]
)

# `home` is the ID of the window's slice. The first window per signature in a slice also stores the occurrence count
# (`holders`, capped at `MAX_SIGNATURE_FREQUENCY`) and a multi-document flag (`several_docs`); the rest have a count of 0.
# The optional `circle` is a fingerprint: the sum of the position hashes of the other occurrences, or of all occurrences
# once linked. Signatures that occur at the same positions therefore have the same fingerprint.
OUTBOUND_DTYPE = np.dtype(
    [
        *WINDOW_DTYPE.descr,
        ("home", "i4"),
        ("holders", "i2"),
        ("several_docs", "i2"),
        ("circle", "i8"),
    ]
)
LINKED_DTYPE = np.dtype(
    [
        *OUTBOUND_DTYPE.descr,
        ("source_id", "i8"),
        ("source_start", "i4"),
        ("source_stop", "i4"),
    ]
)

BLOCK_SCHEMA = "bucket long, block binary"
REGION_SCHEMA = "doc_id long, source_id long, start int, stop int, source_start int, source_stop int, votes long"
SHARED_WINDOWS_SCHEMA = "doc_id long, stop int, held array<struct<start: int, holders: short, circle: long>>, circles array<long>"

# A signature with at least this many occurrences is frequent: linking each to the first no longer covers every pair.
FREQUENT_SIGNATURE_THRESHOLD = 3

# Occurrences are counted up to the field's maximum value, to distinguish rare signatures from common ones.
MAX_SIGNATURE_FREQUENCY = np.iinfo(OUTBOUND_DTYPE["holders"]).max

# Target number of windows per bucket or slice. A task holds an entire group in memory.
WINDOWS_PER_GROUP = 200_000


def find_shared_regions(
    texts_df: DataFrame,
    extract_windows: Callable[[pa.RecordBatch], np.ndarray],
    text_bytes: int,
    windows_per_byte: float,
    votes: int,
    crowded_votes: int | None = None,
) -> DataFrame:
    """Return regions where at least `votes` windows covering one passage link to the same earlier document.

    If `crowded_votes` is set, also return regions where that many windows have frequent signatures, with their own
    document as the source. The `votes` column is the maximum number of such windows over any passage in the region.
    `extract_windows` builds `WINDOW_DTYPE` records for a slice of `texts_df`; `text_bytes` is the total size of all texts.
    """

    def merge_regions(slice_blocks: pa.Table) -> pa.Table:
        links = _propagate_sources(_deserialize_blocks(slice_blocks, LINKED_DTYPE))
        regions = [interval_join(links[links["source_id"] != links["doc_id"]], votes)]
        if crowded_votes:
            frequent_links = links[links["holders"] >= FREQUENT_SIGNATURE_THRESHOLD]
            frequent_links["source_id"] = frequent_links["doc_id"]
            regions.append(interval_join(frequent_links, crowded_votes))
        return pa.concat_tables(regions)

    return _group_links_by_slice(
        texts_df, extract_windows, text_bytes, windows_per_byte
    ).applyInArrow(merge_regions, REGION_SCHEMA)


def find_previously_seen_windows(
    texts_df: DataFrame,
    extract_windows: Callable[[pa.RecordBatch], np.ndarray],
    text_bytes: int,
    windows_per_byte: float,
) -> DataFrame:
    """Return windows whose signature occurs in an earlier document, collected into `held` per `doc_id` and `stop`.

    `circles` lists the distinct fingerprints of the group's windows shared with any other document, earlier or later.
    """

    def collect_windows(slice_blocks: pa.Table) -> pa.Table:
        links = _propagate_sources(_deserialize_blocks(slice_blocks, LINKED_DTYPE))
        links = links.take(
            np.lexsort([links["circle"], links["stop"], links["doc_id"]])
        )
        group_starts = np.union1d(
            _run_starts(links["doc_id"]), _run_starts(links["stop"])
        )

        def to_list_array(indices: np.ndarray, values: pa.Array) -> pa.Array:
            offsets = np.append(np.searchsorted(indices, group_starts), len(indices))
            return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

        seen_idx = np.flatnonzero(links["source_id"] != links["doc_id"])
        names = ["start", "holders", "circle"]
        seen_windows = to_list_array(
            seen_idx,
            pa.StructArray.from_arrays(
                [links[name][seen_idx] for name in names], names
            ),
        )
        distinct_idx = np.union1d(group_starts, _run_starts(links["circle"]))
        columns = {
            "held": seen_windows,
            "circles": to_list_array(
                distinct_idx, pa.array(links["circle"][distinct_idx])
            ),
        }
        return pa.table(
            {name: links[name][group_starts] for name in ("doc_id", "stop")} | columns
        )

    grouped_links = _group_links_by_slice(
        texts_df, extract_windows, text_bytes, windows_per_byte, circles=True
    )
    return grouped_links.applyInArrow(collect_windows, SHARED_WINDOWS_SCHEMA)


def _group_links_by_slice(
    texts_df: DataFrame,
    extract_windows: Callable[[pa.RecordBatch], np.ndarray],
    text_bytes: int,
    windows_per_byte: float,
    circles: bool = False,
) -> GroupedData:
    """Return blocks of `LINKED_DTYPE` records, grouped by their original slice."""
    # Every slice sends a block to every bucket, so using more buckets than necessary would only produce tiny blocks.
    num_buckets = max(math.ceil(text_bytes * windows_per_byte / WINDOWS_PER_GROUP), 1)
    slice_bytes = (
        min(math.ceil(WINDOWS_PER_GROUP / windows_per_byte), SLICE_BYTES)
        if windows_per_byte
        else SLICE_BYTES
    )

    def bucket_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows in filter(
            len, map(extract_windows, slice_batches(batches, "text", limit=slice_bytes))
        ):
            records = to_outbound_records(windows, circles)
            signature_buckets = (records["signature"] % num_buckets).astype(np.int64)
            yield from _serialize_blocks(
                records,
                np.where(records["holders"] > 0, signature_buckets, ~records["home"]),
            ).to_batches()

    def link_sources(bucket_blocks: pa.Table) -> pa.Table:
        records = with_sources(
            _deserialize_blocks(bucket_blocks, OUTBOUND_DTYPE), circles
        )
        return _serialize_blocks(records, records["home"].astype(np.int64))

    linked_df = (
        texts_df.mapInArrow(bucket_windows, BLOCK_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(link_sources, BLOCK_SCHEMA)
    )
    return linked_df.groupBy("bucket")


def to_outbound_records(windows: np.ndarray, circles: bool = False) -> np.ndarray:
    """Prepare a slice's windows for the shuffle, pre-aggregating each signature's statistics onto its first window."""
    records = _widen_records(
        windows.take(_argsort_records(windows, "doc_id")), OUTBOUND_DTYPE
    )
    codes, _ = pd.factorize(records["signature"])
    first_idx = _run_starts(np.maximum.accumulate(codes))
    records["home"] = (
        hash((int(records["signature"].sum()), int(records["doc_id"][0]))) % 2**31
    )
    records["holders"][first_idx] = np.minimum(
        np.bincount(codes), MAX_SIGNATURE_FREQUENCY
    )
    records["several_docs"][first_idx] = (
        np.bincount(codes, records["doc_id"] != records["doc_id"][first_idx][codes]) > 0
    )
    if circles:
        position_hashes = _hash_window_positions(records)
        records["circle"][first_idx] = (
            _sum_by_code(codes, position_hashes) - position_hashes[first_idx]
        )
    return records


def with_sources(records: np.ndarray, circles: bool = False) -> np.ndarray:
    """Keep a bucket's windows whose signature occurs in multiple documents, with the first occurrence as their source."""
    if not records["holders"].any():
        return _widen_records(records, LINKED_DTYPE)
    is_duplicate = pd.Index(records["signature"]).duplicated(keep=False) | (
        records["several_docs"] > 0
    )
    records = records.take(np.flatnonzero(is_duplicate))
    records = _widen_records(
        records.take(_argsort_records(records, "doc_id")), LINKED_DTYPE
    )
    codes, _ = pd.factorize(records["signature"])
    source_idx = _run_starts(np.maximum.accumulate(codes))[codes]
    for source_field, field in (
        ("source_id", "doc_id"),
        ("source_start", "start"),
        ("source_stop", "stop"),
    ):
        records[source_field] = records[field][source_idx]
    records["holders"] = np.minimum(
        np.bincount(codes, records["holders"]), MAX_SIGNATURE_FREQUENCY
    )[codes]
    if circles:
        records["circle"] = _sum_by_code(
            codes, records["circle"] + _hash_window_positions(records)
        )[codes]
    is_cross_doc = (records["doc_id"] != records["source_id"]) | (
        records["several_docs"] > 0
    )
    return records.take(np.flatnonzero(np.bincount(codes, is_cross_doc)[codes]))


def interval_join(links: np.ndarray, votes: int) -> pa.Table:
    """Merge overlapping windows per document and source, keeping regions where at least `votes` cover one passage."""
    links = links.take(_argsort_records(links, "doc_id", "source_id"))
    # Offset each document pair into its own disjoint range, so a single sweep handles all pairs.
    pair_increments = np.zeros(len(links), np.int64)
    pair_increments[_run_starts(links["doc_id"])] = pair_increments[
        _run_starts(links["source_id"])
    ] = (2**32)
    starts, untils, stops = (
        pair_increments.cumsum() + links[name] for name in ("start", "until", "stop")
    )
    overlap_counts = np.arange(1, len(links) + 1) - np.searchsorted(
        np.sort(untils), starts, "right"
    )
    region_starts = np.flatnonzero(
        starts > np.concatenate([[0], np.maximum.accumulate(stops)])[:-1]
    )
    reducers = {
        "start": np.minimum,
        "stop": np.maximum,
        "source_start": np.minimum,
        "source_stop": np.maximum,
    }
    regions = {name: links[name][region_starts] for name in ("doc_id", "source_id")}
    regions |= {
        name: reducer.reduceat(links[name], region_starts)
        for name, reducer in reducers.items()
    }
    regions["votes"] = np.maximum.reduceat(overlap_counts, region_starts)
    return pa.table(regions).filter(regions["votes"] >= votes)


def _propagate_sources(records: np.ndarray) -> np.ndarray:
    """Return a slice's shared windows, copying the source and statistics from the first window of each signature."""
    linked_idx = np.flatnonzero(records["holders"])
    codes, unique_signatures = pd.factorize(records["signature"])
    representative_idx = np.full(len(unique_signatures), -1)
    representative_idx[codes[linked_idx]] = linked_idx
    shared_idx = np.flatnonzero(representative_idx[codes] >= 0)
    links = records.take(representative_idx[codes[shared_idx]])
    for name in WINDOW_DTYPE.names:
        links[name] = records[name][shared_idx]
    return links


def _hash_window_positions(records: np.ndarray) -> np.ndarray:
    """Hash each window's `doc_id` and `stop`."""
    doc_hashes = permute_hashes(records["doc_id"].astype(np.uint64), seed=0)
    return permute_hashes(doc_hashes + records["stop"].astype(np.uint64), seed=1).view(
        np.int64
    )


def _sum_by_code(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum `values` by code. Sums wrap around on overflow."""
    sums = np.zeros(codes.max(initial=-1) + 1, np.int64)
    np.add.at(sums, codes, values)
    return sums


def _argsort_records(records: np.ndarray, *fields: str) -> np.ndarray:
    """Return the indices that sort records by `fields`, then by position in the text."""
    order = np.arange(len(records))
    for field in ("stop", "start", *fields[::-1]):
        order = order.take(stable_argsort(records[field].take(order)))
    return order


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def _widen_records(records: np.ndarray, target_dtype: np.dtype) -> np.ndarray:
    """Extend records to `target_dtype`, zero-filling the added fields."""
    raw = records.view(np.uint8).reshape(len(records), records.itemsize)
    return (
        np.pad(raw, [(0, 0), (0, target_dtype.itemsize - records.itemsize)])
        .ravel()
        .view(target_dtype)
    )


def _serialize_blocks(records: np.ndarray, buckets: np.ndarray) -> pa.Table:
    codes, unique_buckets = pd.factorize(buckets)
    order = np.argsort(
        codes.astype(np.min_scalar_type(len(unique_buckets))), kind="stable"
    )
    offsets = np.append(_run_starts(codes[order]), len(codes)) * records.itemsize
    blocks = from_bytes(records.take(order).view(np.uint8), offsets)
    return pa.table({"bucket": unique_buckets, "block": blocks.cast(pa.binary())})


def _deserialize_blocks(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.concatenate(
        [to_bytes(chunk)[0] for chunk in blocks["block"].chunks]
    ).view(dtype)
