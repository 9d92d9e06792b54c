"""Tests for sharding, checked against naive item-by-item best-fit-decreasing bin packing."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dwellmark.llm.bin_packing import best_fit, find_min_capacity
from dwellmark.llm.inputs import read_corpus_table
from dwellmark.llm.queries import balanced_shards
from dwellmark.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import collect_sorted


def naive_bin_pack(sizes: list[int], capacity: int) -> list[list[int]]:
    bins = []
    for size in sorted(sizes, reverse=True):
        if candidate_bins := [items for items in bins if sum(items) + size <= capacity]:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def histogram(sizes: list[int]) -> tuple[list[int], list[int]]:
    distinct_sizes = sorted(set(sizes), reverse=True)
    return distinct_sizes, [sizes.count(size) for size in distinct_sizes]


def get_shard_sizes(assignments: list) -> list[int]:
    """Return the size of each shard in bytes, asserting that its slots are contiguous."""
    shards = defaultdict(list)
    for row in assignments:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return [sum(row.size for row in shards[shard]) for shard in range(len(shards))]


@given(st.lists(st.integers(1, 30), max_size=80), st.integers(1, 60))
def test_histogram_packing_matches_naive_packing(sizes, capacity):
    distinct_sizes, counts = histogram(sizes)
    bins = defaultdict(list)
    for size_index, count, bin_id in best_fit(distinct_sizes, counts, capacity):
        bins[bin_id] += [distinct_sizes[size_index]] * count
    assert [bins[bin_id] for bin_id in range(len(bins))] == naive_bin_pack(
        sizes, capacity
    )


@given(
    st.lists(st.integers(1, 30) | st.integers(1, 3000), max_size=60), st.integers(1, 9)
)
def test_min_capacity_fits_items_within_bin_limit(sizes, max_bins):
    assert (
        len(naive_bin_pack(sizes, find_min_capacity(*histogram(sizes), max_bins)))
        <= max_bins
    )


def test_search_tree_stays_shallow_with_many_open_bins():
    sizes = list(range(120_000, 100_000, -1))
    assert (
        len(list(best_fit([*sizes, 70_000], [1] * len(sizes) + [20_000], 200_000)))
        == 40_000
    )


def test_fixed_capacity_sharding_handles_edge_case_rows(spark, tmp_path):
    rows = [(n, random_text(1 + n % 23, n % 150)) for n in range(200)] + [
        (300 + n, "copy") for n in range(30)
    ]
    rows += [
        (400, None),
        (401, None),
        (402, ""),
        (None, "no id"),
        (403, "twice"),
        (403, "twice"),
        (404, "é" * 300_000),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assignments_df = assign_shards(docs, capacity=700)
    group_sizes = Counter()
    for _, text in rows:
        group_sizes[text] += len((text or "").encode()) + 1
    assert get_shard_sizes(assignments_df.collect()) == list(
        map(sum, naive_bin_pack(list(group_sizes.values()), 700))
    )
    assert collect_sorted(
        assignments_df.where("doc_id = 400"), "size", "text_crc32"
    ) == [(1, 0)]
    assert collect_sorted(
        assign_shards(docs.repartition(3), capacity=700)
    ) == collect_sorted(assignments_df)

    write_shards(docs, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(written_df, "doc_id", "text") == collect_sorted(
        docs, "doc_id", "text"
    )
    assert collect_sorted(written_df, "doc_id", "shard", "slot") == collect_sorted(
        assignments_df, "doc_id", "shard", "slot"
    )


def test_skewed_duplicate_group_leaves_other_shards_balanced(spark):
    rows = [
        (n, random_text(40, 0) if n % 3 == 0 else random_text(1 + n % 60, n))
        for n in range(1500)
    ]
    largest, *others = get_shard_sizes(
        assign_shards(documents(spark, rows), shards=6).collect()
    )
    assert largest == 500 * (len(random_text(40, 0).encode()) + 1)
    assert len(others) == 5 and max(others) < 1.01 * min(others)


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    assert assign_shards(documents(spark, []), shards=4).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), capacity=10, shards=4)


def test_sample_data_produces_sixteen_balanced_shards(spark, sample_tables):
    texts = dict(
        collect_sorted(
            read_corpus_table(spark, sample_tables, "documents"), "doc_id", "text"
        )
    )
    rows = balanced_shards(spark, sample_tables).collect()
    assert sorted(row[:4] for row in rows) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert len(get_shard_sizes(rows)) == 16 and max(get_shard_sizes(rows)) < 1.01 * min(
        get_shard_sizes(rows)
    )
