"""Tests for SimHash near-duplicate groups, checked against brute-force pairwise comparison."""

import random
import re

import pytest
import xxhash

from dwellmark.llm.components import find_component_roots
from dwellmark.llm.inputs import read_documents
from dwellmark.llm.queries import simhash_components
from dwellmark.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
)
from dwellmark.operators.columns import create_local_df
from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import collect_sorted


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * column.count("1") > len(bits))) for column in zip(*bits)),
        2,
    )


def roots(edges) -> dict[int, int]:
    parents = {}

    def find(node: int) -> int:
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parents[high] = low
    return {node: find(node) for node in parents if find(node) != node}


def test_sample_groups_match_brute_force(spark, sample_tables):
    hashes = {
        row.doc_id: fingerprint(row.text)
        for row in read_documents(spark, sample_tables).collect()
    }
    groups = roots(
        (a, b)
        for a in hashes
        for b in hashes
        if a < b and (hashes[a] ^ hashes[b]).bit_count() <= 2
    )
    expected = [
        (doc_id, f"{value:016x}", groups.get(doc_id, doc_id))
        for doc_id, value in sorted(hashes.items())
    ]
    assert collect_sorted(simhash_components(spark, sample_tables)) == expected


@pytest.mark.parametrize("distance", range(5))
def test_edges_connect_all_pairs_within_hamming_distance(spark, distance):
    rng, values = random.Random(distance), {0, 2**63}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            flipped_bits = rng.sample(
                [0, 1, 2, 30, 31, 32, 61, 62, 63], rng.randint(1, 5)
            )
            value ^= sum(1 << bit for bit in flipped_bits)
            values.add(value)
    signed = {value: value - (value >> 63 << 64) for value in values}
    edges = link_similar_fingerprints(
        create_local_df(spark, zip(signed.values()), "fingerprint long"), distance
    ).collect()
    similar_pairs = {
        (signed[a], signed[b])
        for a in values
        for b in values
        if 0 < (a ^ b).bit_count() <= distance
    }
    assert set(edges) <= similar_pairs and roots(edges) == roots(similar_pairs)


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 4000)),
        (7, 7),
        (6000, 6000),
        (1000, 5000),
    ]
    assert dict(
        find_component_roots(
            create_local_df(spark, edges, "node long, other long")
        ).collect()
    ) == roots(edges)


def test_handles_edge_case_rows(spark):
    long_text = random_text(40_000, 1)
    rows = [
        (5, None),
        (4, ""),
        (6, " \n"),
        (7, "Two  WORDS"),
        (8, "two\x0bwords"),
        (9, "É a\xa0b"),
        (10, "é a\xa0b"),
    ]
    rows += [
        (11, long_text),
        (12, f"{long_text} more"),
        (13, "twice"),
        (13, "twice"),
        (None, "twice"),
        (None, "alone"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    actual = [
        (doc_id, value % 2**64, group)
        for doc_id, value, group in near_duplicate_groups(docs).collect()
    ]
    groups = [4, 4, 4, 7, 7, 9, 10, 11, 11, 13, 13, 13, None]
    expected = [
        (doc_id, fingerprint(text), group)
        for (doc_id, text), group in zip(rows, groups)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    expected_df = docs.where(
        "doc_id IS NULL OR doc_id IN (4, 7, 9, 10, 11, 13)"
    ).distinct()
    assert collect_sorted(drop_near_duplicates(docs)) == collect_sorted(expected_df)


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        near_duplicate_groups(docs).isEmpty() and drop_near_duplicates(docs).isEmpty()
    )
