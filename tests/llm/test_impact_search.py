"""Tests that impact-ordered search matches brute-force scoring of every pair."""

import math

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellmark.llm.impact_search import build_index, quantise, search
from dwellmark.llm.queries import top_inner_products
from dwellmark.llm.queries_sql import TOP_INNER_PRODUCTS
from dwellmark.llm.score_at_a_time import Shard, indexed_shard
from dwellmark.operators.columns import create_local_df
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_matches_sql, collect_sorted

SCHEMA = "vec_id long, embedding array<double>"


def make_indexed_shard(vectors) -> pa.Table:
    columns = {
        "shard": [0] * len(vectors),
        "vec_id": range(len(vectors)),
        "vector": pa.array(list(vectors)),
    }
    return indexed_shard(pa.table(columns))


def brute_force_top_k(queries: dict, vectors: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries.items()):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], start=1)
        ]
    return results


def test_sample_matches_reference_sql(spark, sample_tables):
    assert_matches_sql(
        top_inner_products(spark, sample_tables), sample_tables, TOP_INNER_PRODUCTS
    )


def test_edge_case_vectors_match_brute_force_across_shards_and_blocks(spark):
    valid_rows = list(
        enumerate(np.random.default_rng(1).normal(0, 0.1, (300, 12)).tolist())
    )
    valid_rows += [(300 + n, valid_rows[0][1]) for n in range(150)]
    valid_rows += [
        (500, []),
        (510, [0.0] * 12),
        (520, [0.3, -0.2]),
        (530, [0.1] * 15),
        (540, [1e6, -1e6]),
        valid_rows[10],
    ]
    invalid_rows = [
        (None, [1.0]),
        (600, None),
        (610, [1.0, None]),
        (620, [math.nan]),
        (630, [-math.inf]),
        (640, [1e300]),
    ]
    vectors = quantise(
        with_clashing_columns(create_local_df(spark, valid_rows + invalid_rows, SCHEMA))
    )
    actual = search(
        build_index(vectors, 100),
        vectors.where("vec_id % 10 = 0"),
        5,
        True,
        queries_per_block=20,
    )
    quantised = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert collect_sorted(actual) == brute_force_top_k(
        {vec_id: v for vec_id, v in quantised if vec_id % 10 == 0}, quantised, 5
    )


def test_fewer_than_k_candidates_and_empty_tables(spark):
    vectors = quantise(create_local_df(spark, [(1, [1.0]), (2, [-1.0])], SCHEMA))
    index = build_index(vectors)
    assert collect_sorted(search(index, vectors.where("vec_id = 2"), 9)) == [
        (2, 1, 2, 4096),
        (2, 2, 1, -4096),
    ]
    assert (
        search(index, vectors.limit(0), 3).isEmpty()
        and search(build_index(vectors.limit(0)), vectors, 3).isEmpty()
    )


@settings(max_examples=100, deadline=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([1, 3, 50, 2**29]),
    st.integers(1, 4),
    st.integers(1, 80),
)
def test_single_shard_matches_brute_force_at_any_magnitude(
    seed, max_magnitude, k, n_rows
):
    vectors = np.random.default_rng(seed).integers(
        -max_magnitude, max_magnitude, (n_rows, 4), endpoint=True
    )
    actual = Shard(make_indexed_shard(vectors)).search(
        np.arange(n_rows), vectors, k, skip_own_id=True
    )
    expected = brute_force_top_k(
        dict(enumerate(vectors.tolist())), list(enumerate(vectors.tolist())), k
    )
    assert [tuple(row.values()) for row in actual.to_pylist()] == [
        (query, *result) for query, _, *result in expected
    ]


def test_segments_are_in_descending_impact_order_and_search_terminates_early():
    vectors = np.random.default_rng(2).normal(0, 40, (3000, 16)).astype(int)
    impact_magnitudes = np.abs(make_indexed_shard(vectors)["impacts"][0].as_py())
    assert (np.diff(impact_magnitudes) <= 0).all()
    shard = Shard(make_indexed_shard(vectors))
    candidate_mask, tiers_read = shard.possible_members(
        vectors[:20], np.zeros((20, 3000), bool), 10
    )
    assert (
        tiers_read.max() < len(shard.tiers) and candidate_mask.sum(axis=1).max() <= 80
    )
