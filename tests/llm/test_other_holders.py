"""Tests for finding alternative source documents for a passage, using synthetic texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from dwellmark.llm.alignment import verify_candidate_passages
from dwellmark.llm.other_holders import (
    KNOWN_FIELDS,
    select_candidate_sources,
    assign_blocks,
)
from dwellmark.llm.screening import CandidateFilter
from tests.llm.corpus import random_words
from tests.support import settings

KNOWN_LIST_TYPE = pa.list_(
    pa.struct(zip(KNOWN_FIELDS, [pa.int64(), pa.int64(), pa.float64(), pa.int64()]))
)


def hopeful(
    text: str, sources: list[str], known: list[tuple], rules: tuple
) -> list[int]:
    region = {
        "doc_id": [len(sources)],
        "start": [0],
        "text": [text],
        "known": pa.array([known], KNOWN_LIST_TYPE),
    }
    ids = np.arange(len(sources))
    source_batch = pa.record_batch({"doc_id": ids, "start": 0 * ids, "text": sources})
    ((_, candidate_ids),) = CandidateFilter(pa.record_batch(region), *rules).hopeful(
        source_batch, [(0 * ids, ids)]
    )
    return candidate_ids.tolist()


def drop_nested_passages(passages: list[tuple]) -> list[tuple]:
    outermost = []
    for passage in sorted(passages, key=lambda p: (p[0], -p[1], -p[2], p[3])):
        if not outermost or passage[1] > outermost[-1][1]:
            outermost.append(passage)
    return outermost


def get_max_output_rows(plan) -> int:
    """Return the largest output row count of any operator in an executed plan."""
    metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    child_counts = [
        get_max_output_rows(children.apply(i)) for i in range(children.size())
    ]
    return max([metric.get().value() if metric.isDefined() else 0, *child_counts])


@pytest.mark.parametrize("vocabulary", [2, 6, 1000])
def test_candidate_filter_has_no_false_negatives(vocabulary):
    rng = random.Random(vocabulary)
    rules = (12, 3, 0.7)

    def apply_random_edits(words: list[int]) -> str:
        words = list(words)
        for _ in range(rng.randint(0, 4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 3)] = rng.choices(
                range(vocabulary), k=rng.randint(0, 3)
            )
        rotation = rng.choice([0, 0, rng.randrange(len(words))])
        return " ".join(map(str, words[rotation:] + words[:rotation]))

    for _ in range(100):
        words = rng.choices(range(vocabulary), k=rng.randint(14, 50))
        text, *sources = (apply_random_edits(words) for _ in range(21))
        zeros = dict.fromkeys(
            ["doc_id", "text_hash", "start", "source_start"], [0] * 20
        )
        pairs = pa.record_batch(
            zeros
            | {"source_id": range(20), "text": [text] * 20, "source_text": sources}
        )
        passages = list(
            zip(
                *verify_candidate_passages(pairs, *rules)
                .select(KNOWN_FIELDS)
                .to_pydict()
                .values()
            )
        )
        checked_ids = rng.sample(range(20), rng.randint(0, 6))
        known = drop_nested_passages([p for p in passages if p[3] in checked_ids])
        candidate_ids = hopeful(text, sources, known, rules)
        assert drop_nested_passages(
            known + [p for p in passages if p[3] in candidate_ids]
        ) == drop_nested_passages(passages)


def test_candidate_filter_keeps_only_similar_variant():
    words = random_words(60, 1)
    variants = [[*words[:15], f"edit{i}", *words[16:]] for i in range(500)] + [words]
    text = " ".join([*words[:40], "changed", *words[41:]])
    assert hopeful(
        text, [" ".join(variant) for variant in variants], [], (50, 5, 0.8)
    ) == [500]


def test_shuffle_size_is_linear_in_cluster_size(spark):
    cluster_df = spark.range(1000).selectExpr(
        "id AS doc_id", "0 AS start", "400 AS stop", "array(7L, 8L) AS probes"
    )
    sources_df = cluster_df.selectExpr(
        "doc_id", "stop", "doc_id AS form", "1 AS attempt", "explode(probes) AS circle"
    )
    assert (
        select_candidate_sources(assign_blocks(cluster_df, 400_000), sources_df).count()
        == 999
    )


def test_source_is_replicated_once_per_block_regardless_of_shared_key_count(spark):
    cluster_df = spark.range(40).selectExpr(
        "id AS doc_id", "int(id % 4) AS block", "sequence(id % 2, 50L) AS probes"
    )
    sources_df = cluster_df.selectExpr(
        "doc_id",
        "400 AS stop",
        "doc_id AS form",
        "1 AS attempt",
        "explode(probes) AS circle",
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        candidates_df = select_candidate_sources(cluster_df, sources_df)
        actual = sorted((row.doc_id, row.block) for row in candidates_df.collect())
    assert actual == sorted(
        {(source_id, doc_id % 4) for doc_id in range(40) for source_id in range(doc_id)}
    )
    assert (
        get_max_output_rows(candidates_df._jdf.queryExecution().executedPlan())
        <= sources_df.count()
    )
