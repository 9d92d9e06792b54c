"""Tests for verifying passages with reordered segments. All texts are synthetic."""

import pyarrow as pa
import pytest

from dwellmark.llm.alignment import verify_candidate_passages
from tests.llm.corpus import random_words

WORDS = random_words(80, 1)
OTHERS = random_words(60, 2)


@pytest.mark.parametrize(
    ("words", "source", "expected"),
    [
        (WORDS[40:] + WORDS[:40], WORDS, [(80, 72 / 80)]),
        (OTHERS + WORDS[40:] + WORDS[:40], WORDS, [(80, 72 / 80)]),
        (WORDS[50:] + WORDS[25:50] + WORDS[:25], WORDS, [(80, 68 / 84)]),
        (WORDS[:40] + OTHERS[:5] + WORDS[40:], OTHERS + WORDS, [(85, 72 / 85)]),
        (WORDS[60:] + WORDS[40:60] + WORDS[20:40] + WORDS[:20], WORDS, []),
        (WORDS[:40] * 2, WORDS, []),
    ],
    ids=[
        "halves",
        "after other text",
        "thirds",
        "stray shingle",
        "quarters",
        "one half twice",
    ],
)
def test_reordered_passages_are_scored_by_jaccard_similarity(words, source, expected):
    numeric_columns = dict.fromkeys(
        ["doc_id", "text_hash", "source_id", "start", "source_start"], [0]
    )
    candidates = pa.record_batch(
        numeric_columns | {"text": [" ".join(words)], "source_text": [" ".join(source)]}
    )
    passages = verify_candidate_passages(candidates, 50, 5, 0.8).to_pylist()
    assert [
        (passage["n_words"], passage["similarity"]) for passage in passages
    ] == expected
