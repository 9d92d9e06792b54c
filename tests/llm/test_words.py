"""Tests for word hashing and stable sorting. The texts are synthetic and include invalid UTF-8."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellmark.llm.batches import stable_argsort
from dwellmark.llm.words import GOLDEN, Words, rolling_hashes

PIECES = [
    b" ",
    b"\n",
    b"Ab",
    b"z",
    b"\x00",
    b"\xe2\x82",
    b"\xff",
    "ß".encode(),
    "İΣ".encode(),
]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(PIECES)).map(b"".join)))
def test_words_are_casefolded_and_hashed_independently(texts):
    casefolded = [
        word.decode(errors="replace").casefold().encode()
        for text in texts
        for word in text.split()
    ]
    assert Words(pa.array(texts, pa.binary())).hashes().tolist() == list(
        map(xxhash.xxh3_64_intdigest, casefolded)
    )


@pytest.mark.parametrize("length", [1, 5, 8, 9, 50])
def test_rolling_hashes_use_same_polynomial_for_short_and_long_windows(length):
    hashes = np.random.default_rng(1).integers(2**64, size=60, dtype=np.uint64)
    windows = [hashes[start : start + length].tolist() for start in range(len(hashes))]
    expected = [
        sum(term * GOLDEN**power for power, term in enumerate(window)) % 2**64
        for window in windows
    ]
    assert rolling_hashes(hashes, length).tolist() == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1)))
def test_argsort_is_stable_across_int64_range(values):
    assert stable_argsort(np.array(values, np.int64)).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )
