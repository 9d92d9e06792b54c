"""Tests for token length histogram statistics, checked against per-document token counts."""

import math
from fractions import Fraction

import pytest
from tokenizers import Tokenizer

from dwellmark.llm.inputs import read_documents, tokenizer_path
from dwellmark.llm.queries import BYTE_TOKENIZER, token_length_histogram
from dwellmark.llm.token_counts import (
    histogram_of_lengths,
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from dwellmark.operators.columns import create_local_df
from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import assert_same_rows, collect_sorted


def brute_force_length_stats(texts: list[str | None]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    lengths = [
        len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        for text in texts
    ]
    return [
        (
            limit,
            lengths.count(limit),
            sum(length >= limit for length in lengths),
            sum(length for length in lengths if length >= limit),
            sum(length <= limit for length in lengths) / len(lengths),
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
            len(lengths),
            sum(lengths),
        )
        for limit in set(lengths)
    ]


def test_sample_histogram_matches_brute_force(spark, sample_tables):
    texts = [row.text for row in read_documents(spark, sample_tables).collect()]
    assert_same_rows(
        token_length_histogram(spark, sample_tables).collect(),
        brute_force_length_stats(texts),
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "one two"),
        (3, "one two"),
        (3, "one two"),
        (4, random_text(100_000, 1)),
    ]
    histogram = length_histogram(
        with_clashing_columns(documents(spark, rows)), BYTE_TOKENIZER
    )
    assert_same_rows(
        histogram.collect(), brute_force_length_stats([text for _, text in rows])
    )


def test_quantiles_and_truncated_totals_for_any_limit(spark):
    lengths = sorted([0, 0, 5, 5, 5, *range(60, 3000, 31)])
    histogram = histogram_of_lengths(
        create_local_df(spark, zip(lengths), "n_tokens long")
    )
    fractions = [0, 0.02, 0.07, 0.5, 0.999, 1]
    limits = [0, 1, 5, 6, 64, 2048, 10**10]
    ranks = [
        max(math.ceil(Fraction(str(fraction)) * len(lengths)), 1)
        for fraction in fractions
    ]
    assert collect_sorted(length_quantiles(histogram, fractions)) == [
        (f, lengths[r - 1]) for f, r in zip(fractions, ranks)
    ]
    assert collect_sorted(truncated_totals(histogram, limits)) == [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]
    with pytest.raises(ValueError):
        length_quantiles(histogram, [1.5])


def test_handles_empty_input(spark):
    histogram = length_histogram(documents(spark, []), BYTE_TOKENIZER)
    assert histogram.isEmpty() and length_quantiles(histogram, [0.5]).isEmpty()
    assert truncated_totals(histogram, [8]).isEmpty()
