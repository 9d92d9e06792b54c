"""Tests for detecting benchmark contamination in documents. All questions are synthetic."""

import re

import pytest

from dwellmark import limits
from dwellmark.llm.decontamination import (
    WINDOWS_PER_BLOCK,
    drop_leaking_documents,
    find_leaks,
)
from dwellmark.llm.inputs import read_corpus_table
from dwellmark.llm.queries import benchmark_leaks
from dwellmark.operators.columns import create_local_df
from tests.llm.corpus import (
    documents,
    random_text,
    has_no_python_or_cross_join,
    with_clashing_columns,
)
from tests.support import collect_sorted, settings

TEMPLATE = "{} walks {} {} to school and {} walks {} {}. How much farther than {} does {} have to walk every morning?"
QUESTION = TEMPLATE.format("Tom", 3, "miles", "Ann", 5, "miles", "Tom", "Ann")
SHORT_ITEM = "name the longest river that flows through the große valley"
NUMBERS = " ".join(map(str, range(10, 30)))


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, SHORT_ITEM),
        (3, NUMBERS),
        (4, "too short"),
        (5, None),
        (6, ""),
    ]
    return with_clashing_columns(
        create_local_df(spark, items, "item_id long, text string")
    )


def test_detects_leaks_and_ignores_clean_texts(spark, benchmark):
    leaking = {
        QUESTION: (1, 23, 0),
        QUESTION.upper().replace(" ", "!!\n"): (1, 23, 0),
        QUESTION.lower(): (1, 23, 0),
        TEMPLATE.format("Zoë", "1,200.5", "km", "Raj", "seven", "km", "Zoë", "Raj"): (
            1,
            23,
            8,
        ),
        " ".join(QUESTION.split()[4:17]): (1, 13, 0),
        SHORT_ITEM.upper(): (2, 10, 0),
        NUMBERS: (3, 20, 0),
    }
    clean = [
        TEMPLATE.format("Zoë", 4, "km", "Raj", 9, "hours", "Kim", "Lee"),
        TEMPLATE.format("Zoë", "some", "way", "Raj", "no", "way", "her", "he"),
        " ".join(QUESTION.split()[4:16]),
        " ".join(map(str, range(50, 90))),
        "too short",
    ]
    docs = documents(
        spark,
        enumerate(
            f"{random_text(30, 1)} {text} {random_text(30, 2)}"
            for text in [*leaking, *clean]
        ),
    )
    actual = collect_sorted(
        find_leaks(docs, benchmark),
        "doc_id",
        "item_id",
        "matched_tokens",
        "changed_slots",
    )
    assert actual == [(n, *match) for n, match in enumerate(leaking.values())]


def test_detects_leaks_across_block_boundaries_and_at_end_of_long_text(
    spark, benchmark
):
    offsets = [*range(WINDOWS_PER_BLOCK - 25, WINDOWS_PER_BLOCK + 10), 100_000]
    docs = documents(
        spark, [(offset, f"{random_text(offset, 1)} {QUESTION}") for offset in offsets]
    )
    assert collect_sorted(find_leaks(docs, benchmark), "doc_id", "coverage") == [
        (offset, 1.0) for offset in offsets
    ]


@pytest.mark.parametrize(
    "lowered",
    [{}, {limits.BROADCAST_BYTES.setting: 1, limits.BROADCAST_ROWS.setting: 0}],
)
def test_handles_null_empty_and_duplicate_documents(spark, benchmark, lowered):
    clean = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "same id, other text"),
        (4, "twice"),
        (4, "twice"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*clean, (3, QUESTION), (3, QUESTION), (None, QUESTION)])
    )
    with settings(spark, lowered):
        assert collect_sorted(find_leaks(docs, benchmark)) == [
            (None, 1, 23, 1.0, 0),
            (3, 1, 23, 1.0, 0),
        ]
        decontaminated = drop_leaking_documents(docs, benchmark)
        assert collect_sorted(decontaminated) == collect_sorted(
            with_clashing_columns(documents(spark, clean))
        )


def test_empty_tables(spark, benchmark):
    docs = documents(spark, [(1, QUESTION)])
    assert find_leaks(docs.limit(0), benchmark).isEmpty()
    assert collect_sorted(drop_leaking_documents(docs, benchmark.limit(0))) == [
        (1, QUESTION)
    ]


def test_sample_leaks_are_consistent_with_ngram_overlap(spark, sample_tables):
    def collect_ngrams(table: str, n: int) -> dict[int, set]:
        rows = read_corpus_table(spark, sample_tables, table).collect()
        words_by_id = {row[0]: re.findall(r"\w+", row.text.upper()) for row in rows}
        return {
            key: set(zip(*(words[offset:] for offset in range(n))))
            for key, words in words_by_id.items()
        }

    def find_overlapping_pairs(n: int) -> set[tuple[int, int]]:
        items = collect_ngrams("benchmark", n)
        return {
            (doc, item)
            for doc, ngrams in collect_ngrams("documents", n).items()
            for item in items
            if ngrams & items[item]
        }

    leaks = benchmark_leaks(spark, sample_tables)
    assert has_no_python_or_cross_join(leaks)
    assert (
        set()
        < find_overlapping_pairs(13)
        <= set(collect_sorted(leaks, "doc_id", "item_id"))
        <= find_overlapping_pairs(8)
    )


def test_detects_slot_heavy_questions_with_substituted_values(spark):
    race_template = (
        "{} ran {} km in {} minutes and {} ran {} {} in {} {}. Who ran faster?"
    )
    mean_template = "What is the mean of {}?"
    other_numbers = " ".join(map(str, range(50, 70)))
    laps = "lap 1 62 seconds lap 2 64 seconds lap 3 61 seconds lap 4 66 seconds"
    items = [
        race_template.format("Tom", 5, 30, "Ann", 8, "km", 40, "minutes"),
        mean_template.format(NUMBERS),
        laps,
    ]
    leaking = {
        race_template.format("Tom", 6, 35, "Ann", 9, "km", 45, "minutes"): (0, 18, 4),
        race_template.format("Raj", 6, 35, "Kim", 9, "km", 45, "minutes"): (0, 18, 6),
        mean_template.format(other_numbers): (1, 25, 20),
        laps.title(): (2, 16, 0),
    }
    clean = [
        race_template.format("Raj", 6, 35, "Raj", 9, "miles", 45, "hours"),
        other_numbers,
        f"pages of {other_numbers}",
    ]
    docs = documents(
        spark,
        enumerate(
            f"{random_text(30, 1)} {text} {random_text(30, 2)}"
            for text in [*leaking, *clean]
        ),
    )
    leaks = find_leaks(
        docs, create_local_df(spark, enumerate(items), "item_id long, text string")
    )
    actual = collect_sorted(
        leaks, "doc_id", "item_id", "matched_tokens", "changed_slots"
    )
    assert actual == [(n, *match) for n, match in enumerate(leaking.values())]
