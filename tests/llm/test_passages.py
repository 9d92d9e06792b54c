"""Tests for substring deduplication, checked against brute force and injected duplicate passages."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dwellmark.llm.alignment import verify_candidate_passages
from dwellmark.llm.compact_windows import (
    SignatureRanges,
    cartesian_nodes,
    min_hash_windows,
)
from dwellmark.llm.inputs import read_documents
from dwellmark.llm.passages import PassageRules, find_repeated_passages, remove_passages
from dwellmark.llm.queries import repeated_passages
from dwellmark.llm.shuffles import ShuffleStages
from dwellmark.llm.window_join import to_outbound_records
from tests.llm.corpus import documents, random_text, random_words, with_clashing_columns
from tests.support import collect_sorted


def word_ngrams(text: bytes, length: int) -> list[tuple[str, ...]]:
    words = [word.decode().casefold() for word in text.split()]
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def assert_sound_and_complete(
    rows: list[tuple[int, str]], passages: list, rules: PassageRules
) -> None:
    """Assert that passages meet the length and similarity thresholds and cover all exact repeats from earlier documents."""
    texts = {doc_id: text.encode() for doc_id, text in sorted(rows)}
    covered = defaultdict(set)
    for passage in passages:
        target = texts[passage.doc_id][passage.start_byte : passage.end_byte]
        source = texts[passage.source_doc_id][
            passage.source_start_byte : passage.source_end_byte
        ]
        counts, source_counts = (
            Counter(word_ngrams(text, rules.shingle_words)) for text in (target, source)
        )
        assert (
            (counts & source_counts).total() / (counts | source_counts).total()
            >= passage.similarity
            >= rules.similarity
        )
        assert (
            passage.source_doc_id < passage.doc_id
            and passage.n_words == len(target.split()) >= rules.min_words
        )
        start_word = len(texts[passage.doc_id][: passage.start_byte].split())
        covered[passage.doc_id].update(range(start_word, start_word + passage.n_words))
    first_doc_by_hash = {}
    for doc_id, text in texts.items():
        for start, ngram in enumerate(word_ngrams(text, rules.min_words)):
            if first_doc_by_hash.setdefault(hash(ngram), doc_id) != doc_id:
                assert covered[doc_id].issuperset(range(start, start + rules.min_words))


@given(st.lists(st.integers(0, 6), max_size=40), st.integers(1, 8))
def test_windows_cover_each_long_span_once_with_its_min_hash(values, width):
    hashes = np.array(values, np.uint64) << np.uint64(32)
    bounds = (np.array([0]), np.array([len(values) - 1]))
    actual = [
        (first, last, values[centre])
        for level in cartesian_nodes(hashes, np.arange(len(values)), *bounds, width)
        for left, centre, right in zip(*level)
        for first in range(left, centre + 1)
        for last in range(max(centre, first + width - 1), right + 1)
    ]
    spans = [
        (first, last)
        for first in range(len(values))
        for last in range(first + width - 1, len(values))
    ]
    assert sorted(actual) == [
        (first, last, min(values[first : last + 1])) for first, last in spans
    ]


def test_paired_windows_share_signature_only_when_both_min_hashes_match():
    left = SignatureRanges(
        np.array([7, 7, 8], np.uint64), np.array([20, 0, 3]), np.array([24, 2, 5])
    )
    right = SignatureRanges(
        np.array([1, 2, 1], np.uint64), np.array([0, 2, 20]), np.array([1, 5, 24])
    )
    signatures, starts, ends = left.overlaps(right)
    assert list(zip(starts, ends)) == [(0, 1), (2, 2), (3, 5), (20, 24)]
    assert signatures[0] == signatures[3] and len(set(signatures)) == 3


def test_batch_of_duplicates_emits_one_representative_window_per_signature():
    duplicates = pa.record_batch(
        {
            "doc_id": range(500),
            "text": [random_text(200, 1).encode()] * 500,
            "start": [0] * 500,
        }
    )
    windows = to_outbound_records(min_hash_windows(duplicates, 50, 5, hashes=2))
    representatives = windows[windows["holders"] > 0]
    assert len(windows) == 500 * len(representatives) and set(
        representatives["doc_id"]
    ) == {0}


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.text("abc", max_size=25).map(" ".join)] * 2),
        min_size=1,
        max_size=6,
    )
)
def test_candidate_verification_is_independent_of_batching(pairs):
    int_columns = dict.fromkeys(
        ["doc_id", "text_hash", "source_id", "start", "source_start"], range(len(pairs))
    )
    candidates = pa.record_batch(
        int_columns | dict(zip(["text", "source_text"], zip(*pairs)))
    )
    per_row = [
        verify_candidate_passages(candidates[i : i + 1], 5, 2, 0.6)
        for i in range(len(pairs))
    ]
    batched = verify_candidate_passages(candidates, 5, 2, 0.6)
    assert batched.sort_by("doc_id") == pa.concat_tables(per_row)


def test_sample_passages_are_sound_and_complete(spark, sample_tables):
    rows = collect_sorted(read_documents(spark, sample_tables), "doc_id", "text")
    assert_sound_and_complete(
        rows, repeated_passages(spark, sample_tables).collect(), PassageRules()
    )


def test_finds_all_passages_when_small_vocabulary_causes_hot_signatures(
    spark, monkeypatch
):
    rng = random.Random(3)
    rules = PassageRules(min_words=12, shingle_words=3)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(80)]
    docs = documents(spark, rows)
    passages_df = find_repeated_passages(docs, rules)
    assert_sound_and_complete(rows, passages_df.collect(), rules)
    monkeypatch.setattr("dwellmark.llm.window_join.WINDOWS_PER_GROUP", 50)
    assert (
        collect_sorted(find_repeated_passages(docs.repartition(3), rules))
        == collect_sorted(passages_df)
        != []
    )


def test_finds_injected_duplicate_passages(spark):
    shared = random_words(60, 1)
    boilerplate = random_text(49, 2)
    # Every shingle of the shared passage first appears in document 0 or 1, but only 2 and 3 contain the full passage.
    parts = [
        " ".join(shared[:40]),
        " ".join(shared[20:]),
        " ".join(shared),
        "\n".join(shared).upper(),
    ]
    parts += [boilerplate] * 96
    for i in range(100):
        words = random_words(60, 100 + i)
        parts += [" ".join(words), " ".join([*words[:30], "changed", *words[31:]])]
    parts += [random_text(70, 3)] * 150
    rows = [
        (n, f"{random_text(80, 1000 + n)} {n} {part} {n} {random_text(80, 2000 + n)}")
        for n, part in enumerate(parts)
    ]

    passages = find_repeated_passages(documents(spark, rows)).collect()
    assert_sound_and_complete(rows, passages, PassageRules())
    matches = {
        (passage.doc_id, passage.source_doc_id, passage.n_words) for passage in passages
    }
    near_duplicates = {(n + 1, n, 60) for n in range(100, 300, 2)}
    assert len(matches & near_duplicates) >= 95
    assert matches - near_duplicates == {
        (3, 2, 60),
        *((n, 300, 70) for n in range(301, 450)),
    }


def test_finds_near_duplicates_when_earlier_documents_contain_all_their_shingles(spark):
    originals = [random_words(60, 100 + i) for i in range(100)]
    parts = [
        words[start : start + 6] for words in originals for start in range(0, 56, 2)
    ]
    near_duplicates = {(n + 1, n) for n in range(len(parts), len(parts) + 200, 2)}
    parts += [
        part
        for words in originals
        for part in (words, [*words[:30], "changed", *words[31:]])
    ]
    rows = [
        (
            n,
            f"{random_text(30, -n)} {n} {' '.join(part)} {n} {random_text(30, 1000 + n)}",
        )
        for n, part in enumerate(parts)
    ]

    passages = find_repeated_passages(documents(spark, rows)).collect()
    assert_sound_and_complete(rows, passages, PassageRules())
    matches = {(passage.doc_id, passage.source_doc_id) for passage in passages}
    assert matches <= near_duplicates and len(matches) >= 95


def test_near_duplicate_clusters_match_brute_force(spark):
    rng, parts, expected_ids = random.Random(5), [], set()
    for i, n_before in enumerate([8] * 40 + [40, 300]):
        words = random_words(60, 100 + i)
        edit_positions = [rng.randint(11, 48) for _ in range(n_before + 3)]
        variants = [
            " ".join([*words[:pos], f"edit{n}", *words[pos + 1 :]])
            for n, pos in enumerate(edit_positions)
        ]
        if n_before > 8:
            # With a second edit, none of the earlier variants is similar enough to match the last three.
            variants[:n_before] = [
                " ".join(
                    [*words[:20], f"edit{n}", *words[21:40], f"edit{n}", *words[41:]]
                )
                for n in range(n_before)
            ]
        variants.insert(n_before, " ".join(words))
        shingles = [set(word_ngrams(variant.encode(), 5)) for variant in variants]
        for n, current in enumerate(shingles):
            if any(
                len(current & earlier) / len(current | earlier) >= 0.8
                for earlier in shingles[:n]
            ):
                expected_ids.add(len(parts) + n)
        parts += variants
    rows = [
        (n, f"{random_text(30, 5000 + n)} {n} {part} {n} {random_text(30, 1000 + n)}")
        for n, part in enumerate(parts)
    ]

    passages = find_repeated_passages(documents(spark, rows)).collect()
    assert_sound_and_complete(rows, passages, PassageRules())
    actual_ids = {passage.doc_id for passage in passages if passage.n_words == 60}
    assert (
        actual_ids == expected_ids
    ), f"{len(actual_ids & expected_ids)} of {len(expected_ids)} repeats were found"


def test_source_search_is_independent_of_block_size_and_pass_count(spark, monkeypatch):
    words = random_words(60, 7)
    parts = [
        [*words[:20], f"edit{n}", *words[21:40], f"edit{n}", *words[41:]]
        for n in range(40)
    ]
    parts += [words, [*words[:30], "changed", *words[31:]]]
    docs = documents(
        spark,
        [
            (n, f"{random_text(30, 5000 + n)} {n} {' '.join(part)}")
            for n, part in enumerate(parts)
        ],
    )
    monkeypatch.setattr("dwellmark.llm.other_holders.BLOCK_BYTES", 500)
    monkeypatch.setattr("dwellmark.llm.passages.FIRST_ATTEMPTS", 1)
    assert collect_sorted(
        find_repeated_passages(docs), "doc_id", "source_doc_id", "n_words"
    ) == [(41, 40, 60)]


def test_materializes_full_text_only_for_candidate_documents(spark, monkeypatch):
    # Each text repeats a shared line, which causes many signature matches but is too short to make it a candidate.
    line = random_text(12, 1)
    passage = random_text(60, 2)
    rows = [
        (
            n,
            " ".join(
                f"{line} {random_text(20, 100 + 3 * n + part)}" for part in range(3)
            ),
        )
        for n in range(40)
    ]
    materialize = ShuffleStages.table
    materialized_ids = set()
    verified_ids = set()

    def materialize_spy(stages, df):
        materialized_df = materialize(stages, df)
        if materialized_df.columns == ["doc_id", "text"]:
            materialized_ids.update(
                doc_id for (doc_id,) in collect_sorted(materialized_df, "doc_id")
            )
        if "source_text" in materialized_df.columns:
            verified_ids.update(*collect_sorted(materialized_df, "doc_id", "source_id"))
        return materialized_df

    monkeypatch.setattr(ShuffleStages, "table", materialize_spy)
    rules = PassageRules(hashes=12, votes=11, hash_pairs=0)
    passages_df = find_repeated_passages(
        documents(spark, [*rows, (40, passage), (41, passage)]), rules
    )
    assert collect_sorted(passages_df, "doc_id", "source_doc_id") == [(41, 40)]
    assert materialized_ids == verified_ids == {40, 41}


def test_remove_passages_handles_edge_case_rows(spark):
    first = random_text(60, 1)
    second = random_text(55, 2)
    repetitive = "la " * 40_000
    unchanged = [
        (0, None),
        (1, ""),
        (2, f"{first} x {second}"),
        (3, repetitive),
        (None, first),
        (9, random_text(60, 4) * 3),
    ]
    unchanged += [(5, "another text under the same id")]
    duplicates = [
        (4, f"é {second} ü {first}\nend"),
        (5, first),
        (6, f"{repetitive}di"),
        (6, f"{repetitive}di"),
    ]
    docs = with_clashing_columns(documents(spark, unchanged + duplicates)).withColumn(
        "n_chars", F.lit(-1)
    )
    deduped_df = remove_passages(
        docs, find_repeated_passages(docs), length_column="n_chars"
    )
    assert deduped_df.columns == docs.columns
    assert collect_sorted(
        deduped_df.where("n_chars = -1"), "doc_id", "text"
    ) == collect_sorted(documents(spark, unchanged))
    assert collect_sorted(deduped_df.where("n_chars > 0"), "text", "n_chars") == [
        (" di", 3),
        (" di", 3),
        ("é  ü \nend", 9),
    ]


def test_handles_empty_input_and_rejects_invalid_rules(spark):
    docs = documents(spark, [])
    assert remove_passages(docs, find_repeated_passages(docs)).isEmpty()
    with pytest.raises(ValueError):
        PassageRules(hashes=2, votes=3)
