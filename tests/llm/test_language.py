"""Tests for language identification: marginalization over segmentations and held-out accuracy."""

import math

import numpy as np
import pyarrow as pa
import pytest

from dwellmark.llm.inputs import read_corpus_table
from dwellmark.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from dwellmark.llm.queries import predicted_languages
from dwellmark.llm.segmentations import Pieces
from dwellmark.operators.columns import create_local_df
from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import collect_sorted

MULTI_BYTE_PIECES = [b"ab", b"ba", b"aba", b"abab", b"bbb", b"abbbb"]
PIECE_IDS = {
    piece: piece_id
    for piece_id, piece in enumerate(
        [*(bytes([byte]) for byte in range(256)), *MULTI_BYTE_PIECES]
    )
}
WORDS = [b"a", b"abab", b"babbbbaba", b"abbb", "aéab".encode()]

# Syllables for two synthetic test languages.
NORTH = ("sk", "ja", "vik", "ør", "en")
SOUTH = ("la", "ción", "do", "mi", "ra")


def segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = (
        word[:end] for end in range(1, len(word) + 1) if word[:end] in PIECE_IDS
    )
    return [
        [PIECE_IDS[prefix], *rest]
        for prefix in prefixes
        for rest in segmentations(word[len(prefix) :])
    ]


@pytest.fixture(scope="module")
def probabilities() -> np.ndarray:
    return np.random.default_rng(0).uniform(0.01, 0.3, (len(PIECE_IDS), 2))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text(40, n, syllables), lang)
        for n in range(30)
        for lang, syllables in (("no", NORTH), ("so", SOUTH))
    ]
    edge_cases = [(None, "no"), ("", "so"), ("ничего", None), rows[0]]
    train_df = with_clashing_columns(
        create_local_df(spark, rows + edge_cases, "text string, lang string")
    )
    return fit_language_model(train_df, docs_per_language=20)


def test_forward_algorithm_sums_all_segmentations(probabilities):
    expected = [
        sum(probabilities[piece_ids].prod(axis=0) for piece_ids in segmentations(word))
        for word in WORDS
    ]
    actual = Pieces(MULTI_BYTE_PIECES).log_likelihoods(
        pa.array(WORDS), np.log(probabilities)
    )
    assert np.exp(actual) == pytest.approx(np.array(expected))


def test_long_word_does_not_underflow(probabilities):
    actual = Pieces(MULTI_BYTE_PIECES).log_likelihoods(
        pa.array([b"c" * 5000]), np.log(probabilities)
    )
    assert actual[0] == pytest.approx(5000 * np.log(probabilities[ord("c")]))


def test_expected_counts_weight_segmentations_by_probability(probabilities):
    model_ids = np.array([0, 1, 0, 1, 1])
    weights = np.array([1, 2, 3, 4, 5])
    expected = np.zeros(probabilities.shape)
    for word, model_id, weight in zip(WORDS, model_ids, weights):
        likelihoods = [
            (piece_ids, math.prod(probabilities[piece_ids, model_id]))
            for piece_ids in segmentations(word)
        ]
        for piece_ids, prob in likelihoods:
            np.add.at(
                expected[:, model_id],
                piece_ids,
                weight * prob / sum(prob for _, prob in likelihoods),
            )
    actual = Pieces(MULTI_BYTE_PIECES).expected_counts(
        pa.array(WORDS), model_ids, weights, np.log(probabilities)
    )
    assert actual == pytest.approx(expected)


def test_handles_edge_case_rows(spark, model):
    mostly_south = f"{random_text(5_000, 1, NORTH)} {random_text(50_000, 2, SOUTH)}"
    texts = [
        None,
        "",
        "12 + 30 = 42 ́",
        random_text(9, 99, NORTH).upper(),
        mostly_south,
        "совсем другой язык здесь",
    ]
    docs = with_clashing_columns(
        documents(
            spark, [*enumerate(texts), (3, texts[3]), (None, random_text(9, 98, SOUTH))]
        )
    )
    actual = collect_sorted(
        identify_languages(docs, model, keep=docs.columns),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [(doc_id, lang, round(score, 2)) for doc_id, lang, score in actual[:-1]] == [
        (None, "so", 1),
        *((doc_id, "und", 0) for doc_id in range(3)),
        (3, "no", 1),
        (3, "no", 1),
        (4, "so", 1),
    ]
    assert actual[-1][1] in ("no", "so") and actual[-1][2] < 0.5
    assert collect_sorted(filter_by_language(docs, model)) == collect_sorted(
        docs.where("doc_id IS NULL OR doc_id IN (3, 4)")
    )
    assert collect_sorted(filter_by_language(docs, model, ["no"]), "doc_id") == [
        (3,),
        (3,),
    ]
    assert identify_languages(docs.limit(0), model).isEmpty()


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit_language_model(
        create_local_df(
            spark, [("la la", "b"), ("la la", "a")], "text string, lang string"
        )
    )
    ((_, lang, score),) = identify_languages(
        documents(spark, [(1, "la la la")]), tied_model
    ).collect()
    assert (lang, score) == ("a", pytest.approx(0.5, abs=0.001))


def test_predicts_undetermined_without_training_labels(spark):
    untrained_model = fit_language_model(
        create_local_df(spark, [], "text string, lang string")
    )
    assert collect_sorted(
        identify_languages(documents(spark, [(1, "words")]), untrained_model)
    ) == [(1, "und", 0.0)]


def test_held_out_accuracy_on_sample_data(spark, sample_tables):
    docs = read_corpus_table(spark, sample_tables, "documents")
    rows = predicted_languages(spark, sample_tables).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
