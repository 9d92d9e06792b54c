"""Tests for toxicity feature extraction and scoring of unseen texts. The toxic examples here are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dwellmark.llm.inputs import read_corpus_table
from dwellmark.llm.queries import toxicity_scores
from dwellmark.llm.toxicity import ToxicitySettings, fit_toxicity_model, score_toxicity
from dwellmark.llm.toxicity_features import FEATURES, Lexicon
from dwellmark.operators.columns import create_local_df
from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import collect_sorted

SMALL_MODEL_SETTINGS = ToxicitySettings(trees=4)


def extract_features(*texts: str) -> list[dict[str, float]]:
    lexicon = Lexicon(pa.array(["zork", "grue-"]), np.array([[0.9, 0.4]], np.float32))
    return [
        dict(zip(FEATURES, values))
        for values in lexicon.features(pa.array(texts)).to_pylist()
    ]


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


def test_features_match_hand_computed_values():
    (features,) = extract_features(
        "YOU are an id10t, a stuuupid zork!! Such grues hate it?"
    )
    counts = {
        "insult": 2,
        "threat": 1,
        "weak": 2,
        "medium": 1,
        "strong": 1,
        "offensive": 4,
        "aimed": 1,
    }
    assert {name: features[f"{name}_count"] for name in counts} == counts
    rates = {
        "second_person": 1,
        "capitals": 1,
        "exclamations": 2,
        "questions": 1,
        "punctuation": 4,
        "obfuscated": 2,
    }
    assert {name: round(11 * features[f"{name}_rate"]) for name in rates} == rates
    assert (features["words"], features["burst"], features["strongest"]) == (
        11,
        4,
        pytest.approx(0.9),
    )


def test_features_do_not_leak_across_text_boundaries():
    texts = ["thank you", "idiot", "", "moron"]
    assert extract_features(*texts) == [extract_features(text)[0] for text in texts]
    assert not any(extract_features("")[0].values())


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data with toxic terms that are in no word list, plus 60 near-duplicates of one toxic text."""
    toxic_texts = [
        f"{random_text(20, n)} zyxt {random_text(20, -n)} qwop {random_text(5, n + 900)}"
        for n in range(1, 81)
    ]
    near_duplicates = [
        f"harmless filler {random_text(30, 5000)} zyxt qwop {n}" for n in range(60)
    ]
    texts = [
        *toxic_texts,
        *near_duplicates,
        *(random_text(30 + n % 40, 1000 + n) for n in range(300)),
        None,
    ]
    label_rows = [
        *((n, int(n < 140)) for n in range(len(texts))),
        (0, 0),
        (None, 1),
        (200, None),
        (201, 7),
        (10**6, 1),
    ]
    docs = documents(spark, [*enumerate(texts), (1, texts[1]), (None, "zyxt")])
    return fit_toxicity_model(
        with_clashing_columns(docs), labels(spark, label_rows), SMALL_MODEL_SETTINGS
    )


def test_lexicon_learns_toxic_terms_without_overfitting_to_near_duplicates(model):
    strong_terms = model.lexicon.terms.filter(
        model.lexicon.strengths[-1] > 0.7
    ).to_pylist()
    assert sorted(strong_terms) == ["qwop", "qwop-", "zyxt", "zyxt-"]


def test_scores_edge_case_rows(spark, model):
    toxic_text = f"{random_text(50_000, 7)} zyxt qwop"
    rows = [
        (1, None),
        (2, ""),
        (None, random_text(40, 8000)),
        (4, toxic_text),
        (4, toxic_text),
        (5, random_text(50_000, 7)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    scored_df = score_toxicity(docs, model, keep=docs.columns)
    assert sorted(scored_df.columns) == sorted(docs.columns)
    scores = collect_sorted(scored_df, "doc_id", "score")
    assert all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [4, 4]
    assert score_toxicity(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    "known, score", [([], 0.0), ([(n, 1) for n in range(20)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, known, score):
    docs = documents(spark, [(n, random_text(9, n)) for n in range(20)])
    model = fit_toxicity_model(docs, labels(spark, known), SMALL_MODEL_SETTINGS)
    assert collect_sorted(score_toxicity(docs, model)) == [
        (n, score) for n in range(20)
    ]


def test_held_out_accuracy_on_sample_data(spark, sample_tables):
    scored_df = toxicity_scores(spark, sample_tables)
    rows = scored_df.join(
        read_corpus_table(spark, sample_tables, "labels"), "doc_id", "left"
    ).collect()
    assert (
        len(rows)
        == read_corpus_table(spark, sample_tables, "documents")
        .agg(F.count("*"))
        .first()[0]
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        row.predicted == (row.score >= 0.5) and 0 <= row.score <= 1 for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.toxic is not None]
    assert np.mean([row.predicted == row.toxic for row in held_out_rows]) > 0.93
    assert np.mean([row.predicted for row in held_out_rows if row.toxic]) > 0.6
