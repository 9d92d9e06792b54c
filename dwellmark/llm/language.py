"""Language identification by segmentation-marginalised unigrams.

Each language is a distribution over the subword pieces of one fixed public vocabulary. A word's likelihood is the sum
over all its segmentations, computed with the forward algorithm, and a text's likelihood is the product over its words.
The distributions are fitted by expectation maximisation over word counts aggregated in Spark.

Words are lower-cased runs of letters with a leading space, which is how the vocabulary marks the start of a word.
"""

import math
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmark.errors import UnusableDataError
from dwellmark.llm.batches import (
    dictionary_encode,
    map_texts,
    with_positional_names,
    slice_batches,
)
from dwellmark.llm.inputs import tokenizer_path
from dwellmark.llm.segmentations import Pieces, log_add_exp
from dwellmark.llm.words import Words
from dwellmark.sources.workspace import ScratchSpace

UNDETERMINED = "und"
PIECES_FILE = "byte_bpe_multi_50k.tiktoken"

# The model stores one value per piece and language and is sent to every task, so more labels than this are rejected.
MAX_LANGUAGES = 512

# Additive smoothing: the pseudocount given to every piece in every language.
SMOOTHING = 0.01

# The assumed fraction of words that belong to no language, such as names and codes. It caps any one word's influence.
FOREIGN_WORD_RATE = 0.01

# The prior probability that a text is in none of the learned languages.
UNKNOWN_LANGUAGE_PRIOR = 0.001


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities, with one column per language, and the language priors."""

    languages: list[str]
    log_priors: np.ndarray
    pieces: Pieces
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and its posterior probability."""
        words = Words(texts)
        runs, spelling_indices = _extract_letter_runs(words.spellings)
        distinct_runs, run_codes = dictionary_encode(runs)

        # The last column models an unknown language as a uniform distribution over the pieces.
        unknown_log_probs = np.full(
            (self.pieces.size, 1), -math.log(self.pieces.size), np.float32
        )
        log_likelihoods = self.pieces.log_likelihoods(
            distinct_runs, np.hstack([self.log_probabilities, unknown_log_probs])
        )
        log_likelihoods = log_add_exp(
            log_likelihoods + math.log1p(-FOREIGN_WORD_RATE),
            log_likelihoods[:, -1:] + math.log(FOREIGN_WORD_RATE),
        )

        def sum_per_text(run_values: np.ndarray | None) -> np.ndarray:
            return words.sums(
                np.bincount(spelling_indices, run_values, len(words.spellings))[
                    words.codes
                ]
            )

        log_joint = np.column_stack(
            [sum_per_text(column[run_codes]) for column in log_likelihoods.T]
        )
        log_joint += np.append(self.log_priors, math.log(UNKNOWN_LANGUAGE_PRIOR))
        odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        posteriors = odds[:, :-1].max(axis=1, initial=0) / odds.sum(axis=1)
        has_letter = sum_per_text(None) > 0
        best_indices = np.where(
            has_letter,
            log_joint[:, :-1].argmax(axis=1) if self.languages else 0,
            len(self.languages),
        )
        return pa.array([*self.languages, UNDETERMINED]).take(best_indices), np.where(
            has_letter, posteriors, 0.0
        )


def fit_language_model(
    labelled_docs: DataFrame,
    pieces_file: str = PIECES_FILE,
    docs_per_language: int = 2_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on the rows with non-null `text` and `lang`. If there are none, the model has no languages.

    Priors are computed from all such rows. Piece probabilities are fitted on up to about `docs_per_language` distinct
    texts per language, sampled by hash so that the sample does not depend on partitioning or row order.
    """
    pieces = Pieces.from_rank_file(tokenizer_path(pieces_file))
    train_docs = labelled_docs.select("text", "lang").dropna()
    doc_counts = dict(
        sorted(train_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise UnusableDataError(f"The labels name more than {MAX_LANGUAGES} languages")
    piece_counts = np.zeros((pieces.size, len(doc_counts)))
    if doc_counts:
        lang_index = (
            F.array_position(F.lit(list(doc_counts)), F.col("lang")).cast("int") - 1
        )
        is_sampled = (
            F.pmod(
                F.xxhash64("text"), F.get(F.lit(list(doc_counts.values())), lang_index)
            )
            < docs_per_language
        )
        with ScratchSpace(labelled_docs.sparkSession) as scratch:
            sample = (
                train_docs.where(is_sampled)
                .select("text", lang_index.alias("language"))
                .distinct()
            )
            word_counts = scratch.table(_word_counts(sample))
            for _ in range(iterations):
                piece_counts = _expected_piece_counts(
                    word_counts, pieces, _to_log_probabilities(piece_counts + SMOOTHING)
                )
    log_priors = _to_log_probabilities(np.array(list(doc_counts.values()), float))
    return LanguageModel(
        list(doc_counts),
        log_priors,
        pieces,
        _to_log_probabilities(piece_counts + SMOOTHING),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns, `lang_pred` and its probability as `score` for each input row, without a shuffle.

    The full text is scored. Null texts and texts without letters get `und` with score 0, as do all texts if the model
    has no languages. Ties are broken alphabetically. Text in a language not seen in training gets the closest one with
    a low score. Duplicate rows are preserved, and an empty input gives an empty result.
    """
    return map_texts(docs, model.predict, "lang_pred string, score double", keep)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: any in the model) with a score of at least `min_score`."""
    allowed_languages = pa.array(
        model.languages if languages is None else list(languages), pa.string()
    )

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            predictions, scores = model.predict(batch["text"].fill_null(""))
            yield batch.filter(
                pc.and_(
                    pc.is_in(predictions, allowed_languages),
                    pa.array(scores >= min_score),
                )
            )

    renamed_docs = with_positional_names(docs)
    return renamed_docs.mapInArrow(filter_batches, renamed_docs.schema).toDF(
        *docs.columns
    )


def _extract_letter_runs(spellings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lower-cased, space-prefixed letter runs in `spellings` and the index of each run's source spelling."""
    parts = pc.split_pattern_regex(
        pc.utf8_lower(spellings.cast(pa.string())), r"[^\pL\pM]+"
    )
    has_letter = pc.match_substring_regex(parts.flatten(), r"\pL")
    runs = pc.binary_join_element_wise("", parts.flatten().filter(has_letter), " ")
    return runs, pc.list_parent_indices(parts).filter(has_letter).to_numpy()


def _to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(axis=0)).astype(np.float32)


def _word_counts(sample: DataFrame) -> DataFrame:
    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = Words(batch["text"])
            runs, spelling_indices = _extract_letter_runs(words.spellings)
            languages = batch["language"].to_numpy()
            for language in np.unique(languages):
                word_codes = words.codes[languages[words.docs] == language]
                counts = np.bincount(word_codes, minlength=len(words.spellings))[
                    spelling_indices
                ]
                counts_batch = pa.record_batch(
                    {
                        "language": np.full(len(runs), language),
                        "word": runs,
                        "count": counts,
                    }
                )
                yield counts_batch.filter(counts > 0)

    partial_counts = sample.mapInArrow(
        count_words, "language int, word string, count long"
    )
    return partial_counts.groupBy("language", "word").agg(F.sum("count").alias("count"))


def _expected_piece_counts(
    word_counts: DataFrame, pieces: Pieces, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run the expectation step. At most one value per piece and language is collected to the driver."""

    def compute_partition_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(log_probabilities.shape)
        for batch in batches:
            languages = batch["language"].to_numpy()
            weights = batch["count"].to_numpy()
            counts += pieces.expected_counts(
                batch["word"], languages, weights, log_probabilities
            )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.flat[nonzero_indices]}
        )

    totals = (
        word_counts.mapInArrow(compute_partition_counts, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(log_probabilities.shape)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts
