"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

The features (see `toxicity_features`) are lexicon densities, the nearness of abuse to second-person pronouns, and the
rates of capitals, punctuation and obfuscated words. Part of the lexicon is learned from the labels. So that the trees
see it as they will on new texts, each training text is described by a lexicon learned without its fold.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.sql_text import quoted
from dwellmark.llm.batches import map_texts, slice_batches
from dwellmark.llm.toxicity_features import STRENGTH_TIERS, Lexicon, compute_term_stats
from dwellmark.sources.workspace import ScratchSpace

# Texts are dealt into folds by their hash, so copies share one. The first fold calibrates, and the others grow trees.
FOLDS = 5

# Every level of every tree is a job, so the sample's feature vectors are kept in few partitions.
EXAMPLES_PER_PARTITION = 100_000

# A term is learned only if at least this share of the evidence for it comes from toxic texts.
MIN_PRECISION = 0.7

# The normal quantile of the 95% Wilson interval, whose lower end is a term's strength.
Z_SCORE = 1.96


@dataclass(frozen=True)
class ToxicitySettings:
    """The model learns from at most `max_training_docs` documents and keeps the `max_terms` strongest terms."""

    max_training_docs: int = 20_000
    max_terms: int = 50_000
    trees: int = 20
    depth: int = 3
    learning_rate: float = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Without examples of both kinds it has no trees, and scores every text with `base_rate`."""

    lexicon: Lexicon
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Learn from the documents that `labels` (`doc_id`, `toxic`) marks with 0 or 1; other labels are ignored.

    Beyond `max_training_docs`, those with the smallest hash of their id are taken. An id that is labelled both ways
    counts as toxic, a repeated row counts once, and a null text as an empty one.
    """
    known = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        settings.max_training_docs
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(chosen), "doc_id"
    )
    fold = F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int")
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = scratch.table(
            texts.distinct().select("text", "label", fold.alias("fold"))
        )
        lexicon = _fit_lexicon(sample, settings.max_terms)
        # Sorted, the examples give the same trees however the documents were laid out.
        partitions = math.ceil(settings.max_training_docs / EXAMPLES_PER_PARTITION)
        examples = _cross_fitted_features(sample, lexicon).repartition(partitions)
        examples = scratch.table(examples.sortWithinPartitions(examples.columns))
        examples = examples.withColumn("features", array_to_vector("features"))
        growing = examples.where("fold != 0")
        base_rate = growing.agg(F.avg("label")).first()[0] or 0.0
        if base_rate in (0, 1):
            return ToxicityModel(lexicon, base_rate)
        booster = GBTClassifier(
            maxIter=settings.trees,
            maxDepth=settings.depth,
            stepSize=settings.learning_rate,
            maxBins=256,
            seed=0,
        )
        trees = booster.setMinInstancesPerNode(3).fit(growing)
        calibration = _fit_calibrator(
            _with_raw_score(examples.where("fold = 0"), trees)
        )
        return ToxicityModel(lexicon, base_rate, trees, calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """One row per input row, without a shuffle: the `keep` columns and `score`, the probability that `text` is toxic.

    Whole texts are scored, and nothing but the text counts, so equal texts tie. A null text scores as an empty one.
    The score replaces a kept column of its name. An empty table gives an empty one.
    """
    kept = [quoted(name) for name in keep if name.lower() != "score"]
    if model.trees is None:
        return docs.select(*kept, F.lit(model.base_rate).alias("score"))
    lexicon = model.lexicon
    # The kept columns travel under numbers, so that they cannot clash with those that the models add.
    numbers = [f"kept_{number}" for number in range(len(kept))]
    rows = docs.select(*kept, "text").toDF(*numbers, "text")
    described = map_texts(
        rows, lambda texts: [lexicon.features(texts)], "features array<double>", numbers
    )
    raw = _with_raw_score(
        described.withColumn("features", array_to_vector("features")), model.trees
    )
    return (
        model.calibration.transform(raw)
        .select(*numbers, "score")
        .toDF(*docs.select(*kept).columns, "score")
    )


def _with_raw_score(examples: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(examples).withColumn(
        "raw_score", vector_to_array("probability")[1]
    )


def _fit_calibrator(scored: DataFrame) -> IsotonicRegressionModel:
    """The rising curve from raw scores to probabilities. Its ends are pinned, so it exists even without rows."""
    ends = scored.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "double(id) AS raw_score", "int(id) AS label"
    )
    points = scored.select("raw_score", "label").union(ends)
    return IsotonicRegression(featuresCol="raw_score", predictionCol="score").fit(
        points
    )


def _cross_fitted_features(sample: DataFrame, lexicon: Lexicon) -> DataFrame:
    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slice_batches(batches, "text"):
            features = lexicon.features(part["text"], part["fold"].to_numpy())
            yield part.drop_columns("text").append_column("features", features)

    return sample.mapInArrow(described, "label int, fold int, features array<double>")


def _fit_lexicon(sample: DataFrame, max_terms: int) -> Lexicon:
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slice_batches(batches, "text"):
            groups = 2 * part["fold"].to_numpy() + part["label"].to_numpy()
            yield from compute_term_stats(part["text"], groups).to_batches()

    evidence = sample.mapInArrow(
        counted, "term string, group int, docs long, contexts long"
    ).where("term != ''")
    strengths = F.array(
        *(
            _term_strength(_term_support(1, fold), _term_support(0, fold))
            for fold in range(FOLDS + 1)
        )
    )
    terms = evidence.groupBy("term").agg(strengths.alias("strengths"))
    useful = terms.where(F.array_max("strengths") >= min(STRENGTH_TIERS.values()))
    found = (
        useful.orderBy(F.array_max("strengths").desc(), "term")
        .limit(max_terms)
        .collect()
    )
    matrix = np.array([row.strengths for row in found], np.float32).reshape(
        -1, FOLDS + 1
    )
    return Lexicon(pa.array([row.term for row in found], pa.string()), matrix.T)


def _term_support(label: int, left_out: int) -> Column:
    """The texts with a label that hold a term, counting no more than the different words that precede it in them.

    Near copies of a text use its words in the same places, so they do not make those words look typical of its label.
    """
    texts = f"FILTER (WHERE group % 2 = {label} AND group DIV 2 != {left_out})"
    return F.expr(
        f"coalesce(least(sum(docs) {texts}, bit_count(bit_or(contexts) {texts})), 0)"
    )


def _term_strength(toxic: Column, clean: Column) -> Column:
    total = toxic + clean
    lower_bound = (
        toxic
        + Z_SCORE**2 / 2
        - Z_SCORE * F.sqrt(F.try_divide(toxic * clean, total) + Z_SCORE**2 / 4)
    ) / (total + Z_SCORE**2)
    return F.when(
        (toxic > 0) & (toxic >= MIN_PRECISION * total), lower_bound
    ).otherwise(0.0)
