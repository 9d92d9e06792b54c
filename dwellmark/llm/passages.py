"""Substring deduplication using compact windows.

1. For each hash function, a Cartesian tree groups a text's passages by their min-hash (`compact_windows`).
2. Each window is linked to the earliest window in the corpus with its signature, avoiding all-pairs comparisons.
3. An interval join finds the passages whose windows link to the same earlier document under enough hash functions
   (`window_join`).
4. Both sides are extracted and aligned (`alignment`), and only matches that meet the length and similarity thresholds
   are reported.

A signature shared by more than two windows is frequent: its earliest occurrence may lack a passage that two later ones
share. Larger corpora have more frequent signatures. Passages with too many for step 3 to be reliable are therefore
rematched using signatures that unrelated texts do not share: a hash of all their words, and pairs of min-hashes. This
guarantees that every exact repeat is found. When a passage has edited variants, even these earliest occurrences may be
too dissimilar. Frequent regions that could still be repeats are then verified against their remaining candidate
sources, until one matches or none is left (`other_holders`).
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellmark.functions.sql_text import quoted
from dwellmark.llm.alignment import PASSAGE_SCHEMA, verify_candidate_passages
from dwellmark.llm.batches import slice_batches
from dwellmark.llm.compact_windows import (
    min_hash_windows,
    paired_windows,
    shingle_windows,
    verbatim_windows,
)
from dwellmark.llm.other_holders import (
    find_additional_passages,
    select_candidate_sources,
    assign_blocks,
    rank_candidate_sources,
    with_probes,
)
from dwellmark.llm.shuffles import ShuffleStages, with_group_aggregate
from dwellmark.llm.window_join import find_previously_seen_windows, find_shared_regions
from dwellmark.sources.workspace import materialize

# To avoid join skew, a heavily repeated source document is replicated once per this many candidates.
CANDIDATES_PER_COPY = 64

# Near duplicates have few votes to spare, so a passage is rematched once this many of its signatures are frequent.
FREQUENT_REGION_VOTES = 2

# Each attempt at an unresolved passage multiplies the search depth in its list of candidate sources by this factor.
SOURCE_GROWTH_FACTOR = 16

# Sources for this many initial attempts are shuffled together, and later ones on demand. Does not affect results.
FIRST_ATTEMPTS = 3

# Shingles are shuffled sequentially in this many partitions to save disk space. Does not affect results.
SHINGLE_PARTITIONS = 2

# Low estimate used to size buckets. Does not affect results.
BYTES_PER_WORD = 5


@dataclass(frozen=True)
class PassageRules:
    """Match thresholds and recall settings for repeated passage detection.

    A passage has at least `min_words` words, and its shingles of `shingle_words` words have a Jaccard similarity of at
    least `similarity` with its source's. It becomes a candidate if `votes` of `hashes` min-hashes match. With the
    defaults, candidate recall is 98% for the shortest and least similar passages, and nearly 100% for longer or more
    similar ones. If its shingles are common, a match on one of `hash_pairs` additional min-hash pairs is enough, which
    is equally likely with the defaults.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    votes: int = 3
    hash_pairs: int = 4

    def __post_init__(self):
        can_match = 0 < self.shingle_words < self.min_words and 0 < self.similarity <= 1
        if not (can_match and 0 < self.votes <= self.hashes and self.hash_pairs >= 0):
            raise ValueError(f"Impossible rules: {self}")


def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return one row per passage repeated from a document with a smaller id, unless a longer passage contains it.

    The passage spans bytes [`start_byte`, `end_byte`) of the UTF-8 text of `doc_id`, whose `xxhash64` is `text_hash`.
    It has `n_words` words, and `similarity` compares it with bytes [`source_start_byte`, `source_end_byte`) of
    `source_doc_id`. Words are split on ASCII whitespace and compared case-insensitively. Passages may overlap. Ties
    for the same span are broken by highest similarity, then earliest source.

    Texts are searched in full. Null ids and null, empty or short texts are ignored. Rows that share an id are treated
    as one document, and repeats that occur only within a document are not reported. Empty input gives an empty result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    ).dropna()
    with ShuffleStages(docs.sparkSession) as stages:
        passages, frequent_regions = _match_earliest_sources(texts, rules, stages)
        return materialize(
            _match_additional_sources(passages, frequent_regions, rules, stages)
        )


def remove_passages(
    docs: DataFrame, passages: DataFrame, length_column: str | None = None
) -> DataFrame:
    """Remove the passages found by `find_repeated_passages` from `text`, preserving all columns.

    Documents reduced to whitespace are dropped. All other rows are kept, and those without passages are unchanged.
    If `length_column` exists, it is updated to the remaining character count of each modified text.
    """
    sorted_offsets = (
        F.sort_array(F.collect_list(f"{name}_byte")).alias(f"{name}s")
        for name in ("start", "end")
    )
    spans = passages.groupBy("doc_id", "text_hash").agg(*sorted_offsets)
    row = F.struct(*map(quoted, docs.columns))
    keyed_docs = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), row.alias("row")
    )
    remaining_text_sql = """array_join(zip_with(array_prepend(ends, 0L), array_append(starts, bigint(octet_length(row.text))),
        (after, before) -> string(substring(binary(row.text), after + 1, before - after))), '')"""
    cleaned = keyed_docs.join(
        spans.hint("shuffle_hash"), ["doc_id", "text_hash"], "left"
    ).withColumn("rest", F.expr(remaining_text_sql))
    updated_row = F.col("row").withField("text", F.col("rest"))
    if length_column in docs.columns:
        updated_row = updated_row.withField(
            quoted(length_column),
            F.length("rest").cast(docs.schema[length_column].dataType),
        )
    filtered = cleaned.where(F.col("starts").isNull() | F.col("rest").rlike(r"\S"))
    return filtered.select(
        F.when(F.col("starts").isNull(), F.col("row"))
        .otherwise(updated_row)
        .alias("row")
    ).select("row.*")


def _match_earliest_sources(
    texts: DataFrame, rules: PassageRules, output_stages: ShuffleStages
) -> tuple[DataFrame, DataFrame]:
    """Return the passages that match their signatures' earliest occurrences, and the frequent regions with text."""
    size_kwargs = {"min_words": rules.min_words, "shingle_words": rules.shingle_words}
    windows_per_word = 2 / (rules.min_words - rules.shingle_words + 2)
    # With this many frequent signatures, even an exact repeat may get too few votes.
    exact_rematch_threshold = rules.hashes - rules.votes + 1

    with ShuffleStages(texts.sparkSession) as stages:
        regions = find_shared_regions(
            texts.withColumn("start", F.lit(0)),
            partial(min_hash_windows, **size_kwargs, hashes=rules.hashes),
            text_bytes=_total(texts, F.length("text")),
            windows_per_byte=rules.hashes * windows_per_word / BYTES_PER_WORD,
            votes=rules.votes,
            crowded_votes=min(FREQUENT_REGION_VOTES, exact_rematch_threshold),
        )
        regions = stages.table(regions)
        frequent_regions = output_stages.table(
            _with_region_text(regions.where("source_id = doc_id"), texts)
        )

        def rematch(
            df: DataFrame, window_fn: Callable, window_density: float
        ) -> DataFrame:
            return stages.table(
                find_shared_regions(
                    df,
                    window_fn,
                    _text_bytes(df),
                    window_density / BYTES_PER_WORD,
                    votes=1,
                )
            )

        seeds = range(rules.hashes, rules.hashes + 2 * rules.hash_pairs)
        near_matches = rematch(
            frequent_regions,
            partial(paired_windows, **size_kwargs, seeds=seeds),
            len(seeds) * windows_per_word,
        )
        ambiguous_regions = frequent_regions.where(
            F.col("votes") >= exact_rematch_threshold
        )
        exact_matches = rematch(
            ambiguous_regions,
            partial(verbatim_windows, min_words=rules.min_words),
            window_density=1,
        )
        candidates = stages.table(
            regions.where("source_id != doc_id")
            .union(near_matches)
            .union(exact_matches)
            .drop("votes")
            .distinct()
        )
        ids = candidates.select(
            F.explode(F.array("doc_id", "source_id")).alias("doc_id")
        ).distinct()
        candidate_texts = stages.table(
            texts.join(ids.hint("shuffle_hash"), "doc_id", "left_semi")
        )
        text_pairs = _with_region_text(
            stages.table(_with_source_text(candidates, candidate_texts)),
            candidate_texts,
        )
        return (
            output_stages.table(
                _drop_contained_passages(_verify_candidates(text_pairs, rules))
            ),
            frequent_regions,
        )


def _verify_candidates(candidates: DataFrame, rules: PassageRules) -> DataFrame:
    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", "source_text"):
            yield from verify_candidate_passages(
                batch, rules.min_words, rules.shingle_words, rules.similarity
            ).to_batches()

    return candidates.mapInArrow(verify_partition, PASSAGE_SCHEMA)


def _match_additional_sources(
    passages: DataFrame,
    frequent_regions: DataFrame,
    rules: PassageRules,
    stages: ShuffleStages,
) -> DataFrame:
    """Add the passages that frequent regions repeat from earlier ones, until each is resolved or out of sources."""
    match_rules = (rules.min_words, rules.shingle_words, rules.similarity)
    shared_shingles = _find_shared_shingles(frequent_regions, rules, stages)
    region_shingles = shared_shingles.groupBy("doc_id", "stop").agg(
        F.flatten(F.collect_list("held")).alias("held")
    )
    probed_regions = stages.table(
        with_probes(
            frequent_regions.join(region_shingles.hint("merge"), ["doc_id", "stop"]),
            passages,
            match_rules,
        )
    )
    ranked_sources = stages.table(
        rank_candidate_sources(frequent_regions, shared_shingles, probed_regions)
    )
    rank_limits = [
        0,
        *(SOURCE_GROWTH_FACTOR**attempt for attempt in range(1, FIRST_ATTEMPTS + 1)),
    ]
    while text_bytes := _text_bytes(probed_regions):
        attempt = sum((F.col("rank") > limit).cast("int") for limit in rank_limits)
        sources_in_range = ranked_sources.withColumn("attempt", attempt).where(
            F.col("rank").between(rank_limits[0] + 1, rank_limits[-1])
        )
        blocks = stages.table(assign_blocks(probed_regions, text_bytes))
        candidate_sources = stages.table(
            select_candidate_sources(blocks, sources_in_range)
        )
        if candidate_sources.isEmpty():
            break
        passages = stages.table(
            _drop_contained_passages(
                passages.union(
                    find_additional_passages(
                        blocks, candidate_sources, frequent_regions, match_rules
                    )
                )
            )
        )
        if ranked_sources.where(F.col("rank") > rank_limits[-1]).isEmpty():
            break
        probed_regions, rank_limits = stages.table(
            with_probes(probed_regions, passages, match_rules)
        ), [rank_limits[-1], rank_limits[-1] * SOURCE_GROWTH_FACTOR]
    return passages


def _find_shared_shingles(
    frequent_regions: DataFrame, rules: PassageRules, stages: ShuffleStages
) -> DataFrame:
    text_bytes = _text_bytes(frequent_regions)
    windows_per_byte = 1 / (SHINGLE_PARTITIONS * BYTES_PER_WORD)
    window_fn = partial(
        shingle_windows, shingle_words=rules.shingle_words, parts=SHINGLE_PARTITIONS
    )
    partitions = (
        find_previously_seen_windows(
            frequent_regions,
            partial(window_fn, part=part),
            text_bytes,
            windows_per_byte,
        )
        for part in range(SHINGLE_PARTITIONS)
    )
    return reduce(DataFrame.union, map(stages.table, partitions))


def _text_bytes(regions: DataFrame) -> int:
    return _total(regions, F.col("stop") - F.col("start"))


def _total(df: DataFrame, size: Column) -> int:
    return df.agg(F.sum(size)).first()[0] or 0


def _with_region_text(regions: DataFrame, texts: DataFrame) -> DataFrame:
    joined = texts.withColumn("text_hash", F.xxhash64("text")).join(
        regions.hint("merge"), "doc_id"
    )
    return joined.withColumn("text", F.expr("substring(text, start + 1, stop - start)"))


def _with_source_text(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    with_counts = with_group_aggregate(
        candidates, "source_id", "copy", F.sum, F.lit(1), spread_by="doc_id"
    )
    salted = with_counts.withColumn(
        "copy", F.expr(f"pmod(xxhash64(doc_id), ceil(copy / {CANDIDATES_PER_COPY}))")
    )
    salted_keys = salted.select("source_id", "copy").distinct()
    replicated_sources = texts.toDF("source_id", "source_text").join(
        salted_keys.hint("shuffle_hash"), "source_id"
    )
    joined = replicated_sources.join(
        salted.hint("shuffle_hash"), ["source_id", "copy"]
    ).drop("copy")
    region_text = F.expr(
        "substring(source_text, source_start + 1, source_stop - source_start)"
    )
    return joined.withColumn("source_text", region_text)


def _drop_contained_passages(passages: DataFrame) -> DataFrame:
    sort_keys = [
        "start_byte",
        F.desc("end_byte"),
        F.desc("similarity"),
        "source_doc_id",
        "source_start_byte",
    ]
    preceding_window = (
        Window.partitionBy("doc_id", "text_hash")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_preceding_end = F.coalesce(F.max("end_byte").over(preceding_window), F.lit(0))
    return (
        passages.withColumn("covered", max_preceding_end)
        .where("end_byte > covered")
        .drop("covered")
    )
