"""Queries that apply the operators to a directory of corpus tables, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.llm import (
    bpe,
    chat,
    decontamination,
    impact_search,
    language,
    passages,
    sharding,
    simhash,
    toxicity,
)
from dwellmark.llm.inputs import is_held_out, read_corpus_table, read_documents
from dwellmark.llm.token_counts import length_histogram

__all__ = [
    "balanced_shards",
    "benchmark_leaks",
    "bpe_round_trip",
    "chat_windows",
    "predicted_languages",
    "repeated_passages",
    "simhash_components",
    "token_length_histogram",
    "top_inner_products",
    "toxicity_scores",
]

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

SIMHASH_SETTINGS = {"shingle_words": 3, "max_distance": 2}


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_file: str = BYTE_TOKENIZER
) -> DataFrame:
    """Count documents by token length, with the quantile and the token total if truncated at that length."""
    return length_histogram(read_documents(spark, data_dir), tokenizer_file)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    model = toxicity.fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def chat_windows(
    spark: SparkSession, data_dir: str, tokens: int = chat.WindowBudget.tokens
) -> DataFrame:
    """Format all conversations into training windows of at most `tokens` tokens, with their loss masks."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations"), chat.WindowBudget(tokens)
    )


def top_inner_products(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top k matches for each embedding whose id is divisible by `query_every`, excluding self-matches."""
    vectors = impact_search.quantise(read_corpus_table(spark, data_dir, "embeddings"))
    queries = vectors.where(F.col("vec_id") % query_every == 0)
    return impact_search.search(
        impact_search.build_index(vectors), queries, k, skip_own_id=True
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, keeping duplicate texts in the same shard.

    `law` names the balancing metric. `grown_shard` is null because bin packing does not guarantee stable assignments
    when a shard is added.
    """
    assignments = sharding.assign_shards(
        read_corpus_table(spark, data_dir, "documents"), shards=shards
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using a model trained without the held-out documents."""
    docs = read_documents(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List passages of at least 50 words that are exact or near duplicates of one in an earlier document."""
    return passages.find_repeated_passages(read_documents(spark, data_dir)).drop(
        "text_hash"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str = WORD_TOKENIZER
) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_documents(spark, data_dir), tokenizer_file, packed=True, decoded=True
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded_text", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_documents(spark, data_dir), **SIMHASH_SETTINGS
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return decontamination.find_leaks(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
