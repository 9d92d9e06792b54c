"""Token counts from an exact histogram of document lengths.

The corpus is tokenized once and aggregated to one row per distinct length. A corpus of T tokens has at most about
sqrt(2 T) such rows. Suffix sums over them give totals, quantiles and truncated totals for any context limit.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmark.llm.bpe import count_tokens
from dwellmark.operators.ranking import BUCKET_COLUMN, with_running_totals
from dwellmark.sources.workspace import materialize

LENGTHS_PER_SLICE = 64


def length_histogram(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize `text` and return one row per distinct token count; see `histogram_of_lengths`.

    A null or empty text has length 0, long texts are not truncated, and duplicate rows are counted separately.
    """
    return histogram_of_lengths(count_tokens(docs, tokenizer_file, keep=()))


def histogram_of_lengths(token_counts: DataFrame) -> DataFrame:
    """Return one row per distinct `n_tokens`, treating null as 0. Empty input returns an empty DataFrame.

    `n_docs` counts documents of exactly that length. `docs_at_least` and `tokens_at_least` count documents of at least
    that length and their tokens. `quantile` is the fraction of documents of at most that length. With that length as
    the context limit, `truncated_docs` counts truncated documents and `truncated_total` counts the remaining tokens.
    `total_docs` and `total_tokens` are corpus-wide totals.
    """
    length_counts = token_counts.groupBy(
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")
    ).count()
    bucketed_df = materialize(length_counts).selectExpr(
        "n_tokens",
        "count AS docs",
        "n_tokens * count AS tokens",
        f"-(n_tokens DIV {LENGTHS_PER_SLICE}) AS {BUCKET_COLUMN}",
    )
    return with_running_totals(
        bucketed_df, ["docs", "tokens"], [F.desc("n_tokens")]
    ).selectExpr(
        "n_tokens",
        "docs AS n_docs",
        "docs_so_far AS docs_at_least",
        "tokens_so_far AS tokens_at_least",
        "(docs_total - docs_so_far + docs) / docs_total AS quantile",
        "docs_so_far - docs AS truncated_docs",
        "tokens_total - tokens_so_far + n_tokens * docs_so_far AS truncated_total",
        "docs_total AS total_docs",
        "tokens_total AS total_tokens",
    )


def length_quantiles(histogram: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """For each `fraction`, return the smallest `n_tokens` that covers at least that fraction of documents."""
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError("Fractions must lie between 0 and 1")
    fractions_col = F.array(
        *(F.lit(Decimal(str(value))) for value in set(fractions))
    ).cast("array<decimal(13, 12)>")
    exploded = histogram.withColumn("fraction", F.explode(fractions_col))
    rank_expr = "greatest(ceil(fraction * total_docs), 1)"
    contains_rank = f"{rank_expr} BETWEEN total_docs - docs_at_least + 1 AND total_docs - truncated_docs"
    return exploded.where(contains_rank).selectExpr(
        "double(fraction) AS fraction", "n_tokens"
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each `context_limit`, count longer documents (`truncated_docs`) and remaining tokens (`truncated_total`)."""
    if not all(limit >= 0 for limit in limits):
        raise ValueError("Context limits must not be negative")
    limits_col = F.array(*map(F.lit, set(limits))).cast("array<long>")
    exploded = histogram.withColumn("context_limit", F.explode(limits_col))
    # Suffix sums are non-increasing, so max() selects the sums at the first length above the limit.
    docs, tokens = (
        F.expr(f"max(if(n_tokens > context_limit, {name}_at_least, 0))")
        for name in ("docs", "tokens")
    )
    remaining = F.max("total_tokens") - tokens + F.col("context_limit") * docs
    return exploded.groupBy("context_limit").agg(
        docs.alias("truncated_docs"), remaining.alias("truncated_total")
    )
