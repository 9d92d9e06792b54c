"""Exact top-k inner-product search over an impact-ordered index.

The vectors are dealt into shards of bounded size by their id, so copies of one vector spread like any others. Each
block of queries meets each shard in a task of its own (see `score_at_a_time`), and the shards' winners are merged.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellmark.llm.score_at_a_time import (
    RESULT_SCHEMA,
    SHARD_SCHEMA,
    Shard,
    dense,
    indexed_shard,
)
from dwellmark.sources.workspace import materialize


@dataclass(frozen=True)
class ImpactIndex:
    """A table with one row for each of up to `n_shards` shards, which can be stored and searched many times."""

    shards: DataFrame
    n_shards: int


def quantise(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """`vec_id` and `vector`, whose components are floor(scale * x) for those of `embedding`.

    A row takes no part if its id or vector is null, or if a component is null or not finite. Nor does one whose
    quantised length reaches 2^31, as its scores might not fit 64 bits.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # A null component makes the sum null, and NaN counts as greater than any number.
    is_usable = (
        F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x * x) < 2.0**62
    )
    usable = embeddings.where(F.col("vec_id").isNotNull() & is_usable)
    return usable.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def build_index(vectors: DataFrame, rows_per_shard: int = 8192) -> ImpactIndex:
    """Index every row that `quantise` returned."""
    n_shards = _count_partitions(vectors, rows_per_shard)
    dealt = vectors.select(
        _hash_partition_id(n_shards).alias("shard"), "vec_id", "vector"
    )
    return ImpactIndex(
        materialize(dealt.groupBy("shard").applyInArrow(indexed_shard, SHARD_SCHEMA)),
        n_shards,
    )


def search(
    index: ImpactIndex,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = False,
    queries_per_block: int = 1024,
) -> DataFrame:
    """The k highest inner products of each quantised query: `query_id`, `rank` from 1, `vec_id` and `score`.

    Ties go to the smaller id, and a query with fewer than k candidates gets them all. With `skip_own_id`, rows with
    the query's id are no candidates. A shorter vector, even an empty one, counts as padded with zeros. A repeated row
    is a candidate each time, and queries that share an id share one ranking. If either side is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = queries.select("vec_id", "vector")
    n_blocks = _count_partitions(queries, queries_per_block)
    blocks = queries.distinct().withColumn("block", _hash_partition_id(n_blocks))
    asked = blocks.withColumn("shard", _explode_partition_ids(index.n_shards)).groupBy(
        "shard", "block"
    )
    held = index.shards.withColumn("block", _explode_partition_ids(n_blocks)).groupBy(
        "shard", "block"
    )

    def searched(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return pa.table(
                dict.fromkeys(("query_id", "vec_id", "score"), pa.array([], pa.int64()))
            )
        return Shard(shard).search(
            block["vec_id"].to_numpy(), dense(block["vector"]), k, skip_own_id
        )

    winners = held.cogroup(asked).applyInArrow(searched, RESULT_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return winners.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _count_partitions(rows: DataFrame, rows_per_part: int) -> int:
    return max(math.ceil(rows.count() / rows_per_part), 1)


def _hash_partition_id(parts: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")


def _explode_partition_ids(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
