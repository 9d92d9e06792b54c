"""Sharding by best-fit-decreasing bin packing.

Groups of documents that must share a shard are processed in descending size order, and each is assigned to the fullest
shard it fits in. Groups of equal size are interchangeable, so packing is planned on a size histogram, whose length
grows only with roughly the square root of the corpus size in bytes. The plan is a list of position ranges over the
sorted documents; Spark numbers the documents in that order and joins them to the plan.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellmark.functions.sql_text import quoted
from dwellmark.llm.bin_packing import best_fit, find_min_capacity
from dwellmark.llm.shuffles import with_group_aggregate
from dwellmark.operators.columns import create_local_df
from dwellmark.operators.ranking import with_position
from dwellmark.sources.workspace import ScratchSpace

# Bucket width for the range join between document positions and planned shard ranges.
POSITIONS_PER_BUCKET = 64


def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | str = "text",
) -> DataFrame:
    """Assign each row a zero-based shard and slot, returning `doc_id`, `size`, `text_crc32`, `shard` and `slot`.

    Pass either `capacity`, the shard size in bytes, to use as few shards as the heuristic allows, or the number of
    `shards`, to search for the minimum capacity they need, which roughly balances them. Slots have no gaps within a
    shard. Rows with the same `group` value get consecutive slots in one shard; by default, this groups duplicate
    texts. A group that exceeds the capacity gets its own shard.

    A document's size is the UTF-8 byte length of its full text plus one for a separator. A null text has size 1 and
    checksum 0. Null group values form a single group. Groups of equal size are ordered by digest and their documents
    by id, so the result does not depend on input partitioning or order. Duplicate rows and rows with null ids each get
    a slot. Empty input returns an empty DataFrame.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    spark = docs.sparkSession
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    group_key = (F.col(group) if isinstance(group, str) else group).cast("string")
    doc_stats = docs.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.coalesce(
            F.unhex(F.left(F.sha2(group_key, 256), F.lit(32))), F.lit(b"")
        ).alias("digest"),
    )
    with ScratchSpace(spark) as scratch:
        sizes_df = with_group_aggregate(
            scratch.table(doc_stats), "digest", "group_size", F.sum, "size", "doc_id"
        )
        stats_df = scratch.table(
            with_group_aggregate(
                sizes_df, "digest", "group_docs", F.sum, F.lit(1), "doc_id"
            )
        )
        plan = list(_plan_shard_ranges(stats_df, capacity, shards))
        sort_cols = [
            F.desc("group_size"),
            F.desc("group_docs"),
            "digest",
            "doc_id",
            "text_crc32",
        ]
        numbered_df = with_position(stats_df, "position", sort_cols)

    ranges_df = create_local_df(
        spark, plan, "first long, last long, shard int, first_slot long"
    )
    buckets_expr = f"explode(sequence(first DIV {POSITIONS_PER_BUCKET}, last DIV {POSITIONS_PER_BUCKET}))"
    joined_df = numbered_df.withColumn(
        "stretch", F.expr(f"position DIV {POSITIONS_PER_BUCKET}")
    ).join(
        ranges_df.withColumn("stretch", F.expr(buckets_expr)).hint("shuffle_hash"),
        "stretch",
    )
    matched_df = joined_df.where("position BETWEEN first AND last")
    return matched_df.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "first_slot + position - first AS slot"
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the documents to a new directory, with one Parquet file per `shard`, sorted by `slot`.

    Existing `shard` and `slot` columns are replaced. Rows with the same id and text are matched one-to-one to their
    assigned slots.
    """
    key = F.struct(
        "doc_id",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    ).alias("key")
    data_cols = [
        quoted(name) for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    row_num = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    keyed_docs = docs.select(key, F.struct(*data_cols).alias("row")).withColumn(
        "copy", row_num
    )
    slots = assignment.select(
        F.struct("doc_id", "text_crc32").alias("key"), "shard", "slot"
    ).withColumn("copy", row_num)
    sharded_df = keyed_docs.join(slots, ["key", "copy"]).select(
        "row.*", "shard", "slot"
    )
    sharded_df.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _plan_shard_ranges(
    df: DataFrame, capacity: int | None, shards: int | None
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (first position, last position, shard, first slot) for each range of documents assigned together."""
    histogram = (
        df.groupBy("group_size", "group_docs")
        .agg(F.expr("count(*) DIV group_docs"))
        .toArrow()
    )
    sorted_histogram = histogram.sort_by(
        [("group_size", "descending"), ("group_docs", "descending")]
    )
    sizes, docs_per_group, counts = (
        column.to_pylist() for column in sorted_histogram.columns
    )
    position, next_slot = 1, Counter()
    for size_index, num_groups, shard in best_fit(
        sizes, counts, capacity or find_min_capacity(sizes, counts, shards)
    ):
        num_docs = num_groups * docs_per_group[size_index]
        yield position, position + num_docs - 1, shard, next_slot[shard]
        position += num_docs
        next_slot[shard] += num_docs
