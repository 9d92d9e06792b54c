"""SimHash near-duplicate detection by meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance r if and only if some third value lies within floor(r / 2) of one and
ceil(r / 2) of the other. Each distinct fingerprint therefore emits its variants within half the radius, and
fingerprints that collide on a variant are linked. Exact duplicates collapse to one fingerprint, so the number of
fingerprints per variant is bounded by the size of the Hamming ball: 65 for r = 2.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellmark.functions.sql_text import quoted
from dwellmark.llm.batches import map_texts
from dwellmark.llm.components import find_component_roots
from dwellmark.llm.shuffles import SALT, with_salt, with_group_aggregate
from dwellmark.sources.workspace import materialize

HASH_SEED = 42

# Beyond this distance a fingerprint would emit hundreds of thousands of variants.
MAX_HAMMING_DISTANCE = 6

# Hashes per bit-counting batch, small enough to avoid overflowing the 16-bit counters.
HASHES_PER_COUNT = 32_768


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id` and the SimHash `fingerprint` of `text` as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than half of the XXH64
    hashes of the space-joined shingles. A text with fewer than `shingle_words` words forms a single shingle. A null or
    blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        buffer = b"".join(
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return [np.frombuffer(buffer, np.int64)]

    return map_texts(docs, fingerprint_batch, "fingerprint long")


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return distinct, verified edges (`node`, `other`) that connect all fingerprints within `max_distance` bits.

    Fingerprints that collide on a variant are not linked pairwise. Instead, each is linked to the smallest fingerprint
    within `max_distance // 2` bits of the variant, which is guaranteed to be within `max_distance` of all of them.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"The distance must be between 0 and {MAX_HAMMING_DISTANCE}")
    bit_flips = (
        combinations(range(64), num_bits)
        for num_bits in range((max_distance + 1) // 2 + 1)
    )
    masks = np.array(
        [
            sum(1 << bit for bit in bits)
            for bit_combos in bit_flips
            for bits in bit_combos
        ],
        np.uint64,
    )
    masks_expr = f"array({', '.join(f'{mask}L' for mask in masks.view(np.int64))})"
    exploded = (
        fingerprints.select("fingerprint")
        .distinct()
        .selectExpr("fingerprint", f"explode({masks_expr}) AS mask")
    )
    variants = exploded.selectExpr("fingerprint ^ mask AS variant", "mask")
    hub_expr = f"min(if(bit_count(mask) <= {max_distance // 2}, variant ^ mask, NULL)) OVER (PARTITION BY variant)"
    collisions = variants.selectExpr(
        "variant ^ mask AS node", f"{hub_expr} AS other"
    ).where("node != other")
    return collisions.distinct().where(f"bit_count(node ^ other) <= {max_distance}")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each input row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null and blank texts share fingerprint 0 and are linked like any other text. Texts are hashed without truncation,
    and duplicate rows are preserved. A row with a null id still gets its component's id, which is null if every id in
    the component is null. Empty input returns an empty DataFrame.
    """
    simhashes = with_salt(
        materialize(compute_fingerprints(docs, shingle_words)), "doc_id"
    )
    roots = find_component_roots(
        link_similar_fingerprints(simhashes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    min_ids = simhashes.groupBy("fingerprint", F.col(SALT).alias("part")).agg(
        F.min("doc_id").alias("first_id")
    )
    members = materialize(
        min_ids.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    components = with_group_aggregate(
        members, "root", "component_id", F.min, "first_id", spread_by="first_id"
    )
    labeled_df = simhashes.join(
        components.withColumnRenamed("part", SALT), ["fingerprint", SALT]
    )
    return labeled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows that share an id are treated as one document and deduplicated to the first row, ordered by all sortable
    columns. Rows with a null id cannot be identified, so all of them are kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.where("doc_id = component_id").select("doc_id")
    keyed_docs = docs.select(
        "doc_id", F.struct(*map(quoted, docs.columns)).alias("row")
    )
    canonical_df = keyed_docs.join(canonical_ids.hint("merge"), "doc_id", "left_semi")
    sort_cols = [
        F.col("row")[name]
        for name, dtype in docs.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    numbered_df = canonical_df.withColumn(
        "copy", F.row_number().over(Window.partitionBy("doc_id").orderBy(*sort_cols))
    )
    return (
        numbered_df.where("copy = 1")
        .select("row.*")
        .union(docs.where("doc_id IS NULL"))
    )
