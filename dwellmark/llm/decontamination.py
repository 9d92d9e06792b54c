"""Benchmark decontamination by template canonicalisation, using only built-in Spark SQL functions.

Numbers, names and units become typed placeholders (slots), so a question keeps its template when they are changed.
Windows of the document templates are hash-joined with those of the benchmark. A match counts if its slots are
consistent: each name, unit or number in the item maps to a single value in the document, and distinct names or units
stay distinct.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark import limits
from dwellmark.functions.sql_text import quoted
from dwellmark.llm.shuffles import SALT, with_salt
from dwellmark.sources.workspace import materialize

# A number, or a run of letters. Punctuation and symbols only separate tokens.
TOKEN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,/][0-9]+){0,4}"

NUMBER, NAME, UNIT = 1, 2, 3

# English numbers that are written as words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"""

# Units of length, mass, volume, time, money and others. Their regular plurals are units too.
UNITS = """mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet
ft yard mile mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre gallon quart pint cup second minute hour
day week month year cent dollar euro yen rupee percent degree mph kph watt volt joule newton acre hectare"""

# Words that often start an English sentence and are not treated as names when capitalised.
SENTENCE_OPENERS = """a an the this that these those there it its he she they we you his her their if when what which
who how why where in on at of for to from with by as and but or so then after before each every is are was were do
does find given let suppose calculate compute solve"""

# Long texts are split into overlapping blocks of this many windows to bound the row size.
WINDOWS_PER_BLOCK = 512

# The Bloom filter for a large benchmark is a table of at most 2^20 64-bit words.
FILTER_ADDRESS_BITS = 20


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for detecting a benchmark leak.

    Templates are compared in windows of `window` tokens. A document leaks an item if matching windows cover
    `min_tokens` of the item's tokens, or all of a shorter item. Windows with changed slots count only if at least
    `min_consistency` of the slots in their aligned span are consistent, and if the span contains at least half a window
    of literal (non-slot) tokens. Without that requirement, any list of numbers or names would match any other.
    """

    window: int = 8
    min_tokens: int = 13
    min_consistency: float = 0.8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per (`doc_id`, `item_id`) where the document contains the item, verbatim or re-parameterised.

    `matched_tokens` is the number of item tokens found, `coverage` is their fraction of the item, and `changed_slots`
    is how many of them have different values. Case and punctuation are ignored, except that a capital marks a name.

    The full `text` is searched. Null and empty texts match nothing, nor do items shorter than a window, which are too
    short to distinguish from ordinary text. Rows that share an id, including null, are reported together, so duplicate
    rows do not affect the result. If either input is empty, the result is empty.
    """
    return _match_benchmark_items(docs.select("doc_id", "text"), benchmark, rules)


def drop_leaking_documents(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop rows whose own text leaks a benchmark item, regardless of null or duplicate ids. See `find_leaks`."""
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id")
    leaking_keys = materialize(
        _match_benchmark_items(docs.select(join_key, "text"), benchmark, rules)
        .select("doc_id")
        .distinct()
    )
    keyed_docs = docs.select(
        join_key, F.struct(*map(quoted, docs.columns)).alias("row")
    )
    can_broadcast = leaking_keys.count() <= limits.BROADCAST_ROWS.of(docs.sparkSession)
    return keyed_docs.join(
        leaking_keys.hint("broadcast" if can_broadcast else "shuffle_hash"),
        "doc_id",
        "left_anti",
    ).select("row.*")


def template_windows(texts: DataFrame, window: int) -> DataFrame:
    """Explode each `text` into sliding windows with `n_tokens`, `place` (token offset), `key`, `tokens` and `codes`.

    `n_tokens` is the length of the whole text. A token's code is its slot type, or its hash if it is not a slot, and
    the key is a hash of the codes. A window that is mostly slots is also keyed by its tokens, which match
    case-insensitively. All other columns are passed through.
    """
    passthrough_cols = [quoted(name) for name in texts.columns if name != "text"]
    tokenized = texts.select(
        *passthrough_cols,
        F.regexp_extract_all("text", F.lit(TOKEN), 0).alias("written"),
    )
    block_sql = (
        f"struct(first, slice(written, first + 1, {WINDOWS_PER_BLOCK + window - 1}))"
    )
    block_starts = (
        f"sequence(0, greatest(size(written) - {window}, 0), {WINDOWS_PER_BLOCK})"
    )
    blocks = tokenized.selectExpr(
        *passthrough_cols,
        "size(written) AS n_tokens",
        f"inline_outer(transform({block_starts}, first -> {block_sql})) AS (first, block)",
    )
    uppercased = blocks.withColumn(
        "tokens", F.transform("block", lambda token: F.upper(token))
    )
    encoded = uppercased.withColumn(
        "codes", F.zip_with("block", "tokens", _encode_token)
    ).drop("block")

    window_starts = (
        f"if(size(codes) >= {window}, sequence(0, size(codes) - {window}), NULL)"
    )
    codes = [f"codes[at + {offset}]" for offset in range(window)]
    slot_count = " + ".join(
        f"int({code} BETWEEN {NUMBER} AND {UNIT})" for code in codes
    )
    tokens = f"slice(tokens, at + 1, {window})"
    template_hash = f"xxhash64({', '.join(codes)})"
    keys = f"if(2 * ({slot_count}) <= {window}, array({template_hash}), array({template_hash}, xxhash64({tokens})))"
    exploded = encoded.selectExpr("*", f"explode({window_starts}) AS at")
    return exploded.selectExpr("*", f"explode({keys}) AS key").selectExpr(
        *passthrough_cols,
        "n_tokens",
        "first + at AS place",
        "key",
        f"{tokens} AS tokens",
        f"slice(codes, at + 1, {window}) AS codes",
    )


def _encode_token(written: Column, folded: Column) -> Column:
    units = [unit + suffix for unit in UNITS.upper().split() for suffix in ("", "S")]
    is_capitalised = (F.ascii(written) == F.ascii(folded)) & (written != folded)
    return (
        F.when((folded < "A") | folded.isin(NUMBER_WORDS.upper().split()), NUMBER)
        .when(folded.isin(units), UNIT)
        .when(is_capitalised & ~folded.isin(SENTENCE_OPENERS.upper().split()), NAME)
        .otherwise(F.xxhash64(folded))
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build the benchmark windows. Items are also indexed without name slots, since a case change would hide names."""
    variants = benchmark.select(
        "item_id", F.explode(F.array("text", F.upper("text"))).alias("text")
    )
    renames = {
        "place": "item_place",
        "tokens": "item_tokens",
        "codes": "item_codes",
        "n_tokens": "item_length",
    }
    return materialize(
        template_windows(variants, window).withColumnsRenamed(renames).distinct()
    )


def _join_benchmark_windows(
    doc_windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Join document windows to benchmark windows, broadcasting the latter if their estimated size is within the limit.

    Otherwise a Bloom filter of bounded size is broadcast, and only the windows that pass it are shuffled. Those are
    salted to avoid skew, since a passage shared by many documents passes the filter for all of them.
    """
    estimated_bytes = F.sum(
        F.octet_length(F.array_join("item_tokens", ""))
        + 24 * F.size("item_tokens")
        + 80
    )
    if (item_windows.agg(estimated_bytes).first()[0] or 0) <= limits.BROADCAST_BYTES.of(
        item_windows.sparkSession
    ):
        return doc_windows.join(F.broadcast(item_windows), "key")
    word_index = F.shiftrightunsigned("key", 64 - FILTER_ADDRESS_BITS).alias("word")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = F.broadcast(
        item_windows.groupBy(word_index).agg(F.bit_or(mask).alias("set_bits"))
    )
    candidates = (
        doc_windows.select("*", word_index)
        .join(bloom_filter, "word")
        .where(mask.bitwiseAND(F.col("set_bits")) == mask)
    )
    salted = materialize(with_salt(candidates.select(doc_windows.columns), "doc_id"))
    return salted.join(
        salted.select("key", SALT).distinct().join(item_windows, "key"), ["key", SALT]
    )


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    hits = _join_benchmark_windows(
        template_windows(docs, rules.window),
        _build_benchmark_windows(benchmark, rules.window),
    )
    pairs_sql = """transform(item_tokens, (was, step) -> struct(item_place + step AS place, item_codes[step] AS type, was,
        tokens[step] AS now, tokens = item_tokens AS is_verbatim))"""
    # All windows in an aligned span share the same document-to-item offset, which bounds the group size.
    spans = hits.groupBy(
        "doc_id", "item_id", "item_length", F.expr("place - item_place")
    ).agg(F.array_distinct(F.flatten(F.collect_set(F.expr(pairs_sql)))).alias("pairs"))
    slots = F.filter("pairs", lambda pair: pair["type"].between(NUMBER, UNIT))
    is_consistent = _count_slot_conflicts(slots) <= (
        1 - rules.min_consistency + 1e-9
    ) * F.size(slots)
    literals = F.filter("pairs", lambda pair: ~pair["type"].between(NUMBER, UNIT))
    has_enough_literals = (
        2 * F.size(F.array_distinct(literals["place"])) >= rules.window
    )
    verbatim_pairs = F.filter("pairs", lambda pair: pair["is_verbatim"])
    valid_pairs = F.when(has_enough_literals & is_consistent, F.col("pairs")).otherwise(
        verbatim_pairs
    )
    token_matches = spans.select(
        "doc_id", "item_id", "item_length", F.inline(valid_pairs)
    )
    matched_positions = token_matches.groupBy("doc_id", "item_id", "place").agg(
        F.max("item_length").alias("item_length"),
        F.every(F.col("was") != F.col("now")).alias("is_changed"),
    )
    item_matches = matched_positions.groupBy("doc_id", "item_id").agg(
        F.count("*").alias("matched_tokens"),
        (F.count("*") / F.max("item_length")).alias("coverage"),
        F.count_if("is_changed").alias("changed_slots"),
    )
    return item_matches.where(f"matched_tokens >= {rules.min_tokens} OR coverage = 1")


def _count_slot_conflicts(slots: Column) -> Column:
    """Count inconsistent slot substitutions. Distinct numbers may map to one value, as that can happen by chance."""

    def count_distinct(pairs: Column, *fields: str) -> Column:
        return F.size(
            F.array_distinct(
                F.transform(
                    pairs, lambda pair: F.struct(*(pair[name] for name in fields))
                )
            )
        )

    non_numeric = F.filter(slots, lambda pair: pair["type"] != NUMBER)
    one_to_many = count_distinct(slots, "type", "was", "now") - count_distinct(
        slots, "type", "was"
    )
    many_to_one = count_distinct(non_numeric, "type", "was", "now") - count_distinct(
        non_numeric, "type", "now"
    )
    return one_to_many + many_to_one
