"""Format conversations into token-budgeted training windows using only built-in Spark SQL functions.

Each turn is rendered as `<turn role="user">text</turn>` followed by a newline. `&`, `<` and `>` in roles and texts are
HTML-escaped, which is reversible and prevents content from being mistaken for a marker.

Prefix sums of token counts split a conversation into windows of whole turns that fit a budget. Each window retains
the system turn and repeats the most recent preceding turns as context. Assistant text is included in the loss mask
only in the window where it first appears.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPENING = '<turn role="'
AFTER_ROLE = '">'
CLOSING = "</turn>\n"
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))

# Fallback without tokenizer counts: a token is up to eight letters, up to three digits or another non-space character.
APPROXIMATE_TOKEN = r"\p{L}{1,8}|\p{N}{1,3}|\S"

# A turn's opening marker, role and closing marker count as one token each.
MARKER_TOKENS = 3


@dataclass(frozen=True)
class WindowBudget:
    """Per-window limits: `tokens` in total, and `history_turns` turns and `history_tokens` tokens of repeated context.

    A window boundary is also forced every `block_turns` turns. This lets the blocks of a very long conversation be
    packed in parallel, so no task has to hold more than one of its blocks at a time.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    block_turns: int = 128

    def __post_init__(self):
        if (
            self.tokens < 1
            or self.history_tokens < 0
            or not 0 <= self.history_turns < self.block_turns
        ):
            raise ValueError(f"Impossible budget: {self}")


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    token_count: str | None = None,
) -> DataFrame:
    """Format conversation turns (`conv_id`, `turn`, `role`, `text`) into one row per training window.

    A window's `text` contains `n_repeated` context turns followed by `n_turns` new turns. `first_turn` is the 0-based
    position of the first new turn in its conversation, and `is_last` flags the conversation's final window.
    `loss_spans` gives the 0-based `start` and the `length`, in code points, of each new assistant text. `n_tokens`
    covers markers and texts, with text counts taken from the `token_count` column if given and estimated otherwise.
    Turns are never split: one that is too large for any window gets its own, flagged `over_budget`.

    A conversation's first turn is its system turn if it has the role `system`. Null roles and texts are treated as
    empty, and null ids as a single conversation. Turns are ordered by `turn` with nulls last, then by role and text.
    Duplicate rows are kept as separate turns. Empty input gives empty output.
    """
    text = F.coalesce("text", F.lit(""))
    tokens = (
        F.coalesce(token_count, F.lit(0))
        if token_count
        else F.regexp_count(text, F.lit(APPROXIMATE_TOKEN))
    )
    tokens = F.greatest(tokens.cast("long"), F.lit(0)) + MARKER_TOKENS
    part_key = F.struct(
        "conv_id", F.expr(f"turn DIV {budget.block_turns}").alias("number")
    )
    selected_df = turns.select(
        part_key, "turn", F.coalesce("role", F.lit("")), text, tokens
    )
    keyed_df = selected_df.toDF("part", "turn", "role", "text", "tokens")
    offsets = _part_offsets(keyed_df, budget.block_turns)
    # Row numbering partitions by `part`. Most conversations fit in one part, so only long ones need another shuffle.
    short_df = _group_turns_into_blocks(
        _with_turn_positions(keyed_df, offsets.where("is_only_block")), budget, "part"
    )
    long_df = _group_turns_into_blocks(
        _with_turn_positions(keyed_df, offsets.where("NOT is_only_block")), budget
    )
    return _render_windows(_split_into_windows(short_df.unionByName(long_df)), budget)


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse windows back into their new `turns` (role, text), their `loss_text` and their `formatted_chars`."""

    def parse_turn(segment: Column) -> Column:
        role, text = (
            F.split_part(segment, F.lit(AFTER_ROLE), F.lit(part)) for part in (1, 2)
        )
        role = F.substr(role, F.lit(len(OPENING) + 1))
        return F.struct(
            _unescape_text(role).alias("role"), _unescape_text(text).alias("text")
        )

    segments = F.filter(
        F.split("text", CLOSING),
        lambda segment, i: (i >= F.col("n_repeated")) & (segment != ""),
    )
    targets = F.transform(
        "loss_spans",
        lambda span: _unescape_text(
            F.substr("text", span["start"] + 1, span["length"])
        ),
    )
    return windows.select(
        "conv_id",
        "first_turn",
        "is_last",
        F.transform(segments, parse_turn).alias("turns"),
        F.array_join(targets, "").alias("loss_text"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests for reconciling windows against their source.

    `turns_sha256` covers each turn's role and text, each followed by a newline, and `loss_sha256` covers all text in
    the loss mask. Digests cannot be partially aggregated, so unlike formatting, this check holds a whole conversation
    in memory. Single-window conversations are hashed map-side, so only the text of longer ones is shuffled.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    is_single = F.col("is_last") & (F.col("first_turn") == 0)
    ordered = F.sort_array(
        F.collect_list(F.when(~is_single, F.struct("first_turn", "lines", "loss_text")))
    )

    def digest(name: str) -> Column:
        return F.coalesce(
            F.max(F.when(is_single, F.sha2(name, 256))),
            F.sha2(F.array_join(ordered[name], ""), 256),
        )

    parsed_df = parse_windows(windows).withColumn("lines", F.array_join(lines, ""))
    return parsed_df.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        digest("lines").alias("turns_sha256"),
        F.sum(F.length("loss_text")).alias("loss_chars"),
        digest("loss_text").alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )


def _escape_text(text: Column) -> Column:
    for character, entity in ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def _unescape_text(text: Column) -> Column:
    for character, entity in reversed(ESCAPES):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _part_offsets(turns: DataFrame, block_turns: int) -> DataFrame:
    """Return each part's turn `offset`, its conversation's `last_position`, and whether it is the only block."""
    window_spec = Window.partitionBy("part.conv_id").orderBy(
        F.asc_nulls_last("part.number")
    )
    size = F.col("count")
    total = F.sum("count").over(Window.partitionBy("part.conv_id"))
    counts_df = turns.groupBy("part").count()
    return counts_df.select(
        "part",
        (F.sum(size).over(window_spec) - size).alias("offset"),
        (total - 1).alias("last_position"),
        ((size == total) & (size <= block_turns)).alias("is_only_block"),
    )


def _with_turn_positions(turns: DataFrame, offsets: DataFrame) -> DataFrame:
    """Inner join turns to `offsets` on `part` and add each turn's `position` within its conversation."""
    row_number = F.row_number().over(
        Window.partitionBy("part").orderBy("turn", "role", "text", "tokens")
    )
    joined_df = turns.join(offsets.hint("shuffle_hash"), "part")
    return joined_df.withColumns(
        {"conv_id": F.col("part.conv_id"), "position": F.col("offset") + row_number - 1}
    )


def _group_turns_into_blocks(
    turns: DataFrame, budget: WindowBudget, *partition_cols: str
) -> DataFrame:
    """Return one row per block with its ordered `turns`, including the system turn and any history it may repeat.

    If the turns are already partitioned by `partition_cols`, no shuffle is needed. A block must not span more than
    one value of those columns.

    `before` and `after` are token prefix sums excluding the system turn, and `room` is the budget left after that turn.
    `origin` is the prefix sum at which a window's history starts if the given turn is its first new one.
    """
    block_size = budget.block_turns
    last_use_sql = f"if(is_system, last_position, least(position + {budget.history_turns}, last_position))"
    exploded_df = turns.withColumn(
        "is_system", F.expr("position = 0 AND role = 'system'")
    ).withColumn(
        "block",
        F.expr(
            f"explode(sequence(position DIV {block_size}, {last_use_sql} DIV {block_size}))"
        ),
    )
    keys = ["conv_id", "block", *partition_cols]
    window_spec = Window.partitionBy(*keys).orderBy("position")
    non_system_tokens = F.expr("if(is_system, 0, tokens)")
    sums_df = exploded_df.withColumns(
        {
            "before": F.sum(non_system_tokens).over(window_spec) - non_system_tokens,
            "after": F.sum(non_system_tokens).over(window_spec),
            "room": budget.tokens
            - F.sum(F.col("tokens") - non_system_tokens).over(window_spec),
        }
    )
    min_origin = F.greatest(
        F.col("before") - budget.history_tokens, F.col("after") - F.col("room")
    )
    history_df = sums_df.withColumn(
        "recent",
        F.collect_list("before").over(
            window_spec.rowsBetween(-budget.history_turns, 0)
        ),
    )
    origin = F.least(
        "before", F.array_min(F.filter("recent", lambda before: before >= min_origin))
    )
    turn = F.struct(
        *("position", "tokens", "before", "after", "room", "is_system"),
        origin.alias("origin"),
        F.expr("position = last_position").alias("is_last"),
        F.expr(f"position DIV {block_size} = block").alias("is_own"),
        (F.col("role") == "assistant").alias("is_target"),
        F.concat(F.lit(OPENING), _escape_text(F.col("role")), F.lit(AFTER_ROLE)).alias(
            "head"
        ),
        _escape_text(F.col("text")).alias("body"),
    )
    return (
        history_df.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", "turns")
    )


def _split_into_windows(blocks: DataFrame) -> DataFrame:
    """Split blocks into one row per window, starting a new window at the first turn that would exceed the budget."""
    window_starts_sql = """aggregate(
        filter(turns, turn -> turn.is_own),
        CAST(array() AS array<struct<position: long, origin: long>>),
        (opened, turn) -> if(
            get(opened, 0).origin >= least(turn.before, turn.after - turn.room),
            opened,
            array_prepend(opened, struct(turn.position AS position, turn.origin AS origin))))"""
    windows_sql = """transform(opened, (opening, number) -> struct(
        opening.position AS first_turn,
        filter(turns, turn -> turn.is_system OR turn.before >= opening.origin
            AND (number = 0 OR turn.position < opened[number - 1].position)) AS turns))"""
    return blocks.withColumn("opened", F.expr(window_starts_sql)).selectExpr(
        "conv_id", f"inline({windows_sql})"
    )


def _render_windows(windows: DataFrame, budget: WindowBudget) -> DataFrame:
    loss_spans_sql = f"""aggregate(
        turns,
        struct(0 AS at, CAST(array() AS array<struct<start: int, length: int>>) AS spans),
        (done, turn) -> struct(
            done.at + length(turn.head) + length(turn.body) + {len(CLOSING)} AS at,
            if(turn.is_target AND turn.position >= first_turn,
                array_append(done.spans, struct(done.at + length(turn.head) AS start, length(turn.body) AS length)),
                done.spans) AS spans),
        done -> done.spans)"""
    rendered_turns = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit(CLOSING))
    )
    rendered_df = windows.select(
        "conv_id",
        "first_turn",
        F.expr("size(filter(turns, turn -> turn.position < first_turn))").alias(
            "n_repeated"
        ),
        F.expr("size(filter(turns, turn -> turn.position >= first_turn))").alias(
            "n_turns"
        ),
        F.expr("aggregate(turns, 0L, (total, turn) -> total + turn.tokens)").alias(
            "n_tokens"
        ),
        F.array_join(rendered_turns, "").alias("text"),
        F.expr(loss_spans_sql).alias("loss_spans"),
        F.element_at("turns", -1)["is_last"].alias("is_last"),
    )
    return rendered_df.withColumn("over_budget", F.col("n_tokens") > budget.tokens)
