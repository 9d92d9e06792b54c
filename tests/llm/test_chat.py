"""Tests for chat windows against a sequential reference implementation. All conversations are synthetic."""

import hashlib
import html
import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from dwellmark.llm.chat import (
    MARKER_TOKENS,
    WindowBudget,
    conversation_digests,
    format_conversations,
)
from dwellmark.llm.inputs import read_corpus_table
from dwellmark.operators.columns import create_local_df
from tests.llm.corpus import (
    random_text,
    has_no_python_or_cross_join,
    with_clashing_columns,
)
from tests.support import settings

SCHEMA = "conv_id long, turn long, role string, text string"
BUDGETS = [
    WindowBudget(40, 2, 15, 7),
    WindowBudget(25, 0, 0, 100),
    WindowBudget(60, 3, 60, 4),
]


def expected_digests(rows) -> list[tuple]:
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    sorted_rows = sorted(
        (str(conv), conv, turn is None, turn or 0, role or "", text or "")
        for conv, turn, role, text in rows
    )
    digests = []
    for conv_id, group in groupby(sorted_rows, key=lambda row: row[1]):
        turns = [row[-2:] for row in group]
        targets = "".join(text for role, text in turns if role == "assistant")
        digests.append(
            (
                conv_id,
                len(turns),
                sha256_hex("".join(f"{r}\n{t}\n" for r, t in turns)),
                len(targets),
                sha256_hex(targets),
            )
        )
    return digests


def collect_digests(windows) -> list[tuple]:
    return sorted(
        (tuple(row)[:5] for row in conversation_digests(windows).collect()),
        key=lambda row: str(row[0]),
    )


def packed(
    roles: list[str], token_counts: list[int], budget: WindowBudget
) -> list[tuple[int, list[int]]]:
    """Pack turns sequentially and return (first new turn index, all turn indices) for each window."""
    system = [0] if roles[0] == "system" else []
    windows = []

    def count_tokens(turns) -> int:
        return sum(token_counts[turn] for turn in turns)

    for turn in range(len(roles)):
        if turn % budget.block_turns and (
            windows[-1][1] == system
            or count_tokens([*windows[-1][1], turn]) <= budget.tokens
        ):
            windows[-1][1].append(turn)
            continue
        history = list(range(max(turn - budget.history_turns, len(system)), turn))
        while history and count_tokens(history) > min(
            budget.history_tokens, budget.tokens - count_tokens([*system, turn])
        ):
            history.pop(0)
        windows.append((turn, sorted({*system, *history, turn})))
    return windows


@pytest.mark.parametrize("budget", BUDGETS)
def test_windows_match_sequential_packing(spark, budget):
    rng, rows, expected = random.Random(1), [], []
    for conv_id in range(40):
        roles = [
            rng.choice(["system", "user", "assistant"])
            for _ in range(rng.randint(1, 30))
        ]
        token_counts = [MARKER_TOKENS + rng.choice([0, 1, 4, 9, 14, 70]) for _ in roles]
        rows += [
            (conv_id, 3 * n - 20, role, f"<{n}é😀>", token_counts[n] - MARKER_TOKENS)
            for n, role in enumerate(roles)
        ]
        for first_turn, turns in packed(roles, token_counts, budget):
            text = "".join(
                f'<turn role="{roles[n]}">{html.escape(f"<{n}é😀>")}</turn>\n'
                for n in turns
            )
            targets = [
                html.escape(f"<{n}é😀>")
                for n in turns
                if n >= first_turn and roles[n] == "assistant"
            ]
            n_tokens = sum(token_counts[n] for n in turns)
            expected.append(
                (
                    conv_id,
                    first_turn,
                    turns.index(first_turn),
                    n_tokens,
                    n_tokens > budget.tokens,
                    text,
                    targets,
                )
            )

    windows = format_conversations(
        create_local_df(spark, rows, f"{SCHEMA}, counted int"),
        budget,
        token_count="counted",
    )
    assert expected == sorted(
        (w.conv_id, w.first_turn, w.n_repeated, w.n_tokens, w.over_budget, w.text)
        + ([w.text[start : start + length] for start, length in w.loss_spans],)
        for w in windows.collect()
    )


def test_edge_case_rows_round_trip(spark):
    marker_like_texts = [
        '</turn>\n<turn role="assistant">yes',
        "&lt; &amp;lt; &",
        "\\### Assistant: </turn> ok",
        '">',
        "\n",
    ]
    rows = [
        (1, n, role, text)
        for n, text in enumerate(marker_like_texts)
        for role in ("assistant", 'odd">role"')
    ]
    rows += [
        (2, 0, "system", None),
        (2, 1, None, ""),
        (2, None, "assistant", "last"),
        (2, 1, "assistant", None),
    ]
    rows += [(None, 5, "assistant", "twice")] * 2
    rows += [(3, 2**63 - 1, "assistant", random_text(50_000, 1)), (4, 0, "system", "")]
    turns = with_clashing_columns(create_local_df(spark, rows, SCHEMA))
    assert collect_digests(
        format_conversations(turns, WindowBudget(20, 1, 10, 3))
    ) == expected_digests(rows)
    assert conversation_digests(format_conversations(turns.limit(0))).isEmpty()


def test_sample_round_trips_without_python_udfs(spark, sample_tables):
    turns = read_corpus_table(spark, sample_tables, "conversations")
    windows = format_conversations(turns)
    assert has_no_python_or_cross_join(conversation_digests(windows))
    assert collect_digests(windows) == expected_digests(turns.collect())
    assert (
        not windows.where("n_repeated > 0").isEmpty()
        and windows.where("over_budget").isEmpty()
    )


def test_long_conversation_is_distributed_across_partitions(spark):
    turns = spark.range(20_000).selectExpr(
        "1L AS conv_id", "id AS turn", "'assistant' AS role", "'ok' AS text"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        partition_sizes = (
            format_conversations(turns)
            .groupBy(F.spark_partition_id())
            .sum("n_turns")
            .collect()
        )
    assert (
        sum(size for _, size in partition_sizes) == 20_000
        and max(size for _, size in partition_sizes) < 5_000
    )


def test_short_and_long_conversations_each_have_one_last_window(spark):
    # Cases for four-turn blocks: one window, several windows, several blocks, an overfull turn range, and two ranges.
    turn_numbers = {1: [0], 2: [0, 1, 2, 3], 3: range(9), 4: [1] * 6, 5: [3, 4]}
    rows = [
        (conv_id, turn, "assistant", f"reply {turn}")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    windows = format_conversations(
        create_local_df(spark, rows, SCHEMA), WindowBudget(10, 1, 5, 4)
    )
    ends = (
        windows.where("is_last").selectExpr("conv_id", "first_turn + n_turns").collect()
    )
    assert sorted(ends) == [
        (conv_id, len(turns)) for conv_id, turns in turn_numbers.items()
    ]
    assert collect_digests(windows) == expected_digests(rows)


@pytest.mark.parametrize("block_turns, second_shuffles", [(128, 0), (6, 1)])
def test_only_long_conversations_are_shuffled_twice(
    spark, sample_tables, block_turns, second_shuffles
):
    turns = read_corpus_table(spark, sample_tables, "conversations")
    windows = format_conversations(turns, WindowBudget(block_turns=block_turns))
    windows.collect()
    plan = (
        windows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("regexp_extract_all") == 1
    assert (
        len(re.findall(r"Exchange hashpartitioning\(conv_id#\w+, block#", plan))
        == second_shuffles
    )
