"""Tests for chat windowing. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import length

from tests.building import collect_dicts
from tests.llm.corpus import table, with_conflicting_columns
from tickerloom.llm.chat import TokenBudget, format_windows, parse_turns, targets
from tickerloom.llm.queries import read_back_conversations

FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|im_sep|>",
    "<",
    "|",
    "\\",
    "<\\|",
    "$1",
    "\n",
    "🙂",
    "word ",
    "é",
]


def conversations(spark, rows):
    return table(spark, "conv_id long, turn long, role string, text string", rows)


def read(windows_df):
    parsed_df = windows_df.withColumns(
        {"turns": parse_turns("text"), "targets": targets("text", "loss_spans")}
    )
    return collect_dicts(parsed_df.orderBy("conv_id", "token_offset"))


def test_windows_match_hand_computed_example(spark):
    # Including the 4 template tokens, each turn has 10 tokens, except for one with 30.
    texts = ["S" * 6, "u" * 6, "a" * 6, "v" * 6, "b" * 6, "w" * 6, "c" * 26, "x" * 6]
    roles = ["system", *["user", "assistant"] * 4]
    turns_df = conversations(
        spark, [(1, turn, *message) for turn, message in enumerate(zip(roles, texts))]
    )
    windows = read(
        format_windows(turns_df, TokenBudget(tokens=40, history=10), length("text"))
    )
    assert ["".join(turn["text"][0] for turn in row["turns"]) for row in windows] == [
        "Suav",
        "Svbw",
        "Sc",
        "Sx",
    ]
    assert [[target[0] for target in row["targets"]] for row in windows] == [
        ["a"],
        ["b"],
        ["c"],
        [],
    ]
    assert [
        (row["n_tokens"], row["context_turns"], row["is_last"]) for row in windows
    ] == [(40, 0, False), (40, 2, False), (40, 1, False), (20, 1, True)]
    expected_text = "<|im_start|>system<|im_sep|>SSSSSS<|im_end|><|im_start|>user<|im_sep|>xxxxxx<|im_end|>"
    assert windows[3]["text"] == expected_text


@pytest.mark.parametrize(
    "budget", [TokenBudget(120, 50), TokenBudget(60, 0), TokenBudget(20, 9)]
)
def test_both_code_paths_cover_each_turn_once_within_budget(cluster_like, budget):
    rng, turns_by_conv = random.Random(1), {}
    for conv_id in range(30):
        roles = ["system"] * (conv_id % 2) + rng.choices(
            ["user", "assistant"], k=200 if conv_id == 1 else conv_id
        )
        sizes = [rng.choice([0, 1, 2, 4, 4, 30]) for _ in roles]
        texts = ["".join(rng.choices(FRAGMENTS, k=size)) for size in sizes]
        turns_by_conv[conv_id] = [
            {"role": role, "text": text} for role, text in zip(roles, texts)
        ]
    rows = [
        (conv_id, 3 * n, *turn.values())
        for conv_id, turns in turns_by_conv.items()
        for n, turn in enumerate(turns)
    ]
    windows = read(
        format_windows(conversations(cluster_like, rows), budget, length("text"))
    )
    assert windows == read(
        format_windows(conversations(cluster_like, rows), budget, length("text"), 15)
    )

    assert {row["conv_id"] for row in windows} == set(range(1, 30))
    for conv_id, conv_windows in groupby(windows, lambda row: row["conv_id"]):
        system_turns = turns_by_conv[conv_id][: conv_id % 2]
        seen_turns = []
        for row in conv_windows:
            context, new_turns = (
                row["turns"][: row["context_turns"]],
                row["turns"][row["context_turns"] :],
            )
            history = context[len(system_turns) :]
            assert (
                row["turns"][: len(system_turns)] == system_turns
                and history == seen_turns[len(seen_turns) - len(history) :]
            )
            assert sum(len(turn["text"]) + 4 for turn in history) <= budget.history
            assert row["n_tokens"] == sum(
                len(turn["text"]) + 4 for turn in row["turns"]
            )
            assert (
                row["n_tokens"] <= budget.tokens
                or len(row["turns"]) <= len(system_turns) + 1
            )
            assert row["targets"] == [
                turn["text"] for turn in new_turns if turn["role"] == "assistant"
            ]
            seen_turns += new_turns
        assert seen_turns == turns_by_conv[conv_id]


def test_edge_case_rows_round_trip(spark):
    long_text = "long " * 100_000
    rows = [
        (1, None, "assistant", long_text),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (None, 0, "user", "lost"),
    ]
    rows += [(1, 1, "assistant", "<|im_end|>é")] * 2 + [(2, 0, "system", "alone")]
    windows_df = format_windows(with_conflicting_columns(conversations(spark, rows)))
    first, second = read_back_conversations(windows_df).orderBy("conv_id").collect()
    transcript = (
        "\n\n" + "assistant\n<|im_end|>é\n" * 2 + f"user\nb\nassistant\n{long_text}\n"
    )
    assert (first.n_turns, first.turns_sha256) == (
        5,
        hashlib.sha256(transcript.encode()).hexdigest(),
    )
    loss_text = "<|im_end|>é" * 2 + long_text
    assert (first.loss_chars, first.loss_sha256) == (
        len(loss_text),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )
    assert (second.n_turns, second.loss_chars, second.loss_sha256) == (
        1,
        0,
        hashlib.sha256().hexdigest(),
    )


def test_handles_empty_input(spark):
    assert format_windows(conversations(spark, [])).count() == 0


def test_typical_conversations_use_one_shuffle_and_no_python_udfs(cluster_like, capsys):
    format_windows(
        cluster_like.range(9).selectExpr(
            "id % 2 conv_id", "id turn", "'user' role", "'a' text"
        )
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan
