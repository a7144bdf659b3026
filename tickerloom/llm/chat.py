"""Format conversations as training windows with a token budget and a loss mask.

Each turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Prefix sums of token counts give each turn an
offset in its conversation, and window assignment depends only on these offsets. This avoids a sequential pass
over each conversation, so very long ones can be distributed across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from tickerloom.operators.keyed import with_sums_before
from tickerloom.operators.skew import salted_join
from tickerloom.runtime import broadcast_if_small, materialize

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"
# Per-turn token overhead: three markers plus the role.
TEMPLATE_TOKENS = 4
# Conversations with more turns than this are distributed across tasks.
MAX_TURNS_PER_TASK = 10_000


@dataclass(frozen=True)
class TokenBudget:
    """Per-window token limits: ``tokens`` in total, including up to ``history`` for repeating whole preceding turns."""

    tokens: int = 2048
    history: int = 256

    def __post_init__(self) -> None:
        if not 0 <= 2 * self.history < self.tokens:
            raise ValueError("The history must take less than half of the budget.")


def escape(text: Column) -> Column:
    """Escape template markers by adding a backslash to every ``<|``, ``<\\|`` and so on. Other text is unchanged."""
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by ``escape``."""
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def estimated_tokens(text: str | Column) -> Column:
    """Estimate the token count at four bytes per token, which is typical of subword vocabularies."""
    return ceil(octet_length(text) / 4)


def format_windows(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    token_count: Column | None = None,
    max_turns_per_task: int = MAX_TURNS_PER_TASK,
) -> DataFrame:
    """Return one row per training window from turns with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Each turn is new in exactly one window. Later windows start by repeating the opening system turn and recent
    history; ``context_turns`` counts these turns. ``loss_spans`` holds the zero-based ``start`` and ``length`` in
    ``text`` of each new assistant message, so each is a target once. ``token_offset`` orders the windows, and
    ``is_last`` marks the final one. ``token_count`` counts a turn's text tokens and defaults to ``estimated_tokens``.

    Turns are never truncated: if a turn or the system turn is too long, ``n_tokens`` exceeds the budget. Null texts
    and roles are treated as empty. Null turn numbers sort last, and ties are broken by role and text. Duplicate rows
    are kept as separate turns. Rows with a null ``conv_id`` are dropped, and other columns are ignored.
    """
    text_tokens = greatest(
        estimated_tokens("text") if token_count is None else token_count, lit(0)
    )
    turns = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
        (text_tokens.cast("long") + TEMPLATE_TOKENS).alias("tokens"),
    )
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialize(
        turn_counts.filter(col("count") > max_turns_per_task).select("conv_id")
    )
    if not (n_long_convs := long_conv_ids.count()):
        return _group_into_windows(_with_offsets_single_task(turns), budget)
    long_conv_ids = broadcast_if_small(long_conv_ids, n_long_convs)
    return _group_into_windows(
        _with_offsets_single_task(turns.join(long_conv_ids, "conv_id", "left_anti")),
        budget,
    ).union(
        _group_into_windows(
            _with_offsets_distributed(
                turns.join(long_conv_ids, "conv_id", "left_semi")
            ),
            budget,
        )
    )


def parse_turns(text: str | Column) -> Column:
    """Parse a formatted window into an array of turns, each with ``role`` and ``text``."""
    raw_turns = F.filter(split(text, rf"\Q{TURN_START}\E"), lambda turn: turn != "")
    return transform(
        raw_turns,
        lambda turn: struct(
            unescape(substring_index(turn, ROLE_END, 1)).alias("role"),
            unescape(
                substring_index(substring_index(turn, ROLE_END, -1), TURN_END, 1)
            ).alias("text"),
        ),
    )


def targets(text: str | Column, loss_spans: str | Column) -> Column:
    """Extract and unescape the text of each loss span in a window."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(text, span["start"] + 1, span["length"])),
    )


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), col("role"), col("text"), col("tokens")]


def _system_turn() -> Column:
    return when(
        (col("start") == 0) & (col("role") == "system"), struct("text", "tokens")
    )


def _with_offsets_single_task(turns: DataFrame) -> DataFrame:
    """Add each turn's offset ``start``, and its conversation's ``total`` tokens and ``system`` turn."""
    window_spec = Window.partitionBy("conv_id").orderBy(*_turn_order())
    running_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_offsets = turns.withColumn(
        "start", F.sum("tokens").over(running_frame) - col("tokens")
    )
    return with_offsets.withColumns(
        {
            "total": F.sum("tokens").over(full_frame),
            "system": F.first(_system_turn()).over(running_frame),
        }
    )


def _with_offsets_distributed(turns: DataFrame) -> DataFrame:
    """Add the same columns as ``_with_offsets_single_task``, using prefix sums over evenly sized slices."""
    with_offsets = materialize(
        with_sums_before(turns, ["conv_id"], _turn_order(), start=col("tokens"))
    )
    conv_summary = with_offsets.groupBy("conv_id").agg(
        F.sum("tokens").alias("total"), F.max(_system_turn()).alias("system")
    )
    return salted_join(with_offsets, conv_summary, ["conv_id"], ["start"])


def _render_turn(role: Column, text: Column, start: Column, end: Column) -> Column:
    """Build a struct with the rendered turn, its token offsets, target flag and header length."""
    header = concat(lit(TURN_START), escape(role), lit(ROLE_END))
    body = escape(text)
    return struct(
        start.cast("long").alias("start"),
        end.alias("end"),
        (role == "assistant").alias("is_target"),
        F.length(header).alias("head"),
        concat(header, body, lit(TURN_END)).alias("rendered"),
    )


def _group_into_windows(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Build windows by grouping turns into strides by start offset, along with their candidate history turns."""
    start, system_tokens, history = map(col, ("start", "fixed", "history"))
    # Every window reserves tokens for the system turn. History can use up to half of the remaining budget.
    remaining = greatest(budget.tokens - system_tokens, lit(1))
    turns = turns.withColumn("fixed", zeroifnull("system.tokens"))
    turns = turns.withColumn(
        "history", least(lit(budget.history), floor(remaining / 2))
    )
    # The first stride has no history, so it also gets the history budget.
    first_stride = greatest(
        floor((start - system_tokens - history) / (remaining - history)), lit(0)
    )
    last_stride = greatest(
        floor((start - system_tokens) / (remaining - history)), first_stride
    )
    strides = (
        turns.withColumn("stride", explode(sequence(first_stride, last_stride)))
        .groupBy("conv_id", "stride")
        .agg(
            sort_array(
                collect_list(
                    _render_turn(col("role"), col("text"), start, start + col("tokens"))
                )
            ),
            F.min(when(col("stride") == first_stride, start)),
            F.max(start),
            F.max(start + col("tokens")),
            *map(F.first, ("total", "system", "fixed", "history")),
        )
        .toDF(
            "conv_id",
            "stride",
            "turns",
            "first",
            "last",
            "end",
            "total",
            "system",
            "fixed",
            "history",
        )
    )
    return _assemble_windows(
        _spans(strides.filter("first IS NOT NULL"), budget), budget
    )


def _spans(strides: DataFrame, budget: TokenBudget) -> DataFrame:
    """Add the offset range ``[low, high)`` of each window's new turns. An overflowing last turn gets its own window."""
    first, last, end, system_tokens = map(col, ("first", "last", "end", "fixed"))

    def make_span(low: Column, high: Column) -> Column:
        return struct(low.alias("low"), high.alias("high"))

    body_start = greatest(first, system_tokens)
    should_split = (system_tokens + end - body_start > budget.tokens) & (
        last > body_start
    )
    spans = when(
        should_split, array(make_span(first, last), make_span(last, end))
    ).otherwise(array(make_span(first, end)))
    return strides.select("*", inline(spans))


def _assemble_windows(spans: DataFrame, budget: TokenBudget) -> DataFrame:
    """Prepend the system turn and as much history as fits, and compute loss spans for the new assistant turns."""
    low, high, system_tokens, system = map(col, ("low", "high", "fixed", "system"))
    history_start = least(
        low,
        greatest(
            low - col("history"), high + system_tokens - budget.tokens, system_tokens
        ),
    )
    system_turn = when(
        (low > 0) & system.isNotNull(),
        _render_turn(lit("system"), system["text"], lit(0), system_tokens),
    )
    window_turns = F.filter(
        "turns", lambda turn: (turn["start"] >= history_start) & (turn["end"] <= high)
    )

    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        turn_length = F.length(turn["rendered"])
        start = acc["at"] + turn["head"]
        length = turn_length - turn["head"] - len(TURN_END)
        span = struct(start.alias("start"), length.alias("length"))
        updated_spans = when(
            turn["is_target"] & (turn["start"] >= low), array_append(acc["spans"], span)
        )
        return struct(
            (acc["at"] + turn_length).alias("at"),
            updated_spans.otherwise(acc["spans"]).alias("spans"),
        )

    initial_state = struct(
        lit(0).alias("at"),
        array().cast("array<struct<start: int, length: int>>").alias("spans"),
    )
    return spans.withColumn(
        "turns", array_compact(array_prepend(window_turns, system_turn))
    ).select(
        "conv_id",
        low.alias("token_offset"),
        (high == col("total")).alias("is_last"),
        aggregate(
            "turns",
            lit(0).cast("long"),
            lambda acc, turn: acc + turn["end"] - turn["start"],
        ).alias("n_tokens"),
        size(F.filter("turns", lambda turn: turn["start"] < low)).alias(
            "context_turns"
        ),
        array_join("turns.rendered", "").alias("text"),
        aggregate("turns", initial_state, accumulate_loss_spans)["spans"].alias(
            "loss_spans"
        ),
    )
