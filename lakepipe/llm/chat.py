"""Formatting conversations as training windows that fit a token budget. Only built-in functions are used.

Each turn is written as ``<s>role<|text|>text</s>``. Where a role or text holds one of the ``CONTROL_STRINGS``, a
backslash is put after its first character, and one more where there are some already. Nothing else changes, and
:func:`unescape` undoes it exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepipe.errors import SettingsError
from lakepipe.frames import with_columns_once
from lakepipe.functions.text import null_to_empty
from lakepipe.llm import corpus
from lakepipe.operators.running import running_total

OPEN, TEXT, CLOSE = "<s>", "<|text|>", "</s>"
# This template's markers, and those that common tokenizers would read as special tokens.
CONTROL_STRINGS = (
    OPEN,
    TEXT,
    CLOSE,
    "[INST]",
    "[/INST]",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)
# The three markers and the role.
TOKENS_PER_TURN = 4
_CONTROL_SUFFIX_PATTERN = "|".join(
    re.escape(control[1:]) for control in CONTROL_STRINGS
)
_SPAN_SCHEMA = "struct<start: int, first: int, last: int>"


def escape(text: Column) -> Column:
    return F.regexp_replace(
        text, rf"([<\[])(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))", r"$1\\"
    )


def unescape(text: Column) -> Column:
    return F.regexp_replace(
        text, rf"([<\[])\\(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))", "$1"
    )


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\S+"))


def format_windows(
    conversations: DataFrame,
    budget: int = 2048,
    history_turns: int = 2,
    history_tokens: int = 512,
    count_tokens: Callable[[Column], Column] = count_words,
    section_turns: int = 256,
) -> DataFrame:
    """Cut conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows of whole turns.

    A window holds the conversation's opening system turn, if it has one; then up to ``history_turns`` earlier turns
    of together at most ``history_tokens``; then as many new turns as fit into ``budget`` tokens. Every turn is new in
    exactly one window. One that is too long even alone is never cut: its window's ``n_tokens`` exceeds the budget.

    Returns ``conv_id``, ``first_turn`` (the first new turn's place, from 0), ``n_repeated`` (the turns before it),
    ``n_tokens``, ``text`` and ``loss_spans``. These are the half-open code point spans of the new assistant texts, so
    repeated targets are masked.

    Turns are ordered by number, null last, then by role and text; repeated rows are turns of their own. Null roles and
    texts are empty. Rows without ``conv_id`` form one conversation. Other columns are ignored. Conversations are
    handled in sections of ``section_turns``, each of which starts a new window, so that no task holds a huge one whole.
    """
    if budget < 1 or not 0 <= history_turns < section_turns:
        raise SettingsError(
            "budget must be at least 1, and history_turns from 0 to below section_turns"
        )
    corpus.configure_session(conversations)
    sections = _split_into_sections(conversations, section_turns, history_turns)
    sizes = F.transform(
        "turns",
        lambda turn: (count_tokens(turn["text"]) + TOKENS_PER_TURN).cast("long"),
    )
    derived = {
        "sums": _prefix_sums(sizes),
        "carried": F.array_size(F.filter("turns", lambda turn: ~turn["new"])),
        "pinned": F.col("turns")[0]["opening"]
        & (F.col("turns")[0]["role"] == "system"),
    }
    sections = with_columns_once(sections, derived)
    windows = F.transform(
        _window_spans(budget, history_turns, history_tokens),
        lambda span: _build_window(span, section_turns),
    )
    return _render(sections.select("conv_id", F.inline(windows)))


def parse_turns(window_text: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted window."""
    bodies = F.array_remove(
        F.split(window_text, f"{re.escape(OPEN)}|{re.escape(CLOSE)}"), ""
    )
    return F.transform(
        bodies,
        lambda body: F.struct(
            unescape(F.substring_index(body, TEXT, 1)).alias("role"),
            unescape(F.substring_index(body, TEXT, -1)).alias("text"),
        ),
    )


def extract_targets(window_text: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask of a formatted window."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            window_text.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _split_into_sections(
    conversations: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """The sorted ``turns`` of each section, led by those that it may repeat from earlier ones."""
    order = ["unnumbered", "turn", "role", "text"]
    # As a struct, a null id equals itself in a join.
    rows = conversations.select(
        F.struct("conv_id").alias("key"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        null_to_empty(F.col("role").cast("string")).alias("role"),
        null_to_empty(F.col("text").cast("string")).alias("text"),
    )
    long = corpus.checkpoint_lookup_with_metrics(
        rows.groupBy("key").count().filter(F.col("count") > section_turns),
        "long-conversations",
    )
    dealt = rows.withColumns(
        {"section": F.lit(0).cast("long"), "new": F.lit(True), "opening": F.lit(True)}
    )
    if long.figures["rows"]:
        numbered = rows.join(long.frame, "key").withColumn(
            "row", F.monotonically_increasing_id()
        )
        numbered = running_total(
            corpus.stored(numbered, "turns"),
            ["key"],
            [*order, "row"],
            F.lit(1),
            "number",
        )
        own, last = (
            F.floor((F.col(name) - 1) / section_turns) for name in ("number", "count")
        )
        opening = F.col("number") == 1
        as_history = F.least(
            F.floor((F.col("number") - 1 + history_turns) / section_turns), last
        )
        until = F.when(opening & (F.col("role") == "system"), last).otherwise(
            as_history
        )
        copied = numbered.withColumn("section", F.explode(F.sequence(own, until)))
        copied = copied.withColumns(
            {"new": F.col("section") == own, "opening": opening}
        ).select(*dealt.columns)
        dealt = dealt.join(long.frame, "key", "left_anti").unionByName(copied)
    turn = F.struct("new", (~F.col("opening")).alias("later"), *order, "opening")
    return dealt.groupBy(F.col("key.conv_id"), "section").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )


def _prefix_sums(values: Column) -> Column:
    """Element i is the sum of the first i values."""
    start = F.array(F.lit(0)).cast("array<long>")
    return F.aggregate(
        values,
        start,
        lambda sums, value: F.array_append(sums, F.element_at(sums, -1) + value),
    )


def _window_token_count(start: Column, last: Column) -> Column:
    """The size of a window of the turns ``start`` to ``last``, with the system turn if that lies before them."""
    sums = F.col("sums")
    return (
        sums[last + 1]
        - sums[start]
        + F.when(F.col("pinned") & (start > 0), sums[1]).otherwise(0)
    )


def _window_spans(budget: int, history_turns: int, history_tokens: int) -> Column:
    """For each window of a section: the ``start`` of its history, and its ``first`` and ``last`` new turns."""

    def place(spans: Column, turn: Column) -> Column:
        def may_start(start: Column) -> Column:
            return (F.col("sums")[turn] - F.col("sums")[start] <= history_tokens) & (
                _window_token_count(start, turn) <= budget
            )

        current = F.try_element_at(spans, F.lit(-1))
        longer = F.array_append(
            F.slice(spans, 1, F.array_size(spans) - 1), current.withField("last", turn)
        )
        starts = F.filter(
            F.sequence(F.greatest(turn - history_turns, F.lit(0)), turn), may_start
        )
        fresh = F.array_append(
            spans,
            F.struct(F.coalesce(F.get(starts, 0), turn), turn, turn).cast(_SPAN_SCHEMA),
        )
        return F.when(
            _window_token_count(current["start"], turn) <= budget, longer
        ).otherwise(fresh)

    return F.aggregate(
        F.sequence("carried", F.array_size("turns") - 1),
        F.array().cast(f"array<{_SPAN_SCHEMA}>"),
        place,
    )


def _build_window(span: Column, section_turns: int) -> Column:
    system_turns = (F.col("pinned") & (span["start"] > 0)).cast("int")
    turns = F.slice("turns", span["start"] + 1, span["last"] - span["start"] + 1)
    return F.struct(
        (F.col("section") * section_turns + span["first"] - F.col("carried")).alias(
            "first_turn"
        ),
        (system_turns + span["first"] - span["start"]).alias("n_repeated"),
        _window_token_count(span["start"], span["last"]).alias("n_tokens"),
        F.concat(F.slice("turns", 1, system_turns), turns).alias("turns"),
    )


def _render(windows: DataFrame) -> DataFrame:
    def piece(turn: Column, index: Column) -> Column:
        return F.struct(
            F.concat(F.lit(OPEN), escape(turn["role"]), F.lit(TEXT)).alias("head"),
            F.concat(escape(turn["text"]), F.lit(CLOSE)).alias("body"),
            ((turn["role"] == "assistant") & (index >= F.col("n_repeated"))).alias(
                "target"
            ),
        )

    def loss_span(piece: Column, index: Column) -> Column:
        start = F.col("edges")[index] + F.length(piece["head"])
        end = F.col("edges")[index + 1] - len(CLOSE)
        return F.when(
            piece["target"],
            F.struct(start.cast("int").alias("start"), end.cast("int").alias("end")),
        )

    written = F.transform(
        "pieces", lambda piece: F.concat(piece["head"], piece["body"])
    )
    windows = with_columns_once(windows, {"pieces": F.transform("turns", piece)})
    windows = with_columns_once(
        windows, {"edges": _prefix_sums(F.transform(written, F.length))}
    )
    return windows.select(
        "conv_id",
        "first_turn",
        "n_repeated",
        "n_tokens",
        F.array_join(written, "").alias("text"),
        F.array_compact(F.transform("pieces", loss_span)).alias("loss_spans"),
    )
