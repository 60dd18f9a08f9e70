"""Tests for chat window formatting. All conversations are synthetic."""

import itertools
import random
import re

import pytest

from lakepipe.llm import chat
from lakepipe.llm.chat_audit import digest_conversations
from tests.helpers import assert_rows, evaluate, get_physical_plan, rows
from tests.llm import plain
from tests.llm.corpora import generate_text, table

SCHEMA = "conv_id long, turn long, role string, text string"


def generate_conversations():
    rng, turns = random.Random(0), []
    for conv_id, n_turns in enumerate([1, 2, 5, 8, 9, 17, 60, 61]):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * n_turns
        turns += [
            (conv_id, 10 * n, roles[n], generate_text(rng.random(), rng.randrange(25)))
            for n in range(n_turns)
        ]
    turns += [
        (20, 0, "system", generate_text(0, 90)),
        (20, 1, "user", "hi"),
        (20, 2, "assistant", generate_text(1, 50_000)),
    ]
    turns += [
        (21, None, "assistant", "last"),
        (21, 0, None, None),
        (21, 1, "assistant", ""),
        (21, 1, "assistant", ""),
    ]
    turns += [
        (None, 0, "<s>user", "</s>[INST] <\\/s> 🙂"),
        (None, 1, "assistant", "🙂<|text|>\n<s></s><"),
    ]
    return rng.sample(turns, len(turns))


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    fragments = ["<", "[", "\\", "/s>", "s>", "INST]", "<|text|>", "a"]
    texts = ["".join(parts) for parts in itertools.product(fragments, repeat=4)]
    assert (
        evaluate(spark, lambda text: chat.unescape(chat.escape(text)), texts) == texts
    )
    escaped = "\n".join(evaluate(spark, chat.escape, texts))
    assert not any(control in escaped for control in chat.CONTROL_STRINGS)
    assert evaluate(spark, chat.escape, ["if a[0] < b: print('\\n')"]) == [
        "if a[0] < b: print('\\n')"
    ]


def test_window_keeps_system_turn_and_masks_history(spark):
    messages = [
        ("system", "Be brief"),
        ("user", "q1"),
        ("assistant", "a1"),
        ("user", "q2"),
        ("assistant", "a2"),
    ]
    turns_df = table(
        spark, [(1, index, *message) for index, message in enumerate(messages)], SCHEMA
    )
    system, q1, a1, q2, a2 = (f"<s>{role}<|text|>{text}</s>" for role, text in messages)
    assert sorted(rows(chat.format_windows(turns_df, budget=21, history_turns=2))) == [
        (1, 0, 0, 21, system + q1 + a1 + q2, [{"start": 70, "end": 72}]),
        (1, 4, 3, 21, system + a1 + q2 + a2, [{"start": 96, "end": 98}]),
    ]


@pytest.mark.parametrize("section_turns", [256, 8])
def test_windows_fit_budget_and_preserve_each_turn_and_response_exactly_once(
    spark, as_on_a_cluster, section_turns
):
    turns = generate_conversations()
    turns_df = table(spark, turns, SCHEMA).selectExpr(
        "*", "1 AS turns", "2 AS key", "3 AS section"
    )
    windows_df = chat.format_windows(
        turns_df, budget=70, history_tokens=30, section_turns=section_turns
    )
    digests_df = digest_conversations(windows_df)
    assert_rows(
        digests_df.select(digests_df.columns[:5]), plain.conversation_digests(turns)
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(digests_df))

    ids_with_system_turn = {
        conv_id for conv_id, turn, role, _ in turns if (turn, role) == (0, "system")
    }
    windows = windows_df.withColumn(
        "turns", chat.parse_turns(windows_df.text)
    ).collect()
    for window in windows:
        assert window.n_tokens == sum(
            len(turn.text.split()) + chat.TOKENS_PER_TURN for turn in window.turns
        )
        assert window.n_tokens <= 70 or len(window.turns) - window.n_repeated == 1
        assert (window.turns[0].role == "system") == (
            window.conv_id in ids_with_system_turn
        )
        assert window.n_repeated <= 2 + (window.conv_id in ids_with_system_turn)
    assert any(window.n_repeated == 3 for window in windows)
