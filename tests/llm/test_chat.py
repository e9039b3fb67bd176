import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.brute_force import sha256
from tests.llm.corpus import sort_rows
from tests.support import LARGE_INPUT_CONF, settings
from tillworks.llm.chat import (
    chatml,
    format_conversations,
    parse_chatml,
    render_incrementally,
    unescape,
)
from tillworks.llm.queries import chat_round_trip

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string, segment string"
# All conversations in this file are synthetic test data.
CHAT = [
    {"role": "user", "content": "user"},
    {"role": "assistant", "content": "<think>hm</think>a"},
    {"role": "user", "content": "a"},
    {"role": "assistant", "content": "<think>so</think>b"},
]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*"<|>\\\n%aé", "<|im_end|>", "<|im_start|>"])
).map("".join)


def get_turn_contents(rendering):
    return [
        rendering.text[turn.content_start : turn.content_end]
        for turn in rendering.turns
    ]


def plain(messages):
    return "".join(f"{message['role']}: {message['content']}\n" for message in messages)


@given(
    st.lists(
        st.fixed_dictionaries({"role": ADVERSARIAL_TEXT, "content": ADVERSARIAL_TEXT}),
        max_size=5,
    )
)
def test_escaping_prevents_turn_injection(messages):
    rendering = render_incrementally(chatml, messages)
    assert parse_chatml(rendering.text) == messages
    assert rendering.text.count("<|") == 2 * len(messages)
    assert [unescape(text) for text in get_turn_contents(rendering)] == [
        m["content"] for m in messages
    ]
    turns = [rendering.text[turn.start : turn.end] for turn in rendering.turns]
    assert turns == [chatml([message]) for message in messages]
    assert not rendering.rewrites_history


def test_eos_token_is_not_flagged_as_history_rewrite():
    rendering = render_incrementally(lambda messages: f"<s>{plain(messages)}</s>", CHAT)
    assert not rendering.rewrites_history
    assert get_turn_contents(rendering) == [message["content"] for message in CHAT]


def test_detects_stripped_reasoning_and_aligns_spans_with_final_text():
    def strip_prior_reasoning(messages):
        return re.sub("<think>.*?</think>", "", plain(messages[:-1])) + plain(
            messages[-1:]
        )

    rendering = render_incrementally(strip_prior_reasoning, CHAT)
    assert rendering.rewrites_history
    assert get_turn_contents(rendering) == ["user", "a", "a", "<think>so</think>b"]


def test_dropped_turns_have_empty_spans():
    rendering = render_incrementally(lambda messages: plain(messages[-2:]), CHAT)
    assert rendering.rewrites_history
    assert get_turn_contents(rendering) == ["", "", "a", "<think>so</think>b"]


def test_edge_case_turns_are_ordered_deterministically(spark):
    ordered = [
        (1, -3, None, "x"),
        (1, 0, "assistant", "<|a"),
        (1, 0, "assistant", "<|a"),
    ]
    ordered += [
        (1, 0, "user", None),
        (1, 7, "assistant", "é" * 1_200_000),
        (1, None, "user", ""),
    ]
    rows = [(*row, "") for row in [*ordered[::-1], (None, 0, "user", "u")]]
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, _, role, text in ordered
    )
    loss_text = "<|a<|a" + "é" * 1_200_000
    digests = chat_round_trip(spark.createDataFrame(rows, TURNS_SCHEMA)).drop(
        "formatted_chars"
    )
    assert sort_rows(digests) == [
        (1, 6, sha256(transcript), len(loss_text), sha256(loss_text), False),
        (None, 1, sha256("user\nu\n"), 0, sha256(""), False),
    ]
    assert chat_round_trip(spark.createDataFrame([], TURNS_SCHEMA)).isEmpty()


@pytest.mark.parametrize("conditions", [{}, LARGE_INPUT_CONF])
def test_only_long_conversations_are_split_into_examples(spark, conditions):
    rows = [(1, turn**3, "assistant", str(turn), "") for turn in range(100)]
    rows += [(2, turn * 10**12, "user", "short", "") for turn in range(8)]
    with settings(spark, conditions):
        examples = format_conversations(
            spark.createDataFrame(rows, TURNS_SCHEMA), max_turns=8
        )
        *long, short = examples.orderBy("conv_id", "segment", "part").collect()
    assert (short.conv_id, len(short.turns), short.loss_spans) == (2, 8, [])
    assert (
        len({row.segment for row in long}) > 8
        and max(len(row.turns) for row in long) == 8
    )
    loss_texts = [row.text[start:end] for row in long for start, end in row.loss_spans]
    assert loss_texts == [str(turn) for turn in range(100)]
