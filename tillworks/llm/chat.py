"""Format conversations for training with any chat template, and compute their loss spans.

A template is an opaque function from a list of messages to text. It is applied to each successive
prefix of a conversation, and a turn's span starts where the output diverges from the previous one.
If the output changes within earlier turns, the template rewrites history, for example by stripping
earlier reasoning.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.arrays import SPANS_SCHEMA
from tillworks.llm.text import split_text_batches, sanitize_text
from tillworks.operators.joins import lookup
from tillworks.session import materialize_as_parquet

Message = dict[str, str]
Template = Callable[[Sequence[Message]], str]

_FORMATTED_SCHEMA = f"""
    segment bigint, part int, text string,
    turns array<struct<
        role: string, start: bigint, end: bigint, content_start: bigint, content_end: bigint>>,
    loss_spans {SPANS_SCHEMA}, rewrites_history boolean"""
_EXAMPLES_PER_BATCH = 128

_CHATML_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_OPENER = re.compile(r"<(?=\\*\|)")
_ESCAPED_OPENER = re.compile(r"<\\(?=\\*\|)")


def escape(text: str) -> str:
    """Escape special tokens by inserting an extra backslash inside each ``<|``."""
    return _OPENER.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED_OPENER.sub("<", text)


def chatml(messages: Sequence[Message]) -> str:
    """Render messages as ChatML, escaping content and percent-encoding roles."""
    return "".join(
        f"<|im_start|>{quote(message['role'])}\n{escape(message['content'])}<|im_end|>\n"
        for message in messages
    )


def parse_chatml(text: str) -> list[Message]:
    """Parse the output of ``chatml`` back into the exact original messages."""
    turns = _CHATML_TURN.findall(text)
    return [
        {"role": unquote(role), "content": unescape(content)} for role, content in turns
    ]


class Turn(NamedTuple):
    """End-exclusive code point offsets of a full turn (including markers) and of its content."""

    role: str
    start: int
    end: int
    content_start: int
    content_end: int


class RenderedChat(NamedTuple):
    text: str
    turns: list[Turn]
    rewrites_history: bool


def format_conversations(
    df: DataFrame,
    template: Template = chatml,
    trained_roles: Sequence[str] = ("assistant",),
    max_turns: int = 128,
) -> DataFrame:
    """Build training examples from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, ``text``, ``turns``, ``loss_spans`` covering the content of
    ``trained_roles``, and a ``rewrites_history`` flag set if the template rewrote earlier turns. A
    conversation longer than ``max_turns`` is split into several examples, which are rendered by
    different tasks and ordered by ``segment`` and then ``part``.

    Turns are ordered by number with nulls last, then by role and text; duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and all rows with a null ID form one
    conversation.
    """
    schema = StructType(
        [df.schema["conv_id"], *StructType.fromDDL(_FORMATTED_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sorted_rows = chain.from_iterable(
            batch.to_pylist() for batch in split_text_batches(batches)
        )
        for key, segment_rows in groupby(sorted_rows, itemgetter("conv_id", "segment")):
            for part, part_rows in enumerate(batched(segment_rows, max_turns)):
                messages = [
                    {"role": row["role"], "content": row["text"]} for row in part_rows
                ]
                text, turns, rewrites_history = render_incrementally(template, messages)
                trained_turns = (turn for turn in turns if turn.role in trained_roles)
                loss_spans = [
                    (turn.content_start, turn.content_end) for turn in trained_turns
                ]
                yield dict(
                    zip(
                        schema.names,
                        (*key, part, text, turns, loss_spans, rewrites_history),
                    )
                )

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for examples in batched(iter_examples(batches), _EXAMPLES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(examples), arrow_schema)

    text_cols = [sanitize_text(name).alias(name) for name in ("role", "text")]
    return (
        _with_segments(df.select("conv_id", "turn", *text_cols), max_turns)
        .repartition("conv_id", "segment")
        .sortWithinPartitions(
            "conv_id", "segment", asc_nulls_last("turn"), "role", "text"
        )
        .mapInArrow(render_partition, schema)
    )


def render_incrementally(
    template: Template, messages: Sequence[Message]
) -> RenderedChat:
    """Render ``messages`` and compute each turn's offsets, treating ``template`` as opaque.

    An end marker that only moves to follow the latest turn does not count as rewriting history.
    If history is rewritten, prefix-based spans are invalid, so content is located in the final text
    instead; a turn dropped by the template then has an empty span.
    """
    text = ""
    starts = []
    content_spans = []
    rewrites_history = False
    for index in range(len(messages)):
        prev_text = text
        text = template(messages[: index + 1])
        starts.append(_common_prefix_length(prev_text, text))
        rewrites_history |= index > 0 and starts[-1] < content_spans[-1][1]
        span = _find_content_span(template, messages[: index + 1], index, text)
        content_spans.append(span or (starts[-1], starts[-1]))
    if rewrites_history:
        for index in range(len(messages)):
            starts[index] = prev_end = content_spans[index - 1][1] if index else 0
            content_spans[index] = _find_content_span(
                template, messages, index, text
            ) or (prev_end, prev_end)
    spans = zip(messages, starts, [*starts[1:], len(text)], content_spans)
    turns = [
        Turn(message["role"], start, end, *content_span)
        for message, start, end, content_span in spans
    ]
    return RenderedChat(text, turns, rewrites_history)


def _find_content_span(
    template: Template, messages: Sequence[Message], index: int, text: str
) -> tuple[int, int] | None:
    """Locate a message's content in ``text`` by diffing renderings with two placeholder contents."""
    rendered_a, rendered_b = (
        template(
            [
                *messages[:index],
                {**messages[index], "content": placeholder},
                *messages[index + 1 :],
            ]
        )
        for placeholder in "ab"
    )
    if rendered_a == rendered_b:
        return None
    prefix_len = _common_prefix_length(rendered_a, rendered_b)
    suffix_len = _common_prefix_length(rendered_a[::-1], rendered_b[::-1])
    start = min(prefix_len, len(text))
    return start, max(start, len(text) - suffix_len)


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix."""
    lengths = range(1, min(len(left), len(right)) + 1)
    return bisect_left(
        lengths, True, key=lambda length: not right.startswith(left[:length])
    )


def _with_segments(df: DataFrame, max_turns: int) -> DataFrame:
    """Split long conversations into equal-width segments by turn number; others get segment 0."""
    df = df.withColumn("conversation", struct("conv_id"))
    turn = col("turn").cast("double")
    long_conversations = (
        df.groupBy("conversation")
        .agg(
            ceil(count("*") / max_turns).alias("segments"),
            F.min(turn).alias("first"),
            (F.max(turn) - F.min(turn) + 1).alias("range"),
        )
        .where(col("segments") > 1)
    )
    bucket = floor((turn - col("first")) * col("segments") / col("range"))
    segment = coalesce(bucket, "segments", lit(0)).alias("segment")
    joined_df = lookup(df, materialize_as_parquet(long_conversations), ["conversation"])
    return joined_df.select("conv_id", segment, "turn", "role", "text")
