"""Format conversations with any chat template and compute loss spans without parsing the template.

The template is rendered for each prefix of the conversation: the first turn, the first two, and so on. A turn's span
is the text that its rendering appends to the previous one. If a rendering does not start with the previous one, the
template rewrites earlier output, for example by dropping earlier reasoning or moving the system prompt.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronscope.llm.ordering import (
    range_partition_and_sort,
    with_exclusive_prefix_sums,
)
from patronscope.llm.words import map_texts
from patronscope.operators.groups import aggregate, with_group_values
from patronscope.runtime import materialize

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
FORMATTED_SCHEMA = f"conv_id bigint, part bigint, formatted string, turn_spans {_SPANS_TYPE}, loss_spans {_SPANS_TYPE}, rewritten_at int"

_PARTS_PER_BATCH = 64


class Turn(NamedTuple):
    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template: ``escape`` is applied to each role and text, then ``render`` formats the turns as a string."""

    render: Callable[[Sequence[Turn]], str]
    escape: Callable[[str], str] = str


# The tagged template's delimiters, plus the instruction markers that many tokenizers also treat as special tokens.
CONTROL_STRINGS = ("<s>", "<sep>", "</s>", "[INST]", "[/INST]")

_ESCAPE_POSITION_PATTERN = "|".join(
    rf"(?<={re.escape(token[0])})(?=\\*{re.escape(token[1:])})"
    for token in CONTROL_STRINGS
)


def escape(text: str) -> str:
    """Insert a backslash after the first character of each control string, including already escaped ones."""
    return (
        re.sub(_ESCAPE_POSITION_PATTERN, r"\\", text)
        if "<" in text or "[" in text
        else text
    )


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return (
        re.sub(rf"(?:{_ESCAPE_POSITION_PATTERN})\\", "", text) if "\\" in text else text
    )


def render_tagged(turns: Sequence[Turn]) -> str:
    """Render each turn as ``<s>role<sep>text</s>`` followed by a newline."""
    return "".join([f"<s>{role}<sep>{text}</s>\n" for role, text in turns])


def parse_tagged(formatted: str) -> list[Turn]:
    """Parse a conversation formatted with the tagged template back into its original turns."""
    return [
        Turn(*map(unescape, turn))
        for turn in re.findall(r"<s>(.*?)<sep>(.*?)</s>\n", formatted, re.DOTALL)
    ]


TAGGED = ChatTemplate(render_tagged, escape)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = TAGGED,
    loss_role: str = "assistant",
    turns_per_part: int = 128,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, the ``formatted`` text, ``turn_spans`` (each turn with its markers), ``loss_spans``
    (only the text of ``loss_role`` turns) and ``rewritten_at``. Spans are code point offsets, ``[start, end)``.
    Rendering every prefix is quadratic, so long conversations are split into parts of ``turns_per_part`` turns, each
    rendered as a separate chat. No turns are dropped, and no task has to hold an entire long conversation.

    ``rewritten_at`` is the index of the first turn in the part that changed earlier output, or null. Such a part has
    no turn spans, and its loss spans cover only the texts that can still be located in the final rendering.

    Null roles and texts are treated as empty. Turns are ordered by number (nulls last), then role, then text.
    Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Empty input
    produces empty output. Text is never truncated, and other columns are ignored.
    """
    schema = to_arrow_schema(StructType.fromDDL(FORMATTED_SCHEMA))

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _PARTS_PER_BATCH):
                parts = batch.slice(offset, _PARTS_PER_BATCH).to_pylist()
                for part in parts:
                    escaped_turns = [
                        Turn(*(template.escape(turn[field]) for field in Turn._fields))
                        for turn in part["turns"]
                    ]
                    part.update(
                        locate_turns(
                            template.render, escaped_turns, template.escape(loss_role)
                        )
                    )
                yield pa.RecordBatch.from_pylist(parts, schema)

    turns_df = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "struct(turn IS NULL AS last, turn, coalesce(role, '') AS role, coalesce(text, '') AS text) AS turn",
    )
    parts_df = aggregate(
        _with_part_numbers(turns_df, turns_per_part),
        ["conv_id", "part"],
        turns="sort_array(collect_list(turn))",
    )
    return map_texts(parts_df, render_batches, FORMATTED_SCHEMA)


def locate_turns(
    render: Callable[[Sequence[Turn]], str], turns: Sequence[Turn], loss_role: str
) -> dict[str, object]:
    """Render successive prefixes of one chat and return the columns described in :func:`format_conversations`."""
    formatted, turn_spans, loss_spans, rewritten_at = "", [], [], None
    for turn_index, turn in enumerate(turns):
        previous, formatted = formatted, render(turns[: turn_index + 1])
        if not formatted.startswith(previous):
            formatted, turn_spans, rewritten_at = render(turns), None, turn_index
            loss_indices = [
                index
                for index, candidate in enumerate(turns)
                if candidate.role == loss_role
            ]
            loss_spans = [
                _find_text_span(render, turns, index, formatted)
                for index in loss_indices
            ]
            break
        turn_spans.append((len(previous), len(formatted)))
        if turn.role == loss_role:
            loss_spans.append(
                _find_text_span(render, turns[: turn_index + 1], turn_index, formatted)
            )
    located_spans = [span for span in loss_spans if span]
    return {
        "formatted": formatted,
        "turn_spans": turn_spans,
        "loss_spans": located_spans,
        "rewritten_at": rewritten_at,
    }


def _find_text_span(
    render: Callable[[Sequence[Turn]], str],
    turns: Sequence[Turn],
    turn_index: int,
    formatted: str,
) -> tuple[int, int] | None:
    """Locate a turn's text by re-rendering with a placeholder and matching the surrounding prefix and suffix."""
    placeholder = "\ue000\ue001"
    while placeholder in formatted:
        placeholder += placeholder[1:]
    probe_text = render(
        [
            *turns[:turn_index],
            Turn(turns[turn_index].role, placeholder),
            *turns[turn_index + 1 :],
        ]
    )
    prefix, found, suffix = probe_text.partition(placeholder)
    if (
        found
        and formatted.startswith(prefix)
        and formatted.endswith(suffix, len(prefix))
    ):
        return len(prefix), len(formatted) - len(suffix)
    return None


def _with_part_numbers(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a ``part`` column. Turns are ranked only for conversations longer than ``turns_per_part``."""
    turn_counts_df = aggregate(turns_df, ["conv_id"], length="count(*)")
    long_conv_ids_df = materialize(
        turn_counts_df.where(f"length > {turns_per_part}").select("conv_id")
    )
    if long_conv_ids_df.isEmpty():
        return turns_df.selectExpr("*", "0L AS part")
    sort_columns = ["conv_id", "turn.last", "turn.turn", "turn.role", "turn.text"]
    sorted_df = range_partition_and_sort(
        with_group_values(turns_df, long_conv_ids_df, ["conv_id"]), sort_columns
    )
    ranked_df = with_exclusive_prefix_sums(sorted_df, ["conv_id"], rank="1L")
    single_part_df = with_group_values(
        turns_df, long_conv_ids_df, ["conv_id"], "left_anti"
    ).selectExpr("*", "0L AS part")
    return single_part_df.union(
        ranked_df.selectExpr(*turns_df.columns, f"rank DIV {turns_per_part} AS part")
    )
