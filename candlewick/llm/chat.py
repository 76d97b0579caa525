"""Rebuild conversations from an event log, and render them as training text with a loss mask.

A chat service logs change events rather than final state: replies stream in as deltas, users edit
their messages, and replies are regenerated. The log has the columns ``conv_id``, ``message`` (which
also orders a conversation's messages), ``sequence`` (which orders events), ``kind``, ``role`` and
``text``. This module uses only built-in Spark expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from candlewick.operators.series import per_series
from candlewick.operators.steps import POSITION, RunningSum, Shift
from candlewick.operators.whole_series import Series

CREATE = "create"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
# Tie-break order for events with the same sequence number. Every kind except delta resets the text.
EVENT_KINDS = (CREATE, EDIT, REGENERATE, DELTA, DELETE)

PART_BYTES = 8 * 1024 * 1024

_EVENT_COLUMNS = ("sequence", "kind", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, role, ``separator``, text and ``closing``.

    Within a role or text, these three markers and the ``reserved`` control strings are escaped with
    one extra backslash after their first character. This prevents content from being parsed as a
    marker and is reversible. Other text is unchanged.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        forbidden_chars = {"\\", *(control[:1] for control in self.controls)}
        if any(
            len(c) < 2 or c[0] == "\\" or forbidden_chars & set(c[1:])
            for c in self.controls
        ):
            raise ValueError(
                "Control strings hold no backslash, and no opening character inside"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that need escaping."""
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape the control strings in a text column."""
        return regexp_replace(text, self._escape_points(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return regexp_replace(text, self._escape_points(r"\\"), "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array of ``role`` and ``text`` structs."""

        def parse_turn(segment: Column) -> Column:
            content = substring_index(segment, self.closing, 1)
            role, text = (
                substring_index(content, self.separator, side) for side in (1, -1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.opening)), ""), parse_turn
        )

    def _escape_points(self, escape_pattern: str) -> str:
        """Build a regex for a control string's first character (group 1) plus ``escape_pattern``."""
        first_chars = re.escape(
            "".join(sorted({control[0] for control in self.controls}))
        )
        alternatives = "|".join(
            rf"(?<={re.escape(control[0])}){escape_pattern}(?=\\*{re.escape(control[1:])})"
            for control in self.controls
        )
        return f"([{first_chars}])(?:{alternatives})"


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Convert an event log to training text, combining ``fold_events`` and ``render_conversations``.

    The log is partitioned by conversation once, for both steps. Only conversations too large for a
    single task are split further: by message for folding, and by block for rendering.
    """
    render = partial(_render_keyed_messages, template=template, part_bytes=part_bytes)
    return per_series(
        _with_conversation_key(events, *_EVENT_COLUMNS),
        ["conversation"],
        ["message"],
        render,
        prepare=_fold_keyed_events,
    )


def fold_events(events: DataFrame) -> DataFrame:
    """Fold an event log into the final messages: ``conv_id``, ``message``, ``role`` and ``text``.

    ``create``, ``edit`` and ``regenerate`` set a message's text, ``delta`` appends to it, and
    ``delete`` removes the message until it is set again. The latest non-null role is used. Events
    are ordered by ``sequence`` (nulls first), then by ``EVENT_KINDS`` and text. Events are
    deduplicated, and those with a null or unknown kind are dropped. Null texts and roles become
    empty strings, and a null ``conv_id`` or ``message`` is a valid key. Other columns are ignored.
    """
    return _fold_keyed_events(_with_conversation_key(events, *_EVENT_COLUMNS)).select(
        "conversation.conv_id", "message", "role", "text"
    )


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render folded messages in order, into one row per conversation.

    Returns ``conv_id``, ``part``, ``is_last``, ``n_turns``, ``formatted`` and ``loss_spans``: for
    each message of the trained role, the ``start`` and ``length`` of its text in the UTF-8 bytes of
    ``formatted``. A conversation longer than ``part_bytes`` is split into several rows at turn
    boundaries. Concatenating them by ``part``, from 0 to the one marked ``is_last``, gives the full
    conversation. Individual messages are never split, and an empty input gives an empty result.
    """
    render = partial(_render_keyed_messages, template=template, part_bytes=part_bytes)
    return per_series(
        _with_conversation_key(messages, "role", "text"),
        ["conversation"],
        ["message"],
        render,
    )


def extract_masked_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate
) -> Column:
    """Return an array of the unescaped texts covered by a rendered conversation's loss mask."""

    def extract_spans(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start = span["start"].cast("int") + 1
            length = span["length"].cast("int")
            return template.unescape(
                substring(text_bytes, start, length).cast("string")
            )

        return transform(loss_spans, extract_span)

    return transform(array(formatted.cast("binary")), extract_spans)[0]


def _with_conversation_key(df: DataFrame, *columns: str) -> DataFrame:
    """Wrap ``conv_id`` in a struct, giving a key that is non-null even when ``conv_id`` is null."""
    return df.select(struct("conv_id").alias("conversation"), "message", *columns)


def _fold_keyed_events(events: DataFrame) -> DataFrame:
    key_cols = ["conversation", "message"]
    log = col("log")
    precedence = array_position(lit(list(EVENT_KINDS)), col("kind")).alias("precedence")
    event = struct("sequence", precedence, "text", "kind", "role")
    valid_df = events.where(col("kind").isin(*EVENT_KINDS))
    logs_df = valid_df.groupBy(*key_cols).agg(
        sort_array(collect_set(event)).alias("log")
    )

    reset_indices = transform(
        log, lambda event, i: when(event["kind"] != DELTA, i).otherwise(0)
    )
    folded_df = logs_df.withColumn(
        "standing", F.slice(log, array_max(reset_indices) + 1, size(log))
    )
    role = coalesce(try_element_at(array_compact("log.role"), lit(-1)), lit(""))
    return folded_df.where(col("standing")[0]["kind"] != DELETE).select(
        *key_cols, role.alias("role"), concat_ws("", "standing.text").alias("text")
    )


def _render_keyed_messages(
    messages: Series, template: ChatTemplate, part_bytes: int
) -> DataFrame:
    role, text = (template.escape(col(name)) for name in ("role", "text"))
    header_size, body_size = (
        octet_length(name).cast("long") for name in ("head", "body")
    )
    with_offsets = messages.add(
        {
            "head": concat(lit(template.opening), role, lit(template.separator)),
            "body": text,
        },
        {
            "before": RunningSum(
                header_size + body_size + len(template.closing.encode()),
                inclusive=False,
            ),
            "following": Shift(POSITION, -1),
        },
    )
    offset = coalesce("before", lit(0))
    is_trained_role = col("role") == template.trained_role
    turn = struct(POSITION, concat("head", "body", lit(template.closing)).alias("text"))
    span = when(
        is_trained_role,
        struct((offset + header_size).alias("start"), body_size.alias("length")),
    )
    parts_df = with_offsets.frame.groupBy(
        "conversation", floor(offset / part_bytes).alias("part")
    ).agg(
        bool_or(isnull("following")).alias("is_last"),
        count("*").alias("n_turns"),
        F.min(offset).alias("base"),
        concat_ws("", sort_array(collect_list(turn))["text"]).alias("formatted"),
        sort_array(collect_list(span)).alias("spans"),
    )

    def rebase_span(span: Column) -> Column:
        return span.withField("start", span["start"] - col("base"))

    spans = transform("spans", rebase_span).alias("loss_spans")
    return parts_df.select(
        "conversation.conv_id", "part", "is_last", "n_turns", "formatted", spans
    )
