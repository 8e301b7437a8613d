"""Rendering conversations as training text, with a loss mask, so that no message can forge a turn.

Each turn is rendered and parsed again. While what comes back differs from what went in, it is
rendered with more escaping, so a harmless message stays exactly as it was written. Escaping doubles
backslashes and puts one inside each control string, after its first character. Escaped text thus
holds no control string at all, and parsing is plain splitting. All of it is built-in SQL functions.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    forall,
    length,
    lit,
    raise_error,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tallyhouse.llm.columns import extract_spans, evaluate_once, null_to_empty


@dataclass(frozen=True)
class ChatTemplate:
    """The grammar of a conversation: any number of ``opening role separator text closing newline``."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"

    def __post_init__(self):
        for control in (self.opening, self.separator, self.closing):
            overlaps_itself = any(
                control.endswith(control[:size]) for size in range(1, len(control))
            )
            if len(control) < 2 or "\\" in control or overlaps_itself:
                raise ValueError(
                    f"{control!r} needs two characters, no backslash, and an end unlike its start"
                )

    def render(self, role: Column, text: Column) -> Column:
        """One turn, as its ``head`` up to the text and its ``body``, with the least escaping that parses back."""
        source = array(struct(role.alias("role"), text.alias("text")))
        markers = [self.opening, self.closing]
        attempts = [
            (role, text),
            (_escape_control_tokens(role, []), _escape_control_tokens(text, [])),
            (
                _escape_control_tokens(role, [*markers, self.separator]),
                _escape_control_tokens(text, markers),
            ),
        ]

        def if_identical(role: Column, body: Column) -> Column:
            head = concat(lit(self.opening), role, lit(self.separator))
            turn = struct(head.alias("head"), body.alias("body"))
            return evaluate_once(
                turn, lambda turn: when(self.parse(self.text_of(turn)) == source, turn)
            )

        ambiguous = raise_error(
            lit(f"no escaping makes this turn parse back under {self}")
        )
        return coalesce(*(if_identical(*attempt) for attempt in attempts), ambiguous)

    def text_of(self, turn: Column) -> Column:
        return concat(turn["head"], turn["body"], lit(f"{self.closing}\n"))

    def parse(self, formatted: Column) -> Column:
        """The ``role`` and unescaped ``text`` of each turn; null if the text doesn't follow the grammar."""

        def turn(chunk: Column) -> Column:
            inner = substring_index(chunk, self.closing, 1)
            is_closed = chunk == concat(inner, lit(f"{self.closing}\n"))
            return when(
                is_closed,
                evaluate_once(split(inner, re.escape(self.separator), 2), fields),
            )

        def fields(parts: Column) -> Column:
            role = unescaped(parts[0]).alias("role")
            text = unescaped(parts[1]).alias("text")
            return when(F.size(parts) == 2, struct(role, text))

        def turns(chunks: Column) -> Column:
            return when(
                chunks[0] == "", transform(F.slice(chunks, 2, F.size(chunks)), turn)
            )

        parsed = evaluate_once(split(formatted, re.escape(self.opening)), turns)
        return evaluate_once(
            parsed,
            lambda found: when(forall(found, lambda each: each.isNotNull()), found),
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """From rows of ``conv_id``, ``turn``, ``role`` and ``text``: ``conv_id``, ``part``, ``formatted``, ``loss_mask``.

    The mask has the ``start`` and ``end``, in code points, of each text of the ``trained_roles``. A
    conversation is one string, its part 0. Where one may be too long for that, ``turns_per_part``
    gives every so many turn numbers a row of their own; in order, the parts make up the whole.

    A null role or text is empty. Rows without a turn number come last, in the last possible part if
    there are parts. Ties are ordered by role and text, and a repeated row is a repeated turn. Rows
    without ``conv_id`` are one conversation. Other columns are ignored.
    """
    place = coalesce(col("turn").cast("bigint"), lit(2**63 - 1))
    part = (
        floor(place.cast("decimal(20)") / turns_per_part) if turns_per_part else lit(0)
    )
    rows = turns.select(
        "conv_id",
        part.cast("bigint"),
        place,
        null_to_empty("role"),
        null_to_empty("text"),
    )
    rendered = rows.toDF("conv_id", "part", "place", "role", "text").select(
        "conv_id",
        "part",
        "place",
        "role",
        template.render(col("role"), col("text")).alias("turn"),
    )
    text = template.text_of(col("turn"))
    in_order = Window.partitionBy("conv_id", "part").orderBy(
        "place", "role", unescaped(col("turn.body"))
    )
    offset = F.sum(length(text)).over(
        in_order.rowsBetween(Window.unboundedPreceding, 0)
    ) - length(text)
    placed = rendered.withColumn("start", offset + length("turn.head"))
    span = struct("start", (col("start") + length("turn.body")).alias("end"))
    return placed.groupBy("conv_id", "part").agg(
        array_join(
            sort_array(collect_list(struct("start", text.alias("text")))).text, ""
        ).alias("formatted"),
        sort_array(collect_list(when(col("role").isin(*trained_roles), span))).alias(
            "loss_mask"
        ),
    )


def extract_trained_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    return array_join(transform(extract_spans(formatted, loss_mask), unescaped), "")


def unescaped(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _escape_control_tokens(text: Column, controls: Sequence[str]) -> Column:
    first_characters = (
        f"{re.escape(control[0])}(?={re.escape(control[1:])})" for control in controls
    )
    return regexp_replace(text, "|".join([r"\\", *first_characters]), r"$0\\")
