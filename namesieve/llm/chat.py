"""Chat template formatting with round-trip validation.

Each conversation is rendered, parsed back and compared with its source. On a mismatch, turns that
conflict with the template are escaped and the check is repeated. The loss mask comes from the final
parse, so its offsets match the rendered text.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    struct,
)

from namesieve.llm.expressions import sliced_udf
from namesieve.llm.rows import text_or_empty
from namesieve.operators.joins import lookup_join
from namesieve.operators.ranking import distributed_row_number
from namesieve.runtime import measure

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_FORMATTED_TYPE = pa.struct(
    {"text": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE), "n_escaped": pa.int64()}
)
_FORMATTED_DDL = (
    "text string, loss_spans array<struct<start: long, end: long>>, n_escaped long"
)


class Turn(NamedTuple):
    """A parsed turn: its unescaped role and text, and the text's offsets in the rendered string."""

    role: str
    text: str
    start: int
    end: int


@dataclass(frozen=True)
class ChatTemplate:
    """A template with the grammar ``conversation = begin turn*``, ``turn = opening text closing``.

    Attributes:
        roles: The opening and closing marker of each role.
        other_role: For any other role, the markers before its name, after it, and after its text.

    A marker inside a text is escaped by inserting a backslash after its first character. If that
    position already has backslashes, one more is added, so escaping is always reversible. All other
    backslashes are unchanged.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")

    @cached_property
    def _markers(self) -> list[str]:
        role_markers = (marker for pair in self.roles.values() for marker in pair)
        return sorted(
            {self.begin, *self.other_role, *role_markers}, key=lambda m: (-len(m), m)
        )

    @cached_property
    def _lexer(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._markers)))

    @cached_property
    def _marker_starts(self) -> str:
        return "|".join(
            rf"{re.escape(m[0])}(?=\\*+{re.escape(m[1:])})" for m in self._markers
        )

    def escape(self, text: str) -> str:
        return re.sub(f"({self._marker_starts})", r"\1\\", text)

    def unescape(self, text: str) -> str:
        return (
            re.sub(rf"({self._marker_starts})\\", r"\1", text) if "\\" in text else text
        )

    def render(self, turns: Sequence[tuple[str, str]]) -> str:
        """Render (role, text) pairs without escaping."""
        role_prefix, role_suffix, turn_end = self.other_role
        rendered = [self.begin]
        for role, text in turns:
            opening, closing = self.roles.get(role) or (
                role_prefix + role + role_suffix,
                turn_end,
            )
            rendered += [opening, text, closing]
        return "".join(rendered)

    def parse(self, text: str) -> list[Turn] | None:
        """Parse a rendered conversation into turns, or return None if it is malformed."""
        if not text.startswith(self.begin):
            return None
        roles_by_opening = {
            opening: (role, closing) for role, (opening, closing) in self.roles.items()
        }
        turns, pos = [], len(self.begin)
        markers = self._lexer.finditer(text, pos)
        for opening in markers:
            if opening.start() != pos:
                return None
            role, expected_closing = roles_by_opening.get(opening[0], (None, None))
            if opening[0] == self.other_role[0]:
                name_start, opening = opening.end(), next(markers, None)
                if not opening or opening[0] != self.other_role[1]:
                    return None
                role = self.unescape(text[name_start : opening.start()])
                expected_closing = self.other_role[2]
            closing = next(markers, None)
            if not closing or closing[0] != expected_closing:
                return None
            start = opening.end()
            end = closing.start()
            pos = closing.end()
            turns.append(Turn(role, self.unescape(text[start:end]), start, end))
        return turns if pos == len(text) else None

    def round_trip(self, source: list[tuple[str, str]]) -> tuple[str, list[Turn], int]:
        """Return text that parses back to ``source``, its turns, and the escaped turn count."""
        output_turns, escaped = [*source], set()
        while not _turns_match(
            turns := self.parse(text := self.render(output_turns)), source
        ):
            unescaped = [i for i in range(len(source)) if i not in escaped]
            if not unescaped:
                raise ValueError(
                    "the template's markers overlap, so escaping cannot separate them"
                )
            conflicting = (i for i in unescaped if not self._survives(source[i]))
            for i in [*conflicting] or unescaped:
                output_turns[i] = tuple(map(self.escape, source[i]))
                escaped.add(i)
        return text, turns, len(escaped)

    def _survives(self, turn: tuple[str, str]) -> bool:
        return _turns_match(self.parse(self.render([turn])), [turn])


def _turns_match(parsed: list[Turn] | None, source: list[tuple[str, str]]) -> bool:
    return parsed is not None and [(turn.role, turn.text) for turn in parsed] == source


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int = 256,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training texts.

    Returns ``conv_id``, the rendered ``text``, the ``loss_spans`` (code points, end exclusive) of
    the ``loss_role`` turns, and the escaped turn count ``n_escaped``. Each conversation is one row,
    unless it has more than ``turns_per_part`` turns. It is then split into ``parts`` rows, numbered
    from 0 in ``part``, that concatenate to the full text. Spans are relative to their part.

    A null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept as
    separate turns. Other columns are ignored, and empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")

    def format_part(part: dict) -> dict:
        text, parsed, n_escaped = template.round_trip(
            [*zip(part["roles"], part["texts"])]
        )
        offset = len(template.begin) if part["part"] else 0
        spans = [
            (turn.start - offset, turn.end - offset)
            for turn in parsed
            if turn.role == loss_role
        ]
        return {"text": text[offset:], "loss_spans": spans, "n_escaped": n_escaped}

    format_udf = sliced_udf(
        lambda parts: pa.array(map(format_part, parts.to_pylist()), _FORMATTED_TYPE),
        _FORMATTED_DDL,
    )
    keyed_turns = turns.select(
        # Wrap the id in an array to get a null-safe join and grouping key.
        array("conv_id").alias("conversation"),
        struct(
            col("turn").isNull().alias("unnumbered"),
            "turn",
            text_or_empty("role").alias("role"),
            text_or_empty("text").alias("text"),
        ).alias("turn"),
    )
    parts = _split_conversations(keyed_turns, turns_per_part).groupBy(
        "conversation", "part", "parts"
    )
    part_struct = struct(
        "part", col("turns.role").alias("roles"), col("turns.text").alias("texts")
    )
    return (
        parts.agg(sort_array(collect_list("turn")).alias("turns"))
        .withColumn("formatted", format_udf(part_struct))
        .select(col("conversation")[0].alias("conv_id"), "part", "parts", "formatted.*")
    )


def _split_conversations(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``parts`` columns, range-sorting only the turns of long conversations."""
    single_part_cols = {"part": lit(0).cast("long"), "parts": lit(1).cast("long")}
    counts = turns.groupBy("conversation").count()
    long_convs = measure(
        counts.filter(col("count") > turns_per_part).select("conversation")
    )
    if not long_convs.rows:
        return turns.withColumns(single_part_cols)
    long_conv_turns = lookup_join(turns, long_convs, "conversation", "left_semi")
    numbered = distributed_row_number(
        long_conv_turns, ["conversation"], ["turn"], "nth", "all"
    )
    split_turns = numbered.select(
        *turns.columns,
        floor((col("nth") - 1) / turns_per_part).alias("part"),
        ceil(col("all") / turns_per_part).alias("parts"),
    )
    return (
        lookup_join(turns, long_convs, "conversation", "left_anti")
        .withColumns(single_part_cols)
        .unionByName(split_turns)
    )
