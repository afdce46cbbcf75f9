"""Format conversations for training, with round-trip validation.

Text that contains the template's delimiters could terminate its turn early or inject a turn from another role.
Rather than escape everything, the formatter renders a conversation, parses it with the template's grammar, and
escapes only the turns that fail to round-trip, repeating until the whole conversation does.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, starmap
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, isnull, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from cellgauge.llm.frames import to_record_batches, to_utf8_bytes
from cellgauge.operators.skew import salted_lookup, with_preceding_aggregate
from cellgauge.runtime import materialize_with_aggregates, repartition_by_keys

# Conversations larger than this are split into parts, which are formatted by separate tasks.
PART_BYTES = 4 << 20

_TURNS_PER_BLOCK = 1024
_BYTES_PER_TURN = 64
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "formatted": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "escaped_turns": pa.int64(),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template with the grammar `(opening role after_role text closing after_turn)*`. Defaults to ChatML.

    A rendered role or text must not contain a delimiter. Characters are escaped as `&#<code point>;`.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(
            not delimiter or delimiter[0] in "&#;0123456789"
            for delimiter in (self.opening, self.after_role, self.closing)
        ):
            raise ValueError(
                "a marker must not be empty or begin with a character that escapes are made of"
            )

    def format(self, turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]], int]:
        """Return text that parses back to `turns`, its loss spans in code points, and the number of escaped turns."""
        escape_levels = [0] * len(turns)
        output_turns = list(turns)
        while self.parse(formatted := "".join(map(self._render, output_turns))) != list(
            turns
        ):
            reparsed = map(self.parse, map(self._render, output_turns))
            mismatches = [i for i, turn in enumerate(reparsed) if turn != [turns[i]]]
            if not mismatches or any(
                escape_levels[i] == len(self._escapes) for i in mismatches
            ):
                raise ValueError(
                    "the template's markers overlap in a way that no escaping resolves"
                )
            for i in mismatches:
                output_turns[i] = tuple(
                    map(_escape, self._escapes[escape_levels[i]], turns[i])
                )
                escape_levels[i] += 1
        loss_spans, offset = [], 0
        for (role, _), turn in zip(turns, output_turns):
            offset += len(self._render(turn))
            end = offset - len(self.closing + self.after_turn)
            if role in self.trained_roles:
                loss_spans.append((end - len(turn[1]), end))
        return formatted, loss_spans, sum(map(bool, escape_levels))

    def parse(self, formatted: str) -> list[Turn] | None:
        """Parse formatted text into turns in one left-to-right pass. Return None if it does not match the grammar."""
        prefix, *segments = formatted.split(self.opening)
        turns = []
        for segment in segments:
            body, closing_delimiter, suffix = segment.partition(self.closing)
            role, role_delimiter, text = body.partition(self.after_role)
            if not (closing_delimiter and role_delimiter and suffix == self.after_turn):
                return None
            turns.append((self.unescape(role), self.unescape(text)))
        return None if prefix else turns

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: chr(int(match.group(1))), text)

    def _render(self, turn: Turn) -> str:
        return f"{self.opening}{turn[0]}{self.after_role}{turn[1]}{self.closing}{self.after_turn}"

    @cached_property
    def _escaped(self) -> re.Pattern:
        codes = (
            str(ord(delimiter[0]))
            for delimiter in ("&", self.opening, self.after_role, self.closing)
        )
        return re.compile(f"&#({'|'.join(codes)});")

    @cached_property
    def _escapes(self) -> list[tuple[re.Pattern, re.Pattern]]:
        """`(role, text)` patterns per escape level: starts of full delimiters, then any character that could start one."""

        def compile_escape_pattern(
            delimiters: Sequence[str], prefix_length: int | None
        ) -> re.Pattern:
            alternatives = "|".join(
                re.escape(delimiter[:prefix_length]) for delimiter in delimiters
            )
            return re.compile(f"(?={alternatives}|{self._escaped.pattern}).", re.DOTALL)

        delimiters = [self.opening, self.closing]
        return [
            (
                compile_escape_pattern([*delimiters, self.after_role], length),
                compile_escape_pattern(delimiters, length),
            )
            for length in (None, 1)
        ]


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format `(conv_id, turn, role, text)` rows into `(conv_id, part, formatted, loss_spans, escaped_turns)`.

    Each conversation produces one row with a null `part`, unless it exceeds `part_bytes`, in which case it is split
    into parts that concatenate in order. `loss_spans` are the code point offsets of the trained roles' texts. A null
    role or text is treated as empty. Turns with the same number, including duplicates, are all kept and sorted by
    role and text; null turn numbers sort last. Rows with a null `conv_id` form a single conversation.
    """
    input_df = turns_df.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        to_utf8_bytes("role"),
        to_utf8_bytes("text"),
    )
    input_df = input_df.toDF("conv_id", "turn", "role", "text")
    sort_cols = [asc_nulls_last("turn"), "role", "text"]
    turn_bytes = F.length("role") + F.length("text").cast("long") + _BYTES_PER_TURN
    sizes_df = input_df.groupBy(struct("conv_id").alias("key")).agg(
        F.sum(turn_bytes).alias("bytes")
    )
    oversized_df, stats = materialize_with_aggregates(
        sizes_df.where(col("bytes") > part_bytes), "long-chats", rows=count("*")
    )
    with_part_df = input_df.withColumn("part", lit(None).cast("long"))
    if stats["rows"]:
        with_size_df = salted_lookup(
            with_part_df.withColumn("key", struct("conv_id")),
            oversized_df,
            ["key"],
            "left",
        )
        block = struct(isnull("turn"), expr(f"turn DIV {_TURNS_PER_BLOCK}"))
        oversized_turns_df = with_size_df.where("bytes IS NOT NULL")
        with_offset_df = with_preceding_aggregate(
            oversized_turns_df,
            "before",
            F.sum,
            turn_bytes,
            keys=["key"],
            block=block,
            order=sort_cols,
        )
        split_df = with_offset_df.withColumn(
            "part", expr(f"coalesce(before, 0) DIV {part_bytes}")
        )
        with_part_df = (
            with_size_df.where("bytes IS NULL")
            .select(*with_part_df.columns)
            .union(split_df.select(*with_part_df.columns))
        )
    sorted_df = repartition_by_keys(
        with_part_df, "conv_id", "part"
    ).sortWithinPartitions("conv_id", "part", *sort_cols)
    return sorted_df.mapInArrow(
        partial(_format_parts, template), from_arrow_schema(_FORMATTED_SCHEMA)
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and checksums of the training data, using only `format_conversations` output.

    `turns_sha256` covers the role, a line feed, the text and a line feed of each of the `n_turns` parsed turns.
    `loss_chars` and `loss_sha256` cover the unescaped text under the loss mask. A digest must be computed
    sequentially, so a single task streams through all parts of a conversation, one at a time.
    """
    parts_df = formatted_df.select("conv_id", "part", "formatted", "loss_spans")
    colocated_parts_df = repartition_by_keys(
        parts_df.where("part IS NOT NULL"), "conv_id"
    ).sortWithinPartitions("conv_id", "part")
    unsplit_audit_df, split_audit_df = (
        df.mapInArrow(
            partial(_audit_batches, template), from_arrow_schema(_AUDIT_SCHEMA)
        )
        for df in (parts_df.where("part IS NULL"), colocated_parts_df)
    )
    return unsplit_audit_df.union(split_audit_df)


def _audit_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_audit_row(
        conv_id: int | None, parts: Iterator[dict[str, Any]]
    ) -> tuple[dict[str, Any], int]:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = Counter()
        for part in parts:
            text = part["formatted"]
            turns = template.parse(text)
            loss_text = "".join(
                template.unescape(text[span["start"] : span["end"]])
                for span in part["loss_spans"]
            )
            turns_hash.update(
                "".join(f"{role}\n{content}\n" for role, content in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            counts.update(
                n_turns=len(turns), loss_chars=len(loss_text), formatted_chars=len(text)
            )
        return {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **counts,
        }, 0

    rows = (row for batch in batches for row in batch.to_pylist())
    return to_record_batches(
        starmap(build_audit_row, groupby(rows, itemgetter("conv_id"))), _AUDIT_SCHEMA
    )


def _format_parts(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_formatted_parts() -> Iterator[tuple[dict[str, Any], int]]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, part_rows in groupby(rows, itemgetter("conv_id", "part")):
            turns = [
                (
                    row["role"].decode(errors="replace"),
                    row["text"].decode(errors="replace"),
                )
                for row in part_rows
            ]
            formatted, loss_spans, num_escaped = template.format(turns)
            yield dict(
                zip(_FORMATTED_SCHEMA.names, (*key, formatted, loss_spans, num_escaped))
            ), len(formatted)

    return to_record_batches(iter_formatted_parts(), _FORMATTED_SCHEMA)


def _escape(pattern: re.Pattern, text: str) -> str:
    return pattern.sub(lambda match: f"&#{ord(match.group())};", text)
