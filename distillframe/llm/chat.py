"""Reconstruct conversations from event logs and render them as training text with a loss mask.

An event has `conv_id`, `turn`, `message_id`, `seq`, `kind`, `role` and `text`. Events are replayed in `seq` order:

- `start`, `edit` and `regenerate` overwrite the message text with the event's text, which is empty if deltas follow;
- `delta` appends its text;
- `delete` removes the message; logs emit it for turns discarded by an edit or a regeneration.
"""

import functools
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from distillframe.functions.arrays import integer_divide
from distillframe.operators.lookup import lookup
from distillframe.operators.staging import materialize
from distillframe.session import prepare_workers

_REPLACING_KINDS = ("start", "edit", "regenerate")
_RENDERED_SCHEMA = "section bigint, n_turns bigint, text string, loss_spans array<struct<start: int, end: int>>"
_ROWS_PER_BATCH = 256
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_ROLE_LINE = re.compile(r"((?:[^\\\n]|\\.)*)\n", re.DOTALL)


class Message(NamedTuple):
    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `start`, the role, a newline, the text, `end` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after a marker's first
    character. This prevents marker injection, even at the tokenizer level, and keeps rendering reversible.
    """

    start: str = "<turn>"
    end: str = "</turn>"
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {self.start[:1], self.end[:1]}
        tails = (self.start[1:], self.end[1:])
        if (
            not all(tails)
            or first_chars & set("".join(tails))
            or {"\\", "\n"} & set(self.start + self.end)
        ):
            raise ValueError(
                "Markers need a first character that is in neither again, and no backslash or line feed"
            )

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for marker in (self.start, self.end):
            text = text.replace(marker, f"{marker[0]}\\{marker[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPED.sub(r"\1", text)

    def render(self, messages: Iterable[Message]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and its loss spans: code point ranges of message bodies from `learned_roles`."""
        parts, spans, offset = [], [], 0
        for role, text in messages:
            header = self.start + self.escape(role).replace("\n", "\\\n") + "\n"
            body = self.escape(text)
            if role in self.learned_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            parts.append(f"{header}{body}{self.end}\n")
            offset += len(parts[-1])
        return "".join(parts), spans

    def parse(self, rendered: str) -> Iterator[Message]:
        """Parse text produced by `render` back into messages."""
        for turn in rendered.split(self.end + "\n")[:-1]:
            header = _ROLE_LINE.match(turn, len(self.start))
            yield Message(self.unescape(header[1]), self.unescape(turn[header.end() :]))


def format_conversations(
    events: DataFrame, template: ChatTemplate = ChatTemplate(), section_turns: int = 256
) -> DataFrame:
    """Replay an event log into rows of `conv_id`, `section`, `n_turns`, `text`, `loss_spans` and `n_sections`.

    Each row holds up to `section_turns` turns, so most conversations fit in one row, while very long ones are
    split across tasks; concatenate the sections in order to get the full text. Messages are ordered by `turn`,
    then `message_id`, nulls last. An event that repeats the previous `seq` of its message is skipped as a
    redelivery. Events without `seq` apply last, unknown kinds are ignored, null roles and texts are treated as
    empty, and null ids form one conversation. Text is never truncated, other columns are ignored, and an empty
    log produces no rows.
    """
    prepare_workers(events.sparkSession)
    sort_cols = ("turn", "message_id", "seq", "kind", "role", "text")
    sections = events.select(
        "conv_id",
        integer_divide(col("turn"), section_turns).alias("section"),
        *sort_cols,
    )
    sorted_df = sections.repartition("conv_id", "section").sortWithinPartitions(
        *map(asc_nulls_last, sections.columns)
    )
    schema = StructType(
        [sections.schema["conv_id"], *StructType.fromDDL(_RENDERED_SCHEMA)]
    )
    rendered_df = sorted_df.mapInArrow(
        functools.partial(_render, template=template, schema=to_arrow_schema(schema)),
        schema,
    )

    join_key = struct("conv_id").alias("conversation")
    section_counts = (
        sections.select(join_key, "section")
        .distinct()
        .groupBy("conversation")
        .count()
        .where("count > 1")
    )
    joined_df = lookup(
        rendered_df.select("*", join_key),
        materialize(section_counts),
        spread_by=["section"],
    )
    return joined_df.select(
        *schema.names, coalesce("count", lit(1)).alias("n_sections")
    )


def replay_events(events: Iterable[dict]) -> Message | None:
    """Replay one message's sorted events and return its final state, or `None` if it was deleted or never created."""
    role, parts, last_seq = "", [], None
    for event in events:
        if event["seq"] is not None and event["seq"] == last_seq:
            continue
        role = event["role"] or role
        last_seq = event["seq"]
        if event["kind"] in _REPLACING_KINDS:
            parts = [event["text"] or ""]
        elif event["kind"] == "delta":
            parts.append(event["text"] or "")
        elif event["kind"] == "delete":
            parts = []
    return Message(role, "".join(parts)) if parts else None


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(map(list, zip(*batch))), schema=schema)
        for batch in batched(rows, _ROWS_PER_BATCH)
    )


def _render(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def render_sections() -> Iterator[tuple]:
        for key, events in groupby(
            batches_to_rows(batches), itemgetter("conv_id", "section")
        ):
            replayed = (
                replay_events(group)
                for _, group in groupby(events, itemgetter("turn", "message_id"))
            )
            messages = [message for message in replayed if message]
            yield *key, len(messages), *template.render(messages)

    return rows_to_batches(render_sections(), schema)
