"""Audit formatted conversations by parsing them back to verify the training text and loss mask."""

import functools
import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from distillframe.llm.chat import ChatTemplate, rows_to_batches, batches_to_rows
from distillframe.session import prepare_workers

_AUDIT_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def audit_conversations(
    sections: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and digests of the parsed turns and of the text in the loss spans.

    Single-section conversations need no shuffle. Partial SHA-256 digests cannot be merged, so the sections
    of a longer conversation stream through one task, which holds only a few in memory at a time.
    """
    prepare_workers(sections.sparkSession)
    schema = StructType(
        [sections.schema["conv_id"], *StructType.fromDDL(_AUDIT_SCHEMA)]
    )
    audit_fn = functools.partial(
        _audit_batches, template=template, schema=to_arrow_schema(schema)
    )
    multi_section_df = sections.where("n_sections > 1").repartition("conv_id")
    sorted_df = multi_section_df.sortWithinPartitions(
        "conv_id", asc_nulls_last("section")
    )
    return (
        sections.where("n_sections = 1")
        .mapInArrow(audit_fn, schema)
        .union(sorted_df.mapInArrow(audit_fn, schema))
    )


def _audit_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    conversations = groupby(batches_to_rows(batches), itemgetter("conv_id"))
    return rows_to_batches(
        (
            (conv_id, *_digests(sections, template))
            for conv_id, sections in conversations
        ),
        schema,
    )


def _digests(
    sections: Iterable[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for section in sections:
        formatted_chars += len(section["text"])
        for role, text in template.parse(section["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in section["loss_spans"]:
            text = template.unescape(section["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
