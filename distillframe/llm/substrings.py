"""Exact substring deduplication with a prefix-partitioned suffix tree.

A corpus's suffix tree is too large for one machine, but subtrees under different prefixes are independent
(Mansour et al., "ERA", 2011). The first pass measures the data size under prefixes of increasing length. The
second assigns each suffix to a group by its shortest prefix within the size limit. One task per group then
builds the subtree and finds the repeats from its deep internal nodes.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    col,
    collect_set,
    struct,
    xxhash64,
    zeroifnull,
)

from distillframe.llm.columns import (
    apply_row_udf,
    unique_column_name,
    with_struct_fields,
)
from distillframe.llm.numeric import concat_ranges, run_starts
from distillframe.llm.suffixes import (
    SEGMENT_SCHEMA,
    SPAN_COLUMNS,
    WordBatch,
    Suffixes,
    find_duplicate_segments,
    maximal_repeats,
    iter_word_batches,
)
from distillframe.llm.words import to_utf8_bytes, iter_word_chunks
from distillframe.operators.staging import materialize, releasing_shuffles
from distillframe.session import prepare_workers

# Segments overlap, so each word appears in about three of them.
_SEGMENT_EXPANSION_FACTOR = 3
_PREFIXES_PER_GROUP = 8
_SLOTS_PER_GROUP = 256
_MAX_SLOTS = 1 << 28
_MAX_TASKS = 1 << 20
_BLOCK_BYTES = 1 << 16


@dataclass(frozen=True)
class PrefixPartition:
    """Tracks the prefixes with too much data for one group, whose suffixes are partitioned by longer prefixes.

    Each prefix hashes to one bit of the `heavy` bitmap, which is at most 32 MB. A prefix that collides with
    an oversized one is extended unnecessarily, which does not affect the results.
    """

    window: int
    groups: int
    heavy: np.ndarray

    def prefix_lengths(self, word_batch: WordBatch, anchors: np.ndarray) -> np.ndarray:
        lengths = np.full(len(anchors), self.window)
        for length in reversed(_candidate_prefix_lengths(self.window)):
            slots = word_batch.hash(anchors, length) % (8 * len(self.heavy))
            lengths[(self.heavy[slots >> 3] >> (slots & 7)) & 1 == 0] = length
        return lengths


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 35, group_bytes: int = 16 << 20
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once, within or across rows.

    Adds `n_words`, `n_removed`, the `removed` word spans (end exclusive) and `kept_text`, the remaining words
    joined by spaces. All occurrences are removed, so duplicate rows lose all their words unless they are
    shorter than a window. `doc_id` is an integer that may be null or duplicated: each row is evaluated on its
    own full text. Null and empty texts have no words. Other columns pass through unless an added column has
    the same name, and empty input gives empty output. Memory per task is about ten times `group_bytes`.
    """
    with releasing_shuffles(docs.sparkSession):
        duplicate_spans = materialize(find_duplicate_spans(docs, window, group_bytes))
    join_key = unique_column_name(docs, "_key")
    spans_col = unique_column_name(docs, "_spans")
    spans_agg = collect_set(struct("start", "end")).alias(spans_col)
    spans_by_doc = duplicate_spans.groupBy(
        struct("doc_id", "digest").alias(join_key)
    ).agg(spans_agg)
    joined = docs.withColumn(join_key, struct(*_row_key())).join(
        spans_by_doc.hint("shuffle_hash"), join_key, "left"
    )
    result_schema = "n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>, kept_text string"
    result = apply_row_udf(
        _remove_spans,
        result_schema,
        to_utf8_bytes("text"),
        col(spans_col)["start"],
        col(spans_col)["end"],
    )
    return with_struct_fields(joined, result).drop(join_key, spans_col)


def find_duplicate_spans(docs: DataFrame, window: int, group_bytes: int) -> DataFrame:
    """Return overlapping word spans (`doc_id`, `digest`, `start`, `end`) that cover exactly the duplicated windows."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(*_row_key(), to_utf8_bytes("text").alias("text"))
    partitioner = partition_prefixes(texts, window, group_bytes)
    partition_fn = functools.partial(
        _partition_suffixes,
        shared=spark.sparkContext.broadcast(partitioner),
        group_bytes=group_bytes,
    )
    n_tasks = min(partitioner.groups, _MAX_TASKS)
    groups = texts.mapInArrow(partition_fn, "group int, pieces binary").repartitionById(
        n_tasks, "group"
    )
    find_repeats = functools.partial(
        _find_repeats_in_groups, window=window, group_bytes=group_bytes
    )
    return groups.sortWithinPartitions("group").mapInArrow(
        find_repeats, "doc_id bigint, digest bigint, start int, end int"
    )


def partition_prefixes(
    texts: DataFrame, window: int, group_bytes: int
) -> PrefixPartition:
    """Measure the total size of the suffixes under each prefix, and flag prefixes exceeding an eighth of a group."""
    text_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_groups = 1 + _SEGMENT_EXPANSION_FACTOR * text_bytes // group_bytes
    slots = min(_SLOTS_PER_GROUP * n_groups, _MAX_SLOTS)
    sizes = texts.mapInArrow(
        functools.partial(_compute_prefix_sizes, window=window, slots=slots),
        "slot long, bytes long",
    )
    is_oversized = F.sum("bytes") > group_bytes / _PREFIXES_PER_GROUP
    oversized = (
        sizes.groupBy((col("slot") + 1).alias("bit"))
        .agg(is_oversized.alias("heavy"))
        .where("heavy")
    )
    buckets = oversized.groupBy(bitmap_bucket_number("bit")).agg(
        bitmap_construct_agg(bitmap_bit_position("bit"))
    )
    bitmap = np.zeros(slots // 8, np.uint8)
    for bucket_number, bucket_bitmap in buckets.collect():
        target = bitmap[
            (bucket_number - 1)
            * len(bucket_bitmap) : bucket_number
            * len(bucket_bitmap)
        ]
        target[:] = np.frombuffer(bucket_bitmap, np.uint8, len(target))
    return PrefixPartition(window, n_groups, bitmap)


def _row_key() -> tuple[Column, Column]:
    return zeroifnull(col("doc_id").cast("bigint")).alias("doc_id"), xxhash64(
        "text"
    ).alias("digest")


def _candidate_prefix_lengths(window: int) -> list[int]:
    return [1 << power for power in range((window - 1).bit_length())]


def _compute_prefix_sizes(
    batches: Iterator[pa.RecordBatch], window: int, slots: int
) -> Iterator[pa.RecordBatch]:
    for word_batch in iter_word_batches(batches, window):
        suffixes = word_batch.suffixes()
        for length in _candidate_prefix_lengths(window):
            unique_slots, inverse = np.unique(
                word_batch.hash(suffixes.anchor, length) % slots, return_inverse=True
            )
            sizes = np.bincount(inverse, word_batch.piece_bytes(suffixes))
            yield pa.record_batch(
                {"slot": unique_slots, "bytes": sizes.astype(np.int64)}
            )


def _partition_suffixes(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, group_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Convert documents to blocks of segments, buffering enough for each block to compress well if memory allows."""
    partitioner, buffer = shared.value, []
    flush_threshold = min(partitioner.groups * _BLOCK_BYTES, 3 * group_bytes)
    for word_batch in iter_word_batches(batches, partitioner.window):
        buffer += _assign_partition_keys(word_batch, partitioner)
        if sum(segments.nbytes for segments, _ in buffer) >= flush_threshold:
            yield _compress_blocks(buffer, partitioner.groups)
            buffer = []
    if buffer:
        yield _compress_blocks(buffer, partitioner.groups)


def _compress_blocks(
    keyed_segments: list[tuple[pa.Table, np.ndarray]], n_groups: int
) -> pa.RecordBatch:
    """Serialize segments into one compressed block per non-empty group."""
    tables, keys = zip(*keyed_segments)
    group_ids = np.concatenate(keys) % n_groups
    order = np.argsort(group_ids, kind="stable")
    segments, group_ids = (
        pa.concat_tables(tables).take(order).combine_chunks().to_batches()[0],
        group_ids[order],
    )
    starts = run_starts(group_ids)
    compress = zstandard.ZstdCompressor(level=1).compress
    blocks = [
        compress(segments[start:end].serialize())
        for start, end in zip(starts, [*starts[1:], len(group_ids)])
    ]
    return pa.record_batch(
        {"group": group_ids[starts].astype(np.int32), "pieces": blocks}
    )


def _assign_partition_keys(
    word_batch: WordBatch, partitioner: PrefixPartition
) -> list[tuple[pa.Table, np.ndarray]]:
    """Return a batch's segments with partition keys that place identical windows in the same group.

    Identical segments are known duplicates: one is kept for the tree, and all their spans go to arbitrary groups.
    A window that ends before its suffix's prefix does becomes a separate suffix, keyed by the whole window.
    """
    suffixes = word_batch.suffixes()
    window = partitioner.window
    segments = word_batch.pieces(suffixes)
    distinct_idx, duplicate_idx = find_duplicate_segments(segments)
    known_duplicates = (
        segments.drop_columns("text")
        .take(duplicate_idx)
        .append_column("text", pa.nulls(len(duplicate_idx), pa.large_binary()))
    )

    anchor, first, last = suffixes.where(distinct_idx)
    lengths = partitioner.prefix_lengths(word_batch, anchor)
    first_with_prefix = np.clip(anchor + lengths - window, first, last + 1)
    standalone = concat_ranges(first, first_with_prefix - first)
    has_windows = first_with_prefix <= last
    anchored = Suffixes(anchor, first_with_prefix, last).where(has_windows)
    return [
        (
            word_batch.pieces(anchored),
            word_batch.hash(anchored.anchor, lengths[has_windows]),
        ),
        (
            word_batch.pieces(Suffixes(standalone, standalone, standalone)),
            word_batch.hash(standalone, window),
        ),
        (
            known_duplicates,
            suffixes.first[duplicate_idx] + known_duplicates["doc_id"].to_numpy(),
        ),
    ]


def _find_repeats_in_groups(
    batches: Iterator[pa.RecordBatch], window: int, group_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Build each group's subtree. No prefix can split identical segments, so they are deduplicated incrementally."""
    rows = (
        (group.as_py(), block.as_buffer())
        for batch in batches
        for group, block in zip(*batch.columns)
    )
    for _, blocks in groupby(rows, key=lambda row: row[0]):
        buffer, new_bytes = [], 0
        for _, block in blocks:
            buffer.append(
                pa.ipc.read_record_batch(
                    pa.py_buffer(zstandard.decompress(block)), SEGMENT_SCHEMA
                )
            )
            new_bytes += buffer[-1].get_total_buffer_size()
            if new_bytes > 2 * group_bytes:
                segments, spans = _deduplicate_segments(buffer)
                yield from spans.to_batches()
                buffer, new_bytes = segments.to_batches(), 0
        segments, spans = _deduplicate_segments(buffer)
        buffer.clear()
        yield from pa.concat_tables(
            [spans, maximal_repeats(segments, window)]
        ).to_batches()


def _deduplicate_segments(
    segment_batches: list[pa.RecordBatch],
) -> tuple[pa.Table, pa.Table]:
    """Return the distinct segments and the spans of segments known to be exact duplicates."""
    table = pa.Table.from_batches(segment_batches, SEGMENT_SCHEMA)
    segments = table.drop_null()
    known_duplicates = table.select(SPAN_COLUMNS).filter(table["text"].is_null())
    distinct_idx, duplicate_idx = find_duplicate_segments(segments)
    return (
        segments.take(distinct_idx),
        pa.concat_tables(
            [known_duplicates, segments.select(SPAN_COLUMNS).take(duplicate_idx)]
        ).combine_chunks(),
    )


def _remove_spans(
    text: bytes, starts: list[int] | None, ends: list[int] | None
) -> dict:
    merged_spans = []
    for start, end in sorted(zip(starts or (), ends or ())):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = merged_spans[-1][0], max(merged_spans[-1][1], end)
        else:
            merged_spans.append((start, end))
    keep_mask = bytearray(b"\1") * (len(text) // 2 + 1)
    for start, end in merged_spans:
        keep_mask[start:end] = bytes(end - start)
    filtered_chunks, n_words = [], 0
    for chunk in iter_word_chunks(text):
        filtered_chunks.append(
            b" ".join(compress(chunk, keep_mask[n_words : n_words + len(chunk)]))
        )
        n_words += len(chunk)
    return {
        "n_words": n_words,
        "n_removed": sum(end - start for start, end in merged_spans),
        "removed": merged_spans,
        "kept_text": b" ".join(filter(None, filtered_chunks)).decode(errors="replace"),
    }
