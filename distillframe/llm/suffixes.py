"""Minimizer-based suffix sampling over a corpus's word windows, and suffix subtree construction.

Emitting a suffix per word would shuffle each word once per window that covers it. Instead, each window selects
an anchor: the start of its minimizer, the short n-gram with the smallest hash. Identical windows select the
same relative position and adjacent windows usually share an anchor, so one suffix per anchor finds every
repeat. Each suffix is shuffled as a segment containing the words of all windows that selected its anchor.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from distillframe.llm.numeric import concat_ranges, run_starts, duplicate_group_ids
from distillframe.llm.words import normalize_whitespace, iter_text_chunks

# `start` and `end` are word offsets in the document; `anchor` is a word offset in the segment. `head_start` and
# `head_end` are segment byte offsets of the suffix's first few words. Segments with null text are known duplicates.
SEGMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "anchor": pa.int32(),
        "head_start": pa.int32(),
        "head_end": pa.int32(),
        "text": pa.large_binary(),
    }
)
SPAN_COLUMNS = SEGMENT_SCHEMA.names[:4]

_ANCHOR_WORDS = 4
_STRETCH_BYTES = 2 << 20
_HASH_BASE = 0x9E3779B97F4A7C15


class Suffixes(NamedTuple):
    """Word positions in a `WordBatch`: the start of each suffix and the starts of its first and last windows."""

    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def where(self, selection: np.ndarray) -> "Suffixes":
        return Suffixes(*(positions[selection] for positions in self))


class _DocumentChunk(NamedTuple):
    doc_id: int
    digest: int
    skipped_words: int
    n_words: int
    text: bytes


class WordBatch:
    """The concatenated words of a batch of documents, with long documents split into overlapping chunks."""

    def __init__(self, parts: Sequence[_DocumentChunk], window: int):
        doc_ids, digests, skipped_words, n_words, texts = zip(*parts)
        self._window = window
        self._doc_ids = np.array(doc_ids)
        self._digests = np.array(digests)
        self._skipped = np.array(skipped_words)
        self._lengths = np.array(n_words)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._text = b"".join(texts)
        self._offsets = np.r_[
            0, np.flatnonzero(np.frombuffer(self._text, np.uint8) == ord(" ")) + 1
        ]
        padded = np.concatenate(
            [_word_hashes(self._text, self._offsets), np.zeros(window, np.uint64)]
        )
        self._sums = np.cumsum(
            np.r_[np.uint64(0), padded * _powers(_HASH_BASE, len(padded))]
        )
        self._inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(padded))

    def hash(self, positions: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
        """Hash `n_words` words from each position to 31 bits. Hashes only route suffixes; trees compare the words."""
        rolling = (
            self._sums[positions + n_words] - self._sums[positions]
        ) * self._inverse_powers[positions]
        return ((rolling ^ (rolling >> 29)) * _HASH_BASE >> 33).astype(np.int64)

    def suffixes(self) -> Suffixes:
        """Return one suffix per anchor. Every window belongs to exactly one suffix."""
        anchor_words = min(_ANCHOR_WORDS, self._window)
        positions = np.arange(self._lengths.sum())
        minimizers = self.hash(positions, anchor_words) << 32 | positions
        n_covered = 1
        n_candidates = self._window - anchor_words + 1
        while step := min(n_covered, n_candidates - n_covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered = n_covered + step
        windows = concat_ranges(self._starts, self._lengths - self._window + 1)
        anchors = minimizers[windows] & 0xFFFFFFFF
        first_idx = run_starts(anchors)
        return Suffixes(
            anchors[first_idx],
            windows[first_idx],
            windows[np.r_[first_idx[1:], len(windows)] - 1],
        )

    def piece_bytes(self, suffixes: Suffixes) -> np.ndarray:
        return (
            self._offsets[suffixes.last + self._window]
            - self._offsets[suffixes.first]
            - 1
        )

    def pieces(self, suffixes: Suffixes) -> pa.Table:
        anchor, first, last = suffixes
        chunk_idx = np.searchsorted(self._starts, first, side="right") - 1
        start = first - self._starts[chunk_idx] + self._skipped[chunk_idx]
        offsets = self._offsets[first]
        byte_ranges = zip(
            offsets.tolist(), (offsets + self.piece_bytes(suffixes)).tolist()
        )
        texts = [self._text[begin:stop] for begin, stop in byte_ranges]
        word_offsets = start, start + last - first + self._window, anchor - first
        head_offsets = (
            self._offsets[anchor] - offsets,
            self._offsets[anchor + min(_ANCHOR_WORDS, self._window)] - offsets - 1,
        )
        return pa.table(
            [
                self._doc_ids[chunk_idx],
                self._digests[chunk_idx],
                *word_offsets,
                *head_offsets,
                texts,
            ],
            SEGMENT_SCHEMA,
        )


def iter_word_batches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[WordBatch]:
    """Pack (id, digest, text) rows into bounded-size word batches that together contain each window exactly once."""
    chunks, n_bytes = [], 0
    for batch in batches:
        for doc_id, digest, text in zip(*batch.columns):
            normalized, n_words, n_skipped = b"", 0, 0
            for text_chunk in iter_text_chunks(text.as_py()):
                if n_words >= window:
                    normalized = normalized[
                        len(normalized.rsplit(b" ", window)[0]) + 1 :
                    ]
                    n_skipped = n_skipped + n_words - window + 1
                normalized += normalize_whitespace(text_chunk)
                if (n_words := normalized.count(b" ")) >= window:
                    chunks.append(
                        _DocumentChunk(
                            doc_id.as_py(),
                            digest.as_py(),
                            n_skipped,
                            n_words,
                            normalized,
                        )
                    )
                    n_bytes += len(normalized)
                if n_bytes >= _STRETCH_BYTES:
                    yield WordBatch(chunks, window)
                    chunks, n_bytes = [], 0
    if chunks:
        yield WordBatch(chunks, window)


def _word_hashes(text: bytes, offsets: np.ndarray) -> np.ndarray:
    """Hash words of up to 16 bytes in bulk as pairs of integers, and the few longer words individually."""
    starts = offsets[:-1]
    lengths = np.diff(offsets) - 1
    uint64_view = np.ndarray(len(text) + 8, "<u8", text + bytes(16), strides=(1,))
    masks = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
    low, high = (
        uint64_view[starts + offset] & masks.take(lengths - offset, mode="clip")
        for offset in (0, 8)
    )
    hashes = (low ^ high * _HASH_BASE) * _HASH_BASE
    long_idx = np.flatnonzero(lengths > 16)
    byte_ranges = zip(offsets[long_idx].tolist(), offsets[long_idx + 1].tolist())
    hashes[long_idx] = np.fromiter(
        (xxhash.xxh3_64_intdigest(text[begin:stop]) for begin, stop in byte_ranges),
        np.uint64,
    )
    return hashes ^ hashes >> 32


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def find_duplicate_segments(segments: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of one segment per distinct text, and of all segments whose text occurs more than once."""
    codes = segments["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    _, distinct_idx, counts = np.unique(codes, return_index=True, return_counts=True)
    return distinct_idx, np.flatnonzero(counts[codes] > 1)


def maximal_repeats(segments: pa.Table, window: int) -> pa.Table:
    """Build the subtree of one group's suffixes and return the maximal repeated spans.

    An internal node at depth `d` is a `d`-word prefix shared by two or more suffixes. It is a match if they also
    share the preceding `window - d` words, checked with a second tree built backwards from the anchors. Each
    span extends as far forwards and backwards as any of its suffix's matching nodes.
    """
    segments = segments.filter(_has_shared_prefix(segments))
    words = pc.split_pattern(segments["text"].combine_chunks(), b" ")
    symbols = words.flatten().dictionary_encode().indices.to_numpy()
    offsets = words.offsets.to_numpy()
    anchor_offsets = segments["anchor"].to_numpy()
    anchors = offsets[:-1] + anchor_offsets
    forward_tree = _internal_nodes(symbols, anchors, offsets[1:] - anchors, 1, window)
    reverse_tree = _internal_nodes(symbols, anchors - 1, anchor_offsets, -1, window)

    left_extent, right_extent = np.zeros((2, len(segments)), np.int32)
    for depth in range(1, window + 1):
        candidates = np.flatnonzero(
            (forward_tree[depth] >= 0) & (reverse_tree[window - depth] >= 0)
        )
        matches = candidates[
            duplicate_group_ids(
                forward_tree[depth, candidates].astype(np.int64) << 32
                | reverse_tree[window - depth, candidates]
            )
            >= 0
        ]
        left_extent[matches], right_extent[matches] = (
            np.maximum(left_extent[matches], window - depth),
            depth,
        )

    doc_anchors = segments["start"].to_numpy() + anchor_offsets
    spans = pa.table(
        [
            segments["doc_id"],
            segments["digest"],
            doc_anchors - left_extent,
            doc_anchors + right_extent,
        ],
        SPAN_COLUMNS,
    )
    return spans.filter(right_extent > 0)


def _has_shared_prefix(segments: pa.Table) -> np.ndarray:
    """Flag suffixes that share their first few words with another. Most do not, and need not be split into words."""
    heads = zip(
        segments["text"].to_numpy(),
        *(segments[name].to_numpy().tolist() for name in ("head_start", "head_end")),
    )
    codes = (
        pa.array([text[start:end] for text, start, end in heads], pa.binary())
        .dictionary_encode()
        .indices
    )
    return duplicate_group_ids(codes.to_numpy()) >= 0


def _internal_nodes(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    step: int,
    max_depth: int,
) -> np.ndarray:
    """Build a trie level by level. Entry `[d, i]` of the result is the ancestor node of suffix `i` at depth `d`.

    A suffix that has ended or no longer shares its path with another is a leaf. It gets -1 and is not read further.
    """
    nodes = np.full((max_depth + 1, len(starts)), -1, np.int32)
    nodes[0] = 0
    active = np.arange(len(starts))
    for level in range(max_depth):
        active = active[(nodes[level, active] >= 0) & (lengths[active] > level)]
        edges = (
            nodes[level, active].astype(np.int64) << 32
            | symbols[starts[active] + step * level]
        )
        nodes[level + 1, active] = duplicate_group_ids(edges)
    return nodes
