"""Byte-level BPE encoding and decoding of full texts, with ids matching the `tokenizers` library.

Neither operation shuffles. Each task pre-tokenizes a few megabytes of text at a time, encodes only the
distinct words missing from its cache (see `merges`), and gathers the ids with Arrow.
"""

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, make_valid_utf8

from distillframe.filesystem import Location
from distillframe.llm.columns import apply_batch_udf, with_struct_fields
from distillframe.llm.merges import Vocabulary, WordEncoder
from distillframe.llm.numeric import run_starts
from distillframe.llm.pretokens import word_starts
from distillframe.llm.words import to_utf8_bytes
from distillframe.operators.lookup import broadcast_limit

_SLICE_SIZE = 2 << 20
_MAX_CACHED_WORDS = 400_000


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a byte-level BPE `tokenizer.json`, which must fit the broadcast limit."""
    content = Location(spark, path).read()
    if len(content) > broadcast_limit(spark):
        raise ValueError(f"{path} is too large to send to every executor")
    return Vocabulary.parse(content)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each row's `text` independently into `token_ids`. Null or empty text produces an empty array.

    Special tokens in the text map to their own ids, and none are added. Invalid UTF-8 bytes are
    encoded as U+FFFD. Long texts are not truncated and need about 30 times their size in memory. Other
    columns pass through, an existing `token_ids` is overwritten, and empty input produces empty output.
    """
    encode_fn = functools.partial(_encode, shared=_share(docs, vocabulary))
    return docs.withColumn(
        "token_ids", apply_batch_udf(encode_fn, "array<int>", _valid_text())
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, including special tokens.

    Null and unknown ids are skipped, and a null array is treated as empty. Truncated UTF-8 sequences become U+FFFD.
    """
    decode_fn = functools.partial(_decode, shared=_share(df, vocabulary))
    return df.withColumn(
        "decoded", apply_batch_udf(decode_fn, "string", coalesce("token_ids", array()))
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""
    round_trip_fn = functools.partial(_round_trip, shared=_share(docs, vocabulary))
    return with_struct_fields(
        docs,
        apply_batch_udf(
            round_trip_fn, "token_ids array<int>, decoded string", _valid_text()
        ),
    )


class TextEncoder:
    """Encodes Arrow arrays of UTF-8 texts, keeping a bounded word cache across calls."""

    def __init__(self, words: WordEncoder, special_tokens: dict[bytes, int]):
        self._encoder = words
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._find_special = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        ).finditer
        self._words = pa.array(list(special_tokens), pa.large_binary())
        self._ids = pa.array(
            [[token_id] for token_id in special_tokens.values()], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = _concat_with_offsets(texts)
        special_spans = np.array(
            [match.span() for match in self._specials(data, text_offsets)], np.int64
        ).ravel()
        starts = word_starts(data, np.r_[text_offsets, special_spans])
        if len(special_spans):
            starts = starts[
                np.searchsorted(special_spans[::2], starts)
                == np.searchsorted(special_spans[1::2], starts, "right")
            ]
        buffers = [None, pa.py_buffer(np.r_[starts, len(data)]), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(starts, text_offsets)), ids.values
        )

    def _specials(self, data: bytes, offsets: np.ndarray) -> Iterator[re.Match]:
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            yield from self._find_special(data, start, end)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Words are cached in first-seen order, which favors frequent ones."""
        indexed = pa.concat_arrays([self._words, words]).dictionary_encode()
        data, byte_offsets = _concat_with_offsets(
            indexed.dictionary[len(self._words) :]
        )
        tokens = self._encoder.encode(np.frombuffer(data, np.uint8), byte_offsets)
        offsets = np.r_[0, np.cumsum(tokens >= 0)][byte_offsets].astype(np.int32)
        all_ids = pa.concat_arrays(
            [
                self._ids,
                pa.ListArray.from_arrays(offsets, tokens[tokens >= 0].astype(np.int32)),
            ]
        )
        ids = all_ids.take(indexed.indices[len(self._words) :])
        self._words, self._ids = (
            indexed.dictionary[:_MAX_CACHED_WORDS],
            all_ids[:_MAX_CACHED_WORDS],
        )
        return ids


def _valid_text() -> Column:
    return to_utf8_bytes(make_valid_utf8("text"))


def _share(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    """Broadcast the word encoder, special tokens and id-to-bytes table, whose empty last entry is for unknown ids."""
    tables = (
        WordEncoder(vocabulary),
        vocabulary.special,
        pa.array([*vocabulary.tokens, b""], pa.binary()),
    )
    return df.sparkSession.sparkContext.broadcast(tables)


def _concat_with_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(values)], values), pa.scalar(b"", values.type)
    )
    return (
        joined[0].as_py(),
        np.r_[0, np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)],
    )


def _slice_by_size(batch: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    starts = run_starts(np.cumsum(sizes.to_numpy(), dtype=np.int64) // _SLICE_SIZE)
    return (batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)]))


def _encode(batches: Iterator[pa.Array], shared: Broadcast) -> Iterator[pa.Array]:
    word_encoder, special_tokens, _ = shared.value
    encoder = TextEncoder(word_encoder, special_tokens)
    for batch in batches:
        yield from map(encoder.encode, _slice_by_size(batch, pc.binary_length(batch)))


def _decode(batches: Iterator[pa.Array], shared: Broadcast) -> Iterator[pa.Array]:
    *_, token_bytes = shared.value
    for batch in batches:
        yield from (
            _decode_token_ids(ids, token_bytes)
            for ids in _slice_by_size(batch, batch.value_lengths())
        )


def _round_trip(batches: Iterator[pa.Array], shared: Broadcast) -> Iterator[pa.Array]:
    *_, token_bytes = shared.value
    for ids in _encode(batches, shared):
        yield pa.StructArray.from_arrays(
            [ids, _decode_token_ids(ids, token_bytes)], ["token_ids", "decoded"]
        )


def _decode_token_ids(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    unknown_id = len(token_bytes) - 1
    flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
    tokens = token_bytes.take(
        np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
    )
    texts = pc.binary_join(
        pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), tokens), b""
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )
