"""Subword encoding and decoding with an existing vocabulary table of `token_id` and `piece`.

A vocabulary within the broadcast limit is applied map-side, with no shuffle. A larger one falls
back to a join, which is far slower but gives the same result.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    left,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from distillframe.functions.arrays import array_literal
from distillframe.functions.tokenizers import SubwordTokenizer
from distillframe.operators.lookup import (
    broadcast_limit,
    fits_broadcast,
    lookup,
    row_bytes,
)
from distillframe.operators.staging import compute_once
from distillframe.session import prepare_workers
from distillframe.sources.tables import SCHEMAS, read_parquet

# IDs 0 to 5 are the special tokens: PAD, EOS, BOS, UNK and the two chat turn markers.
END_ID = 1
UNKNOWN_ID = 3
LAST_SPECIAL_ID = 5

_CODE_POINT_BITS = 21
_END_OF_TEXT = (1 << _CODE_POINT_BITS) - 1
_TEXTS_PER_SLICE = 128
_MAX_ARRAY_INDEX = 1 << 20


@dataclass(frozen=True)
class TableTokenizer(SubwordTokenizer):
    """Longest-match tokenizer backed by a Parquet table of `token_id` and `piece` within the broadcast limit."""

    pieces: str
    unknown_id: int = UNKNOWN_ID

    def ids(self, text: Column) -> Column:
        vocabulary = read_parquet(
            SparkSession.active(), self.pieces, SCHEMAS["tokenizer_vocab"]
        )
        if not fits_broadcast(vocabulary):
            raise ValueError(
                f"The vocabulary at {self.pieces} is too large to send to every executor"
            )
        return _match_longest_pieces(text, vocabulary, self.unknown_id)


def encode(
    texts: DataFrame, key: str, text_col: str, vocabulary: DataFrame | SubwordTokenizer
) -> DataFrame:
    """Replace the non-null column `text_col` with `input_ids`, using a vocabulary table or a model's tokenizer.

    With a table, encoding is greedy longest-match from left to right. A code point that no piece
    covers maps to the unknown ID.
    """
    if isinstance(vocabulary, SubwordTokenizer):
        return compute_once(texts, input_ids=vocabulary.ids(col(text_col))).drop(
            text_col
        )
    pieces = vocabulary.where(col("piece") != "").select("piece", "token_id")
    if not fits_broadcast(pieces):
        return _encode_by_join(
            texts,
            key,
            text_col,
            pieces.groupBy("piece").agg(F.min("token_id").alias("token_id")),
        )
    return compute_once(
        texts, input_ids=_match_longest_pieces(col(text_col), pieces, UNKNOWN_ID)
    ).drop(text_col)


def _match_longest_pieces(text: Column, pieces: DataFrame, unknown_id: int) -> Column:
    prepare_workers(pieces.sparkSession)
    trie = pieces.sparkSession.sparkContext.broadcast(
        PieceTrie(pieces.toArrow(), unknown_id)
    )

    @arrow_udf("array<bigint>")
    def encode_batch(batch: pa.Array) -> pa.Array:
        starts = range(0, len(batch), _TEXTS_PER_SLICE)
        return pa.concat_arrays(
            [
                trie.value.encode(batch.slice(start, _TEXTS_PER_SLICE))
                for start in starts
            ]
        )

    return encode_batch(text)


class PieceTrie:
    """Trie for longest-match encoding, vectorized over all positions in a batch of texts."""

    def __init__(self, vocabulary: pa.Table, unknown_id: int = UNKNOWN_ID):
        sorted_vocabulary = vocabulary.sort_by([("token_id", "descending")]).to_pydict()
        piece_to_id = dict(
            zip(sorted_vocabulary["piece"], sorted_vocabulary["token_id"])
        )
        # Each node is a prefix of a piece. Node 0 is the root (empty prefix), and edge i leads to node i + 1.
        prefixes = sorted(
            {
                piece[:length]
                for piece in piece_to_id
                for length in range(1, len(piece) + 1)
            }
        )
        nodes = {"": 0}
        edges = []
        longest_matches = [(unknown_id, 1)]
        for prefix in prefixes:
            parent, nodes[prefix] = nodes[prefix[:-1]], len(nodes)
            edges.append(parent << _CODE_POINT_BITS | ord(prefix[-1]))
            longest_matches.append(
                (piece_to_id[prefix], len(prefix))
                if prefix in piece_to_id
                else longest_matches[parent]
            )
        self._edges = pd.Index(edges, dtype=np.int64)
        self._token_ids, self._lengths = np.array(longest_matches).T.copy()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        joined = "".join(f"{text}\n" for text in texts.to_pylist())
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32).copy()
        separators = np.cumsum(pc.utf8_length(texts).to_numpy() + 1) - 1
        code_points[separators] = _END_OF_TEXT
        nodes = self._deepest_nodes(code_points)
        is_start = self._piece_starts(
            np.arange(len(code_points)) + self._lengths[nodes]
        )
        is_start[separators] = False
        starts = np.flatnonzero(is_start)
        offsets = np.append(0, np.searchsorted(starts, separators)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self._token_ids[nodes[starts]])

    def _deepest_nodes(self, code_points: np.ndarray) -> np.ndarray:
        """Return the deepest trie node reached by matching the text from each position."""
        starts = np.arange(len(code_points))
        deepest = np.zeros_like(starts)
        nodes = 0
        depth = 0
        while len(starts):
            edges = self._edges.get_indexer(
                np.left_shift(nodes, _CODE_POINT_BITS) | code_points[depth:][starts]
            )
            matched = np.flatnonzero(edges >= 0)
            starts = starts[matched]
            nodes = edges[matched] + 1
            depth = depth + 1
            deepest[starts] = nodes
        return deepest

    @staticmethod
    def _piece_starts(match_ends: np.ndarray) -> np.ndarray:
        """Return a mask of the positions where greedy left-to-right matching starts a piece.

        Any position that no earlier match spans must be a start, and there is about one per word.
        The few starts between them are found by following matches from all of these at once.
        """
        is_start = np.append(
            True, np.maximum.accumulate(match_ends) == np.arange(1, len(match_ends) + 1)
        )
        frontier = np.flatnonzero(is_start[:-1])
        while len(frontier):
            frontier = match_ends[frontier]
            frontier = frontier[~is_start[frontier]]
            is_start[frontier] = True
        return is_start[:-1]


def _encode_by_join(
    texts: DataFrame, key: str, text_col: str, pieces: DataFrame
) -> DataFrame:
    max_length = pieces.agg(F.max(F.length("piece"))).first()[0]
    characters = texts.where(col(text_col) != "").select(
        key, split(text_col, "").alias("characters")
    )
    substrings = transform(
        "characters",
        lambda _, i: array_join(F.slice("characters", i + 1, max_length), ""),
    )
    candidates = (
        characters.select(key, posexplode(substrings).alias("start", "stretch"))
        .withColumn("length", explode(sequence(lit(1), F.length("stretch"))))
        .select(key, "start", "length", left("stretch", "length").alias("piece"))
    )
    joined = lookup(candidates, pieces, spread_by=[key, "start"])
    match = struct(
        "start", "length", coalesce("token_id", lit(UNKNOWN_ID)).alias("token_id")
    )
    matches = (
        joined.where(col("token_id").isNotNull() | (col("length") == 1))
        .groupBy(key, "start")
        .agg(F.max(match).alias("match"))
        .groupBy(key)
        .agg(sort_array(collect_list("match")).alias("matches"))
    )

    def consume_match(acc: Column, candidate: Column) -> Column:
        ids = array_append(acc["ids"], candidate["token_id"])
        updated = struct(
            (candidate["start"] + candidate["length"]).alias("at"), ids.alias("ids")
        )
        return when(candidate["start"] == acc["at"], updated).otherwise(acc)

    empty_ids = array().cast("array<bigint>")
    ids = aggregate(
        "matches", struct(lit(0).alias("at"), empty_ids.alias("ids")), consume_match
    )["ids"]
    return (
        texts.drop(text_col)
        .join(matches, key, "left")
        .withColumn("input_ids", coalesce(ids, empty_ids))
        .drop("matches")
    )


def truncate(encoded: DataFrame, max_length: int) -> DataFrame:
    """Truncate `input_ids` to `max_length`, adding the original length as `n_ids` and a `truncated` flag."""
    n_ids = size("input_ids").cast("bigint")
    truncated_ids = F.slice("input_ids", 1, max_length)
    return encoded.withColumns(
        {"input_ids": truncated_ids, "n_ids": n_ids, "truncated": n_ids > max_length}
    )


def count_unknown(ids: Column) -> Column:
    return (size(ids) - size(array_remove(ids, UNKNOWN_ID))).cast("bigint")


def decode(examples: DataFrame, key: str, vocabulary: DataFrame) -> DataFrame:
    """Decode `input_ids`, returning `key`, `text` and the out-of-vocabulary ID count `n_unknown`.

    Special and unknown IDs are omitted from the text. A null array gives null in both columns.
    """
    spark = examples.sparkSession
    special = spark.range(LAST_SPECIAL_ID + 1, numPartitions=1).select(
        col("id").alias("token_id"), lit("")
    )
    regular = vocabulary.where(~col("token_id").between(0, LAST_SPECIAL_ID))
    pieces = regular.select("token_id", "piece").union(special)
    size_bytes, min_id, max_id = pieces.agg(
        F.sum(row_bytes(pieces)), F.min("token_id"), F.max("token_id")
    ).first()
    if (
        size_bytes <= broadcast_limit(spark)
        and min_id == 0
        and max_id < _MAX_ARRAY_INDEX
    ):
        by_id = array_literal(
            map(dict(pieces.collect()).get, range(max_id + 1)), "string"
        )
        resolved = transform(
            "input_ids",
            lambda token: when(token.between(0, max_id), by_id[token.cast("int")]),
        )
        decoded = examples.select(key, resolved.alias("pieces"))
    else:
        decoded = _lookup_pieces_by_join(examples, key, pieces)
    n_unknown = array_size(F.filter("pieces", isnull)).cast("bigint")
    return decoded.select(
        key, array_join("pieces", "").alias("text"), n_unknown.alias("n_unknown")
    )


def _lookup_pieces_by_join(
    examples: DataFrame, key: str, pieces: DataFrame
) -> DataFrame:
    exploded = examples.select(
        key,
        col("input_ids").isNotNull().alias("has_ids"),
        posexplode_outer("input_ids").alias("place", "token_id"),
    )
    joined = lookup(exploded, pieces, spread_by=[key, "place"])
    sorted_pieces = sort_array(
        collect_list(when(col("place").isNotNull(), struct("place", "piece")))
    )
    return joined.groupBy(key, "has_ids").agg(
        when(col("has_ids"), sorted_pieces["piece"]).alias("pieces")
    )
