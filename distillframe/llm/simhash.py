"""Near-duplicate detection with 64-bit SimHash fingerprints and pivot distance tables.

Each fingerprint gets a vector of Hamming distances to fixed reference fingerprints (pivots). By the
triangle inequality, the largest elementwise difference between two vectors is a lower bound on the distance
between their fingerprints. Pairs whose bound exceeds the threshold are pruned; the rest are verified exactly.

Pivot distances vary too little to use as a partition key, so fingerprints are first bucketed by bit masks.
This loses no matches: given `d + 1` disjoint sets of bits, a pair within distance `d` agrees on at least one.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from distillframe.functions.arrays import array_literal
from distillframe.llm.columns import pack_rows, apply_row_udf
from distillframe.llm.components import connected_components, spanning_links
from distillframe.llm.numeric import run_starts
from distillframe.llm.words import to_utf8_bytes, iter_word_chunks
from distillframe.operators.lookup import lookup, salted_lookup
from distillframe.operators.staging import materialize

_BITS = 64


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprinting and matching settings. The last three fields affect only performance, not results.

    Buckets with more than `tile_size` fingerprints are compared in tiles of that size, the smallest unit of
    work for a task. Buckets larger than `split_above` are first split further by their remaining bits.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    pivots: int = 32
    tile_size: int = 512
    split_above: int = 16384

    def __post_init__(self):
        if not 2**self.max_distance <= self.split_above >= self.tile_size:
            raise ValueError(
                "split_above must be at least tile_size and 2 ** max_distance"
            )


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the smallest id in its connected component) per input row.

    A text shorter than a shingle is treated as one shingle. Texts without words have fingerprint 0 and are matched
    normally. Rows with null or duplicate ids are matched on their own text; a group with only null ids has a null
    `component_id`. Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    fingerprints = _compute_fingerprints(docs, settings)
    members, leaders = _cluster_fingerprints(fingerprints, settings)
    component_ids = members.join(materialize(leaders), "root", "left").select(
        "fingerprint", col("leader.doc_id")
    )
    grouped = salted_lookup(
        fingerprints,
        component_ids.toDF("fingerprint", "component_id"),
        spread_by=["doc_id"],
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per group in `near_duplicate_groups`, with all its columns unchanged.

    The row with the smallest `doc_id` is kept, nulls last. Ties, such as duplicate rows, are broken by row hash.
    """
    _, leaders = _cluster_fingerprints(_compute_fingerprints(docs, settings), settings)
    leader_rows = pack_rows(docs, _row_key().alias("leader")).join(
        leaders, "leader", "semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("leader").orderBy(xxhash64(col("row").cast("string")))
    )
    return leader_rows.withColumn("copy", row_number).where("copy = 1").select("row.*")


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """Return the signed SimHash: the bits set in over half of the shingles' XXH64 hashes. Ignores ASCII case."""
    bit_counts, n_shingles, words = np.zeros(_BITS, np.int64), 0, []
    for chunk in iter_word_chunks(text.lower()):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return fingerprint(text, len(words), seed)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def find_near_duplicate_links(
    fingerprints: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (`node`, `parent`) that span the near-duplicate components of the distinct `fingerprint` values."""
    tiles = functools.reduce(
        DataFrame.union, _assign_tiles(fingerprints.select("fingerprint"), settings)
    )
    partitioned = tiles.repartition("tile").sortWithinPartitions("tile")
    return partitioned.mapInArrow(
        functools.partial(_link_tiles, settings=settings), "node bigint, parent bigint"
    )


def _row_key() -> Column:
    """Build a key that sorts rows by id, nulls last, with a text hash to distinguish rows that share an id."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("digest"),
    )


def _compute_fingerprints(docs: DataFrame, settings: SimHashConfig) -> DataFrame:
    hash_fn = functools.partial(
        fingerprint, shingle_words=settings.shingle_words, seed=settings.seed
    )
    df = docs.select(
        _row_key().alias("identity"),
        apply_row_udf(hash_fn, "bigint", to_utf8_bytes("text")).alias("fingerprint"),
    )
    return materialize(df).select("*", "identity.doc_id")


def _cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Map each distinct `fingerprint` to its component `root`, and each `root` to its smallest row key (`leader`)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("identity"))
    )
    roots = connected_components(find_near_duplicate_links(distinct, settings)).toDF(
        "fingerprint", "root"
    )
    members = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    return members, members.groupBy("root").agg(F.min("identity").alias("leader"))


def _assign_tiles(
    fingerprints: DataFrame, settings: SimHashConfig
) -> Iterator[DataFrame]:
    """Replicate fingerprints across bounded-size tiles so that every near-duplicate pair shares a `tile`."""
    df, masks = fingerprints.withColumn("mask", lit(0).cast("bigint")), [0]
    while masks:
        refined_masks = array_literal(
            [_refine_mask(mask, settings.max_distance) for mask in masks],
            "array<bigint>",
        )
        df = df.withColumn(
            "mask",
            explode(
                map_from_arrays(array_literal(masks, "bigint"), refined_masks)[df.mask]
            ),
        )
        df = df.select(
            "fingerprint",
            "mask",
            col("fingerprint").bitwiseAND(col("mask")).alias("key"),
        )
        large_buckets = materialize(
            df.groupBy("mask", "key").count().where(col("count") > settings.tile_size)
        )
        with_counts = lookup(df, large_buckets, spread_by=["fingerprint"]).fillna(
            0, "count"
        )
        needs_split = col("count") > settings.split_above
        yield _split_buckets_into_tiles(
            with_counts.where(~needs_split), settings.tile_size
        )
        masks = [
            row.mask
            for row in large_buckets.where(needs_split)
            .select("mask")
            .distinct()
            .collect()
        ]
        if masks:
            df = materialize(
                with_counts.where(needs_split).select("fingerprint", "mask")
            )


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return the mask extended by each of `max_distance + 1` disjoint sets of its unset bits, as signed integers."""
    unset_bits = [
        bit
        for bit in (*(1 << shift for shift in range(_BITS - 1)), -1 << (_BITS - 1))
        if not mask & bit
    ]
    return [
        mask | sum(unset_bits[band :: max_distance + 1])
        for band in range(max_distance + 1)
    ]


def _split_buckets_into_tiles(df: DataFrame, tile_size: int) -> DataFrame:
    """Split each bucket into at least two blocks of about half a tile, and create a tile for each pair of blocks."""
    n_blocks = greatest(ceil(2 * col("count") / tile_size), lit(2))
    block = pmod(xxhash64("fingerprint"), n_blocks)
    paired_block = (block + col("step")) % n_blocks
    tile = xxhash64(
        "mask", "key", least(block, paired_block), greatest(block, paired_block)
    )
    return df.withColumn("step", explode(sequence(lit(1), n_blocks - 1))).select(
        tile.alias("tile"), "fingerprint"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], settings: SimHashConfig
) -> Iterator[pa.RecordBatch]:
    """Yield edges for each batch's complete tiles. The last tile is buffered, as it may continue in the next batch."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, run_starts(rows[0])[-1:])
        yield _link_by_pivots(*complete, settings)
    yield _link_by_pivots(*pending, settings)


def compute_pivot_distances(
    fingerprints: np.ndarray, settings: SimHashConfig
) -> np.ndarray:
    """Compute the Hamming distance from each fingerprint to each pivot."""
    pivots = np.random.default_rng(settings.seed).integers(
        2**_BITS, size=settings.pivots, dtype=np.uint64
    )
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ pivots).astype(
        np.int8
    )


def _link_by_pivots(
    tiles: np.ndarray, fingerprints: np.ndarray, settings: SimHashConfig
) -> pa.RecordBatch:
    """Find edges in all tiles at once: sort by distance to the first pivot, then compare rows at increasing offsets."""
    distances = compute_pivot_distances(fingerprints, settings)
    threshold = settings.max_distance
    order = np.lexsort((distances[:, 0], tiles))
    tiles = tiles[order]
    fingerprints = fingerprints[order]
    distances = distances[order]
    edges = [np.empty((2, 0), np.int64)]
    idx = np.arange(len(tiles))
    offset = 1
    while len(idx := idx[idx + offset < len(tiles)]):
        idx = idx[
            (tiles[idx] == tiles[idx + offset])
            & (distances[idx + offset, 0] - distances[idx, 0] <= threshold)
        ]
        candidates = idx[
            np.abs(distances[idx] - distances[idx + offset]).max(axis=1) <= threshold
        ]
        pairs = fingerprints[np.stack([candidates, candidates + offset])]
        edges.append(
            pairs[
                :, np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= threshold
            ]
        )
        offset += 1
    return pa.record_batch(
        list(spanning_links(*np.hstack(edges))), names=["node", "parent"]
    )
