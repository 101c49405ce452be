"""Vocabulary construction from texts, for student models without their own vocabulary."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    when,
)

from distillframe.functions.tokens import tokens
from distillframe.operators.lookup import fits_broadcast, lookup
from distillframe.operators.staging import compute_once
from distillframe.operators.subwords import UNKNOWN_ID

RESERVED_IDS = 4
_SKETCH_BITS = 14


def build_vocabulary(texts: DataFrame, size: int = 8000) -> DataFrame:
    """Return `token`, `token_id` and `occurrences` for the `size` most frequent tokens in `text`.

    Ties are broken by code point order. IDs start after those reserved for PAD, EOS, BOS and UNK.
    """
    counts = (
        texts.select(explode(tokens(col("text"))).alias("token"))
        .groupBy("token")
        .count()
    )
    order = [desc("count"), asc("token")]
    # Each partition emits only its local top-k, so the unpartitioned window processes at most `size` rows.
    token_id = (
        row_number().over(Window.orderBy(*order)).cast("bigint") + RESERVED_IDS - 1
    )
    top_tokens = counts.orderBy(*order).limit(size)
    return top_tokens.select(
        "token", token_id.alias("token_id"), col("count").alias("occurrences")
    )


def encode_tokens(texts: DataFrame, key: str, vocabulary: DataFrame) -> DataFrame:
    """Encode `text` with a stored result of `build_vocabulary`, returning `key` and `input_ids`.

    A vocabulary within the broadcast limit is applied map-side, with no shuffle.
    """
    if not fits_broadcast(vocabulary):
        return _encode_by_join(texts, key, vocabulary)
    vocab_bc = texts.sparkSession.sparkContext.broadcast(
        vocabulary.select("token", "token_id").toArrow()
    )

    @arrow_udf("array<bigint>")
    def encode_batch(batch: pa.Array) -> pa.Array:
        ids = (
            vocab_bc.value["token_id"]
            .combine_chunks()
            .take(pc.index_in(batch.values, vocab_bc.value["token"]))
        )
        return pa.ListArray.from_arrays(batch.offsets, ids.fill_null(UNKNOWN_ID))

    return compute_once(texts, input_ids=encode_batch(tokens(col("text")))).select(
        key, "input_ids"
    )


def _encode_by_join(texts: DataFrame, key: str, vocabulary: DataFrame) -> DataFrame:
    exploded = texts.select(
        key, posexplode_outer(tokens(col("text"))).alias("place", "token")
    )
    joined = lookup(
        exploded, vocabulary.select("token", "token_id"), spread_by=[key, "place"]
    )
    indexed_token = struct(
        "place", coalesce("token_id", lit(UNKNOWN_ID)).alias("token_id")
    )
    sorted_tokens = sort_array(
        collect_list(when(col("place").isNotNull(), indexed_token))
    )
    return joined.groupBy(key).agg(sorted_tokens["token_id"].alias("input_ids"))


def estimate_vocabulary_size(texts: DataFrame, by: str) -> DataFrame:
    """Return the exact `total_tokens` and approximate `distinct_tokens` in `text` for each group.

    Only one HyperLogLog sketch per group and task is shuffled. Its standard error is 0.8 percent.
    """
    exploded = texts.select(by, explode_outer(tokens(col("text"))).alias("token"))
    return exploded.groupBy(by).agg(
        count("token").alias("total_tokens"),
        hll_sketch_estimate(hll_sketch_agg("token", _SKETCH_BITS)).alias(
            "distinct_tokens"
        ),
    )
