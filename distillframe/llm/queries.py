"""Predefined queries: each applies one operator to a full table in a data directory and returns per-row results."""

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from distillframe.llm import (
    bpe,
    extraction,
    mixing,
    neighbours,
    pii,
    quality,
    simhash,
    substrings,
    toxicity,
)
from distillframe.llm.columns import apply_batch_udf
from distillframe.llm.merges import Vocabulary
from distillframe.llm.pii_labelers import BASE_KINDS
from distillframe.sources.tables import read_parquet, table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_MIX = mixing.MixConfig(mixing.cyclic_weights([5, 2, 1]), share=1.0, max_epochs=3)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its inferred schema, repartitioning it across all cores if it is a single small file."""
    path = table_path(data_dir, table_name)
    return read_parquet(
        spark, path, spark.read.parquet(path).schema.toDDL(), spread=True
    )


def default_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the byte-level vocabulary from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return bpe.read_vocabulary(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read(spark, data_dir, "embeddings")
    return neighbours.search_index(
        neighbours.build_index(embeddings),
        embeddings.where(col("vec_id") % 20 == 0),
        k=20,
    )


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = extraction.with_main_text(read(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicated 35-word windows and a digest of the remaining text."""
    cleaned = substrings.remove_duplicate_substrings(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, compression ratio and quality filter result."""
    evaluated = quality.with_quality(read(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "reason", "ratio"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def detect_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's base PII spans, plus a list of all its spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span.is_base)
    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    annotated = pii.with_pii_spans(read(spark, data_dir, "documents"))
    return annotated.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix whose source weights cycle through 5, 2 and 1."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.count_sampled_words(mixing.plan_mix(docs, SOURCE_MIX))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% holdout set."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        docs, read(spark, data_dir, "labels").where(~is_held_out)
    )
    score = col("toxicity")
    output_columns = (
        is_held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.3).cast("int").alias("predicted"),
    )
    return toxicity.with_toxicity(docs, model).select("doc_id", *output_columns)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    decoded = bpe.round_trip(
        read(spark, data_dir, "documents"), default_vocabulary(spark)
    )
    return decoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        apply_batch_udf(_id_digests, "string", col("token_ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _id_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in batch
            ],
            pa.string(),
        )
