"""Pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage takes the session, the previous stage's output and the data directory. Results are materialized
in the shared `spark.checkpoint.dir` directory, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from distillframe.llm import bpe, mixing, pii, quality, simhash
from distillframe.llm.queries import SOURCE_MIX, default_vocabulary, read
from distillframe.llm.words import null_to_empty
from distillframe.operators.staging import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those whose compression ratio is out of range for their length."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 3) and keep the row with the smallest id per cluster."""
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped."""
    return pii.redact(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the source weights. Copies of an upsampled document share its id."""
    return mixing.mix_sources(docs, SOURCE_MIX)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its `token_ids` and flag whether they decode back to the original text."""
    decoded_df = bpe.round_trip(docs, default_vocabulary(spark))
    checks = {
        "n_tokens": size("token_ids").cast("bigint"),
        "round_trips": col("decoded") == null_to_empty("text"),
    }
    return decoded_df.withColumns(checks).drop("text", "decoded")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
