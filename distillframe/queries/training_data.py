"""Queries that split, encode and batch pairs into training examples, plus data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from distillframe.config import scratch_config
from distillframe.operators import batching, examples, subwords
from distillframe.operators.split import train_and_test, with_exact_split
from distillframe.operators.staging import materialize
from distillframe.operators.vocabulary import build_vocabulary, encode_tokens
from distillframe.plans.export import export_batch_plan, export_training_shards
from distillframe.session import scratch_path
from distillframe.settings import Training
from distillframe.sources.store import StoredTable
from distillframe.sources.tables import read_table, read_texts

BATCH_SIZES = (1, 4, 16, 64)


def sft_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete pair with the two-turn chat `text` used to train the student."""
    texts = examples.build_training_texts(read_table(spark, data_dir, "summary_pairs"))
    return texts.select("pair_id", "document", "summary", "text")


def dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fourth training text for a manual format check before training."""
    return examples.preview_training_text(
        read_table(spark, data_dir, "summary_pairs"), "pair_id"
    ).select("pair_id", "text")


def strip_prompt_echo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the pairs with any echoed prompt stripped from the start of each summary."""
    pairs = read_texts(spark, data_dir, "summary_pairs").select(
        "pair_id", "document", "summary"
    )
    repaired_table = StoredTable(spark, scratch_path(spark, "repaired_pairs"))
    repaired_table.replace(examples.without_prompt_echo(pairs))
    return repaired_table.read()


def summary_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each summary has three lines, no line over 50 characters, and no Markdown."""
    summaries = read_table(spark, data_dir, "summary_pairs").select(
        "pair_id", "summary"
    )
    return examples.with_format_flags(summaries).drop("summary")


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training text truncation statistics per committee at the student's maximum sequence length."""
    return examples.truncation_stats(
        read_texts(spark, data_dir, "summary_pairs"), "committee"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs with a `split` column from an exact, reproducible 80/20 random split."""
    pairs = read_table(spark, data_dir, "summary_pairs").select(
        "pair_id", "document", "summary"
    )
    return with_exact_split(pairs, "pair_id")


def vocab_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign IDs to the 8000 most frequent tokens in the train split."""
    train_texts, _ = train_and_test(
        examples.build_training_texts(read_texts(spark, data_dir, "summary_pairs")),
        "pair_id",
    )
    return build_vocabulary(train_texts)


def vocab_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode training texts with the derived vocabulary and truncate them, for students without a tokenizer."""
    texts = examples.build_training_texts(read_texts(spark, data_dir, "summary_pairs"))
    encoded = encode_tokens(texts, "pair_id", materialize(vocab_build(spark, data_dir)))
    return subwords.truncate(encoded, Training.max_seq_length)


def tokenize_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode training texts with the prebuilt vocabulary and truncate to the student's maximum sequence length."""
    texts = examples.build_training_texts(
        read_texts(spark, data_dir, "summary_pairs")
    ).select("pair_id", "text")
    encoded = subwords.encode(
        texts, "pair_id", "text", read_table(spark, data_dir, "tokenizer_vocab")
    )
    return subwords.truncate(encoded, Training.max_seq_length)


def token_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each example to text and count its out-of-vocabulary token IDs."""
    vocabulary = read_table(spark, data_dir, "tokenizer_vocab")
    return subwords.decode(
        read_texts(spark, data_dir, "encoded_examples"), "example_id", vocabulary
    )


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the batch plan for two independently shuffled epochs with a batch size of four."""
    valid_examples = batching.filter_valid_examples(
        read_table(spark, data_dir, "encoded_examples")
    )
    return export_batch_plan(valid_examples, "example_id", scratch_config(spark))


def pad_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build padded evaluation batches of four examples, with attention masks and labels."""
    valid_examples = batching.filter_valid_examples(
        read_table(spark, data_dir, "encoded_examples")
    )
    return batching.build_evaluation_batches(valid_examples, "example_id")


def padding_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the padding overhead for each evaluation batch size."""
    valid_examples = batching.filter_valid_examples(
        read_table(spark, data_dir, "encoded_examples")
    )
    return batching.padding_by_batch_size(valid_examples, "example_id", BATCH_SIZES)


def training_shards_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export shards for an external trainer and read back each pair's token IDs, split and batch in both epochs."""
    pairs = read_texts(spark, data_dir, "summary_pairs")
    vocabulary = read_table(spark, data_dir, "tokenizer_vocab")
    shards = export_training_shards(pairs, "pair_id", vocabulary, scratch_config(spark))
    first_epoch = shards.where(col("epoch") == 0).select(
        "pair_id",
        batching.unpadded_ids().alias("input_ids"),
        "split",
        col("batch_id").alias("first_batch"),
    )
    second_epoch = shards.where(col("epoch") == 1).select(
        "pair_id", col("batch_id").alias("second_batch")
    )
    # Use a shuffle hash join with the narrow table as the build side to avoid sorting the rows with token IDs.
    return first_epoch.join(second_epoch.hint("shuffle_hash"), "pair_id", "left")
