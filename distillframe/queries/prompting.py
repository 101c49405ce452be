"""Queries for token counts, length limits, and prompt and chat rendering."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from distillframe.operators.budget import (
    input_length,
    length_quantiles,
    split_by_length,
    sweep_length_limits,
    with_generation_budget,
)
from distillframe.operators.conversations import render_conversations
from distillframe.operators.examples import with_messages
from distillframe.operators.subwords import count_unknown, encode
from distillframe.operators.templates import (
    compare_template_budgets,
    fill_templates,
    evaluate_templates,
)
from distillframe.operators.vocabulary import estimate_vocabulary_size
from distillframe.session import scratch_path
from distillframe.settings import Prompting
from distillframe.sources.store import StoredTable
from distillframe.sources.tables import read_table, read_texts

logger = logging.getLogger(__name__)

TOKEN_LIMITS = (512, 1024, 2000, 4096, 8192)
LENGTH_QUANTILES = (0.5, 0.9, 0.95, 0.99)


def token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count as used for the input limit, including the BOS token."""
    return read_texts(spark, data_dir, "documents").select(
        "doc_id", input_length(col("text")).alias("n_tokens")
    )


def token_length_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports within the teacher's input limit, writing skipped report IDs and token counts to a table."""
    within_limit, skipped = split_by_length(
        read_texts(spark, data_dir, "report_texts").select("doc_id", "document")
    )
    skipped_table = StoredTable(spark, scratch_path(spark, "skipped_documents"))
    skipped_table.replace(skipped.select("doc_id", "n_tokens"))
    logger.info("Documents over the input limit are listed in %s", skipped_table.path)
    return within_limit


def skipped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports that exceed the teacher's input limit, with their committees and token counts."""
    _, skipped = split_by_length(read_texts(spark, data_dir, "report_texts"))
    return skipped.select("doc_id", "committee", "n_tokens")


def subword_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and unknown tokens per report with the prebuilt subword vocabulary, flagging over-limit reports."""
    reports = read_texts(spark, data_dir, "report_texts").dropna(subset="document")
    encoded = encode(
        reports, "doc_id", "document", read_table(spark, data_dir, "tokenizer_vocab")
    )
    n_tokens = size("input_ids").cast("bigint") + 1
    return encoded.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        count_unknown(col("input_ids")).alias("n_unknown"),
        (n_tokens > Prompting.max_input_length).alias("too_long"),
    )


def prompt_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every valid template for every report. Invalid templates are logged by name."""
    reports = read_table(spark, data_dir, "report_texts")
    return evaluate_templates(
        read_table(spark, data_dir, "prompt_templates"),
        partial(fill_templates, reports, "doc_id"),
    )


def chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each pair to a list of messages for trainers that apply their own chat template."""
    return with_messages(read_table(spark, data_dir, "summary_pairs")).select(
        "pair_id", "messages"
    )


def chat_template_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each conversation's roles and render valid conversations with turn markers."""
    return render_conversations(read_table(spark, data_dir, "conversations"))


def generation_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's prompt token count and remaining generation budget."""
    reports = read_texts(spark, data_dir, "report_texts").dropna(subset="document")
    return with_generation_budget(reports).select(
        "doc_id", "prompt_tokens", "max_new_tokens"
    )


def length_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained documents and teacher prompt tokens for each candidate length limit."""
    documents = read_texts(spark, data_dir, "documents").select(
        col("text").alias("document")
    )
    return sweep_length_limits(documents, TOKEN_LIMITS)


def template_budget_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare valid templates by prompt token usage and the number of reports left with no generation budget."""
    reports = read_texts(spark, data_dir, "report_texts")
    return evaluate_templates(
        read_table(spark, data_dir, "prompt_templates"),
        partial(compare_template_budgets, reports),
    )


def token_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate report length quantiles per committee to help choose the input limit."""
    return length_quantiles(
        read_texts(spark, data_dir, "report_texts"), "committee", LENGTH_QUANTILES
    )


def vocab_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and approximate distinct token counts per language to size a vocabulary before building it."""
    return estimate_vocabulary_size(read_texts(spark, data_dir, "documents"), "lang")
