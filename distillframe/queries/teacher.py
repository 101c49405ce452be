"""Queries that run the teacher, using the stub model unless another is configured."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, substr

from distillframe.config import Paths, scratch_config
from distillframe.models.lead import LeadSentences
from distillframe.operators.generation import generate
from distillframe.plans.run import open_corpus
from distillframe.plans.summarize import summarize
from distillframe.plans.summarize_incrementally import CorpusSummaries, ResumableRun
from distillframe.sources.tables import read_table, read_texts, table_path


def summarize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the summarize job on the raw files and return the pairs written to CSV.

    Each `summary` is the teacher's full output: the prompt followed by the answer.
    """
    config = scratch_config(
        spark,
        paths=Paths(corpus_table=table_path(data_dir, "corpus_files")),
        keep_prompt=True,
    )
    return summarize(open_corpus(spark, config.paths), config).pairs


def batch_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate text for each report, regardless of length, and return it with the report's ID and committee."""
    reports = read_texts(spark, data_dir, "report_texts").dropna(subset="document")
    return generate(reports, "doc_id", LeadSentences()).select(
        "doc_id", "committee", "generated_text"
    )


def generate_error_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a model that raises on reports with no words, recording errors per row instead of failing the job."""
    reports = read_texts(spark, data_dir, "report_texts").dropna(subset="document")
    generated = generate(
        reports, "doc_id", LeadSentences(fail_without_text=True), on_error="skip"
    )
    answer = substr("generated_text", length("prompt") + 1)
    return generated.select(
        "doc_id",
        col("error").isNotNull().alias("failed"),
        answer.alias("answer"),
        "error",
    )


def summarize_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a teacher run halfway, resume it, and return the stored summaries."""
    config = scratch_config(spark)
    reports = read_table(spark, data_dir, "report_texts")
    ResumableRun(reports, "doc_id", config, chunks=4).advance(stop_after=2)
    resumed_run = ResumableRun(reports, "doc_id", config, chunks=4)
    resumed_run.advance()
    return resumed_run.summaries()


def summarize_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corpus updates, summarizing only the changed documents, and return the stored summaries."""
    summaries = CorpusSummaries(spark, scratch_config(spark))
    summaries.load(read_texts(spark, data_dir, "corpus_files"))
    summaries.merge(read_table(spark, data_dir, "corpus_updates"))
    return summaries.read()
