"""Queries over the model call log for analyzing teacher runs and student output."""

from pyspark.sql import DataFrame, SparkSession

from distillframe.operators import call_log
from distillframe.sources.tables import read_table, read_texts


def completion_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each logged call's completion by stripping the echoed prompt."""
    return call_log.extract_completions(read_table(spark, data_dir, "model_calls"))


def nonempty_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the pair table from the log by joining each report to its latest non-empty teacher output."""
    reports = read_table(spark, data_dir, "report_texts")
    return call_log.pairs_from_calls(
        reports, read_table(spark, data_dir, "model_calls")
    )


def pending_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that a rerun must still send to the teacher, with their previous failures."""
    return call_log.find_pending_documents(
        read_texts(spark, data_dir, "report_texts"),
        read_table(spark, data_dir, "model_calls"),
    )


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents and tokens by committee and outcome across all reports in a teacher run."""
    reports = read_texts(spark, data_dir, "report_texts")
    return call_log.outcome_report(
        reports, read_table(spark, data_dir, "model_calls"), "committee"
    )


def format_rates_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of answers that follow the requested format, by model and day."""
    return call_log.daily_format_rates(read_table(spark, data_dir, "model_calls"))


def teacher_student_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest student and teacher answers for each document, with their word overlap."""
    return call_log.compare_answers(read_table(spark, data_dir, "model_calls"))
