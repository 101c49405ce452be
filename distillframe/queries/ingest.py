"""Queries that validate and load raw documents, requests and pair files."""

from pyspark.sql import DataFrame, SparkSession

from distillframe.config import scratch_config
from distillframe.plans.infer import parse_requests
from distillframe.sources.json_documents import validate_corpus
from distillframe.sources.pair_csv import (
    check_pair_files,
    parse_pair_records,
    read_pair_files,
    extract_valid_records,
    write_pairs,
)
from distillframe.sources.quarantine import (
    quarantine,
    select_rejects,
    materialize_validation_results,
)
from distillframe.sources.tables import read_table, read_texts


def json_corpus_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's validation `status` to catch problems before an expensive teacher run.

    Invalid files are also quarantined with their rejection reason and content.
    """
    config = scratch_config(spark)
    validated = materialize_validation_results(
        validate_corpus(
            read_texts(spark, data_dir, "corpus_files"), config.paths.corpus
        )
    )
    quarantine(
        select_rejects(validated), config.paths.quarantine("corpus"), config.strict
    )
    return validated.select("path", "status")


def inference_request_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated requests with their `status` and, for valid requests, their `document`."""
    return parse_requests(read_table(spark, data_dir, "request_files")).select(
        "request_id", "status", "document"
    )


def pairs_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pairs as CSV and read them back as the training job would."""
    output_dir = scratch_config(spark).paths.summaries
    write_pairs(read_texts(spark, data_dir, "summary_pairs"), output_dir)
    return parse_pair_records(
        check_pair_files(read_pair_files(spark, output_dir))
    ).select("document", "summary")


def pairs_csv_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair file's validation `status` to catch a broken teacher run before training starts."""
    return check_pair_files(read_texts(spark, data_dir, "pair_csv_files")).select(
        "path", "status"
    )


def pairs_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the numbered records of all valid pair files into one DataFrame and quarantine invalid files."""
    files = read_texts(spark, data_dir, "pair_csv_files")
    return extract_valid_records(files, scratch_config(spark).paths.quarantine("pairs"))
