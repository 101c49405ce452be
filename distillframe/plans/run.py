"""Entry point for the batch jobs. Each job reads the files written by its upstream job."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from distillframe.config import Config, Paths
from distillframe.operators.examples import with_record_key
from distillframe.operators.staging import materialize, releasing_stages
from distillframe.plans.export import export_training_shards
from distillframe.plans.infer import infer
from distillframe.plans.summarize import count_outcomes, summarize, summarize_table
from distillframe.plans.summarize_incrementally import ResumableRun
from distillframe.plans.train import load_pairs, train
from distillframe.sources.files import matching_files, read_folder
from distillframe.sources.json_documents import CORPUS_FIELD, parse_documents
from distillframe.sources.pair_csv import read_pair_files, write_pairs
from distillframe.sources.quarantine import (
    quarantine,
    select_rejects,
    materialize_validation_results,
)
from distillframe.sources.tables import SCHEMAS, read_parquet

logger = logging.getLogger(__name__)

# A job's processing counts and its `output` path.
Report = dict[str, int | str]


def open_corpus(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the `path` and `content` of the corpus files from a directory or a Parquet table."""
    if paths.corpus_table is None:
        return read_folder(spark, paths.corpus)
    corpus_table = read_parquet(
        spark, paths.corpus_table, "path string, content string", spread=True
    )
    return matching_files(corpus_table, paths.corpus)


def open_requests(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each request's `request_id` and `content`. Individual files are read once and use their path as the ID."""
    if paths.requests_table is None:
        return materialize(read_folder(spark, paths.requests)).withColumnRenamed(
            "path", "request_id"
        )
    return read_parquet(
        spark, paths.requests_table, "request_id bigint, content string"
    )


@releasing_stages()
def export_pair_files(
    spark: SparkSession, config: Config, keep_text: bool = False
) -> DataFrame:
    """Export the pair CSV as shards in the student's vocabulary and chat format, and return their rows."""
    pairs = with_record_key(
        load_pairs(read_pair_files(spark, config.paths.summaries), config)
    )
    vocabulary = config.training.tokenizer or read_parquet(
        spark, config.paths.vocabulary, SCHEMAS["tokenizer_vocab"]
    )
    return export_training_shards(pairs, "record", vocabulary, config, keep_text)


def summarize_and_export(documents: DataFrame, key: str, config: Config) -> DataFrame:
    """Summarize documents and export shards. The student's tokenizer and chat format may differ from the teacher's.

    Logs the pair CSV and shard paths, and returns the shard rows with their `training_text`.
    """
    summarize_table(documents, key, config)
    shards = export_pair_files(documents.sparkSession, config, keep_text=True)
    logger.info(
        "The pairs are at %s and the shards at %s",
        config.paths.summaries,
        config.paths.output("shards"),
    )
    return shards


def _validate(spark: SparkSession, config: Config) -> Report:
    """Validate the corpus files and quarantine invalid ones, without calling the teacher."""
    validated = materialize_validation_results(
        parse_documents(open_corpus(spark, config.paths), CORPUS_FIELD)
    )
    quarantine(
        select_rejects(validated), config.paths.quarantine("corpus"), config.strict
    )
    return dict(
        sorted(validated.groupBy("status").count().collect()),
        output=config.paths.quarantine("corpus"),
    )


def _summarize(spark: SparkSession, config: Config) -> Report:
    """Summarize the corpus with the teacher model, and write the pairs as CSV."""
    run = summarize(open_corpus(spark, config.paths), config)
    return {
        "documents": run.n_documents,
        "pairs": run.statuses["ok"],
        "output": config.paths.summaries,
    }


def _summarize_resumably(spark: SparkSession, config: Config) -> Report:
    """Summarize the corpus in checkpointed chunks, skipping files completed by a previous run."""
    parsed = parse_documents(open_corpus(spark, config.paths), CORPUS_FIELD)
    validated = materialize_validation_results(parsed, "document")
    quarantine(
        select_rejects(validated), config.paths.quarantine("corpus"), config.strict
    )
    documents = validated.where(col("status") == "ok").select("path", "document")
    run = ResumableRun(documents, "path", config)
    run.advance()
    outcomes = run.outcomes()
    status_counts = count_outcomes(outcomes)
    write_pairs(outcomes.where(col("status") == "ok"), config.paths.summaries)
    return {
        "documents": documents.count(),
        "pairs": status_counts["ok"],
        "output": config.paths.summaries,
    }


def _train(spark: SparkSession, config: Config) -> Report:
    """Train the student on the pair CSV, and save it as final_model."""
    run = train(read_pair_files(spark, config.paths.summaries), config)
    counts = {
        "train_rows": run.train_rows,
        "test_rows": run.test_rows,
        "train_steps": run.steps,
    }
    return {**counts, "output": config.paths.final_model}


def _export(spark: SparkSession, config: Config) -> Report:
    """Export the pair CSV as shards of padded batches for a trainer outside Spark."""
    first_epoch = export_pair_files(spark, config).where(col("epoch") == 0)
    split_counts = [
        count_if(col("split") == split).alias(f"{split}_rows")
        for split in ("train", "test")
    ]
    return {
        **first_epoch.agg(*split_counts).first().asDict(),
        "output": config.paths.output("shards"),
    }


def _infer(spark: SparkSession, config: Config) -> Report:
    """Answer the requests with final_model, and write the answers as JSON."""
    answers = infer(open_requests(spark, config.paths), config)
    counts = (
        answers.agg(count("*").alias("requests"), count("output").alias("answered"))
        .first()
        .asDict()
    )
    return {**counts, "output": config.paths.output("answers")}


JOBS = {
    "validate": _validate,
    "summarize": _summarize,
    "summarize-resumably": _summarize_resumably,
    "train": _train,
    "export": _export,
    "infer": _infer,
}


@releasing_stages()
def run_job(spark: SparkSession, name: str, config: Config) -> Report:
    """Run a job by name and return its processing counts and output path.

    A missing input raises `FileNotFoundError` with its path. A rerun overwrites the job's outputs.
    """
    if name not in JOBS:
        raise ValueError(f"Unknown job {name!r}; choose from {', '.join(JOBS)}")
    return JOBS[name](spark, config)
