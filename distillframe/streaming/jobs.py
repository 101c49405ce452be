"""Streaming jobs for summarization, inference and formatting of training examples."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from distillframe.config import Config
from distillframe.filesystem import Location
from distillframe.models.base import TextModel
from distillframe.models.saving import load_model
from distillframe.operators.examples import build_training_texts
from distillframe.operators.split import with_stable_split
from distillframe.operators.staging import releasing_stages
from distillframe.plans.infer import (
    answer_requests,
    materialize_parsed_requests,
    filter_valid_requests,
)
from distillframe.plans.summarize import file_outcomes
from distillframe.plans.summarize_incrementally import ResumableRun
from distillframe.sources.files import matches_pattern
from distillframe.sources.json_documents import (
    CORPUS_FIELD,
    REQUEST_FIELD,
    parse_documents,
)
from distillframe.sources.quarantine import append_to_quarantine, select_rejects
from distillframe.sources.store import StoredTable
from distillframe.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    append_to_files,
    deduplicate_by_key,
    for_each_batch,
)

OUTCOMES = "streamed_outcomes"
RETRIES = "streamed_retries"
ANSWERS = "streamed_answers"
EXAMPLES = "streamed_examples"


def summarize_stream(
    files_df: DataFrame, config: Config, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Summarize a stream of `path` and `content` rows and append each file's outcome to `streamed_outcomes`.

    The table contains the pairs, skipped and failed documents, and invalid files with their reason and
    content, so `select_rejects(read_outcomes(...))` serves as the stream's quarantine.
    """
    corpus_df = files_df.where(matches_pattern(col("path"), config.paths.corpus))
    outcomes_df = file_outcomes(parse_documents(corpus_df, CORPUS_FIELD), config)
    return [append_to_files(outcomes_df, OUTCOMES, config.paths, trigger)]


def retry_failed_documents(spark: SparkSession, config: Config) -> None:
    """Retry streamed documents for which every teacher call has failed, for example after an outage."""
    failed_df = read_outcomes(spark, config).where(col("status") == "error")
    ResumableRun(failed_df, "path", config, name=RETRIES).advance()


def infer_stream(
    requests_df: DataFrame, config: Config, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Run `final_model` on a stream of `request_id` and `content` rows and append JSON to `streamed_answers`.

    Each micro-batch uses the batch inference logic, so any student model is supported, and is committed
    atomically to a directory named after its batch ID. Requests are deduplicated first. Invalid requests
    go to `quarantine/streamed_requests`.
    """
    paths = config.paths
    student = load_model(requests_df.sparkSession, config.paths.final_model, TextModel)

    @releasing_stages()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Consume replayed batches too, so their request IDs are recorded in the deduplication state.
        spark = batch_df.sparkSession
        parsed_df = materialize_parsed_requests(
            parse_documents(batch_df, REQUEST_FIELD)
        )
        batch_dir = Location(spark, paths.output(f"{ANSWERS}/batch={batch_id}"))
        if not batch_dir.exists():
            append_to_quarantine(
                select_rejects(parsed_df, "request_id"),
                paths.quarantine("streamed_requests"),
            )
            staging_dir = Location(
                spark, paths.output(f"{ANSWERS}/_pending-{uuid.uuid4().hex}")
            )
            answer_requests(
                filter_valid_requests(parsed_df), student, config
            ).write.json(staging_dir.uri, ignoreNullFields=False)
            staging_dir.move_to(batch_dir)

    deduplicated_df = deduplicate_by_key(
        requests_df.select("request_id", "content"), "request_id"
    )
    return [for_each_batch(deduplicated_df, ANSWERS, paths, trigger, process_batch)]


def format_stream(
    pairs_df: DataFrame, config: Config, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Append `pair_id` and training `text` to `streamed_examples`, partitioned by a stable `split` assignment."""
    texts_df = build_training_texts(pairs_df, config.prompting.template).select(
        "pair_id", "text"
    )
    examples_df = with_stable_split(texts_df, "pair_id", config.training)
    return [
        append_to_files(
            examples_df, EXAMPLES, config.paths, trigger, partition_by=["split"]
        )
    ]


def read_outcomes(spark: SparkSession, config: Config) -> DataFrame:
    """Read the outcomes written by `summarize_stream` so far."""
    schema = "path string, status string, document string, summary string, error string, content string"
    return spark.read.schema(schema).parquet(config.paths.output(OUTCOMES))


def read_pairs(spark: SparkSession, config: Config) -> DataFrame:
    """Read the document-summary pairs written by `summarize_stream` so far, including successful retries."""
    outcomes_df = read_outcomes(spark, config)
    retries_table = StoredTable(spark, config.paths.output(RETRIES))
    attempts_df = (
        outcomes_df.unionByName(retries_table.read(), allowMissingColumns=True)
        if retries_table.exists()
        else outcomes_df
    )
    return attempts_df.where(col("status") == "ok").select(
        "path", "document", "summary"
    )


def read_answers(spark: SparkSession, config: Config) -> DataFrame:
    """Read the answers written by `infer_stream` so far."""
    answers_df = spark.read.schema(
        "request_id bigint, input string, output string"
    ).json(config.paths.output(ANSWERS))
    return answers_df.drop("batch")


def read_examples(spark: SparkSession, config: Config) -> DataFrame:
    """Read the training examples written by `format_stream` so far."""
    return spark.read.schema("pair_id bigint, text string, split string").parquet(
        config.paths.output(EXAMPLES)
    )
