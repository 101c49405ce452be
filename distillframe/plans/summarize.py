"""The summarize job: read raw JSON documents and write a CSV of documents and teacher summaries."""

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, when

from distillframe.config import Config
from distillframe.functions.chat import completion
from distillframe.functions.text import is_non_empty
from distillframe.operators.budget import admission
from distillframe.operators.generation import generate
from distillframe.operators.staging import compute_once
from distillframe.sources.json_documents import CORPUS_FIELD, parse_documents
from distillframe.sources.pair_csv import write_pairs
from distillframe.sources.quarantine import (
    content_if_rejected,
    quarantine,
    select_rejects,
    require_no_rejects,
)
from distillframe.sources.store import PublishedFolder, StoredTable

logger = logging.getLogger(__name__)

DOCUMENT_STATUSES = ("too_long", "no_room", "error", "empty", "ok")


class TeacherFailedError(RuntimeError):
    """Raised when every teacher call fails, which suggests a model or configuration problem rather than bad data."""


@dataclass(frozen=True)
class SummarizeRun:
    """Job result: `outcomes` has each file's `path`, `status`, `summary` and `error`; `statuses` has status counts."""

    outcomes: DataFrame
    statuses: Counter

    @property
    def n_documents(self) -> int:
        """The number of files that contained a document."""
        return sum(self.statuses[status] for status in DOCUMENT_STATUSES)

    @property
    def pairs(self) -> DataFrame:
        return self.outcomes.where(col("status") == "ok").select(
            "path", "document", "summary"
        )


def summarize_documents(documents: DataFrame, key: str, config: Config) -> DataFrame:
    """Add the teacher's `summary`, its `error` and a `status` to a batch or stream of documents.

    The status is `no_text`, `too_long` or `no_room` for a document that is not sent to the teacher, and
    otherwise `error`, `empty` or `ok`.
    """
    checked = compute_once(
        documents, status=admission(col("document"), config.prompting)
    )
    is_eligible = col("status") == "ok"
    generated = generate(
        checked,
        key,
        config.teacher,
        config.prompting,
        config.sampling,
        on_error="skip",
        where=is_eligible,
    )
    text = col("generated_text")
    final_status = (
        when(~is_eligible, col("status"))
        .when(col("error").isNotNull(), "error")
        .when(is_non_empty(col("summary")), "ok")
        .otherwise("empty")
    )
    summarized = generated.withColumn(
        "summary", text if config.keep_prompt else completion(text, col("prompt"))
    )
    return summarized.withColumn("status", final_status).select(
        *checked.columns, "summary", "error"
    )


def file_outcomes(parsed: DataFrame, config: Config) -> DataFrame:
    """Return the outcome of each parsed file in a batch or stream. Rejected files keep their reason and content."""
    checked = parsed.withColumn("content", content_if_rejected()).withColumnRenamed(
        "status", "verdict"
    )
    status = coalesce(nullif("verdict", lit("ok")), "status").alias("status")
    summarized = summarize_documents(checked, "path", config)
    return summarized.select("path", status, "document", "summary", "error", "content")


def summarize(files: DataFrame, config: Config) -> SummarizeRun:
    """Summarize rows of `path` and JSON `content`, and overwrite the pair CSV with the result.

    A single pass parses the files, calls the teacher and writes each file's result to `outcomes`
    in the output directory. The quarantine, the counts and the CSV are all derived from that table.
    Only strict mode adds an upfront scan, to fail fast before incurring any teacher cost.
    """
    parsed = parse_documents(files, CORPUS_FIELD)
    if config.strict:
        require_no_rejects(select_rejects(parsed))
    outcomes = _materialize_outcomes(file_outcomes(parsed, config), config)
    quarantine(select_rejects(outcomes), config.paths.quarantine("corpus"))
    return _publish_outcomes(outcomes, config)


def summarize_table(documents: DataFrame, key: str, config: Config) -> SummarizeRun:
    """Like `summarize`, but for a table with a `document` column. The unique `key` is used as the path."""
    with_path = documents.select(col(key).cast("string").alias("path"), "document")
    return _publish_outcomes(
        _materialize_outcomes(summarize_documents(with_path, "path", config), config),
        config,
    )


def _materialize_outcomes(outcomes: DataFrame, config: Config) -> DataFrame:
    """Check that the pair CSV can be overwritten, then run the teacher by writing the outcomes."""
    PublishedFolder(outcomes.sparkSession, config.paths.summaries).require_replaceable()
    table = StoredTable(outcomes.sparkSession, config.paths.output("outcomes"))
    table.replace(outcomes)
    return table.read()


def _publish_outcomes(outcomes: DataFrame, config: Config) -> SummarizeRun:
    run = SummarizeRun(outcomes, count_outcomes(outcomes))
    write_pairs(run.pairs, config.paths.summaries)
    return run


def count_outcomes(outcomes: DataFrame) -> Counter:
    """Count and log a run's statuses. Raises `TeacherFailedError` if the teacher was called and every call failed."""
    counts = Counter(dict(outcomes.groupBy("status").count().collect()))
    logger.info("Outcomes: %s", dict(counts))
    if counts["error"] and not counts["ok"] + counts["empty"]:
        sample_error = outcomes.where(col("status") == "error").first()["error"]
        raise TeacherFailedError(
            f"The teacher failed on all {counts['error']} documents, for example with {sample_error}"
        )
    return counts
