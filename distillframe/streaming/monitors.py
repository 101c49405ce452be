"""Monitoring tables updated incrementally from the logs of running generation and training jobs.

No watermark is set, so late records are never dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from distillframe.config import Config
from distillframe.functions.text import is_non_empty
from distillframe.operators.call_log import good_answers, latest_answers, logged_answer
from distillframe.operators.latest import latest
from distillframe.operators.training_logs import merge_run_progress, run_progress
from distillframe.sources.store import UpsertTable
from distillframe.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    deduplicate_by_key,
    upsert_into_table,
)


@dataclass(frozen=True)
class Monitor:
    """A named monitoring table. `changes` derives updates from a log, and `merge` combines them by key."""

    name: str
    changes: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]

    def start(
        self, log_df: DataFrame, config: Config, trigger: Trigger = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        return [
            upsert_into_table(
                self.changes(log_df), self.name, config.paths, trigger, self.merge
            )
        ]

    def read(self, spark: SparkSession, config: Config) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return UpsertTable(spark, config.paths.output(self.name), self.merge).read()


def _aggregate_hourly_outcomes(calls: DataFrame) -> DataFrame:
    has_error = col("error").isNotNull()
    outcomes_df = calls.select(
        "call_id",
        "model",
        "called_at",
        has_error.alias("failed"),
        (~has_error & ~is_non_empty(logged_answer())).alias("is_empty"),
        (col("logged_at") > col("called_at") + expr("INTERVAL 1 HOUR")).alias(
            "is_late"
        ),
    )
    hour_start = timestamp_seconds(floor(unix_seconds("called_at") / 3600) * 3600)
    return (
        deduplicate_by_key(outcomes_df, "call_id")
        .groupBy("model", hour_start.alias("hour_start"))
        .agg(
            count("*").alias("calls"),
            count_if("failed").alias("errors"),
            count_if("is_empty").alias("empty_answers"),
            count_if("is_late").alias("late_calls"),
        )
    )


def _get_latest_totals(totals_df: DataFrame) -> DataFrame:
    """Return the latest totals per model and hour. Counts only increase, so the latest row has the most calls."""
    return latest(totals_df, per=["model", "hour_start"], by=["calls"])


# From model calls: the latest valid answer per document and model.
LATEST_ANSWERS = Monitor("latest_answers", good_answers, latest_answers)

# From model calls: counts of calls, errors, empty answers and records over an hour late, per model and UTC hour.
CALL_OUTCOMES = Monitor("call_outcomes", _aggregate_hourly_outcomes, _get_latest_totals)

# From trainer logs: each run's latest step and its best checkpoint so far.
BEST_CHECKPOINTS = Monitor("best_checkpoints", run_progress, merge_run_progress)
