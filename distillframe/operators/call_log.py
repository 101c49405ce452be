"""Derive training pairs, pending documents and reports from the model call log.

The log may contain duplicates, retries and unknown document IDs. Calls are always reduced to one
row per document before joining to the documents, so a document with many calls cannot skew a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    lit,
    nullif,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from distillframe.functions.chat import completion
from distillframe.functions.text import is_non_empty, overlap, words
from distillframe.operators.budget import admission, input_length
from distillframe.operators.examples import with_format_flags
from distillframe.operators.latest import latest
from distillframe.operators.staging import compute_once
from distillframe.settings import Prompting

TEACHER = "teacher"
STUDENT = "student"
CALL_ORDER = ("called_at", "call_id")


def logged_answer() -> Column:
    """Return a call's generated text with the prompt removed and whitespace trimmed."""
    return completion(col("generated_text"), col("prompt"))


def _filter_teacher_calls(calls: DataFrame) -> DataFrame:
    return calls.where(col("model") == TEACHER)


def _has_generated_text() -> Column:
    return col("error").isNull() & is_non_empty(col("generated_text"))


def extract_completions(calls: DataFrame) -> DataFrame:
    """Return distinct `call_id` and `completion` pairs. Prompts are stripped before the shuffle."""
    return calls.select("call_id", logged_answer().alias("completion")).distinct()


def good_answers(calls: DataFrame) -> DataFrame:
    """Return successful calls with a non-empty `answer`."""
    successful_calls = compute_once(
        calls.where(col("error").isNull()), answer=logged_answer()
    )
    return successful_calls.where(is_non_empty(col("answer"))).select(
        "doc_id", "model", "call_id", "called_at", "answer"
    )


def latest_answers(answers: DataFrame) -> DataFrame:
    """Return the latest answer per document and model from the output of `good_answers`."""
    return latest(answers, per=["doc_id", "model"], by=CALL_ORDER)


def pairs_from_calls(documents: DataFrame, calls: DataFrame) -> DataFrame:
    """Pair each document with the full text of its latest successful, non-empty teacher call as `summary`."""
    successful_calls = (
        _filter_teacher_calls(calls)
        .where(_has_generated_text())
        .select("doc_id", *CALL_ORDER, "generated_text")
    )
    latest_calls = latest(successful_calls, per=["doc_id"], by=CALL_ORDER)
    pairs = documents.where(col("document").isNotNull()).join(latest_calls, "doc_id")
    return pairs.select(
        "doc_id", "call_id", "document", col("generated_text").alias("summary")
    )


def find_pending_documents(
    documents: DataFrame, calls: DataFrame, prompting: Prompting = Prompting()
) -> DataFrame:
    """Return documents within the limits that have no teacher output yet, with `attempts` and `last_error`."""
    attempts = _filter_teacher_calls(calls).select(
        "doc_id", *CALL_ORDER, "error", _has_generated_text().alias("is_good")
    )
    history = (
        attempts.distinct()
        .groupBy("doc_id")
        .agg(
            count("*").alias("attempts"),
            bool_or("is_good").alias("is_done"),
            F.max(struct(*CALL_ORDER, "error"))["error"].alias("last_error"),
        )
    )
    with_status = compute_once(documents, status=admission(col("document"), prompting))
    eligible_ids = with_status.where(col("status") == "ok").select("doc_id")
    pending = eligible_ids.join(history, "doc_id", "left").where(
        ~col("is_done").eqNullSafe(True)
    )
    return pending.select(
        "doc_id", zeroifnull("attempts").alias("attempts"), "last_error"
    )


def outcome_report(
    documents: DataFrame, calls: DataFrame, by: str, prompting: Prompting = Prompting()
) -> DataFrame:
    """Count `documents` and `tokens` per group and `status`, including every document exactly once.

    The status is the first match among `no_text`, `too_long`, `no_room` and `not_called`. Otherwise
    it is the outcome of the latest teacher call: `error`, `empty` or `ok`.
    """
    outcome = (
        when(col("error").isNotNull(), "error")
        .when(is_non_empty(logged_answer()), "ok")
        .otherwise("empty")
    )
    outcomes = _filter_teacher_calls(calls).select(
        "doc_id", *CALL_ORDER, outcome.alias("outcome")
    )
    document = col("document")
    document_stats = documents.select(
        "doc_id",
        by,
        admission(document, prompting).alias("admission"),
        input_length(document, prompting).alias("length"),
    )
    status = coalesce(nullif("admission", lit("ok")), "outcome", lit("not_called"))
    return (
        document_stats.join(
            latest(outcomes, per=["doc_id"], by=CALL_ORDER), "doc_id", "left"
        )
        .groupBy(by, status.alias("status"))
        .agg(count("*").alias("documents"), zeroifnull(F.sum("length")).alias("tokens"))
    )


def daily_format_rates(calls: DataFrame) -> DataFrame:
    """Return format validation metrics (`answers`, `passed`, `pass_rate`) per model and UTC day."""
    successful_calls = calls.where(
        col("error").isNull() & col("generated_text").isNotNull()
    )
    utc_day = date_from_unix_date(
        floor(unix_seconds("called_at") / (24 * 60 * 60)).cast("int")
    )
    with_flags = with_format_flags(
        successful_calls.withColumn("summary", logged_answer())
    )
    format_results = with_flags.select(
        "call_id", "model", utc_day.alias("call_day"), "passes"
    ).distinct()
    daily_counts = format_results.groupBy("model", "call_day").agg(
        count("*").alias("answers"), count_if("passes").alias("passed")
    )
    return daily_counts.withColumn("pass_rate", col("passed") / col("answers"))


def compare_answers(calls: DataFrame) -> DataFrame:
    """Return each document's latest `teacher_answer` and `student_answer` with their word `overlap`."""
    answer_columns = [f"{model}_answer" for model in (TEACHER, STUDENT)]
    latest_answer_exprs = [
        F.max(when(col("model") == model, struct(*CALL_ORDER, "answer")))[
            "answer"
        ].alias(name)
        for model, name in zip((TEACHER, STUDENT), answer_columns)
    ]
    answer_pairs = (
        good_answers(calls)
        .groupBy("doc_id")
        .agg(*latest_answer_exprs)
        .dropna(subset=answer_columns)
    )
    return answer_pairs.withColumn(
        "overlap",
        overlap(*(array_distinct(words(col(name))) for name in answer_columns)),
    )
