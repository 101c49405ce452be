"""Quarantine handling for input files that fail validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from distillframe.operators.staging import materialize
from distillframe.sources.store import UpsertTable

_JSON_REASONS = ("malformed", "missing_key", "not_string")
_CSV_REASONS = ("not_utf8", "empty_file", "bad_header", "field_count", "bad_quoting")


class InvalidInputError(ValueError):
    """Raised when a file is rejected in strict mode."""


def _is_rejected() -> Column:
    return col("status").isin(*_JSON_REASONS, *_CSV_REASONS)


def content_if_rejected() -> Column:
    """Return `content` for rejected files and null for the rest, whose content is not needed downstream."""
    return when(_is_rejected(), col("content"))


def select_rejects(validated_df: DataFrame, key: str = "path") -> DataFrame:
    """Return the key column, `reason` and `content` for rows whose `status` is a validation error."""
    return validated_df.where(_is_rejected()).select(
        key, col("status").alias("reason"), "content"
    )


def materialize_validation_results(
    validated_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Materialize `path`, `status`, `extra_columns` and rejected files' `content` so validation runs only once."""
    return materialize(
        validated_df.select(
            "path", "status", *extra_columns, content_if_rejected().alias("content")
        )
    )


def require_no_rejects(rejected_df: DataFrame) -> DataFrame:
    """Raise `InvalidInputError` with one file's key and reason if the `select_rejects` result is not empty."""
    if first_reject := rejected_df.drop("content").first():
        raise InvalidInputError(
            f"Cannot use {first_reject[0]}: {first_reject['reason']}"
        )
    return rejected_df.limit(0)


def quarantine(rejected_df: DataFrame, path: str, strict: bool = False) -> None:
    """Overwrite the quarantine table with the `select_rejects` result. In strict mode, fail on any reject."""
    _quarantine_table(rejected_df.sparkSession, path).replace(
        require_no_rejects(rejected_df) if strict else rejected_df
    )


def append_to_quarantine(
    rejected_df: DataFrame, path: str, strict: bool = False
) -> None:
    """Like `quarantine`, but preserve existing rejects. Intended for incremental jobs."""
    _quarantine_table(rejected_df.sparkSession, path).upsert(
        require_no_rejects(rejected_df) if strict else rejected_df
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return _quarantine_table(spark, path).read()


def _quarantine_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, merge=DataFrame.distinct)
