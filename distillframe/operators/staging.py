"""Helpers to avoid recomputing expensive intermediate results."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from distillframe.filesystem import TemporaryFolder
from distillframe.session import scratch_path

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but prevent downstream filters from re-evaluating them.

    Catalyst inlines an expression into every filter on its result and pushes the filter down, so a
    text would be parsed or tokenized again for each use. A generator blocks this predicate pushdown,
    and one that emits a single row has negligible overhead.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *other_columns, inline(array(struct(*columns)))
    )


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Eagerly write the DataFrame to Parquet in the shared scratch folder and read it back.

    The staged data survives executor loss, and later scans benefit from column pruning.
    """
    spark = df.sparkSession
    folder = TemporaryFolder(spark, scratch_path(spark, "stage"))
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove)
    df.write.parquet(folder.uri, mode="append", partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(folder.uri)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def releasing_stages() -> Iterator[None]:
    """Delete data staged by `materialize` when the wrapped job ends instead of at application shutdown.

    Anything the job returns must be read from its saved outputs, not from staged data.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield
