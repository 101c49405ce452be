"""Streaming file sources with fixed schemas and bounded micro-batch sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from distillframe.filesystem import Location
from distillframe.operators.staging import releasing_stages
from distillframe.sources.files import (
    FileListing,
    find_files,
    build_listing,
    read_listed_files,
)
from distillframe.sources.tables import SCHEMAS

_LEDGER_SCHEMA = "path string, uri string, size bigint, offset bigint"
_FILES_PER_LEDGER_ENTRY = 1000


def read_table_stream(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the schema of the named table."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def read_file_stream(
    spark: SparkSession, pattern: str, ledger_path: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream each matching file once as `path` (in the same form as `pattern`) and `content`.

    Files must be created atomically. Spark's file source skips empty files and names starting with `_`,
    so new files are recorded in a ledger table at `ledger_path`, which the stream reads instead. This
    call records only existing files; run `watch_files` alongside a long-running stream to discover more.
    """
    note_new_files(spark, pattern, ledger_path)
    reader = spark.readStream.schema(_LEDGER_SCHEMA).option(
        "maxFilesPerTrigger", max(1, files_per_batch // _FILES_PER_LEDGER_ENTRY)
    )
    return read_listed_files(
        FileListing(
            reader.parquet(ledger_path), None, spark.sparkContext.defaultParallelism
        )
    )


def watch_files(
    spark: SparkSession, pattern: str, ledger_path: str, interval: str = "1 minute"
) -> StreamingQuery:
    """Poll for new files and record them for `read_file_stream` until the returned query is stopped."""
    ticks_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    writer = ticks_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: note_new_files(spark, pattern, ledger_path)
    )
    return writer.trigger(processingTime=interval).start(
        checkpointLocation=f"{ledger_path}/_watch"
    )


@releasing_stages()
def note_new_files(spark: SparkSession, pattern: str, ledger_path: str) -> None:
    """Append new matching files to the ledger. Files missed because of a crash are added on the next call."""
    files_df = find_files(spark, pattern)
    if Location(spark, ledger_path).exists():
        files_df = files_df.join(
            spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_path), "path", "anti"
        )
        if files_df.isEmpty():
            return
    build_listing(files_df).files.write.option(
        "maxRecordsPerFile", _FILES_PER_LEDGER_ENTRY
    ).parquet(ledger_path, mode="append")
