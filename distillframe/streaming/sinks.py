"""Streaming sinks that can restart without losing or duplicating data.

Each stream writes to a subdirectory of the output directory and stores its checkpoint in the sibling
`progress/` directory. Restarting with the same configuration resumes from that checkpoint.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from distillframe.config import Paths
from distillframe.sources.store import UpsertTable

# Keyword arguments for `DataStreamWriter.trigger`, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})


def _create_stream_writer(
    df: DataFrame, name: str, paths: Paths, trigger: Trigger
) -> DataStreamWriter:
    return df.writeStream.option(
        "checkpointLocation", paths.output(f"progress/{name}")
    ).trigger(**trigger)


def append_to_files(
    df: DataFrame,
    name: str,
    paths: Paths,
    trigger: Trigger,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append Parquet files using Spark's file sink, whose metadata log provides exactly-once semantics."""
    return _create_stream_writer(df, name, paths, trigger).start(
        paths.output(name), "parquet", partitionBy=[*partition_by] or None
    )


def for_each_batch(
    df: DataFrame,
    name: str,
    paths: Paths,
    trigger: Trigger,
    batch_handler: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call `batch_handler` with each micro-batch and its ID. A restart may replay the last batch with the same ID."""
    return (
        _create_stream_writer(df, name, paths, trigger)
        .outputMode("update")
        .foreachBatch(batch_handler)
        .start()
    )


def upsert_into_table(
    df: DataFrame,
    name: str,
    paths: Paths,
    trigger: Trigger,
    merge: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Merge each micro-batch into an `UpsertTable`, which remains readable between batches."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        UpsertTable(batch_df.sparkSession, paths.output(name), merge).upsert(
            merge(batch_df)
        )

    return for_each_batch(df, name, paths, trigger, upsert_batch)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, however late duplicates arrive. Only keys are stored in state.

    Streaming `dropDuplicates` shuffles every duplicate to its key's partition. Each Arrow batch is
    therefore deduplicated before the shuffle, so a hot key cannot overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
