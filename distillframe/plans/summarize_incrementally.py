"""Incremental teacher runs that reuse stored summaries: resumable runs and corpus change processing."""

import logging
from collections.abc import Iterator
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from distillframe.config import Config
from distillframe.operators.latest import latest
from distillframe.operators.lookup import anti_join, semi_join
from distillframe.operators.staging import materialize, releasing_stages
from distillframe.plans.summarize import summarize_documents
from distillframe.sources.files import matches_pattern
from distillframe.sources.json_documents import CORPUS_FIELD, parse_documents
from distillframe.sources.quarantine import (
    content_if_rejected,
    append_to_quarantine,
    select_rejects,
    require_no_rejects,
)
from distillframe.sources.store import StoredTable, UpsertTable

logger = logging.getLogger(__name__)

_CHUNK_BYTES_PER_CORE = 16 << 20


class ResumableRun:
    """A teacher run that commits results incrementally to the table `name` and can be stopped and resumed at any time.

    Work is chunked by input file to avoid shuffling text. Each chunk runs on the whole cluster and is
    committed atomically, so an interruption loses at most one chunk. A chunk holds up to `chunk_bytes`
    of pending text (default: 16 MB per core), or less if that would produce fewer than `chunks` chunks.
    A document is identified by its key and text digest, and is finished once it has a non-error result.

    `documents` is a file scan, optionally filtered and projected. Input not backed by files is materialized first.
    """

    def __init__(
        self,
        documents: DataFrame,
        key: str,
        config: Config,
        chunks: int = 1,
        chunk_bytes: int | None = None,
        name: str = "results",
    ):
        spark = documents.sparkSession
        source = documents if documents.inputFiles() else materialize(documents)
        digest = coalesce(sha2("document", 256), lit("")).alias("digest")
        self._documents = source.select(
            key, digest, "document", col("_metadata.file_path").alias("file")
        )
        self._key = key
        self._config = config
        self._chunks = chunks
        self._chunk_bytes = (
            chunk_bytes or _CHUNK_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        self.table = StoredTable(spark, config.paths.output(name))

    @releasing_stages()
    def advance(self, stop_after: int | None = None) -> None:
        """Summarize pending documents. `stop_after` caps the number of chunks for time-limited runs."""
        for chunk_number, chunk in enumerate(
            islice(self.pending_chunks(), stop_after), 1
        ):
            self.table.append(self._summarize(chunk))
            logger.info("Stored chunk %d", chunk_number)

    def pending_chunks(self) -> Iterator[DataFrame]:
        """Yield pending documents in chunks, identifying them with a join on keys and digests only."""
        join_keys = [self._key, "digest"]
        file_path = col("file")
        size = (zeroifnull(octet_length("document")) + 1).alias("size")
        finished = (
            self._attempts()
            .where(col("status") != "error")
            .select(*join_keys, lit(True).alias("finished"))
        )
        states = materialize(
            self._documents.select(*join_keys, file_path, size).join(
                finished, join_keys, "left"
            )
        )
        is_pending = col("finished").isNull()
        file_stats = states.groupBy(file_path).agg(
            F.sum(when(is_pending, col("size"))).alias("bytes"), F.max("finished")
        )
        files = sorted(file_stats.where(col("bytes") > 0).collect())
        file_sizes = {path: size for path, size, _ in files}
        started_paths = {path for path, _, is_started in files if is_started}
        max_bytes = min(self._chunk_bytes, -(-sum(file_sizes.values()) // self._chunks))
        for paths in _chunk_by_size(max_bytes, file_sizes):
            n_buckets = -(-sum(map(file_sizes.get, paths)) // max_bytes)
            for bucket in range(n_buckets):
                in_chunk = file_path.isin(paths) & (
                    pmod(xxhash64(self._key), lit(n_buckets)) == bucket
                )
                chunk = self._documents.where(in_chunk)
                pending = states.where(in_chunk & is_pending)
                yield (
                    chunk
                    if started_paths.isdisjoint(paths)
                    else semi_join(chunk, pending.select(self._key))
                )

    def outcomes(self) -> DataFrame:
        """Return the key, `document`, `status`, `summary` and `error` of all attempts on current document versions."""
        join_keys = [self._key, "digest"]
        attempts = self._attempts()
        stale_keys = materialize(
            attempts.select(*join_keys).join(self._documents, join_keys, "anti")
        )
        return anti_join(attempts, stale_keys).drop("digest")

    def summaries(self) -> DataFrame:
        """Return the key and `summary` of each document successfully summarized so far."""
        return self.outcomes().where(col("status") == "ok").select(self._key, "summary")

    def _attempts(self) -> DataFrame:
        return (
            self.table.read()
            if self.table.exists()
            else self._summarize(self._documents).limit(0)
        )

    def _summarize(self, documents: DataFrame) -> DataFrame:
        return summarize_documents(
            documents.select(self._key, "digest", "document"), self._key, self._config
        )


def _chunk_by_size(max_bytes: int, file_sizes: dict[str, int]) -> Iterator[list[str]]:
    """Group paths in order into chunks of at most `max_bytes`. An oversized file gets its own chunk."""
    chunk, total_bytes = [], 0
    for path, size in file_sizes.items():
        if chunk and total_bytes + size > max_bytes:
            yield chunk
            chunk, total_bytes = [], 0
        chunk.append(path)
        total_bytes += size
    if chunk:
        yield chunk


class CorpusSummaries:
    """A table with one summary per corpus file, maintained incrementally as files are added, updated and deleted.

    Rows without a summary are retained, including tombstones for deleted files, so a late-arriving
    change cannot restore an older version. Timestamp ties go to the higher `update_id`, and any
    update takes precedence over the initial load.
    """

    _VERSION = ("modified_at", "update_id")

    def __init__(self, spark: SparkSession, config: Config):
        self._config = config
        merge = partial(latest, per=["path"], by=[*self._VERSION, "is_settled"])
        self.table = UpsertTable(
            spark, config.paths.output("corpus_summaries"), merge, seek_by=["path"]
        )

    def read(self) -> DataFrame:
        """Return `path`, `modified_at` and `summary` for current files that have a summary."""
        return (
            self.table.read()
            .where(col("status") == "ok")
            .select("path", "modified_at", "summary")
        )

    def load(self, files: DataFrame) -> None:
        """Load a corpus snapshot with columns `path` (unique), `modified_at` and `content`."""
        self._apply(files.withColumn("update_id", lit(None).cast("bigint")))

    def merge(self, updates: DataFrame) -> None:
        """Upsert changes, which may be replayed or arrive out of order. Null `content` deletes a file."""
        self._apply(latest(updates, per=["path"], by=self._VERSION))

    @releasing_stages()
    def _apply(self, changes: DataFrame) -> None:
        config = self._config
        corpus_changes = changes.where(
            matches_pattern(col("path"), config.paths.corpus)
        )
        pending_changes = self._newer_than_stored(
            corpus_changes.select("path", *self._VERSION, "content")
        )
        if self.table.exists() and pending_changes.isEmpty():
            return
        parsed = parse_documents(pending_changes, CORPUS_FIELD)
        parsed = parsed.withColumn(
            "status", when(col("content").isNull(), "removed").otherwise(col("status"))
        )
        if config.strict:
            require_no_rejects(select_rejects(parsed))
        results = materialize(self._summarize_changed(parsed))
        append_to_quarantine(
            select_rejects(results), config.paths.quarantine("corpus_changes")
        )
        self.table.upsert(results.drop("content"))

    def _summarize_changed(self, parsed: DataFrame) -> DataFrame:
        """Build the rows to upsert, keeping `content` for rejected files. Unchanged documents skip the teacher call."""
        stored = col("stored")
        parse_status = col("status")
        known_status = col("known_status")
        compared = parsed.withColumn("digest", unhex(sha2("document", 256))).withColumn(
            "known_status",
            when(parse_status != "ok", parse_status).when(
                stored["digest"] == col("digest"), stored["status"]
            ),
        )
        teacher_input = compared.withColumns(
            {
                "document": when(known_status.isNull(), col("document")),
                "content": content_if_rejected(),
            }
        )
        return summarize_documents(teacher_input, "path", self._config).select(
            "path",
            *self._VERSION,
            col("error").isNull().alias("is_settled"),
            "digest",
            coalesce(known_status, "status").alias("status"),
            when(known_status == "ok", stored["summary"])
            .otherwise(col("summary"))
            .alias("summary"),
            "error",
            "content",
        )

    def _newer_than_stored(self, changes: DataFrame) -> DataFrame:
        """Filter out stale and already applied changes, adding each path's reusable result as `stored`.

        A version whose teacher call failed is retried when it is redelivered.
        """
        if not self.table.exists():
            null_struct = lit(None).cast(
                "struct<digest: binary, status: string, summary: string>"
            )
            return changes.withColumn("stored", null_struct)
        version = struct(*self._VERSION)
        stored_version = col("stored_version")
        is_settled = col("is_settled")
        current = self.table.read(keys=changes.select("path")).select(
            "path",
            "is_settled",
            version.alias("stored_version"),
            when(is_settled, struct("digest", "status", "summary")).alias("stored"),
        )
        should_apply = (
            stored_version.isNull()
            | (version > stored_version)
            | ((version == stored_version) & ~is_settled)
        )
        return materialize(
            changes.join(current, "path", "left")
            .where(should_apply)
            .select(*changes.columns, "stored")
        )
