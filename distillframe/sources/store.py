"""Versioned outputs with atomic commits on any Hadoop file system.

Each write goes to its own folder, a *part*, and is committed once a numbered manifest in
`_manifests/` references it. Readers therefore never see partial writes, and a failed job leaves
the previous version intact. Replaced parts stay on disk for active readers;
`Output.superseded` lists them for a retention policy. Concurrent writers are not supported.

For output consumed by external tools, use `PublishedFolder`, which writes plain files at a fixed path.
"""

import bisect
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from distillframe.filesystem import Location
from distillframe.operators.lookup import semi_join

_PART_PREFIX = "version-"
_BUCKET = "_bucket"
_BUCKETS = 1 << 16
_MAX_LOOKUP_BUCKETS = 1024


class PublishedFolder:
    """A single run's output, published as plain files at a fixed path for external tools.

    Each run stages its files in `<path>.versions` and then swaps them into place. The previous output is
    archived there, so nothing is deleted. A folder containing unrelated files is never replaced.
    """

    _MARK = "_DELIVERED"

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path.rstrip("/")

    def exists(self) -> bool:
        return Location(self._spark, f"{self.path}/{self._MARK}").exists()

    def require_replaceable(self) -> None:
        """Raise `FileExistsError` unless the folder is missing, empty or previously published."""
        target = Location(self._spark, self.path)
        if target.exists() and not self.exists() and target.children():
            raise FileExistsError(
                f"{self.path} holds files that are not an earlier delivery; choose another path"
            )

    @contextmanager
    def writing(self) -> Iterator[str]:
        """Yield a staging directory and publish it if the block succeeds."""
        self.require_replaceable()
        run_id = uuid.uuid4().hex[:12]
        target = Location(self._spark, self.path)
        staging_dir = f"{self.path}.versions/new-{run_id}"
        yield staging_dir
        Location(self._spark, f"{staging_dir}/{self._MARK}").create(b"")
        if target.exists():
            target.move_to(
                Location(self._spark, f"{self.path}.versions/replaced-by-{run_id}")
            )
        Location(self._spark, staging_dir).move_to(target)


@dataclass(frozen=True)
class Manifest:
    """The part paths and writer metadata for one version of an output."""

    parts: list[str]
    notes: dict


class Output:
    """An output consisting of the parts referenced by its latest manifest."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        return self._manifest_file(1).exists()

    def version(self) -> int:
        """Return the number of commits. Versions are contiguous, so a binary search avoids a directory listing."""
        upper_bound = 1
        while self._manifest_file(upper_bound).exists():
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda version: not self._manifest_file(version).exists(),
        )

    def current(self) -> Manifest:
        """Return the latest manifest, or raise `FileNotFoundError` if nothing has been committed."""
        version = self.version()
        if not version:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        manifest_data = json.loads(self._manifest_file(version).read())
        return Manifest(
            [f"{self.path}/{part}" for part in manifest_data["parts"]],
            manifest_data["notes"],
        )

    def superseded(self) -> list[str]:
        """List replaced or uncommitted parts. These are safe to delete while no job is running."""
        names = Location(self.spark, self.path).children()
        parts = {
            f"{self.path}/{name}" for name in names if name.startswith(_PART_PREFIX)
        }
        return sorted(parts - set(self.current().parts))

    @contextmanager
    def writing(
        self, *, append: bool = False, replacing: Sequence[str] = (), **notes
    ) -> Iterator[str]:
        """Yield a new part directory and commit it if the block succeeds.

        By default it replaces all existing parts. With `append`, it replaces only those in `replacing`.
        """
        version = self.version()
        retained_parts = (
            [part for part in self.current().parts if part not in replacing]
            if append and version
            else []
        )
        part_dir = f"{self.path}/{_PART_PREFIX}{version + 1:06d}-{uuid.uuid4().hex[:8]}"
        manifest_json = json.dumps(
            {
                "parts": [basename(part) for part in (*retained_parts, part_dir)],
                "notes": notes,
            }
        )
        yield part_dir
        self._manifest_file(version + 1).create(manifest_json.encode())

    def _manifest_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/_manifests/{version:010d}.json")


class StoredTable(Output):
    """A versioned Parquet table."""

    def read(self) -> DataFrame:
        return self._rows(self.current())

    def replace(self, df: DataFrame, partition_by: Sequence[str] = (), **notes) -> None:
        """Overwrite the table with `df`. Each task writes a single file per partition directory."""
        with self.writing(schema=df.schema.jsonValue(), **notes) as part_dir:
            df.write.option("maxRecordsPerFile", 0).parquet(
                part_dir, partitionBy=list(partition_by) or None
            )

    def append(self, df: DataFrame) -> None:
        with self.writing(append=True, schema=df.schema.jsonValue()) as part_dir:
            df.write.parquet(part_dir)

    def _rows(self, manifest: Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.notes["schema"])
        return (
            self.spark.read.schema(schema)
            .parquet(*manifest.parts)
            .select(*schema.names)
        )


class UpsertTable(StoredTable):
    """A merge-on-read table: upserts append rows, and `merge` reduces them to one per key at read time.

    Write cost scales with the size of the change rather than the table. When there are more than `max_parts`
    parts, the newest are compacted into one; an older part is included only if it is no larger than the
    newer parts combined. `merge` must give the same result regardless of duplicates and row order, which
    makes replayed upserts idempotent. Files are sorted by a hash bucket of the `seek_by` columns, so
    lookups of a few keys can skip the row groups and pages of other buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = 32,
        seek_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.merge = merge
        self.max_parts = max_parts
        self.seek_by = seek_by

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return one row per key. If `keys` is given, read and merge only the matching rows."""
        manifest = self.current()
        df = (
            self._rows(manifest)
            if keys is None
            else semi_join(self._in_buckets_of(keys, self._rows(manifest)), keys)
        )
        return (
            df.drop(_BUCKET)
            if len(manifest.parts) == 1
            else self.merge(df.drop(_BUCKET))
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`, which must have at most one row per key, and compact the table if needed."""
        self.append(self._laid_out(df))
        manifest = self.current()
        if len(manifest.parts) > self.max_parts:
            to_compact = Manifest(self._worth_folding(manifest.parts), manifest.notes)
            with self.writing(
                append=True, replacing=to_compact.parts, **to_compact.notes
            ) as part_dir:
                self._laid_out(
                    self.merge(self._rows(to_compact).drop(_BUCKET))
                ).write.parquet(part_dir)

    def _worth_folding(self, parts: list[str]) -> list[str]:
        sizes = [Location(self.spark, part).size() for part in parts]
        start_index = len(parts) - 2
        while start_index > 0 and sizes[start_index - 1] <= sum(sizes[start_index:]):
            start_index -= 1
        return parts[start_index:]

    def _bucket(self) -> Column:
        return pmod(F.hash(*self.seek_by), lit(_BUCKETS))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(_BUCKET, self._bucket()).sortWithinPartitions(_BUCKET)
            if self.seek_by
            else df
        )

    def _in_buckets_of(self, keys: DataFrame, df: DataFrame) -> DataFrame:
        if not self.seek_by:
            return df
        buckets = [
            row[0]
            for row in keys.select(self._bucket())
            .distinct()
            .take(_MAX_LOOKUP_BUCKETS + 1)
        ]
        should_prune = 0 < len(buckets) <= _MAX_LOOKUP_BUCKETS
        return (
            df.where(f"{_BUCKET} IN ({', '.join(map(str, buckets))})")
            if should_prune
            else df
        )
