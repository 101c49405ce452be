"""Read folders of many small files into DataFrames with `path` and `content` columns.

Spark's file sources skip names that start with `_`, drop empty files and keep a status object per
file in driver memory. A raw corpus contains such names, its empty files must be reported, and its
file count is very large, so this module lists and reads the files on the executors instead.
"""

import os
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    try_validate_utf8,
    zeroifnull,
)

from distillframe.filesystem import Location, open_in_task
from distillframe.operators.staging import materialize
from distillframe.session import ship_package

_BYTES_PER_TASK = 128 << 20
_OPEN_COST_IN_BYTES = 16 << 10
_BYTES_PER_BATCH = 16 << 20
_ENTRIES_PER_BATCH = 10_000
_REMOTE_READ_THREADS = 16

_WILDCARD = re.compile(r"(\*|\?|\[!?[^]/]+\])")


@dataclass(frozen=True)
class FileListing:
    """A file listing. `files` has `path`, `uri`, `offset` and `size` columns; `tasks` is the read parallelism."""

    files: DataFrame
    largest_size: int | None
    tasks: int


def matches_pattern(path: Column, pattern: str) -> Column:
    """Match `path` against a case-sensitive glob pattern. Wildcards do not match slashes or leading dots."""
    return path.rlike(r"\A" + "/".join(map(_segment_regex, pattern.split("/"))) + r"\z")


def _segment_regex(segment: str) -> str:
    regex = r"(?!\.)" if _WILDCARD.match(segment) else ""
    for part in _WILDCARD.split(segment):
        if part in ("*", "?"):
            regex += "[^/]*" if part == "*" else "[^/]"
        elif _WILDCARD.fullmatch(part):
            char_class = re.escape(part[1:-1].removeprefix("!")).replace(r"\-", "-")
            regex += f"[^/{char_class}]" if part[1] == "!" else f"[{char_class}]"
        else:
            regex += re.escape(part)
    return regex


def split_pattern(pattern: str) -> tuple[str, list[str]]:
    """Split a glob pattern into its literal folder prefix (with trailing slash) and the remaining segments."""
    segments = pattern.split("/")
    prefix_depth = next(
        (depth for depth, name in enumerate(segments) if _WILDCARD.search(name)),
        len(segments) - 1,
    )
    return (
        "".join(f"{name}/" for name in segments[:prefix_depth]),
        segments[prefix_depth:],
    )


def matching_files(files: DataFrame, pattern: str) -> DataFrame:
    """Return the rows whose `path` matches `pattern`. Raise `FileNotFoundError` if there are none."""
    matched_files = files.where(matches_pattern(col("path"), pattern))
    if matched_files.isEmpty():
        raise FileNotFoundError(f"No file matches {pattern}")
    return matched_files


def list_files(
    spark: SparkSession, pattern: str, root: str | None = None
) -> FileListing:
    """List the files matching `pattern`. Raise `FileNotFoundError` if there are none.

    The listing is materialized so that downstream steps see the same set of files.
    """
    listing = build_listing(find_files(spark, pattern, root))
    if listing.largest_size is None:
        raise FileNotFoundError(
            f"No file matches {pattern}" + (f" in {root}" if root else "")
        )
    return listing


def find_files(spark: SparkSession, pattern: str, root: str | None = None) -> DataFrame:
    """Return the `path` and `uri` of each matching file, and its `size` if known without an extra lookup.

    Paths take the same form as the pattern, which is relative to `root` if given. The folders at
    each depth are listed in parallel.
    """
    ship_package(spark)
    prefix, levels = split_pattern(pattern)
    base_uri = Location(spark, f"{root}/{prefix}" if root else prefix or ".").uri
    folders = spark.range(1, numPartitions=1).select(
        lit(prefix).alias("path"), lit(base_uri).alias("uri")
    )
    for depth in range(1, len(levels)):
        folders = _list_children(folders).where(
            matches_pattern(col("path"), f"{prefix}{'/'.join(levels[:depth])}/")
        )
        folders = folders.repartition(spark.sparkContext.defaultParallelism)
    return _list_children(folders).where(
        ~col("path").endswith("/") & matches_pattern(col("path"), pattern)
    )


def build_listing(files: DataFrame) -> FileListing:
    """Materialize rows of `path`, `uri` and `size` as a listing, fetching missing sizes in parallel.

    The rows may also come from an existing table, such as an object store inventory.
    """
    spark = files.sparkSession
    ship_package(spark)
    parallelism = spark.sparkContext.defaultParallelism
    size = arrow_udf(_fetch_missing_sizes, "bigint")("uri", col("size").cast("bigint"))
    listed_files = materialize(
        files.repartition(parallelism).select("path", "uri", size.alias("size"))
    )
    num_files, total_size, max_size = listed_files.agg(
        count("*"), zeroifnull(F.sum("size")), F.max("size")
    ).first()
    num_tasks = max(
        parallelism, (total_size + num_files * _OPEN_COST_IN_BYTES) // _BYTES_PER_TASK
    )
    return FileListing(
        listed_files.withColumn("offset", lit(0).cast("bigint")), max_size, num_tasks
    )


def _fetch_missing_sizes(uris: pa.Array, known_sizes: pa.Array) -> pa.Array:
    def fetch_size(uri: str) -> int:
        filesystem, path = open_in_task(uri)
        return filesystem.get_file_info(path).size

    sizes = (
        fetch_size(uri) if size is None else size
        for uri, size in zip(uris.to_pylist(), known_sizes.to_pylist())
    )
    return pa.array(sizes, pa.int64())


def _list_children(folders: DataFrame) -> DataFrame:
    """List the entries in each folder. Subfolder paths have a trailing slash."""
    return folders.mapInArrow(_list_folders, "path string, uri string, size bigint")


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"path": pa.string(), "uri": pa.string(), "size": pa.int64()})
    for folder in (row for batch in batches for row in batch.to_pylist()):
        for entries in batched(_iter_entries(folder["uri"]), _ENTRIES_PER_BATCH):
            names, sizes = zip(*entries)
            uris = [f"{folder['uri']}/{name.removesuffix('/')}" for name in names]
            yield pa.record_batch(
                [[folder["path"] + name for name in names], uris, list(sizes)], schema
            )


def _iter_entries(uri: str) -> Iterator[tuple[str, int | None]]:
    """Yield the name and size (if known) of each entry in a folder. Non-file names have a trailing slash."""
    filesystem, path = open_in_task(uri)
    if not isinstance(filesystem, pyarrow.fs.LocalFileSystem):
        for entry in filesystem.get_file_info(
            pyarrow.fs.FileSelector(path, allow_not_found=True)
        ):
            yield (
                (entry.base_name, entry.size)
                if entry.is_file
                else (f"{entry.base_name}/", None)
            )
    elif os.path.isdir(path):
        # Arrow loads the entire listing into memory. On a mounted file system, stream the entries instead.
        with os.scandir(path) as entries:
            for entry in entries:
                yield entry.name if entry.is_file() else f"{entry.name}/", None


def read_ranges(ranges: DataFrame, num_tasks: int) -> DataFrame:
    """Add a `bytes` column containing `size` bytes read from `uri`, starting at `offset`."""
    schema = ranges.withColumn("bytes", lit(None).cast("binary")).schema
    return ranges.repartition(num_tasks).mapInArrow(_read_batches, schema)


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with ThreadPoolExecutor(_REMOTE_READ_THREADS) as pool:
        for batch in batches:
            ranges = batch.select(["uri", "offset", "size"]).to_pylist()
            rows_per_batch = max(
                1,
                _BYTES_PER_BATCH
                // (max(row["size"] for row in ranges) + _OPEN_COST_IN_BYTES),
            )
            # Threads hide remote storage latency, but only add contention on a local disk.
            read_all = partial(
                map if ranges[0]["uri"].startswith("file:") else pool.map, _read_range
            )
            for start in range(0, len(ranges), rows_per_batch):
                content = _binary_array(
                    list(read_all(ranges[start : start + rows_per_batch]))
                )
                yield batch.slice(start, rows_per_batch).append_column("bytes", content)


def _binary_array(values: list[bytes]) -> pa.Array:
    """Build an Arrow binary array. Unlike `pa.array`, this is zero-copy for a single value.

    A large file is always read in its own batch, so its content is not copied.
    """
    offsets = pa.array(accumulate(map(len, values), initial=0), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(values), [None, offsets, pa.py_buffer(b"".join(values))]
    )


def _read_range(byte_range: dict) -> bytes:
    filesystem, path = open_in_task(byte_range["uri"])
    with filesystem.open_input_file(path) as file:
        return file.read_at(byte_range["size"], byte_range["offset"])


def utf8_text(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(raw_bytes.cast("string"))


def read_folder(
    spark: SparkSession, pattern: str, root: str | None = None
) -> DataFrame:
    """Return the `path` and full `content` of each matching file. `content` is null if it is not valid UTF-8."""
    return read_listed_files(list_files(spark, pattern, root))


def read_listed_files(listing: FileListing) -> DataFrame:
    return read_ranges(listing.files, listing.tasks).select(
        "path", utf8_text(col("bytes")).alias("content")
    )
