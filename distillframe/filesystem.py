"""Small-file I/O on any file system that Spark can access."""

import functools
import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

_URI = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)

_MIN_SPLIT_BYTES = 4 << 20

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Location:
    """A path resolved with the session's Hadoop configuration, as Spark's readers and writers do."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @functools.cached_property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create a new file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        Location(self._spark, temp_path.toString()).move_to(self)

    def move_to(self, target: "Location") -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(
                f"Cannot create {target.uri}; is another job writing there?"
            )

    def parquet_splits(self, limit: int) -> int:
        """Estimate the non-empty input splits of this Parquet file or directory, stopping once `limit` is reached."""
        reader = getattr(
            self._spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        files = self._fs.listFiles(self._path, True)
        splits = 0
        while splits < limit and files.hasNext():
            file = files.next()
            if file.getPath().getName().endswith(".parquet"):
                row_groups = (
                    reader.readFooter(self._fs.getConf(), file).getBlocks().size()
                )
                splits += min(row_groups, 1 + file.getLen() // _MIN_SPLIT_BYTES)
        return splits


class TemporaryFolder(Location):
    """A directory created on construction and deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.uri)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def open_in_task(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a `Location.uri` to an Arrow file system and path, for Python workers, which have no JVM access."""
    scheme, authority, path = _URI.fullmatch(uri).groups()
    filesystem, root = _connect(scheme, authority or "")
    return filesystem, root.rstrip("/") + path


def file_uris(df: DataFrame) -> tuple[str, ...]:
    """Return the input files of a DataFrame read directly from storage, in `Location.uri` format."""
    return tuple(sorted(map(unquote, df.inputFiles())))


def read_parquet_in_task(uris: Sequence[str]) -> pyarrow.Table:
    """Read Parquet files into one Arrow table, for tasks that need an entire small table such as a model page."""
    files = (
        pyarrow.parquet.ParquetFile(path, filesystem=filesystem)
        for filesystem, path in map(open_in_task, uris)
    )
    return pyarrow.concat_tables(file.read(use_threads=False) for file in files)


@functools.cache
def _connect(scheme: str, authority: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
