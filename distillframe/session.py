"""Spark session setup, shared scratch storage, and package distribution to executors."""

import functools
import tempfile
import uuid
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

from distillframe.filesystem import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Chunked jobs repeat more distinct stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DEFAULTS = {
    # Text compresses well in a shuffle and is expensive to process, so even small partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streaming state retains every ID seen, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. The master, resources and tuning come from `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName("distillframe")
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    local_defaults = (
        {_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism)}
        if _is_local(spark)
        else {}
    )
    for name, value in (_DEFAULTS | local_defaults).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_PARTITIONS_SETTING))


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that all executors can access until the application exits."""
    return f"{_scratch_root(spark, _shared_folder(spark))}/{prefix}-{uuid.uuid4().hex[:12]}"


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


@functools.cache
def _scratch_root(spark: SparkSession, shared_folder: str) -> str:
    return TemporaryFolder(
        spark, f"{shared_folder}/distillframe-{uuid.uuid4().hex}"
    ).uri


_contexts_with_package: set[SparkContext] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip archive so that all Python workers can import it.

    Spark sends the archive to every executor, including replacements for lost executors.
    """
    package_dir = Path(__file__).parent
    is_archived = not package_dir.is_dir()
    if is_archived or spark.sparkContext in _contexts_with_package:
        return
    archive_path = Path(
        SparkFiles.getRootDirectory(), f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    with zipfile.ZipFile(archive_path, "x") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(str(archive_path))
    _contexts_with_package.add(spark.sparkContext)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the workers and limit the Arrow batch size unless a limit is already configured."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
