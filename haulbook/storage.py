"""Hadoop file system helpers and scratch storage for truncating DataFrame lineage."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)
_local_dir_lock = Lock()


class HadoopPath:
    """A path backed by the Hadoop FileSystem API, giving uniform access to HDFS, object stores and local disks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, in the form Spark uses for file paths."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def partitions(self, column: str) -> list[str]:
        """Return the partition values from the ``column=value`` subdirectories."""
        return [
            name.partition("=")[2]
            for name in self.names()
            if name.startswith(f"{column}=")
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def file_count(self) -> int:
        """Return the number of files at or under this path."""
        return self._files.getContentSummary(self._location).getFileCount()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file by writing to a temporary path and renaming it, so readers never see a partial write."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"could not write {self.path}/{name}")

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Create a randomly named subdirectory and delete it on exit."""
        name = f"temporary-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._location.suffix(f"/{name}")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch space under the shared checkpoint directory."""
    return f"{_get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Write scratch tables created in this context to a temporary directory that is deleted on exit.

    DataFrames that read those tables must not be used after the context exits.
    """
    with HadoopPath(spark, _get_scratch_root(spark)).temporary_child() as temp_dir:
        token = _temporary_root.set(temp_dir)
        try:
            yield
        finally:
            _temporary_root.reset(token)


def _get_scratch_root(spark: SparkSession) -> str:
    return (
        _temporary_root.get()
        or f"{_get_checkpoint_dir(spark)}/haulbook-{spark.sparkContext.applicationId}"
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    with _local_dir_lock:
        return f"file:{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the scratch directory for local mode when no checkpoint directory is set. Deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="haulbook-", ignore_cleanup_errors=True)


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it is computed only once.

    Unlike a cache, the result survives executor loss and gives downstream steps column pruning and accurate size
    statistics. Filters on the ``partition_by`` columns get partition pruning; these columns come last in the schema.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_count(
    df: DataFrame, label: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count the rows (matching ``condition``, if given) in the same pass."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    return materialize(
        df.observe(observation, count_expr.alias("rows")), label
    ), observation.get.get("rows", 0)


@contextmanager
def cached(*dfs: DataFrame) -> Iterator[list[DataFrame]]:
    """Persist DataFrames for repeated reads and unpersist them on exit. Lost partitions are recomputed."""
    try:
        yield [df.persist() for df in dfs]
    finally:
        for df in dfs:
            df.unpersist()
