"""Utilities for intermediate tables on shared cluster storage and for small marker files.

Lineage is truncated by writing Parquet under `spark.checkpoint.dir`. These tables survive executor
loss, support column pruning, and give the planner accurate size statistics.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Cleanup callbacks for the current thread's innermost `work_scope`.
_scope: ContextVar[ExitStack] = ContextVar("work_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="depcensus-"))
    return context.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder and register it for cleanup."""
    folder = f"{shared_folder(spark)}/depcensus-{purpose}-{uuid.uuid4().hex}"
    register_cleanup(lambda: _delete_folder(spark, folder))
    return folder


@contextmanager
def work_scope() -> Iterator[None]:
    """Delete the work folders created inside a `with` block on exit.

    Results are read lazily from these folders, so they must be consumed inside the block.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register `callback` to run when the enclosing `work_scope`, if any, exits."""
    if scope := _scope.get(None):
        scope.callback(callback)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a work folder and return a DataFrame backed by the stored files."""
    return _store(rows, new_work_folder(rows.sparkSession, "table"))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return aggregate metrics observed during the write."""
    return RollingTable().save(rows, **metrics)


def materialize_bucketed(rows: DataFrame, *keys: str) -> DataFrame:
    """Materialize `rows` bucketed by `keys`, so joins and aggregations on them avoid a shuffle."""
    with bucketed_table(rows.sparkSession, *keys) as append:
        return append(rows)


@contextmanager
def bucketed_table(
    spark: SparkSession, *keys: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that appends to a work table bucketed by `keys` and returns the full table.

    Spark reads bucketing metadata only from the catalog. The catalog entry is dropped on exit,
    but DataFrames already returned remain readable.
    """
    table_name = f"depcensus_{uuid.uuid4().hex}"
    folder = new_work_folder(spark, "table")
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def append(rows: DataFrame) -> DataFrame:
        writer = rows.write.bucketBy(num_buckets, *keys).option("compression", "zstd")
        writer.saveAsTable(table_name, format="parquet", mode="append", path=folder)
        return spark.table(table_name)

    try:
        yield append
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class ManagedFolders:
    """Tracks the folders written by this run, which it can therefore safely delete."""

    def __init__(self) -> None:
        self._folders: set[str] = set()

    def write_parts(
        self, rows: DataFrame, folder: str, partition_col: str
    ) -> list[int]:
        """Write `rows` partitioned by an integer column and return the partition values."""
        writer = rows.write.partitionBy(partition_col).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(folder, mode="overwrite")
        paths = list_paths(rows.sparkSession, f"{folder}/{partition_col}=*")
        partition_values = [int(path.rpartition("=")[2]) for path in paths]
        self._folders.update(
            f"{folder}/{partition_col}={value}" for value in partition_values
        )
        return partition_values

    def keep_only(self, spark: SparkSession, needed: set[str]) -> None:
        """Delete the partition folders written by `write_parts` that are not in `needed`."""
        for folder in self._folders - needed:
            _delete_folder(spark, folder)
        self._folders &= needed


class RollingTable:
    """Stores the state of an iterative computation. Each save deletes the previous version."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def save(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write `rows` and return the stored table and the observed values of `metrics`."""
        spark = rows.sparkSession
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        previous_folder, self._folder = self._folder, new_work_folder(spark, "table")
        stored = _store(rows.observe(observation, *metric_cols), self._folder)
        if previous_folder:
            _delete_folder(spark, previous_folder)
        return stored, observation.get


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob on any file system Spark can read."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def count_paths(spark: SparkSession, pattern: str) -> int:
    """Count the paths matching a glob."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(path) or ())


def path_depth(spark: SparkSession, location: str) -> int:
    """Return the number of path segments from the file system root to `location`."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).depth()


def scanned_files(df: DataFrame) -> DataFrame:
    """Return the `uri` of every input file of `df`. The file list stays in the JVM."""
    spark = df.sparkSession
    input_files = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(input_files, encoder).toDF(), spark
    ).toDF("uri")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def write_marker(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a marker file containing at most one short line."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_marker(spark: SparkSession, location: str) -> str:
    """Return the text of a marker file, or an empty string if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return ""
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Only called on folders created by this run."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
