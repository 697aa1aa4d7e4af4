"""Readers for CLI input paths: `*.parquet` is read as a table, anything else as raw files."""

from pyspark.sql import DataFrame, SparkSession

from depcensus import schemas
from depcensus.sinks.files import read_documents
from depcensus.sources import landing
from depcensus.sources.archive import read_archive
from depcensus.sources.package_files import filter_files_by_pattern, read_package_folder
from depcensus.sources.tables import read_table, read_watch_list, stream_table
from depcensus.storage import materialize


def snapshot_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read snapshots from a table, or from files matching `pattern` in a landing folder."""
    if _is_table(path):
        return read_table(spark, path, "snapshot_files")
    return landing.read_snapshot_folder(spark, path, pattern)


def read_snapshot_tree(spark: SparkSession, path: str) -> DataFrame:
    """Read snapshot paths and bodies from a table, or recursively from a landing folder."""
    if _is_table(path):
        return spark.read.schema(schemas.SNAPSHOT_PATH).parquet(path)
    return landing.read_snapshot_tree(spark, path)


def repo_files(spark: SparkSession, path: str) -> DataFrame:
    """Read repository metadata from a table or a landing folder."""
    if _is_table(path):
        return read_table(spark, path, "repo_files")
    return landing.read_metadata_folder(spark, path)


def read_package_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read document files matching `pattern` from a table or a folder."""
    if _is_table(path):
        return filter_files_by_pattern(
            read_table(spark, path, "package_files"), pattern
        )
    return read_package_folder(spark, path, pattern)


def package_docs(spark: SparkSession, path: str) -> DataFrame:
    """Read package documents from a table or the output folder of a `normalise` run."""
    if _is_table(path):
        return read_table(spark, path, "package_docs")
    # Every job reads the documents several times, so materialize them to avoid reparsing.
    return materialize(read_documents(spark, path))


def crawl_requests(spark: SparkSession, path: str, host: str) -> DataFrame:
    """Read the watch list from a table, or from a text file listing repositories on `host`."""
    if _is_table(path):
        return read_table(spark, path, "crawl_requests")
    return read_watch_list(spark, path, host)


def activity_events(spark: SparkSession, path: str) -> DataFrame:
    """Read activity archive lines from a table or a folder of hourly files."""
    if _is_table(path):
        return read_table(spark, path, "activity_events")
    return read_archive(spark, path)


def arrivals(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read `table_name` from `path` as a streaming DataFrame."""
    if table_name == "snapshot_files" and not _is_table(path):
        return landing.stream_snapshot_folder(
            spark, path, files_per_batch=files_per_batch
        )
    if table_name == "activity_events" and not _is_table(path):
        return read_archive(
            spark, path, streaming=True, files_per_batch=files_per_batch
        )
    return stream_table(spark, path, table_name, files_per_batch)


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
