"""Readers for a crawl's landing folder: `<owner>/<name>/` with one file per commit plus metadata.

Spark lists zero-byte files but returns no rows for them. Such a file still represents a commit and
marks a break in the history, so batch and streaming reads both recover it from their file listings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depcensus.functions.dates import to_utc_ntz
from depcensus.functions.file_names import strip_path_prefix, path_tail
from depcensus.sources.tables import stream_reader
from depcensus.storage import path_depth, scanned_files

SNAPSHOT_PATTERN = "/*/*/package_*.json"
METADATA_PATTERN = "/*/*/repository.json"

_FOLDER_SOURCE_METADATA = {"from_folder": True}


def read_snapshot_folder(
    spark: SparkSession, source: str, pattern: str = SNAPSHOT_PATTERN
) -> DataFrame:
    """Read whole files as snapshot table rows: repo, file_name, body and landed_at.

    No files are opened if the query does not use `body`. Zero-byte files have a null `landed_at`.
    """
    return _as_snapshots(
        _read_whole_files(spark.read.format("binaryFile").load(source + pattern))
    )


def read_snapshot_tree(spark: SparkSession, source: str) -> DataFrame:
    """Read snapshots recursively as (path, body) rows, with paths relative to `source`."""
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="package_*.json"
    )
    files = _read_whole_files(reader.format("binaryFile").load(source))
    return files.select(
        strip_path_prefix("uri", path_depth(spark, source)).alias("path"), "body"
    )


def read_metadata_folder(spark: SparkSession, source: str) -> DataFrame:
    """Read each repository's metadata file as a row: repo, body and landed_at."""
    return read_snapshot_folder(spark, source, METADATA_PATTERN).drop("file_name")


def stream_snapshot_folder(
    spark: SparkSession,
    source: str,
    pattern: str = SNAPSHOT_PATTERN,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from a landing folder. Zero-byte files are added later by `StreamJob`."""
    raw_df = stream_reader(spark, files_per_batch).text(
        source + pattern, wholetext=True
    )
    return _as_snapshots(_with_file_metadata(raw_df, "value")).withMetadata(
        "file_name", _FOLDER_SOURCE_METADATA
    )


def is_folder_stream(stream: DataFrame) -> bool:
    """Return whether a stream was created by `stream_snapshot_folder`."""
    return any(field.metadata == _FOLDER_SOURCE_METADATA for field in stream.schema)


def empty_snapshots(listed_files: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Build empty snapshots for `listed_files` (uri, landed_at) missing from `loaded_files`."""
    placeholders = _as_snapshots(listed_files.withColumn("body", F.lit("")))
    return placeholders.join(loaded_files, ["repo", "file_name"], "left_anti")


def _read_whole_files(raw_df: DataFrame) -> DataFrame:
    files = _with_file_metadata(raw_df, "content")
    loaded_paths = files.select(strip_path_prefix("uri", 0).alias("path"))
    empty_files = scanned_files(raw_df).join(
        loaded_paths, strip_path_prefix("uri", 0) == F.col("path"), "left_anti"
    )
    return files.unionByName(
        empty_files.withColumn("body", F.lit("")), allowMissingColumns=True
    )


def _with_file_metadata(raw_df: DataFrame, content_col: str) -> DataFrame:
    return raw_df.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col(content_col).cast("string").alias("body"),
        to_utc_ntz(F.col("_metadata.file_modification_time")).alias("landed_at"),
    )


def _as_snapshots(files: DataFrame) -> DataFrame:
    repo = F.substring_index(path_tail("uri", 3), "/", 2).alias("repo")
    return files.select(
        repo, path_tail("uri", 1).alias("file_name"), "body", "landed_at"
    )
