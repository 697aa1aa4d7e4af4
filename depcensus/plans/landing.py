"""Jobs that land crawl data: requests, snapshots, repository metadata and hourly archives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depcensus import schemas
from depcensus.functions.file_names import archive_hour
from depcensus.operators import activity, crawl
from depcensus.session import temporary_settings
from depcensus.sinks.files import (
    PARTITION_WRITE_SETTINGS,
    write_quarantine,
    write_table,
)
from depcensus.sources.archive import TIMESTAMP_FORMAT, read_archive
from depcensus.sources.tables import read_table
from depcensus.storage import exists, list_paths, materialize

_LANDED_FILE_SCHEMA = f"{schemas.SNAPSHOT_FILE}, outcome string, response_id bigint"
_CORRUPT_LINE_SCHEMA = "corrupt_line string, file_name string"
_FILE_KEY = ["repo", "file_name"]


def plan_crawl(
    requests: DataFrame, repo_files: DataFrame, output_dir: str
) -> DataFrame:
    """Write the cleaned requests to `<output_dir>/requests`, and quarantine the malformed ones."""
    write_quarantine(crawl.rejected_requests(requests), output_dir)
    return write_table(
        crawl.plan_requests(requests, repo_files), output_dir, "requests"
    )


def land_snapshots(
    listings: DataFrame, responses: DataFrame, landed: DataFrame, output_dir: str
) -> DataFrame:
    """Add answered commits to `<output>/snapshot_files.parquet`, a copy of `landed`.

    The copy is only ever appended to, with the files it lacks, so a restart lands each file
    exactly once. Commits that still have no file are listed in `<output>/pending`. Returns the
    copy, in which `outcome` and `response_id` say how each file got there.
    """
    spark = landed.sparkSession
    landing_path = f"{output_dir}/snapshot_files.parquet"
    fetched = crawl.build_snapshot_files(
        crawl.pending_commits(listings, landed), responses
    )
    existing = landed.select(
        *_FILE_KEY, "body", "landed_at", F.lit("kept").alias("outcome")
    )
    to_append = existing.unionByName(fetched, allowMissingColumns=True)
    reader = spark.read.schema(_LANDED_FILE_SCHEMA)
    if exists(spark, landing_path):
        to_append = to_append.join(reader.parquet(landing_path), _FILE_KEY, "left_anti")
    to_append.write.parquet(landing_path, mode="append")

    files = reader.parquet(landing_path)
    write_table(crawl.pending_commits(listings, files), output_dir, "pending")
    write_quarantine(crawl.undated_listings(listings), output_dir)
    return files


def refresh_metadata(
    repo_files: DataFrame, responses: DataFrame, output_dir: str, *, pretty: bool = True
) -> DataFrame:
    """Write upserted metadata to `<output_dir>/repo_files.parquet`; return a per-file report."""
    upserted = crawl.upsert_metadata(repo_files, responses, pretty)
    written = crawl.parse_stored_metadata(
        write_table(upserted, output_dir, "repo_files.parquet")
    )
    return written.select("repo", "action", "etag", "stargazers_count", "response_id")


def publish_archive(downloads: DataFrame, output_dir: str) -> DataFrame:
    """Publish complete hours missing from `<output_dir>/archive`; return totals for all hours.

    Each hour is a partition of gzip part files, so a large hour can be written in parallel. Spark
    stages the files and moves each directory into place whole, so partial hours are never visible.
    Corrupt lines are quarantined unchanged.
    """
    archive_path = f"{output_dir}/archive"
    lines = _validate_new_hours(downloads, archive_path, output_dir)
    _overwrite_hour_partitions(
        lines,
        archive_path,
        "json",
        compression="gzip",
        timestampNTZFormat=TIMESTAMP_FORMAT,
    )
    return activity.file_totals(read_archive(downloads.sparkSession, archive_path))


def ingest_archive(downloads: DataFrame, output_dir: str) -> DataFrame:
    """Ingest the complete hours missing from `<output_dir>/activity_events.parquet`.

    Corrupt lines are quarantined unchanged. Returns every line ingested so far, with its
    `status`, its file's `hour_start` and any push event details.
    """
    spark = downloads.sparkSession
    table_path = f"{output_dir}/activity_events.parquet"
    _overwrite_hour_partitions(
        _validate_new_hours(downloads, table_path, output_dir), table_path, "parquet"
    )
    lines = read_table(spark, table_path, "activity_events").withColumn(
        "status", F.lit("ok")
    )
    if exists(spark, quarantine_path := f"{output_dir}/quarantine"):
        corrupt = spark.read.schema(_CORRUPT_LINE_SCHEMA).parquet(quarantine_path)
        corrupt = corrupt.select("file_name", F.lit("corrupt").alias("status"))
        lines = lines.unionByName(corrupt, allowMissingColumns=True)
    leading_cols = "file_name", archive_hour("file_name").alias("hour_start"), "status"
    other_cols = lines.drop("file_name", "status").columns
    return activity.with_push_details(lines.select(*leading_cols, *other_cols))


def _validate_new_hours(
    downloads: DataFrame, target_path: str, output_dir: str
) -> DataFrame:
    """Return valid lines of complete hours missing from `target_path`; quarantine corrupt ones.

    The quarantine is written first, partitioned by hour, so restarts never lose or duplicate lines.
    """
    spark = downloads.sparkSession
    lines = activity.complete_lines(downloads)
    if file_names := [
        path.rpartition("=")[2]
        for path in list_paths(spark, f"{target_path}/file_name=*")
    ]:
        # Small enough to broadcast: there is only one row per hour.
        existing_hours = F.broadcast(
            spark.createDataFrame(zip(file_names), "file_name string")
        )
        lines = lines.join(existing_hours, "file_name", "left_anti")
    lines = lines.select(*downloads.columns)
    if "corrupt_line" not in lines.columns:
        return lines
    lines = materialize(lines)
    is_valid = F.col("corrupt_line").isNull()
    corrupt = lines.filter(~is_valid).select("corrupt_line", "file_name")
    _overwrite_hour_partitions(corrupt, f"{output_dir}/quarantine", "parquet")
    return lines.filter(is_valid).drop("corrupt_line")


def _overwrite_hour_partitions(
    lines: DataFrame, target_path: str, file_format: str, **options: str
) -> None:
    """Overwrite the hour partitions in `lines`, splitting large hours by the first column."""
    writer = lines.repartitionByRange("file_name", lines.columns[0]).write.partitionBy(
        "file_name"
    )
    with temporary_settings(lines.sparkSession, PARTITION_WRITE_SETTINGS):
        writer.save(
            target_path,
            file_format,
            "overwrite",
            partitionOverwriteMode="dynamic",
            **options,
        )
