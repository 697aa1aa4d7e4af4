"""Queries that replay a stored table through a streaming job and return its output table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depcensus.functions.dates import DaySpan, to_epoch_seconds
from depcensus.functions.file_names import archive_hour
from depcensus.queries.inputs import REPORT_DAY, snapshot_files
from depcensus.sources.tables import load_table
from depcensus.storage import new_work_folder
from depcensus.streaming.activity import (
    CrawlRequests,
    HourlyActivity,
    PushBursts,
    PushLandingLag,
)
from depcensus.streaming.base import replay_as_stream
from depcensus.streaming.snapshots import DependencyEvents, LiveUsage, SnapshotIngest
from depcensus.streaming.usage import UsageRefresh


def stream_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming snapshot files and append each to a manifest table exactly once."""
    return SnapshotIngest(new_work_folder(spark, "stream")).drain(
        _replay_snapshot_files(spark, data_dir)
    )


def stream_dependency_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the dependency event table, handling late and out-of-order snapshots."""
    return DependencyEvents(new_work_folder(spark, "stream")).drain(
        _replay_snapshot_files(spark, data_dir)
    )


def stream_live_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live count of the repositories whose latest manifest declares each library."""
    return LiveUsage(new_work_folder(spark, "stream")).drain(
        _replay_snapshot_files(spark, data_dir)
    )


def stream_usage_refresh(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Refresh the last three days of the usage table as package documents arrive."""
    documents = load_table(spark, data_dir, "package_docs")
    # Documents have no arrival timestamp, so use a content hash to order the replay.
    document_stream = replay_as_stream(documents, F.hash("name", "dependencies.name"))
    return UsageRefresh(new_work_folder(spark, "stream"), DaySpan.ending(day, 3)).drain(
        document_stream
    )


def stream_crawl_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one crawl request per watched repository for each archive hour with pushes."""
    watched_repos = load_table(spark, data_dir, "crawl_requests")
    job = CrawlRequests(new_work_folder(spark, "stream"), watched_repos)
    return job.drain(_replay_archive_lines(spark, data_dir))


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activity by event-time hour and type, handling duplicate and late events."""
    return HourlyActivity(new_work_folder(spark, "stream")).drain(
        _replay_archive_lines(spark, data_dir)
    )


def stream_push_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each repository's pushes into bursts so that each burst needs only one crawl."""
    return PushBursts(new_work_folder(spark, "stream")).drain(
        _replay_archive_lines(spark, data_dir)
    )


def stream_push_landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pushes to landed snapshots to measure crawl freshness."""
    file_metadata = load_table(spark, data_dir, "snapshot_files").drop("body")
    landing_stream = replay_as_stream(
        file_metadata, to_epoch_seconds(F.col("landed_at"))
    )
    job = PushLandingLag(new_work_folder(spark, "stream"))
    return job.drain(_replay_archive_lines(spark, data_dir, "payload"), landing_stream)


def _replay_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_as_stream(
        snapshot_files(spark, data_dir), to_epoch_seconds(F.col("landed_at"))
    )


def _replay_archive_lines(
    spark: SparkSession, data_dir: str, *more_columns: str
) -> DataFrame:
    events = load_table(spark, data_dir, "activity_events").select(
        "file_name", "event_id", "event_type", "repo", "created_at", *more_columns
    )
    return replay_as_stream(events, to_epoch_seconds(archive_hour("file_name")))
