"""Queries that plan a crawl and land its results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depcensus.operators import activity, crawl, snapshots
from depcensus.plans import landing
from depcensus.queries import inputs
from depcensus.sinks.manifest_store import ManifestStore
from depcensus.sources.tables import load_table, load_tables
from depcensus.storage import new_work_folder

ARCHIVE_URL = "http://archive.example/"


def plan_crawl_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cleaned requests from the watch list, each with its ETag for a conditional fetch."""
    requests, repo_files = load_tables(spark, data_dir, "crawl_requests", "repo_files")
    return landing.plan_crawl(requests, repo_files, new_work_folder(spark, "requests"))


def pending_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the commits whose manifest has not landed yet, with their target file names."""
    return crawl.pending_commits(
        *load_tables(spark, data_dir, "commit_listings", "snapshot_files")
    )


def land_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append fetched manifests to a copy of the landing zone, and return each file's checksum."""
    tables = load_tables(
        spark, data_dir, "commit_listings", "content_responses", "snapshot_files"
    )
    return landing.land_snapshots(*tables, new_work_folder(spark, "landing")).select(
        "repo",
        "file_name",
        "outcome",
        "response_id",
        F.octet_length("body").cast("bigint").alias("body_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
    )


def compact_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed files into a store that deduplicates manifests, and list its files."""
    store = ManifestStore(spark, new_work_folder(spark, "store"))
    store.add(load_table(spark, data_dir, "snapshot_files"))
    return store.files()


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how complete each repository's history is, to help decide what to refetch."""
    statuses = snapshots.validate_snapshots(inputs.snapshot_files(spark, data_dir))
    return crawl.coverage(statuses, pending_commits(spark, data_dir))


def refresh_repo_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched repository metadata into a copy of the files, skipping unchanged records."""
    repo_files, responses = load_tables(spark, data_dir, "repo_files", "repo_responses")
    return landing.refresh_metadata(
        repo_files, responses, new_work_folder(spark, "metadata")
    )


def land_activity_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the complete hourly downloads, and return hourly totals read from the archive."""
    downloads = load_table(spark, data_dir, "activity_events")
    return landing.publish_archive(downloads, new_work_folder(spark, "archive"))


def missing_archive_hours(
    spark: SparkSession, data_dir: str, url: str = ARCHIVE_URL
) -> DataFrame:
    """List the hours missing from the archive, with their download URLs."""
    return activity.missing_hours(load_table(spark, data_dir, "activity_events"), url)


def stale_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the watched repositories that were pushed to since their last crawl."""
    requests, events, files, metadata = load_tables(
        spark,
        data_dir,
        "crawl_requests",
        "activity_events",
        "snapshot_files",
        "repo_files",
    )
    landed = files.unionByName(metadata, allowMissingColumns=True)
    return activity.stale_repos(requests, events, landed)


def approx_busiest_repos(
    spark: SparkSession, data_dir: str, places: int = 50
) -> DataFrame:
    """List the unwatched repositories with the most pushes, as candidates for the watch list."""
    requests, events = load_tables(spark, data_dir, "crawl_requests", "activity_events")
    return activity.top_unwatched_repos(requests, events, places)
