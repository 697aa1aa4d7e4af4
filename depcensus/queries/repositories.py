"""Queries on the commit history of repositories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from depcensus.analytics import repositories
from depcensus.operators import healing, history, snapshots
from depcensus.plans.normalise import normalise
from depcensus.queries import inputs
from depcensus.queries.inputs import REPORT_DAY
from depcensus.sources.tables import load_table
from depcensus.storage import materialize, new_work_folder


def normalise_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one dependency-history document per package from the snapshots, and read them back."""
    files = load_table(spark, data_dir, "snapshot_files")
    return normalise(files, new_work_folder(spark, "documents")).documents


def dependency_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each commit's additions, updates and removals, without diffing across invalid files."""
    compared = history.compare_snapshots(inputs.parsed_snapshots(spark, data_dir))
    return history.dependency_events(compared)


def dependency_events_bridged(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dependency events, skipping invalid files and treating deleted manifests as empty."""
    parsed = inputs.parsed_snapshots(spark, data_dir)
    compared = history.compare_snapshots(
        parsed, bridge_gaps=True, deleted_is_empty=True
    )
    return history.dependency_events(compared)


def dependency_events_healed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dependency events after repairing manifests, skipping any that cannot be repaired."""
    repaired = healing.repair_manifests(inputs.snapshot_files(spark, data_dir))
    parsed = materialize(snapshots.parse_snapshots(repaired))
    compared = history.compare_snapshots(
        parsed, bridge_gaps=True, deleted_is_empty=True
    )
    return history.dependency_events(compared)


def event_replay_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile replayed events with the latest manifest to show the impact of invalid files."""
    parsed = materialize(inputs.parsed_snapshots(spark, data_dir))
    events = history.dependency_events(history.compare_snapshots(parsed))
    return history.find_replay_mismatches(events, parsed)


def repo_package_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each repository to the package name and source that its history is stored under."""
    compared = history.compare_snapshots(inputs.parsed_snapshots(spark, data_dir))
    return history.package_names(compared)


def package_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """List package rename commits, which are hidden when history is keyed by the original name."""
    return history.package_renames(inputs.parsed_snapshots(spark, data_dir))


def package_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each repository's releases with their version bump type and changes."""
    files = inputs.snapshot_files(spark, data_dir)
    return history.package_releases(snapshots.parse_snapshots(files, with_version=True))


def dependencies_as_of(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Rebuild each repository's dependencies as of `day` and 1 January of the last four years."""
    parsed = inputs.parsed_snapshots(spark, data_dir)
    return history.dependencies_as_of(parsed, inputs.yearly_report_days(day, 4))


def runtime_dev_usage(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count each library's current runtime and development dependents."""
    current_deps = history.dependencies_as_of(
        inputs.parsed_snapshots(spark, data_dir), [day]
    )
    return repositories.count_runtime_and_dev_usage(current_deps)


def star_weighted_usage(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Weight each library's usage by the stars of its dependent repositories, excluding forks."""
    current_deps = history.dependencies_as_of(
        inputs.parsed_snapshots(spark, data_dir), [day]
    )
    return repositories.star_weighted_usage(
        current_deps, load_table(spark, data_dir, "repo_files")
    )


def dependency_changes_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dependency changes per commit author to identify who maintains dependencies."""
    listings = load_table(spark, data_dir, "commit_listings")
    return repositories.count_changes_by_author(
        dependency_events(spark, data_dir), listings
    )


def fork_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories that share commits so that forks can be deduplicated in usage counts."""
    return repositories.fork_families(load_table(spark, data_dir, "snapshot_files"))
