"""Shared inputs and the default report date for the named queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from depcensus.operators.intervals import usable_events
from depcensus.operators.layout import repartition_small_scan
from depcensus.operators.snapshots import parse_snapshots
from depcensus.operators.vertices import links_on
from depcensus.sources.tables import load_table
from depcensus.storage import materialize

# The last complete day of the crawled history. Date-dependent queries take it as `day`.
REPORT_DAY = date(2016, 6, 30)


def yearly_report_days(day: date, years: int) -> list[date]:
    """Return 1 January of the last `years` years up to `day`, plus `day` itself."""
    return sorted({date(day.year - offset, 1, 1) for offset in range(years)} | {day})


def snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw snapshot files, partitioned so that parsing uses all cores."""
    return repartition_small_scan(load_table(spark, data_dir, "snapshot_files"))


def parsed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed snapshots with their status, name and dependencies."""
    return parse_snapshots(snapshot_files(spark, data_dir))


def package_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the package documents."""
    return load_table(spark, data_dir, "package_docs")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the valid events from the package documents."""
    return usable_events(package_docs(spark, data_dir))


def links(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    """Return the links as of `day`, materialized because every consumer reads them repeatedly."""
    return materialize(links_on(events(spark, data_dir), day))


def stored_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the usage table written by previous runs."""
    return load_table(spark, data_dir, "stored_usage")
