"""Queries that compute, store and report on daily usage."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from depcensus.analytics import trends
from depcensus.functions.dates import DaySpan
from depcensus.operators import usage
from depcensus.operators.vertices import package_vertices
from depcensus.plans import ingest, publish
from depcensus.queries import inputs
from depcensus.queries.inputs import REPORT_DAY
from depcensus.sinks.usage_table import UsageTable
from depcensus.sources.package_files import filter_files_by_pattern
from depcensus.sources.tables import load_table
from depcensus.storage import new_work_folder

WHOLE_HISTORY = DaySpan(date(2012, 1, 1), REPORT_DAY)


def ingest_usage(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Store each package's daily dependent count for the last 30 days."""
    table = UsageTable.working_copy(spark)
    ingest.ingest(inputs.package_docs(spark, data_dir), table, day)
    return table.read()


def ingest_package_files(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Ingest the last three days of usage from document files, using the pair rule."""
    table = UsageTable.working_copy(spark)
    files = filter_files_by_pattern(load_table(spark, data_dir, "package_files"))
    ingest.ingest_files(files, new_work_folder(spark, "ingest"), table, day)
    return table.read()


def backfill_usage(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Backfill a copy of the stored usage table with the 30 days before its earliest date."""
    table = _copy_stored_usage(spark, data_dir)
    ingest.backfill(inputs.package_docs(spark, data_dir), table, default_start=day)
    return table.read()


def snapshots_to_usage(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Run the end-to-end pipeline, from raw commit snapshots to 30 days of usage."""
    table = UsageTable.working_copy(spark, dependents=True)
    files = load_table(spark, data_dir, "snapshot_files")
    ingest.run_chain(files, new_work_folder(spark, "chain"), table, day)
    return table.read()


def backup_usage_table(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Test recovery: back up, drop and restore a copy of the table, then return its totals."""
    table = _copy_stored_usage(spark, data_dir)
    run_date = day + timedelta(days=1)
    return publish.rebuild_from_backup(table, new_work_folder(spark, "dumps"), run_date)


def usage_full_history(
    spark: SparkSession, data_dir: str, span: DaySpan = WHOLE_HISTORY
) -> DataFrame:
    """Return each package's run-length encoded daily usage, by default over the full history."""
    documents = inputs.package_docs(spark, data_dir)
    return usage.usage_runs(
        package_vertices(documents), ingest.graph_edges(documents), span
    )


def usage_rule_comparison(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Compare each package's usage under the pair rule and the interval rule."""
    return usage.compare_rules(inputs.package_docs(spark, data_dir), day)


def usage_table_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the stored time series left by interrupted runs."""
    return trends.find_series_gaps(inputs.stored_usage(spark, data_dir))


def top_used_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's twenty most used packages."""
    return trends.rank_top_packages(inputs.stored_usage(spark, data_dir))


def trending_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the packages whose usage rose and fell fastest in the last four weeks."""
    return trends.find_trending_packages(inputs.stored_usage(spark, data_dir))


def usage_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll daily usage up to weeks, for charts over long spans."""
    return trends.aggregate_weekly_usage(inputs.stored_usage(spark, data_dir))


def usage_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily anomalies relative to recent usage, which indicate bad runs or sudden adoption."""
    return trends.detect_usage_anomalies(inputs.stored_usage(spark, data_dir))


def _copy_stored_usage(spark: SparkSession, data_dir: str) -> UsageTable:
    table = UsageTable.working_copy(spark)
    table.replace_days(inputs.stored_usage(spark, data_dir))
    return table
