"""Queries on package documents and their events."""

from pyspark.sql import DataFrame, SparkSession

from depcensus.operators import documents, intervals
from depcensus.plans.ingest import load_package_files
from depcensus.queries import inputs
from depcensus.sources.package_files import filter_files_by_pattern
from depcensus.sources.tables import load_table
from depcensus.storage import new_work_folder


def read_package_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten document files of any layout into events, and quarantine unparseable files."""
    files = filter_files_by_pattern(load_table(spark, data_dir, "package_files"))
    package_docs = load_package_files(files, new_work_folder(spark, "files"))
    return documents.flatten_documents(package_docs, "file_path", "doc_no")


def merge_package_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the documents of each package name into one sorted document."""
    return documents.merge_documents(inputs.package_docs(spark, data_dir))


def package_doc_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the documents: dependencies per package and events per dependency."""
    return documents.document_stats(inputs.package_docs(spark, data_dir))


def dependency_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List when each package depended on each library, and at which version."""
    return intervals.dependency_intervals(inputs.events(spark, data_dir))


def dependency_ranges_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """List validity ranges using the pairwise rule, to reproduce results computed with it."""
    return intervals.pairwise_ranges(inputs.package_docs(spark, data_dir))


def event_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag events that are invalid transitions from the previous event."""
    return intervals.sequence_problems(inputs.events(spark, data_dir))
