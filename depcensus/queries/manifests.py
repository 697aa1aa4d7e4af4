"""Queries on individual snapshot files."""

from pyspark.sql import DataFrame, SparkSession

from depcensus.operators import snapshots
from depcensus.plans import normalise
from depcensus.queries import inputs
from depcensus.sources.tables import load_table
from depcensus.storage import new_work_folder


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot file's validation status and quarantine invalid files."""
    files = load_table(spark, data_dir, "snapshot_files")
    return normalise.validate(files, new_work_folder(spark, "validation"))


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each readable manifest to text alongside its envelope fields, for ad hoc queries."""
    return snapshots.decode_envelopes(inputs.snapshot_files(spark, data_dir))


def encode_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode each valid manifest so that envelopes can be republished in a uniform format."""
    return snapshots.encode_manifests(inputs.snapshot_files(spark, data_dir))


def heal_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write repaired copies of malformed manifests and report the outcome for every file."""
    files = load_table(spark, data_dir, "snapshot_files")
    return normalise.heal(files, new_work_folder(spark, "healing"))


def declared_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each manifest's runtime and dev dependencies, flagging which entry takes precedence."""
    parsed = inputs.parsed_snapshots(spark, data_dir)
    return snapshots.declared_dependencies(parsed, "repo", "file_name")


def manifest_dependency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each manifest's dependencies per section, and those declared in both sections."""
    return snapshots.dependency_counts(inputs.parsed_snapshots(spark, data_dir))
