"""Stage one: normalise landed snapshots into one dependency-history document per package."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depcensus.functions.file_names import MANIFEST_PATH
from depcensus.operators import documents, healing, history, snapshots
from depcensus.operators.layout import repartition_small_scan
from depcensus.sinks.files import write_documents, write_quarantine, write_table
from depcensus.storage import materialize, materialize_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NormalisationResult:
    """The outputs of a normalisation run. `filed` holds the document contents as flat rows."""

    documents: DataFrame
    filed: DataFrame
    quarantine: DataFrame
    repositories: int


def normalise(
    files: DataFrame,
    output_dir: str | None = None,
    *,
    bridge_gaps: bool = False,
    deleted_is_empty: bool = False,
    store_filed: bool = False,
) -> NormalisationResult:
    """Build the package documents, and write them and the quarantine if `output_dir` is given.

    The raw files are read and parsed once. Later steps use a much smaller table of per-commit
    changes. Callers that read the result's `filed` should set `store_filed`, which materializes
    those rows to avoid recomputing them.
    """
    parsed = snapshots.parse_snapshots(repartition_small_scan(files))
    diffs, metrics = materialize_with_metrics(
        history.compare_snapshots(
            materialize(parsed) if bridge_gaps else parsed,
            bridge_gaps=bridge_gaps,
            deleted_is_empty=deleted_is_empty,
        ),
        repositories=F.count_if(F.col("snapshot_no") == 0),
    )
    document_rows = history.package_document_rows(diffs)
    document_rows = materialize(document_rows) if store_filed else document_rows
    package_docs = documents.build_documents(document_rows)
    quarantine = snapshots.invalid_snapshots(diffs)
    if output_dir:
        quarantine = write_quarantine(quarantine, output_dir)
        package_docs = write_documents(package_docs, output_dir)
    log.info("read the snapshots of %d repositories", metrics["repositories"])
    return NormalisationResult(
        package_docs, document_rows, quarantine, metrics["repositories"]
    )


def normalise_tree(files: DataFrame, output_dir: str) -> DataFrame:
    """Run `normalise` on (path, body) rows at any depth below `owner/name`.

    Each directory's manifest is a separate package with its own history. All events are written
    to `<output_dir>/events` and returned. Quarantined files are identified by path.
    """
    path_parts = F.split("path", "/")
    snapshot_files = files.select(
        F.array_join(F.slice(path_parts, 1, F.size(path_parts) - 1), "/").alias("repo"),
        F.element_at(path_parts, -1).alias("file_name"),
        "body",
        F.lit(None).cast("timestamp_ntz").alias("landed_at"),
    )
    result = normalise(snapshot_files, store_filed=True)
    path = F.concat_ws("/", "repo", "file_name").alias("path")
    write_quarantine(result.quarantine.select(path, "status", "url"), output_dir)
    write_documents(result.documents, output_dir)
    subdirectory = F.get(F.split("repo", "/", 3), 2)
    events = result.filed.filter(F.col("event").isNotNull()).select(
        F.substring_index("repo", "/", 2).alias("repo"),
        F.concat_ws("/", subdirectory, F.lit(MANIFEST_PATH)).alias("manifest_path"),
        *("package", "snapshot_no", "dependency", "event", "version"),
        F.col("time").alias("commit_time"),
        F.col("commit").alias("commit_id"),
    )
    return write_table(events, output_dir, "events")


def validate(files: DataFrame, output_dir: str) -> DataFrame:
    """Write every file's status to `<output_dir>/statuses`, and quarantine the invalid files."""
    statuses = write_table(
        snapshots.validate_snapshots(repartition_small_scan(files)),
        output_dir,
        "statuses",
    )
    write_quarantine(snapshots.invalid_snapshots(statuses), output_dir)
    return statuses


def heal(files: DataFrame, output_dir: str) -> DataFrame:
    """Write repaired snapshots to `<output_dir>/healed.parquet`; quarantine unrepairable files.

    Returns the repair outcome of each file.
    """
    is_repaired = F.col("outcome") == healing.HEALED
    results = materialize(
        healing.repair_manifests(repartition_small_scan(files)).withColumn(
            "body", F.when(is_repaired, F.col("body"))
        )
    )
    repaired = results.filter(is_repaired).select(
        "repo", "file_name", "body", "landed_at"
    )
    write_table(repaired, output_dir, "healed.parquet")
    unrepairable = results.filter(F.col("outcome") == healing.BEYOND_REPAIR)
    write_quarantine(unrepairable.select("repo", "file_name", "status"), output_dir)
    return results.drop("body", "landed_at")
