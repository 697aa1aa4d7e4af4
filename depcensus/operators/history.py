"""Derive change events, package names and point-in-time state from repository snapshots.

`snapshots` is the output of `parse_snapshots`, and `diffs` is the output of `compare_snapshots`.
"""

from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depcensus.functions.names import node_key
from depcensus.functions.versions import bump_kind, version_triple
from depcensus.operators.as_of import first_per_key, last_per_key, rows_as_of
from depcensus.operators.layout import computed_once
from depcensus.operators.skew import Groups, join_skewed
from depcensus.operators.snapshots import (
    DELETED,
    FILE_COLUMNS,
    OK,
    declared_dependencies,
    effective_versions,
    filter_by_status,
)

NEW = "new"
UPDATED = "updated"
REMOVED = "removed"

# Commits can share a timestamp, so the commit ID and file name break ties deterministically.
COMMIT_ORDER = ("commit_time", "commit_id", "file_name")

# Maps the fields that identify a history's package to the snapshot columns they come from.
_PACKAGE_NAME_COLUMNS = {
    "package": "package",
    "source": "source",
    "named_at": "commit_time",
    "commit_id": "commit_id",
}


def compare_snapshots(
    snapshots: DataFrame, *, bridge_gaps: bool = False, deleted_is_empty: bool = False
) -> DataFrame:
    """Return one compact row per file with its `snapshot_no` and `changes` from the previous file.

    A diff is `usable` if both snapshots are readable; the first snapshot needs no predecessor. By
    default, a corrupt file therefore invalidates both adjacent diffs. With `bridge_gaps` it is
    skipped instead, and with `deleted_is_empty` a deleted manifest is treated as having no
    dependencies. `naming` describes the earlier snapshot.
    """
    readable_statuses = [OK, DELETED] if deleted_is_empty else [OK]
    repo_groups = Groups.measure(snapshots, "repo")
    lag_cols = ["status", "runtime", "development", *_PACKAGE_NAME_COLUMNS.values()]
    # Misnamed files are not commits. Sort them last so they do not affect numbering or diffs.
    df = snapshots.withColumn("misnamed", F.col("commit_id").isNull())
    order_by = ["misnamed", *COMMIT_ORDER]
    is_readable = F.col("status").isin(readable_statuses)
    if not bridge_gaps:
        pairs = repo_groups.in_order(
            df, order_by, previous=lag_cols, position="snapshot_no"
        )
        has_valid_baseline = (F.col("snapshot_no") == 0) | F.col(
            "previous_status"
        ).isin(readable_statuses)
        return _diff_snapshot_pairs(
            pairs.withColumn("usable", has_valid_baseline & is_readable)
        )

    df = computed_once(
        repo_groups.in_order(df, order_by, position="snapshot_no"), "status"
    )
    pairs = repo_groups.in_order(
        df.filter(is_readable), COMMIT_ORDER, previous=lag_cols
    )
    skipped_df = df.filter(~is_readable).withColumn("usable", F.lit(False))
    return _diff_snapshot_pairs(
        pairs.withColumn("usable", F.lit(True)).unionByName(
            skipped_df, allowMissingColumns=True
        )
    )


def dependency_events(diffs: DataFrame) -> DataFrame:
    """Return one row per dependency that was added, updated or removed in a usable diff.

    Removals have the old version; all other events have the new one.
    """
    return (
        computed_once(diffs.filter("usable"), "changes")
        .select("*", F.explode("changes").alias("dependency", "change"))
        .select(
            "repo", "snapshot_no", "dependency", "change.*", "commit_time", "commit_id"
        )
    )


def package_names(diffs: DataFrame) -> DataFrame:
    """Return the package and source that each repository's entire history is attributed to.

    Both come from the earlier snapshot of its first usable diff; later renames are ignored.
    """
    return (
        diffs.groupBy("repo")
        .agg(
            F.min_by("naming", F.when(F.col("usable"), F.col("snapshot_no"))).alias(
                "naming"
            ),
            F.count("commit_id").alias("snapshots"),
            F.count_if("usable").alias("usable_pairs"),
        )
        .filter(F.col("usable_pairs") > 0)
        .select("repo", "naming.*", "snapshots", "usable_pairs")
    )


def package_events(diffs: DataFrame) -> DataFrame:
    """Return dependency events joined with their repository's `package`."""
    names = package_names(diffs).select("repo", "package")
    return join_skewed(dependency_events(diffs), names, "repo")


def package_document_rows(diffs: DataFrame) -> DataFrame:
    """Return the contents of package documents as flat rows with their repository's `package`.

    A row is either a dependency event, with its `time` and `commit`, or a repository's `claim` to
    the package name.
    """
    names = package_names(diffs)
    claim = F.struct("named_at", "commit_id", "repo", "source").alias("claim")
    return (
        join_skewed(dependency_events(diffs), names.select("repo", "package"), "repo")
        .withColumnsRenamed({"commit_time": "time", "commit_id": "commit"})
        .unionByName(names.select("package", claim), allowMissingColumns=True)
    )


def package_releases(snapshots: DataFrame) -> DataFrame:
    """Return the first commit per repository and `version`, compared with the previous release.

    Dependencies are diffed between the two releases, so changes reverted in between do not count.
    """
    lag_cols = ["version", "commit_time", "runtime", "development"]
    versioned_df = filter_by_status(snapshots, OK).select(
        "repo", "file_name", "commit_id", *lag_cols
    )
    versioned_df = computed_once(versioned_df, "version").filter(
        F.col("version").isNotNull()
    )
    repo_groups = Groups.measure(snapshots, "repo")
    releases = repo_groups.stored_if_hot(
        first_per_key(versioned_df, ["repo", "version"], COMMIT_ORDER)
    )
    release_pairs = repo_groups.in_order(
        releases, COMMIT_ORDER, previous=lag_cols, position="earlier"
    )
    parsed_versions = (
        version_triple(F.col(name)) for name in ("previous_version", "version")
    )
    event_types = F.coalesce(F.map_values(_dependency_changes()).event, F.array())

    def count_events(event: str) -> Column:
        count = F.size(F.filter("words", lambda event_type: event_type == event))
        return count.cast("bigint").alias(f"{event}_count")

    return release_pairs.withColumn("words", event_types).select(
        "repo",
        "version",
        (F.col("earlier") + 1).alias("release_no"),
        "commit_time",
        "commit_id",
        (F.col("commit_time") - F.col("previous_commit_time")).alias("gap_seconds"),
        F.when(F.col("earlier") == 0, "first")
        .otherwise(bump_kind(*parsed_versions))
        .alias("kind"),
        *map(count_events, (NEW, UPDATED, REMOVED)),
    )


def package_renames(snapshots: DataFrame) -> DataFrame:
    """Return the commits that changed the package name in a repository's manifest."""
    repo_groups = Groups.measure(snapshots, "repo")
    names = filter_by_status(snapshots, OK).select(*FILE_COLUMNS, "package")
    return (
        repo_groups.in_order(names, COMMIT_ORDER, previous=["package"])
        .filter(F.col("package") != F.col("previous_package"))
        .select(
            "repo",
            "file_name",
            "commit_time",
            F.col("previous_package").alias("old_name"),
            F.col("package").alias("new_name"),
            (node_key("previous_package") == node_key("package")).alias("same_vertex"),
        )
    )


def filter_known_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the snapshots whose dependencies are known: usable and deleted manifests."""
    return filter_by_status(snapshots, OK, DELETED).select(
        *FILE_COLUMNS, "runtime", "development"
    )


def dependencies_as_of(snapshots: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return each repository's dependencies as of 00:00 on each day, skipping corrupt files."""
    effective_df = rows_as_of(
        filter_known_snapshots(snapshots), ["repo"], COMMIT_ORDER, days
    )
    return (
        declared_dependencies(effective_df, "as_of", "repo")
        .filter("effective")
        .select(
            "as_of",
            "repo",
            "dependency",
            "version",
            "section",
            "commit_time",
            "commit_id",
        )
    )


def find_replay_mismatches(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return mismatches between replayed `events` and each repository's latest usable manifest."""
    keys = ["repo", "dependency"]
    replayed_df = (
        last_per_key(events, keys, ["snapshot_no"])
        .filter(F.col("event") != REMOVED)
        .select(*keys, F.struct("version").alias("replayed"))
    )
    latest_df = last_per_key(filter_by_status(snapshots, OK), ["repo"], COMMIT_ORDER)
    declared_df = latest_df.select(
        "repo", F.explode(effective_versions()).alias("dependency", "version")
    )
    actual_df = declared_df.select(*keys, F.struct("version").alias("actual"))
    mismatch_type = (
        F.when(F.col("replayed").isNull(), "missing")
        .when(F.col("actual").isNull(), "extra")
        .when(~F.col("replayed.version").eqNullSafe(F.col("actual.version")), "version")
    )
    return (
        replayed_df.join(actual_df, keys, "full")
        .select(
            *keys,
            mismatch_type.alias("problem"),
            F.col("replayed.version").alias("replayed_version"),
            F.col("actual.version").alias("actual_version"),
        )
        .filter(F.col("problem").isNotNull())
    )


def _diff_snapshot_pairs(pairs: DataFrame) -> DataFrame:
    """Compute the diff between each snapshot and its predecessor (`previous_*`)."""
    naming_cols = (
        F.coalesce(f"previous_{c}", c).alias(field)
        for field, c in _PACKAGE_NAME_COLUMNS.items()
    )
    return pairs.select(
        *FILE_COLUMNS,
        "status",
        "url",
        "snapshot_no",
        "usable",
        F.struct(*naming_cols).alias("naming"),
        F.when(F.col("usable"), _dependency_changes()).alias("changes"),
    )


@cache
def _dependency_changes() -> Column:
    """Map each dependency that changed since the previous snapshot to its (event, version)."""

    def get_declarations(prefix: str) -> Column:
        # The struct distinguishes a dependency with a null version from a missing dependency.
        versions = F.coalesce(effective_versions(prefix), F.create_map())
        return F.transform_values(
            versions, lambda _, version: F.struct(version.alias("version"))
        )

    def classify_change(_: Column, old: Column, new: Column) -> Column:
        event = (
            F.when(old.isNull(), NEW)
            .when(new.isNull(), REMOVED)
            .when(~old.version.eqNullSafe(new.version), UPDATED)
        )
        return F.struct(
            event.alias("event"), F.coalesce(new, old).version.alias("version")
        )

    def is_unchanged(section: str) -> Column:
        return F.map_entries(f"previous_{section}").eqNullSafe(F.map_entries(section))

    changes = F.map_zip_with(
        get_declarations("previous_"), get_declarations(""), classify_change
    )
    # Many commits leave dependencies unchanged, and an equality check is much cheaper than a diff.
    has_changes = ~(is_unchanged("runtime") & is_unchanged("development"))
    return F.when(
        has_changes, F.map_filter(changes, lambda _, change: change.event.isNotNull())
    )
