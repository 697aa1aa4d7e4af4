"""Streaming jobs over snapshot files, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depcensus.functions.names import node_key
from depcensus.operators import history, snapshots
from depcensus.operators.as_of import last_per_key
from depcensus.sinks.batch_tables import AppendTable, KeyedTable, partition_by_hash
from depcensus.storage import materialize
from depcensus.streaming.base import StreamJob

_FILE_SCHEMA = "repo string, file_name string, commit_time bigint, commit_id string"
_DEPENDENCIES_SCHEMA = "runtime map<string,string>, development map<string,string>"
_DEPENDENCY_ARRAY_TYPE = "array<struct<name:string,version:string>>"


class SnapshotIngest(StreamJob):
    """Appends every landed file exactly once to either the manifest or the quarantine table."""

    def __init__(self, folder: str) -> None:
        super().__init__(folder)
        self.manifests = AppendTable(
            f"{folder}/manifests",
            f"{_FILE_SCHEMA}, landed_at timestamp_ntz, manifest_name string, dependencies {_DEPENDENCY_ARRAY_TYPE}",
        )
        self.quarantine = AppendTable(
            f"{folder}/quarantine",
            "repo string, file_name string, status string, url string",
        )

    def prepare(self, files: DataFrame) -> DataFrame:
        return snapshots.parse_snapshots(files)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        dependencies = F.map_entries(snapshots.effective_versions()).cast(
            _DEPENDENCY_ARRAY_TYPE
        )
        manifests = batch.filter(F.col("status") == snapshots.OK).select(
            *snapshots.FILE_COLUMNS,
            "landed_at",
            F.col("package").alias("manifest_name"),
            F.sort_array(dependencies).alias("dependencies"),
        )
        self.manifests.append(manifests, batch_id)
        self.quarantine.append(snapshots.invalid_snapshots(batch), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.manifests.read(spark)


class DependencyEvents(StreamJob):
    """Maintains the dependency events for all files processed so far.

    A late file can change earlier and later events, and even the package name. Events are
    therefore recomputed for every repository in a batch, using the batch's snapshots and the
    parsed snapshots stored by earlier batches.
    """

    def __init__(self, folder: str) -> None:
        super().__init__(folder)
        self.snapshots = AppendTable(
            f"{folder}/snapshots",
            f"{_FILE_SCHEMA}, status string, url string, package string, source string, {_DEPENDENCIES_SCHEMA}",
            partition_by_hash("repo"),
        )
        self.events = KeyedTable(
            f"{folder}/events",
            "repo string, snapshot_no bigint, dependency string, event string, version string, "
            "commit_time bigint, commit_id string, package string",
            ["repo"],
            partition_by_hash("repo"),
        )

    def prepare(self, files: DataFrame) -> DataFrame:
        return snapshots.parse_snapshots(files).drop("landed_at")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.snapshots.append(batch, batch_id)
        affected_repos = batch.select("repo").distinct()
        stored_snapshots = self.snapshots.read(
            batch.sparkSession, before=batch_id, matching=affected_repos
        )
        all_snapshots = stored_snapshots.unionByName(
            batch.filter(F.col("repo").isNotNull())
        )
        usable_snapshots = (
            history.compare_snapshots(all_snapshots)
            .filter("usable")
            .drop("file_name", "status", "url")
        )
        events = history.package_events(materialize(usable_snapshots))
        self.events.replace(events, batch_id, cleared=affected_repos)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.events.read(spark)


class LiveUsage(StreamJob):
    """Maintains, per library, the number of repositories whose latest manifest declares it.

    Each batch updates only the counts of libraries that its repositories added or removed.
    """

    def __init__(self, folder: str) -> None:
        super().__init__(folder)
        self.newest = KeyedTable(
            f"{folder}/newest",
            f"{_FILE_SCHEMA}, libraries array<string>",
            ["repo"],
            partition_by_hash("repo"),
            few_rows_per_key=True,
        )
        self.counts = KeyedTable(
            f"{folder}/counts",
            "library string, repo_count bigint",
            ["library"],
            partition_by_hash("library"),
            few_rows_per_key=True,
        )

    def prepare(self, files: DataFrame) -> DataFrame:
        dependency_names = F.concat(F.map_keys("runtime"), F.map_keys("development"))
        libraries = F.array_distinct(F.transform(dependency_names, node_key))
        known_snapshots = history.filter_known_snapshots(
            snapshots.parse_snapshots(files)
        )
        return known_snapshots.select(
            *snapshots.FILE_COLUMNS, libraries.alias("libraries")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        affected_repos = batch.select("repo").distinct()
        previous_manifests = materialize(
            self.newest.read(spark, before=batch_id, matching=affected_repos)
        )
        latest_manifests = last_per_key(
            previous_manifests.unionByName(batch), ["repo"], history.COMMIT_ORDER
        )
        current_manifests = self.newest.replace(latest_manifests, batch_id)

        deltas = materialize(
            _merge_counts(
                _get_usage_deltas(current_manifests, 1),
                _get_usage_deltas(previous_manifests, -1),
            )
        )
        affected_libraries = deltas.select("library")
        counts = _merge_counts(
            self.counts.read(spark, before=batch_id, matching=affected_libraries),
            deltas,
        )
        # Only a negative delta can reduce a count to zero, which drops it from `counts`.
        self.counts.replace(
            counts, batch_id, cleared=deltas.filter(F.col("repo_count") < 0)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.counts.read(spark)


def _get_usage_deltas(manifests: DataFrame, sign: int) -> DataFrame:
    return manifests.select(F.explode("libraries"), F.lit(sign)).toDF(
        "library", "repo_count"
    )


def _merge_counts(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    return (
        counts.unionByName(deltas)
        .groupBy("library")
        .agg(F.sum("repo_count").alias("repo_count"))
        .filter(F.col("repo_count") != 0)
    )
