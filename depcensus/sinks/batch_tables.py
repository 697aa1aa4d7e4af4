"""Parquet tables with exactly-once writes for streaming micro-batches.

Tables are partitioned by hash or by day, and a batch reads and writes only the affected partitions.
It writes one folder per partition, then a commit listing the active folders of all partitions.
Readers see only committed folders, so partial writes are invisible, and replayed batches are
ignored. A partition that accumulates many folders is compacted into one.
"""

import json
import re
from collections import Counter
from collections.abc import Container, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depcensus.operators.skew import join_skewed
from depcensus.session import shuffle_partitions
from depcensus.storage import ManagedFolders, list_paths, read_marker, write_marker

# Number of buckets in a hash-partitioned table. Fixed by the table's first batch.
BUCKETS_SETTING = "spark.depcensus.streamBuckets"

# Readers have this many batches to finish before the folders they are reading can be deleted.
_RETAINED_COMMITS = 3

_WRITTEN = "written"
_CLEARED = "cleared"
_CARRIED_OVER = "carried"


def partition_by_hash(*columns: str) -> str:
    """Return a SQL expression template for hash partitioning on `columns`."""
    return f"pmod(xxhash64({', '.join(columns)}), {{buckets}})"


def partition_by_day(column: str) -> str:
    """Return a SQL expression that partitions by the epoch day of a `timestamp_ntz` column."""
    return f"unix_date(cast({column} AS date))"


@dataclass(frozen=True, order=True)
class _Commit:
    """Table state after a batch: the (batch ID, partition) of each active folder."""

    batch_id: int
    buckets: int
    folders: list[Sequence[int]] = field(default_factory=list)


class AppendTable:
    """An append-only table. Build `partition_expr` with `partition_by_hash` or `partition_by_day`.

    A table that no batch reads can be left unpartitioned, in which case it is never compacted.
    """

    def __init__(
        self,
        path: str,
        schema: str,
        partition_expr: str | None = None,
        consolidate_every: int = 32,
    ) -> None:
        self.path = path
        self._schema = schema
        self._part = partition_expr
        self._consolidate_every = consolidate_every
        self._own_folders = ManagedFolders()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed.

        Deletes folders written by this run that no retained commit references.
        """
        spark = df.sparkSession
        commits = self._commits(spark)
        last_commit = commits[-1]
        if last_commit.batch_id >= batch_id:
            return
        folder_counts = Counter(part for _, part in last_commit.folders if self._part)
        to_compact = {
            part
            for part, count in folder_counts.items()
            if count >= self._consolidate_every
        }
        if to_compact:
            df = df.unionByName(self._carried(self.read(spark, parts=to_compact), df))
        partitioned = df.withColumn("part", self._part_number(last_commit)).hint(
            "rebalance", "part"
        )
        written_parts = self._own_folders.write_parts(
            partitioned, f"{self.path}/batch_id={batch_id}", "part"
        )

        folders = [
            (batch, part)
            for batch, part in last_commit.folders
            if part not in to_compact
        ]
        commit = _Commit(
            batch_id,
            last_commit.buckets,
            folders + [(batch_id, part) for part in written_parts],
        )
        write_marker(spark, self._marker(batch_id), json.dumps(asdict(commit)))
        self._own_folders.keep_only(
            spark, self._needed([*commits, commit][-_RETAINED_COMMITS:])
        )

    def read(
        self,
        spark: SparkSession,
        *,
        before: int | None = None,
        matching: DataFrame | None = None,
        parts: Container[int] | None = None,
    ) -> DataFrame:
        """Read the latest commit, or the last one `before` the current batch.

        `matching` holds distinct key values to filter on with a semi join. Only the partitions in
        `parts` are scanned, defaulting to those of `matching` if given, or all of them otherwise.
        """
        commit = max(
            c for c in self._commits(spark) if before is None or c.batch_id < before
        )
        if parts is None and matching is not None and commit.folders:
            parts = self.parts_of(matching)
        folders = [
            (batch, part)
            for batch, part in commit.folders
            if parts is None or part in parts
        ]
        df = self._scan(spark, folders)
        if matching is not None:
            df = join_skewed(df, matching, matching.columns, "left_semi").select(
                df.columns
            )
        return self._current(df, len({batch for batch, _ in folders})).drop("batch_id")

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the partition IDs that the rows of `df` map to."""
        partition_id = self._part_number(self._commits(df.sparkSession)[-1])
        return {part for (part,) in df.select(partition_id).distinct().collect()}

    def superseded(self, spark: SparkSession) -> list[str]:
        """List unreferenced folders left by previous runs, which their owner can safely delete."""
        commits = self._commits(spark)
        paths = list_paths(spark, self._folder("*", "*"))
        folder_ids = (map(int, re.findall(r"=(-?\d+)", path)[-2:]) for path in paths)
        completed = {
            self._folder(batch, part)
            for batch, part in folder_ids
            if batch <= commits[-1].batch_id
        }
        return sorted(completed - self._needed(commits))

    def _current(self, df: DataFrame, num_batches: int) -> DataFrame:
        return df

    def _carried(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        return existing

    def _commits(self, spark: SparkSession) -> list[_Commit]:
        """Return an empty initial commit and the retained ones in order, skipping partial writes."""
        buckets = int(spark.conf.get(BUCKETS_SETTING, str(shuffle_partitions(spark))))
        commits = [_Commit(-1, buckets)]
        for batch_id in range(_RETAINED_COMMITS):
            with suppress(json.JSONDecodeError):
                commits.append(
                    _Commit(**json.loads(read_marker(spark, self._marker(batch_id))))
                )
        return sorted(commits)

    def _scan(self, spark: SparkSession, folders: Sequence[Sequence[int]]) -> DataFrame:
        reader = spark.read.schema(f"{self._schema}, batch_id bigint, part bigint")
        if not folders:
            return reader.parquet().limit(0).drop("part")
        paths = (self._folder(*folder) for folder in folders)
        return reader.option("basePath", self.path).parquet(*paths).drop("part")

    def _part_number(self, commit: _Commit) -> Column:
        return F.zeroifnull(F.expr((self._part or "0").format(buckets=commit.buckets)))

    def _needed(self, commits: Sequence[_Commit]) -> set[str]:
        return {
            self._folder(*folder) for commit in commits for folder in commit.folders
        }

    def _folder(self, batch_id: int | str, part: int | str) -> str:
        return f"{self.path}/batch_id={batch_id}/part={part}"

    def _marker(self, batch_id: int) -> str:
        return f"{self.path}/_commit_{batch_id % _RETAINED_COMMITS}"


class KeyedTable(AppendTable):
    """A merge-on-read table where a batch replaces all rows per key. `keys` determine the partition.

    A batch appends only its changes, and readers resolve each key to the latest batch containing it.
    With `few_rows_per_key`, a single scan and a window shuffle all rows for a key to one task.
    Otherwise, the keys are scanned separately and joined back, so that a hot key can be split.
    """

    def __init__(
        self,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_expr: str,
        consolidate_every: int = 32,
        *,
        few_rows_per_key: bool = False,
    ) -> None:
        super().__init__(
            path, f"{schema}, change string", partition_expr, consolidate_every
        )
        self.keys = keys
        self._few_rows_per_key = few_rows_per_key

    def replace(
        self, df: DataFrame, batch_id: int, cleared: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `df`, replacing all rows for its keys, and delete any other keys in `cleared`.

        Returns the rows of `df` as read back from storage.
        """
        spark = df.sparkSession
        changes = df.withColumn("change", F.lit(_WRITTEN))
        if cleared is not None:
            tombstones = cleared.select(*self.keys, F.lit(_CLEARED).alias("change"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.append(changes, batch_id)
        folders = [
            folder
            for folder in self._commits(spark)[-1].folders
            if folder[0] == batch_id
        ]
        upserted = self._scan(spark, folders).filter(F.col("change") == _WRITTEN)
        return upserted.drop("change", "batch_id")

    def _current(self, df: DataFrame, num_batches: int) -> DataFrame:
        columns = df.drop("change").columns
        if num_batches > 1 and self._few_rows_per_key:
            last_batch = F.max("batch_id").over(Window.partitionBy(*self.keys))
            df = df.dropna(subset=list(self.keys)).withColumn("_last_batch", last_batch)
            df = df.filter(F.col("batch_id") == F.col("_last_batch"))
        elif num_batches > 1:
            latest_batches = df.groupBy(*self.keys).agg(
                F.max("batch_id").alias("batch_id")
            )
            df = join_skewed(df, latest_batches, latest_batches.columns, "left_semi")
        return df.filter(F.col("change") != _CLEARED).select(columns)

    def _carried(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = join_skewed(
            existing, changes.select(*self.keys).distinct(), self.keys, "left_anti"
        )
        return unchanged.withColumn("change", F.lit(_CARRIED_OVER))
