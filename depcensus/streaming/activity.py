"""Streaming jobs over the activity archive, which contains duplicate and late-arriving records.

All tables are partitioned by day, and each micro-batch reads only the partitions it can affect.
"""

import math
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depcensus.functions.dates import truncate_to_hour, seconds_between
from depcensus.functions.file_names import parse_snapshot_commit
from depcensus.functions.json_values import as_string, parse_json_fields
from depcensus.functions.names import UNKNOWN, request_label
from depcensus.operators import activity
from depcensus.operators.crawl import watch_list
from depcensus.operators.layout import computed_once
from depcensus.operators.skew import join_skewed
from depcensus.sinks.batch_tables import AppendTable, KeyedTable, partition_by_day
from depcensus.storage import materialize
from depcensus.streaming.base import StreamJob


class CrawlRequests(StreamJob):
    """Maintains one crawl request per watched repository, source and archive hour with pushes."""

    def __init__(self, folder: str, requests: DataFrame) -> None:
        super().__init__(folder)
        self.watched = watch_list(requests).select("source", "watch_key").distinct()
        self.seen = AppendTable(
            f"{folder}/seen",
            "watch_key string, hour_start timestamp_ntz, event_id bigint",
            partition_by_day("hour_start"),
        )
        self.requests = KeyedTable(
            f"{folder}/requests",
            "source string, watch_key string, hour_start timestamp_ntz, "
            "label string, pushes bigint",
            ["source", "watch_key", "hour_start"],
            partition_by_day("hour_start"),
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        pushes = activity.pushes(lines).select("repo_key", "filed_hour", "event_id")
        return pushes.toDF("watch_key", "hour_start", "event_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        watched_pushes = join_skewed(batch, self.watched, "watch_key", "left_semi")
        distinct_pushes = materialize(watched_pushes.distinct())
        self.seen.append(distinct_pushes, batch_id)
        affected_keys = distinct_pushes.select("watch_key", "hour_start").distinct()
        requests = (
            self.seen.read(batch.sparkSession, matching=affected_keys)
            .groupBy(affected_keys.columns)
            .agg(F.count_distinct("event_id").alias("pushes"))
            .join(self.watched, "watch_key")
            .withColumn("label", request_label("source", "watch_key"))
        )
        self.requests.replace(requests, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.requests.read(spark)


class HourlyActivity(StreamJob):
    """Counts events by event-time hour and type: in total, and those with no on-time record."""

    def __init__(self, folder: str) -> None:
        super().__init__(folder)
        self.seen = AppendTable(
            f"{folder}/seen",
            "hour_start timestamp_ntz, event_type string, event_id bigint, punctual boolean",
            partition_by_day("hour_start"),
        )
        self.hours = KeyedTable(
            f"{folder}/hours",
            "hour_start timestamp_ntz, event_type string, event_count bigint, late_count bigint",
            ["hour_start", "event_type"],
            partition_by_day("hour_start"),
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        event_hour = truncate_to_hour(F.col("created_at"))
        return activity.complete_lines(
            lines.filter(F.col("created_at").isNotNull())
        ).select(
            event_hour.alias("hour_start"),
            F.coalesce("event_type", F.lit(UNKNOWN)).alias("event_type"),
            "event_id",
            (F.col("filed_hour") <= event_hour).alias("punctual"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.seen.append(batch, batch_id)
        keys = self.hours.keys
        counts = (
            self.seen.read(batch.sparkSession, matching=batch.select(*keys).distinct())
            .groupBy(*keys, "event_id")
            .agg(F.bool_or("punctual").alias("punctual"))
            .groupBy(*keys)
            .agg(F.count("*"), F.count_if(~F.col("punctual")))
        )
        self.hours.replace(counts.toDF(*keys, "event_count", "late_count"), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.hours.read(spark)


class PushBursts(StreamJob):
    """Sessionizes each repository's pushes into bursts, including the burst that is still open.

    A session window would delay the last burst and drop late pushes. Instead, each micro-batch
    reopens the bursts from its earliest push onwards and re-sessionizes their stored pushes.
    """

    def __init__(self, folder: str, gap_minutes: int = 30) -> None:
        super().__init__(folder, gap_minutes=gap_minutes)
        self.gap_minutes = gap_minutes
        self.pushes = AppendTable(
            f"{folder}/pushes",
            "repo_key string, created_at timestamp_ntz, event_id bigint",
            partition_by_day("created_at"),
        )
        self.bursts = KeyedTable(
            f"{folder}/bursts",
            "repo_key string, first_at timestamp_ntz, last_at timestamp_ntz, pushes bigint",
            ["repo_key", "last_at"],
            partition_by_day("last_at"),
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return (
            activity.pushes(lines).select("repo_key", "created_at", "event_id").dropna()
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.pushes.append(batch, batch_id)
        earliest_pushes = materialize(
            batch.groupBy("repo_key").agg(F.min("created_at").alias("since"))
        )
        gap = F.make_dt_interval(mins=F.lit(self.gap_minutes))
        stored_bursts = self.bursts.read(
            spark,
            before=batch_id,
            matching=earliest_pushes.select("repo_key"),
            parts=_get_epoch_day_range(earliest_pushes, F.col("since") - gap),
        )
        is_reopened = F.col("last_at") + gap >= F.col("since")
        reopened_bursts = materialize(
            join_skewed(stored_bursts, earliest_pushes, "repo_key").filter(is_reopened)
        )
        start_times = (
            earliest_pushes.union(reopened_bursts.select("repo_key", "first_at"))
            .groupBy("repo_key")
            .agg(F.min("since").alias("since"))
        )
        recent_pushes = self.pushes.read(
            spark, parts=_get_epoch_day_range(start_times, F.col("since"))
        )
        affected_pushes = materialize(
            join_skewed(recent_pushes, start_times, "repo_key").filter(
                F.col("created_at") >= F.col("since")
            )
        )
        updated_bursts = activity.sessionize_pushes(affected_pushes, self.gap_minutes)
        self.bursts.replace(updated_bursts, batch_id, cleared=reopened_bursts)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.bursts.read(spark)


class PushLandingLag(StreamJob):
    """Joins pushes to the landed snapshots of their head commits, regardless of arrival order.

    Both sides are stored, and each micro-batch joins its new rows to the other side. Unlike a
    stream-stream join, these batch joins can split the skewed keys of frequently pushed commits.
    """

    def __init__(self, folder: str, within_hours: int = 48) -> None:
        super().__init__(folder, within_hours=within_hours)
        self.within_hours = within_hours
        self.arrivals = AppendTable(
            f"{folder}/arrivals",
            "repo_key string, commit_id string, happened_at timestamp_ntz, event_id bigint, "
            "repo string, file_name string",
            partition_by_day("happened_at"),
        )
        self.matches = KeyedTable(
            f"{folder}/matches",
            "event_id bigint, repo string, file_name string, pushed_at timestamp_ntz, "
            "landed_at timestamp_ntz",
            ["event_id", "repo", "file_name", "landed_at"],
            partition_by_day("landed_at"),
        )

    def prepare(self, lines: DataFrame, files: DataFrame) -> DataFrame:
        payload = parse_json_fields(F.col("payload"), "head")
        pushes = activity.pushes(lines.withColumn("head", payload["head"])).select(
            "repo_key",
            as_string(F.col("head")).alias("commit_id"),
            "event_id",
            F.col("created_at").alias("happened_at"),
        )
        landed_files = files.select(
            F.lower("repo").alias("repo_key"),
            parse_snapshot_commit("file_name").alias("commit_id"),
            "repo",
            "file_name",
            F.col("landed_at").alias("happened_at"),
        )
        arrivals = computed_once(
            pushes.unionByName(landed_files, allowMissingColumns=True), "commit_id"
        )
        return arrivals.dropna(subset=["commit_id", "happened_at"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keys = list(self.matches.keys)
        self.arrivals.append(batch, batch_id)
        window_days = math.ceil(self.within_hours / 24)
        days = {
            day + n
            for day in self.arrivals.parts_of(batch)
            for n in range(-window_days, window_days + 1)
        }
        stored_arrivals = self.arrivals.read(spark, parts=days)
        batch_matches = materialize(
            self._match(batch, stored_arrivals)
            .union(self._match(stored_arrivals, batch))
            .groupBy(*keys)
            .agg(F.min("pushed_at").alias("pushed_at"))
        )
        stored_matches = self.matches.read(
            spark, before=batch_id, matching=batch_matches.select(*keys)
        )
        upserts = batch_matches.join(
            stored_matches.withColumnRenamed("pushed_at", "stored_at"), keys, "left"
        ).filter(
            F.col("stored_at").isNull() | (F.col("pushed_at") < F.col("stored_at"))
        )
        self.matches.replace(upserts.drop("stored_at"), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        lag = seconds_between(F.col("pushed_at"), F.col("landed_at"))
        return self.matches.read(spark).withColumn("lag_seconds", lag).drop("landed_at")

    def _match(self, push_side: DataFrame, file_side: DataFrame) -> DataFrame:
        join_keys = ["repo_key", "commit_id"]
        event_time = F.col("happened_at")
        pushes = push_side.select(
            *join_keys, "event_id", event_time.alias("pushed_at")
        ).dropna()
        landed_files = file_side.select(
            *join_keys, "repo", "file_name", event_time.alias("landed_at")
        ).dropna()
        deadline = F.col("pushed_at") + F.make_dt_interval(
            hours=F.lit(self.within_hours)
        )
        is_within_window = F.col("landed_at").between(F.col("pushed_at"), deadline)
        return join_skewed(pushes, landed_files, join_keys).filter(is_within_window)


def _get_epoch_day_range(df: DataFrame, timestamp: Column) -> range:
    """Return an open-ended range of epoch days from the earliest `timestamp`; empty if none."""
    first_day = df.agg(F.unix_date(F.min(timestamp).cast("date"))).first()[0]
    return range(0) if first_day is None else range(first_day, sys.maxsize)
