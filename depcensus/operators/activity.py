"""Analysis of the code host's hourly activity archive, including crawl freshness and coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depcensus.functions.dates import timestamp_at_hour, to_epoch_seconds
from depcensus.functions.file_names import (
    UNFINISHED_SUFFIX,
    archive_hour,
    format_archive_name,
)
from depcensus.functions.json_values import as_integer, as_string, parse_json_fields
from depcensus.operators.crawl import watched_repo_keys
from depcensus.operators.layout import computed_once
from depcensus.operators.skew import join_skewed

PUSH_EVENT = "PushEvent"


def complete_lines(activity: DataFrame) -> DataFrame:
    """Return rows from completed downloads, adding the start of the file's hour as `filed_hour`."""
    with_hour = activity.withColumn("filed_hour", archive_hour("file_name"))
    return computed_once(with_hour, "filed_hour").filter(
        F.col("filed_hour").isNotNull()
    )


def pushes(activity: DataFrame) -> DataFrame:
    """Return push events from completed downloads, adding the lowercased repo as `repo_key`."""
    push_events = activity.filter(
        (F.col("event_type") == PUSH_EVENT) & F.col("repo").isNotNull()
    )
    return complete_lines(push_events).withColumn("repo_key", F.lower("repo"))


def with_push_details(activity: DataFrame) -> DataFrame:
    """Replace `payload` with `push_ref`, `push_head` and `push_size` (null for non-push events)."""
    payload = F.when(F.col("event_type") == PUSH_EVENT, F.col("payload"))
    details = {
        "push_ref": as_string(F.col("payload.ref")),
        "push_head": as_string(F.col("payload.head")),
        "push_size": as_integer(F.col("payload.size")),
    }
    parsed = activity.withColumn(
        "payload", parse_json_fields(payload, "ref", "head", "size")
    )
    return parsed.withColumns(details).drop("payload")


def file_totals(activity: DataFrame) -> DataFrame:
    """Compute control totals for each complete archive file."""
    hour = F.col("filed_hour")
    return (
        complete_lines(activity)
        .groupBy(
            "file_name",
            hour.cast("date").alias("archive_date"),
            F.hour(hour).alias("archive_hour"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("event_id").alias("event_count"),
            F.count_distinct("repo").alias("repo_count"),
            F.count_if(F.col("created_at") < hour).alias("late_lines"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )


def missing_hours(activity: DataFrame, archive_url: str) -> DataFrame:
    """Return missing hours between the first and last complete files, with their download URLs."""
    files = activity.groupBy("file_name").agg(F.count("*").alias("lines"))
    bounds = files.agg(
        F.min(archive_hour("file_name")).alias("earliest"),
        F.max(archive_hour("file_name")).alias("latest"),
    )
    earliest = F.col("earliest")
    latest = F.col("latest")
    expected = (
        bounds.withColumn(
            "day", F.explode(F.sequence(earliest.cast("date"), latest.cast("date")))
        )
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("hour_start", timestamp_at_hour(F.col("day"), F.col("hour")))
        .filter(F.col("hour_start").between(earliest, latest))
        .select(
            "hour_start", format_archive_name(F.col("hour_start")).alias("file_name")
        )
    )
    return (
        expected.join(files, "file_name", "left_anti")
        .withColumn("unfinished_name", F.concat("file_name", F.lit(UNFINISHED_SUFFIX)))
        .join(
            files.withColumnRenamed("file_name", "unfinished_name"),
            "unfinished_name",
            "left",
        )
        .select(
            "hour_start",
            "file_name",
            F.concat(F.lit(archive_url), "file_name").alias("url"),
            F.coalesce("lines", F.lit(0)).alias("partial_lines"),
        )
    )


def stale_repos(
    requests: DataFrame, activity: DataFrame, landed_files: DataFrame
) -> DataFrame:
    """Find watched repositories with pushes since their latest landed file, if they have one."""
    last_crawl = landed_files.groupBy(F.lower("repo").alias("watch_key")).agg(
        F.max("landed_at").alias("last_landed_at")
    )
    watched = watched_repo_keys(requests).join(last_crawl, "watch_key", "left")
    push_events = pushes(activity).withColumnRenamed("repo_key", "watch_key")
    created_at = F.col("created_at")
    crawled_at = F.col("last_landed_at")
    return (
        join_skewed(push_events.filter(created_at.isNotNull()), watched, "watch_key")
        .filter(crawled_at.isNull() | (created_at > crawled_at))
        .groupBy("watch_key", "last_landed_at")
        .agg(
            F.count_distinct("event_id").alias("pushes"),
            F.min(created_at).alias("first_push_at"),
            F.max(created_at).alias("last_push_at"),
        )
    )


def top_unwatched_repos(
    requests: DataFrame, activity: DataFrame, top_k: int
) -> DataFrame:
    """Return the `top_k` repositories by push count that are not on the watch list.

    Counts are exact. Partial aggregation means each task shuffles only one row per repository.
    """
    top_repos = (
        pushes(activity)
        .groupBy("repo_key")
        .agg(F.count("*").alias("pushes"))
        .join(watched_repo_keys(requests).toDF("repo_key"), "repo_key", "left_anti")
        .orderBy(F.desc("pushes"), "repo_key")
        .limit(top_k)
    )
    ranking = F.sort_array(
        F.collect_list(F.struct(-F.col("pushes"), "repo_key", "pushes"))
    )
    return (
        top_repos.agg(ranking.alias("ranking"))
        .select(F.posexplode("ranking").alias("ahead", "repo"))
        .select((F.col("ahead") + 1).alias("place"), "repo.repo_key", "repo.pushes")
    )


def sessionize_pushes(push_events: DataFrame, gap_minutes: int) -> DataFrame:
    """Group pushes into sessions per `repo_key`, splitting on gaps longer than `gap_minutes`.

    Pushes in the same `gap_minutes` time bucket always share a session, so only buckets are
    sorted. This bounds the window partition size by the time range, even for the busiest repo.
    """
    bucketed = push_events.withColumn(
        "slot", F.floor(to_epoch_seconds(F.col("created_at")) / (gap_minutes * 60))
    )
    repo_window = Window.partitionBy("repo_key").orderBy("slot")
    gap = F.col("opened") - F.lag("closed").over(repo_window)
    is_session_start = gap.isNull() | (
        gap > F.make_dt_interval(mins=F.lit(gap_minutes))
    )
    bucket_sessions = (
        bucketed.groupBy("repo_key", "slot")
        .agg(F.min("created_at").alias("opened"), F.max("created_at").alias("closed"))
        .withColumn("start", F.when(is_session_start, F.col("opened")))
        .select("repo_key", "slot", F.max("start").over(repo_window).alias("first_at"))
    )
    return (
        join_skewed(bucketed, bucket_sessions, ["repo_key", "slot"])
        .groupBy("repo_key", "first_at")
        .agg(
            F.max("created_at").alias("last_at"),
            F.count_distinct("event_id").alias("pushes"),
        )
    )
