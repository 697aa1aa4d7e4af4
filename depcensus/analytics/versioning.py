"""Reports on declared version ranges and version upgrades."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depcensus.functions import versions
from depcensus.functions.dates import epoch_seconds_to_date, midnight_epoch_seconds
from depcensus.functions.names import node_key
from depcensus.operators.history import REMOVED, UPDATED
from depcensus.operators.intervals import (
    active_events_as_of,
    holds,
    ordered_histories,
    valid_on,
)
from depcensus.operators.skew import Groups, join_skewed
from depcensus.storage import materialize


def version_share(events: DataFrame, day: date) -> DataFrame:
    """Count each library's usage on `day` by declared range, with the range's share and rank."""
    counts = materialize(
        active_events_as_of(events, [day])
        .groupBy(
            node_key("dependency").alias("library"),
            F.coalesce(F.trim("version"), F.lit("")).alias("version"),
        )
        .agg(F.count("*").alias("edge_count"))
    )
    ranked = Groups.measure(counts, "library").in_order(
        counts.withColumn("rarity", -F.col("edge_count")),
        ["rarity", "version"],
        position="ahead",
    )
    totals = counts.groupBy("library").agg(F.sum("edge_count").alias("total"))
    return join_skewed(ranked, totals, "library").select(
        *counts.columns,
        (F.col("edge_count") / F.col("total")).alias("share"),
        (F.col("ahead") + 1).cast("int").alias("place"),
    )


def count_range_styles(events: DataFrame) -> DataFrame:
    """Count declarations of each version range style per year."""
    yearly_total = F.sum("event_count").over(Window.partitionBy("event_year"))
    return (
        events.filter(holds())
        .distinct()
        .groupBy(
            F.year(epoch_seconds_to_date(F.col("time"))).alias("event_year"),
            versions.spec_style(F.col("version")).alias("style"),
        )
        .agg(F.count("*").alias("event_count"))
        .withColumn("share", F.col("event_count") / yearly_total)
    )


def count_bump_kinds(events: DataFrame) -> DataFrame:
    """Count each library's updates by bump kind, such as major, minor or patch."""
    old, new = (
        versions.version_triple(F.col(name)) for name in ("previous_version", "version")
    )
    return (
        ordered_histories(events)
        .filter((F.col("event") == UPDATED) & (F.col("previous_event") != REMOVED))
        .withColumns({"old": old, "new": new})
        .groupBy(
            node_key("dependency").alias("library"),
            versions.bump_kind(F.col("old"), F.col("new")).alias("kind"),
        )
        .agg(
            F.count("*").alias("change_count"),
            F.count_distinct(node_key("package")).alias("package_count"),
        )
    )


def upgrade_lag(events: DataFrame) -> DataFrame:
    """Compute adoption lag behind the first adopter of each release line (library, major, minor).

    The median and 90th percentile are exact and are computed without collecting a line's lags.
    """
    release_keys = ["library", "major", "minor"]
    adoptions = materialize(
        _with_version_triple(events.filter(holds()))
        .groupBy(
            "library", "triple.major", "triple.minor", node_key("package").alias("user")
        )
        .agg(F.min("time").alias("arrival"))
    )
    release_lines = adoptions.groupBy(*release_keys).agg(
        F.min("arrival").alias("first_seen"), F.count("*").alias("package_count")
    )
    ranked = Groups.measure(adoptions, *release_keys).in_order(
        adoptions, ["arrival", "user"], position="position"
    )

    def lag_percentile(percent: int) -> Column:
        is_target_rank = F.col("position") + 1 == F.ceil(
            F.col("package_count") * percent / 100
        )
        return F.max(F.when(is_target_rank, F.col("arrival") - F.col("first_seen")))

    return (
        join_skewed(
            ranked, release_lines.filter(F.col("package_count") >= 2), release_keys
        )
        .groupBy(*release_lines.columns)
        .agg(
            lag_percentile(50).alias("median_lag"), lag_percentile(90).alias("p90_lag")
        )
    )


def find_outdated_dependencies(intervals: DataFrame, day: date) -> DataFrame:
    """Find dependencies active on `day` whose range excludes the latest version seen by then."""
    history = materialize(
        _with_version_triple(
            intervals.filter(F.col("valid_from") <= midnight_epoch_seconds(day))
        )
    )
    latest_versions = history.groupBy("library").agg(F.max("triple").alias("newest"))
    return (
        join_skewed(history.filter(valid_on(day)), latest_versions, "library")
        .filter(
            ~versions.range_accepts(F.col("version"), F.col("triple"), F.col("newest"))
        )
        .select(
            "package",
            "dependency",
            "version",
            versions.format_triple(F.col("newest")).alias("newest"),
            versions.first_difference(F.col("triple"), F.col("newest")).alias("behind"),
        )
    )


def _with_version_triple(df: DataFrame) -> DataFrame:
    """Filter to plain versions and add the parsed `triple` and the dependency key as `library`."""
    return df.filter(versions.is_plain(F.col("version"))).withColumns(
        {
            "library": node_key("dependency"),
            "triple": versions.version_triple(F.col("version")),
        }
    )
