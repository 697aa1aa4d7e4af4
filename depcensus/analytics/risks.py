"""Dependency risk reports: conflicting version ranges and dormant libraries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depcensus.functions import versions
from depcensus.functions.dates import SECONDS_PER_DAY, midnight_epoch_seconds
from depcensus.functions.names import node_key
from depcensus.graph.cycles import contract_cycles
from depcensus.graph.trees import find_divergent_requirements
from depcensus.operators.intervals import (
    dependency_intervals,
    active_events_as_of,
    valid_on,
)
from depcensus.operators.layout import computed_once
from depcensus.operators.skew import join_skewed
from depcensus.operators.vertices import ENDPOINT_KEYS, with_endpoint_keys
from depcensus.storage import materialize


def version_conflicts(events: DataFrame, day: date) -> DataFrame:
    """Find libraries that a package's dependency tree requires in more than one version.

    Only libraries with a range conflict somewhere in the graph are traversed, and all members of a
    strongly connected component share one tree. Only distinct ranges are collected per tree and
    library.
    """
    active_deps = with_endpoint_keys(active_events_as_of(events, [day])).filter(
        "src_key != dst_key"
    )
    active_deps = materialize(active_deps.select(*ENDPOINT_KEYS, "version"))
    edges = materialize(active_deps.select(*ENDPOINT_KEYS).distinct())
    members, component_edges = contract_cycles(edges)
    packages = members.select(F.col("node_key").alias("package"), "unit")

    requirements = active_deps.filter(versions.is_plain(F.col("version"))).select(
        F.col("src_key").alias("package"),
        F.col("dst_key").alias("library"),
        versions.range_bounds(F.col("version")).alias("range"),
    )
    has_conflict = F.max("range.least") >= F.min("range.beyond")
    conflicts = (
        requirements.groupBy("library")
        .agg(has_conflict.alias("disputed"))
        .filter("disputed")
    )
    first_row_requirers = F.when(F.col("place") == 0, F.col("requirers")).otherwise(0)
    component_ranges = (
        join_skewed(
            join_skewed(requirements, conflicts, "library", "left_semi"),
            packages,
            "package",
        )
        .groupBy("unit", "library")
        .agg(
            F.count_distinct("package").alias("requirers"),
            F.collect_set("range").alias("ranges"),
        )
        .select("*", F.posexplode("ranges").alias("place", "range"))
        .select("unit", "library", first_row_requirers.alias("requirers"), "range")
    )
    return (
        find_divergent_requirements(
            edges, packages, component_edges, materialize(component_ranges)
        )
        .filter("package != library")
        .withColumn("versions_needed", versions.min_versions_required(F.col("ranges")))
        .transform(computed_once, "versions_needed")
        .filter(F.col("versions_needed") > 1)
        .select("package", "library", "requirers", "versions_needed", "direct")
    )


def dormant_libraries(
    events: DataFrame, vertices: DataFrame, day: date, idle_days: int = 365
) -> DataFrame:
    """Find libraries in use on `day` whose own dependencies have not changed for over `idle_days`.

    `new_dependents` counts the dependents that first adopted the library in the last `idle_days`.
    """
    as_of_time = midnight_epoch_seconds(day)
    cutoff = as_of_time - idle_days * SECONDS_PER_DAY
    dormant = (
        events.filter(F.col("time") <= as_of_time)
        .groupBy(node_key("package").alias("library"))
        .agg(F.max("time").alias("last_change"))
        .filter(F.col("last_change") < cutoff)
    )
    dependent_counts = (
        with_endpoint_keys(dependency_intervals(events))
        .groupBy(*ENDPOINT_KEYS)
        .agg(
            F.bool_or(valid_on(day)).alias("linked"),
            (F.min("valid_from") >= cutoff).alias("new"),
        )
        .filter("linked AND src_key != dst_key")
        .groupBy(F.col("dst_key").alias("library"))
        .agg(
            F.count("*").alias("dependents"), F.count_if("new").alias("new_dependents")
        )
    )
    days_since_change = F.floor(
        (as_of_time - F.col("last_change")) / SECONDS_PER_DAY
    ).cast("int")
    labels = vertices.select(F.col("node_key").alias("library"), "label")
    return labels.join(
        dormant.withColumn("idle_days", days_since_change), "library"
    ).join(dependent_counts, "library")
