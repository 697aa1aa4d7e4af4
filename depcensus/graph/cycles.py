"""Circular dependency detection and topological build order."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depcensus.graph.components import label_groups_by_min_key
from depcensus.graph.messages import bidirectional_arcs, propagate, arcs_to_dependents
from depcensus.operators.skew import join_skewed
from depcensus.operators.vertices import ENDPOINT_KEYS, degrees, with_vertex_column
from depcensus.storage import materialize, materialize_with_metrics

# Propagating several labels at once separates more nodes, so fewer iterations are needed.
_NUM_RANDOM_LABELS = 4


def find_strongly_connected_components(links: DataFrame) -> DataFrame:
    """Return the `cycle_group`, `group_size` and `links_inside` of each node on a cycle.

    Each node gets random labels, then computes the minimum label among its ancestors and among
    its descendants. If the two match, its component is resolved. A link whose endpoints have
    different minimums is on no cycle and is dropped; the search repeats on the remaining links.
    """
    resolved_links = []
    for iteration in count():
        links = materialize(_trim_sources_and_sinks(links))
        labelled_links = with_vertex_column(
            links, _propagate_min_labels(links, iteration), "draws"
        )
        candidate_links = labelled_links.filter(
            F.col("src_draws") == F.col("dst_draws")
        )
        is_resolved = F.arrays_overlap("above", "below")
        candidate_links, metrics = materialize_with_metrics(
            candidate_links.select(*ENDPOINT_KEYS, "src_draws.*"),
            undecided=F.count_if(~is_resolved),
        )
        resolved_links.append(candidate_links.filter(is_resolved))
        links = candidate_links.filter(~is_resolved).select(*ENDPOINT_KEYS)
        if not metrics["undecided"]:
            break

    members = (
        reduce(DataFrame.union, resolved_links)
        .groupBy(
            F.col("src_key").alias("node_key"), F.col("above").alias("cycle_group")
        )
        .agg(F.count("*").alias("links_inside"))
    )
    labelled = label_groups_by_min_key(members, "cycle_group", "group_size")
    return labelled.select("node_key", "cycle_group", "group_size", "links_inside")


def contract_cycles(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each node with its degrees and `unit`, and the links of the condensation graph.

    A unit is a strongly connected component: a cycle group, labelled by its minimum node key, or
    a single node on no cycle.
    """
    groups = find_strongly_connected_components(links).select("node_key", "cycle_group")
    units = materialize(
        degrees(links)
        .join(groups, "node_key", "left")
        .withColumn("unit", F.coalesce("cycle_group", "node_key"))
        .drop("cycle_group")
    )
    unit_links = with_vertex_column(links, units, "unit").select("src_unit", "dst_unit")
    return units, materialize(
        unit_links.filter("src_unit != dst_unit").distinct().toDF(*ENDPOINT_KEYS)
    )


def build_levels(links: DataFrame) -> DataFrame:
    """Return each node's `unit` (its cycle group, or itself) and the unit's dependency depth."""
    units, unit_links = contract_cycles(links)
    initial_state = units.filter(F.col("node_key") == F.col("unit")).select(
        "node_key", F.lit(0).alias("value")
    )
    levels = propagate(
        initial_state, arcs_to_dependents(unit_links), F.max, F.col("value") + 1
    )
    levels = levels.select(
        F.col("node_key").alias("unit"), F.col("value").alias("build_level")
    )
    return join_skewed(units, levels, "unit").select("node_key", "unit", "build_level")


def _trim_sources_and_sinks(links: DataFrame) -> DataFrame:
    """Drop links incident to nodes with no dependents or no dependencies."""
    interior_nodes = degrees(links).filter(
        (F.col("in_degree") > 0) & (F.col("out_degree") > 0)
    )
    for endpoint in ENDPOINT_KEYS:
        links = join_skewed(
            links,
            interior_nodes.select(F.col("node_key").alias(endpoint)),
            endpoint,
            "left_semi",
        )
    return links.select(*ENDPOINT_KEYS)


def _propagate_min_labels(links: DataFrame, seed: int) -> DataFrame:
    """Return each node's minimum ancestor (`above`) and descendant (`below`) labels as `draws`."""
    arcs = bidirectional_arcs(links)
    labels = {
        f"draw_{n}": F.xxhash64("node_key", F.lit(seed * _NUM_RANDOM_LABELS + n))
        for n in range(_NUM_RANDOM_LABELS)
    }
    nodes = arcs.select("node_key").distinct().withColumns(labels)
    initial_state = nodes.withColumn("downward", F.explode(F.lit([False, True])))
    side_filters = {"above": F.col("downward"), "below": ~F.col("downward")}
    aggregates = (
        F.max(F.when(condition, F.array(*labels))).alias(side)
        for side, condition in side_filters.items()
    )
    min_labels = propagate(initial_state, arcs, F.min, values=list(labels))
    return min_labels.groupBy("node_key").agg(F.struct(*aggregates).alias("draws"))
