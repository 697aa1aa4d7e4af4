"""Community detection: find ecosystems of packages that mostly link to each other.

A parallel Louvain method, after Blondel et al., "Fast unfolding of communities in large networks"
(2008). Nodes move to the neighbouring community with the highest modularity gain; communities are
then aggregated into the nodes of a smaller graph, and this repeats while modularity improves.

Node keys are mapped to order-preserving integer ids, which keeps the many shuffles small.
"""

import logging
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depcensus.graph.components import connected_components, label_groups_by_min_key
from depcensus.operators.skew import join_skewed
from depcensus.operators.vertices import ENDPOINT_KEYS, with_vertex_column
from depcensus.storage import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

_MOVES_PER_LEVEL = 4
_MIN_GAIN = 0.02
# If all nodes moved at once, neighbours would oscillate between each other's communities.
_PERCENT_MOVING = 60


@dataclass(frozen=True)
class _Level:
    """One Louvain level: a weighted graph and its modularity with singleton communities.

    `arcs` holds every edge in both directions, with the source's `degree` and `turns` bitmask.
    """

    nodes: DataFrame
    arcs: DataFrame
    volume: int
    modularity: float

    @classmethod
    def of(cls, arcs: DataFrame, node_names: DataFrame, level_index: int) -> "_Level":
        """Build a level by summing parallel arcs. Self-loops add to degrees, then are dropped."""
        arcs = materialize(
            arcs.groupBy(*ENDPOINT_KEYS).agg(F.sum("weight").alias("weight"))
        )
        is_self_loop = F.col("src_key") == F.col("dst_key")
        volume = F.sum("degree")
        nodes, metrics = materialize_with_metrics(
            arcs.groupBy("src_key").agg(
                F.sum("weight").alias("degree"),
                F.sum(F.when(is_self_loop, F.col("weight")).otherwise(0)).alias(
                    "inside"
                ),
            ),
            volume=volume,
            modularity=F.sum("inside") / volume
            - F.sum(F.pow("degree", 2)) / F.pow(volume, 2),
        )
        nodes = nodes.drop("inside")
        named_nodes = nodes.join(
            _with_shuffle_hint(node_names.withColumnRenamed("node_key", "src_key")),
            "src_key",
        )
        sources = named_nodes.select(
            "src_key", "degree", _move_bitmask(level_index).alias("turns")
        )
        non_loop_arcs = join_skewed(
            arcs.filter(~is_self_loop), _with_shuffle_hint(sources), "src_key"
        )
        return cls(
            nodes.toDF("node_key", "degree"),
            non_loop_arcs,
            metrics["volume"],
            metrics["modularity"] or 0.0,
        )

    def singletons(self) -> DataFrame:
        """Assign each node to its own community."""
        return self.nodes.withColumn("community", F.col("node_key"))


def package_communities(links: DataFrame) -> DataFrame:
    """Return each node's `community`, `community_size` and `degree`, ignoring link direction.

    Hashes select the nodes that move in each iteration, so the result is deterministic.
    """
    node_ids = materialize(
        links.select(F.explode(F.array(*ENDPOINT_KEYS)).alias("node_key"))
        .distinct()
        .orderBy("node_key")
        .withColumn("number", F.monotonically_increasing_id())
    )
    node_names = node_ids.toDF("name", "node_key")
    id_cols = "src_number", "dst_number"
    indexed_links = with_vertex_column(links, _with_shuffle_hint(node_ids), "number")
    edges = (
        indexed_links.select(F.least(*id_cols), F.greatest(*id_cols))
        .toDF(*ENDPOINT_KEYS)
        .distinct()
    )
    directions = F.array(F.array(*ENDPOINT_KEYS), F.array(*reversed(ENDPOINT_KEYS)))
    symmetric_arcs = edges.select(F.explode(F.array_distinct(directions)).alias("arc"))
    arcs = symmetric_arcs.select(F.col("arc")[0], F.col("arc")[1], F.lit(1)).toDF(
        *ENDPOINT_KEYS, "weight"
    )
    base_level = level = _Level.of(arcs, node_names, 0)
    members = base_level.singletons()
    best_modularity = base_level.modularity
    for level_index in count(1):
        level = replace(level, arcs=materialize(level.arcs))
        assignments = level.singletons()
        for iteration in range(_MOVES_PER_LEVEL):
            assignments = materialize(_move_nodes(level, assignments, iteration))
        undirected_edges = level.arcs.filter(F.col("src_key") < F.col("dst_key"))
        community_edges = with_vertex_column(
            undirected_edges, _with_shuffle_hint(assignments), "community"
        )
        level = _Level.of(
            _aggregate_community_arcs(community_edges, assignments),
            node_names,
            level_index,
        )
        gain = level.modularity - best_modularity
        log.debug("one more level changes modularity by %.3f", gain)
        if gain > 0:
            best_modularity = level.modularity
            parents = assignments.select("node_key", "community").toDF(
                "community", "parent"
            )
            members = join_skewed(
                members, _with_shuffle_hint(parents), "community"
            ).select("node_key", "degree", F.col("parent").alias("community"))
        if gain < _MIN_GAIN:
            break

    log.info("communities reach a modularity of %.3f", max(best_modularity, 0))
    if best_modularity <= 0:
        components = connected_components(base_level.nodes, base_level.arcs)
        members = components.withColumnRenamed("component", "community")
    members = members.join(_with_shuffle_hint(node_names), "node_key").withColumn(
        "node_key", F.col("name")
    )
    labelled = label_groups_by_min_key(
        _with_shuffle_hint(materialize(members.drop("name"))),
        "community",
        "community_size",
    )
    return labelled.select("node_key", "community", "community_size", "degree")


def _with_shuffle_hint(nodes: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a node table is not broadcast.

    Node tables look small on disk, so Spark would send them through the driver on every iteration.
    """
    return nodes.hint("merge")


def _move_bitmask(level_index: int) -> Column:
    """Build a mask with one bit per iteration, set if the node with that `name` may move."""

    def iteration_bit(iteration: int) -> Column:
        node_hash = F.xxhash64(
            "name", F.lit(level_index * _MOVES_PER_LEVEL + iteration)
        )
        return F.when(
            F.pmod(node_hash, F.lit(100)) < _PERCENT_MOVING, 1 << iteration
        ).otherwise(0)

    return sum(map(iteration_bit, range(_MOVES_PER_LEVEL)))


def _move_nodes(level: _Level, assignments: DataFrame, iteration: int) -> DataFrame:
    """Assign each sampled node to the current or neighbouring community with the highest gain."""
    volumes = assignments.groupBy("community").agg(F.sum("degree").alias("volume"))
    current_assignments = join_skewed(
        assignments, _with_shuffle_hint(volumes), "community"
    )
    is_moving = F.getbit("turns", F.lit(iteration)) == 1
    candidates = join_skewed(
        level.arcs.filter(is_moving).withColumnRenamed("src_key", "node_key"),
        _with_shuffle_hint(
            current_assignments.drop("degree").withColumnRenamed("node_key", "dst_key")
        ),
        "dst_key",
    )
    is_current = F.col("stays")
    volume_without_node = F.col("volume") - F.when(
        is_current, F.col("degree")
    ).otherwise(0)
    gain = F.zeroifnull("weight") - F.col("degree") * (
        volume_without_node / level.volume
    )
    return (
        candidates.unionByName(current_assignments, allowMissingColumns=True)
        .groupBy("node_key", "degree", "community", "volume")
        .agg(
            F.sum("weight").alias("weight"),
            F.bool_or(F.col("weight").isNull()).alias("stays"),
        )
        .groupBy("node_key", "degree")
        .agg(
            F.max(F.struct(gain, is_current, "community")).community.alias("community")
        )
    )


def _aggregate_community_arcs(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return inter-community arcs, with each community's remaining degree as a self-loop."""
    cross_edges = edges.filter(F.col("src_community") != F.col("dst_community"))
    src = "src_community"
    dst = "dst_community"
    weight = F.col("weight")
    forward = src, dst, weight, src, src, -weight
    backward = dst, src, weight, dst, dst, -weight
    weight_deltas = cross_edges.select(F.stack(F.lit(4), *forward, *backward))
    return (
        assignments.select("community", "community", "degree")
        .union(weight_deltas)
        .toDF(*ENDPOINT_KEYS, "weight")
    )
