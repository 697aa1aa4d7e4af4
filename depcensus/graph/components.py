"""Connected components of an undirected graph.

Uses the alternating star contraction of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014): the edge set never grows, and long paths need only a logarithmic number of passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depcensus.operators.skew import join_skewed
from depcensus.operators.vertices import ENDPOINT_KEYS
from depcensus.storage import RollingTable


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add each node's `component`, labelled by its minimum `node_key`, and `component_size`."""
    edges = links.select(
        F.greatest(*ENDPOINT_KEYS).alias("high"), F.least(*ENDPOINT_KEYS).alias("low")
    )
    edges = edges.filter(F.col("high") != F.col("low"))
    table = RollingTable()
    while True:
        edges, metrics = table.save(_contract_stars(edges), moved=F.count_if("moved"))
        if not metrics["moved"]:
            break

    members = edges.select(
        F.col("high").alias("node_key"), F.col("low").alias("component")
    )
    sizes = members.groupBy("component").agg((F.count("*") + 1).alias("component_size"))
    assignments = nodes.join(members, "node_key", "left").withColumn(
        "component", F.coalesce("component", "node_key")
    )
    return join_skewed(assignments, sizes, "component", "left").select(
        *nodes.columns,
        "component",
        F.coalesce("component_size", F.lit(1)).alias("component_size")
    )


def label_groups_by_min_key(
    members: DataFrame, group_col: str, size_col: str
) -> DataFrame:
    """Replace the ids in `group_col` with each group's minimum key; add its size as `size_col`."""
    labels = members.groupBy(group_col).agg(
        F.min("node_key").alias("_least"), F.count("*").alias(size_col)
    )
    return (
        join_skewed(members, labels, group_col)
        .withColumn(group_col, F.col("_least"))
        .drop("_least")
    )


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run large-star, then small-star, linking neighbours to their neighbourhood's minimum node."""
    low, min_neighbour = F.col("low"), F.col("least")
    min_by_low = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    large_star_edges = join_skewed(edges, min_by_low, "low", "left").select(
        "high",
        F.coalesce(min_neighbour, low).alias("low"),
        min_neighbour.isNotNull().alias("moved"),
    )
    return (
        join_skewed(large_star_edges, _find_min_neighbours(large_star_edges), "high")
        .select(
            F.when(low == min_neighbour, F.col("high")).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
            (F.col("moved") | (low != min_neighbour)).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))
