"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected components in MapReduce and beyond" (2014). Each step is a
min aggregation and a join. The edge count never grows and adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depcensus.operators.skew import join_skewed
from depcensus.storage import RollingTable


def star_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for non-root nodes of edges (a, b). The root is the component minimum."""
    table = RollingTable()
    oriented_edges = links.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges, metrics = table.save(
        oriented_edges.filter("high > low").distinct(), moved=F.count("*")
    )
    while metrics["moved"]:
        edges = _small_star(_large_star(edges.select("high", "low")))
        edges, metrics = table.save(edges, moved=F.count_if("moved"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return join_skewed(edges, min_neighbours, "low", "left").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    needs_relink = F.col("low") != F.col("least")
    relinked = join_skewed(edges, min_neighbours, "high").select(
        F.when(needs_relink, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        (needs_relink | F.col("moved")).alias("moved"),
    )
    return relinked.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
