"""PageRank, with rank propagating from packages to the libraries they depend on."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depcensus.graph.messages import RoutingTable, arcs_to_libraries
from depcensus.operators.skew import join_skewed
from depcensus.operators.vertices import degrees
from depcensus.storage import materialize, materialize_with_metrics


def package_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Return each node's `score`, scaled to a mean of 1, with a relative error near `tolerance`.

    Every node starts with a score of 1 and propagates only its deltas, until no residual exceeds
    `tolerance`. Dangling nodes would distribute their score uniformly across all nodes, which
    multiplies every score by the same factor; the final scaling accounts for that.
    """
    nodes = materialize(degrees(links))
    arc_weights = nodes.filter(F.col("out_degree") > 0).select(
        "node_key", (damping / F.col("out_degree")).alias("share")
    )
    is_own_row = F.col("own")
    contribution = F.col("unsent") * F.col("share")
    residual = F.sum(
        F.when(~is_own_row, contribution)
        .when(F.col("active"), 0.0)
        .otherwise(F.col("unsent"))
    )
    update_exprs = {
        "score": F.sum(F.when(is_own_row, F.col("score")).otherwise(contribution)),
        "unsent": residual,
        "active": residual > tolerance,
    }
    routes = RoutingTable(
        join_skewed(arcs_to_libraries(links), arc_weights, "node_key")
    )
    score_deltas = [nodes.select("node_key", F.lit(1.0).alias("score"))]
    active_nodes = nodes.withColumn("unsent", F.lit(1.0))
    while True:
        frontier = active_nodes.select("node_key", F.lit(0.0).alias("score"), "unsent")
        reached, metrics = materialize_with_metrics(
            routes.advance(frontier, update_exprs), active=F.count_if("active")
        )
        score_deltas.append(reached.select("node_key", "score"))
        if not metrics["active"]:
            break
        active_nodes = reached.filter("active")
    scores = (
        reduce(DataFrame.union, score_deltas)
        .groupBy("node_key")
        .agg(F.sum("score").alias("score"))
    )
    mean = scores.select(F.avg("score")).scalar()
    return scores.join(nodes, "node_key").select(
        "node_key",
        (F.col("score") / mean).alias("score"),
        F.col("in_degree").alias("dependents"),
    )
