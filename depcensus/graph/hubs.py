"""Prune the paths through a hub node from a graph.

A single package with high in-degree and out-degree accounts for most reachable node pairs. Those
pairs need no traversal: every ancestor of the hub reaches every descendant of it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depcensus.graph.messages import bidirectional_arcs, propagate
from depcensus.operators.skew import join_skewed
from depcensus.operators.vertices import ENDPOINT_KEYS, degrees
from depcensus.storage import materialize


@dataclass(frozen=True)
class HubCut:
    """A hub's ancestors (`above`), its descendants (`below`) and the `links` left after pruning.

    The hub itself is in both sets. Only links from `above` to `below` are removed, so any path
    that does not lead from an ancestor to a descendant is preserved in `links`.
    """

    above: DataFrame
    below: DataFrame
    links: DataFrame


def cut_at_hub(links: DataFrame, *graph_keys: str) -> HubCut:
    """Cut each graph at its largest hub if the hub's estimated pairs outnumber the links."""
    in_degree = F.col("in_degree")
    out_degree = F.col("out_degree")
    estimated_pairs = F.when(
        in_degree > 0, out_degree.cast("double") * F.greatest(in_degree, out_degree)
    ).alias("pairs")
    hubs = (
        degrees(links, *graph_keys)
        .groupBy(*graph_keys)
        .agg(
            F.max(F.struct(estimated_pairs, "node_key")).alias("hub"),
            F.sum(out_degree).alias("links"),
        )
        .filter(F.col("hub.pairs") > F.col("links"))
        .select(*graph_keys, "hub.node_key")
    )
    if hubs.isEmpty():
        return HubCut(hubs.limit(0), hubs.limit(0), links)

    initial_state = hubs.withColumns(
        {"downward": F.explode(F.lit([False, True])), "value": F.lit(True)}
    )
    reached = propagate(
        materialize(initial_state), bidirectional_arcs(links), F.bool_or
    )
    ancestors, descendants = (
        reached.filter(F.col("downward") == downward).select(*hubs.columns)
        for downward in (False, True)
    )
    crossing_links = links
    for endpoint, nodes in zip(ENDPOINT_KEYS, (ancestors, descendants), strict=True):
        endpoint_nodes = nodes.withColumnRenamed("node_key", endpoint)
        crossing_links = join_skewed(
            crossing_links, endpoint_nodes, endpoint_nodes.columns, "left_semi"
        )
    return HubCut(
        ancestors,
        descendants,
        materialize(links.join(crossing_links, links.columns, "left_anti")),
    )
