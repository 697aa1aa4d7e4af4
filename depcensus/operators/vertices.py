"""The dependency graph as DataFrames.

A vertex groups all spellings of a name that share a `node_key`. An edge is one validity range from
a package to a dependency, so parallel edges are possible. A link is a deduplicated pair of vertices
with an active edge on a given day, excluding self-loops.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depcensus.functions.names import node_key, polynomial_hash
from depcensus.operators.intervals import active_events_as_of
from depcensus.operators.layout import computed_once
from depcensus.operators.skew import join_skewed

ENDPOINT_KEYS = ("src_key", "dst_key")


def package_vertices(documents: DataFrame) -> DataFrame:
    """Build one vertex per key from package and dependency names, labelled by its minimum name."""
    names = F.concat(F.array("name"), F.coalesce("dependencies.name", F.array()))
    return extract_vertices(documents, names)


def extract_vertices(df: DataFrame, names: Column) -> DataFrame:
    """Extract vertices from `names`, an array of a package name followed by its dependencies."""
    return (
        df.select(F.posexplode(names).alias("place", "name"))
        .filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.bool_or(F.col("place") == 0).alias("has_document"))
        .groupBy(node_key("name").alias("node_key"))
        .agg(
            F.min("name").alias("label"),
            F.count("*").alias("spellings"),
            F.bool_or("has_document").alias("has_document"),
        )
    )


def hash_ids(vertices: DataFrame) -> DataFrame:
    """Return each vertex's 32-bit hash id and how many vertices share it, to expose collisions."""
    ids = vertices.select("node_key", polynomial_hash("node_key").alias("hash_id"))
    ids = computed_once(ids, "hash_id")
    id_counts = ids.groupBy("hash_id").agg(F.count("*").alias("shared_by"))
    return join_skewed(ids, id_counts, "hash_id").select(
        "node_key", "hash_id", "shared_by"
    )


def with_endpoint_keys(df: DataFrame) -> DataFrame:
    """Add the vertex keys of `package` and `dependency` as `src_key` and `dst_key`."""
    return df.withColumns(
        {"src_key": node_key("package"), "dst_key": node_key("dependency")}
    )


def links_as_of(events: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the links active on each day (`as_of`), with the edge count of each link."""
    return (
        with_endpoint_keys(active_events_as_of(events, days))
        .groupBy("as_of", *ENDPOINT_KEYS)
        .agg(F.count_if(F.col("src_key") != F.col("dst_key")).alias("edge_count"))
        .filter(F.col("edge_count") > 0)
    )


def links_on(events: DataFrame, day: date) -> DataFrame:
    """The (src_key, dst_key) links of one day."""
    return links_as_of(events, [day]).select(*ENDPOINT_KEYS)


def with_vertex_column(edges: DataFrame, vertices: DataFrame, column: str) -> DataFrame:
    """Join a vertex column to both endpoints of each edge, as `src_<column>` and `dst_<column>`."""
    for endpoint in ("src", "dst"):
        lookup = vertices.select("node_key", column).toDF(
            f"{endpoint}_key", f"{endpoint}_{column}"
        )
        edges = join_skewed(edges, lookup, f"{endpoint}_key")
    return edges


def degrees(links: DataFrame, *graph_keys: str) -> DataFrame:
    """Compute the `in_degree` and `out_degree` of every link endpoint in each graph."""
    endpoints = links.select(
        *graph_keys, F.posexplode(F.array(*ENDPOINT_KEYS)).alias("end", "node_key")
    )
    return endpoints.groupBy(*graph_keys, "node_key").agg(
        F.count_if(F.col("end") == 1).alias("in_degree"),
        F.count_if(F.col("end") == 0).alias("out_degree"),
    )


def find_missing_endpoints(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the edge endpoint keys missing from `vertices`. Empty for a valid graph."""
    return degrees(edges).select("node_key").join(vertices, "node_key", "left_anti")


def subgraph_degrees(
    vertices: DataFrame, links: DataFrame, predicate: Column
) -> DataFrame:
    """Compute degrees in the subgraph induced by `predicate`, and count the links leaving it."""
    flagged_links = with_vertex_column(
        links, vertices.withColumn("kept", predicate), "kept"
    ).filter("src_kept")
    is_internal = F.col("dst_kept")
    is_outgoing = F.col("end") == 0
    counts = (
        flagged_links.select(
            "dst_kept", F.posexplode(F.array(*ENDPOINT_KEYS)).alias("end", "node_key")
        )
        .groupBy("node_key")
        .agg(
            F.count_if(is_internal & ~is_outgoing).alias("in_degree"),
            F.count_if(is_internal & is_outgoing).alias("out_degree"),
            F.count_if(~is_internal & is_outgoing).alias("outside_libraries"),
        )
    )
    subgraph_vertices = vertices.filter(predicate).select("node_key", "label")
    return subgraph_vertices.join(counts, "node_key", "left").fillna(0)
