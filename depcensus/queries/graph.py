"""Queries on the dependency graph."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depcensus.functions.dates import DaySpan
from depcensus.graph import communities, components, cycles, rank, reach
from depcensus.operators import usage, vertices
from depcensus.plans.ingest import graph_edges
from depcensus.plans.publish import export_graph
from depcensus.queries import inputs
from depcensus.queries.inputs import REPORT_DAY
from depcensus.storage import materialize, new_work_folder


def package_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices, merging names that differ only in case, spaces or hyphens."""
    return vertices.package_vertices(inputs.package_docs(spark, data_dir))


def vertex_hash_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vertex a 32-bit hash ID and report collisions between unrelated packages."""
    return vertices.hash_ids(package_vertices(spark, data_dir))


def dependency_links(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the dependency links as of `day`, with source and destination labels."""
    links = vertices.links_as_of(inputs.events(spark, data_dir), [day])
    labelled = vertices.with_vertex_column(
        links, package_vertices(spark, data_dir), "label"
    )
    return labelled.select("src_key", "dst_key", "src_label", "dst_label", "edge_count")


def crawled_subgraph(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Compute vertex degrees in the subgraph induced by the crawled packages."""
    links = vertices.links_on(inputs.events(spark, data_dir), day)
    return vertices.subgraph_degrees(
        materialize(package_vertices(spark, data_dir)), links, F.col("has_document")
    )


def graph_size_daily(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Report the daily size of the full graph and its active subgraph for the last 30 days."""
    edges = materialize(graph_edges(inputs.package_docs(spark, data_dir)))
    return usage.graph_sizes(
        package_vertices(spark, data_dir), edges, DaySpan.ending(day, 30)
    )


def export_graph_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the multigraph as CSV for a graph database and read the exported rows back."""
    exports = export_graph(
        inputs.package_docs(spark, data_dir), new_work_folder(spark, "export")
    )
    tagged_dfs = (df.select(F.lit(name), "*") for name, df in exports.items())
    return reduce(DataFrame.union, tagged_dfs).toDF(
        "csv_set", "field_1", "field_2", "field_3"
    )


def transitive_usage(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Compute exact counts of each package's transitive dependents and dependencies."""
    return reach.compute_transitive_counts(inputs.links(spark, data_dir, day))


def approx_transitive_dependents(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Estimate transitive dependent counts as of `day` and 1 January of the last three years."""
    links = vertices.links_as_of(
        inputs.events(spark, data_dir), inputs.yearly_report_days(day, 3)
    )
    return reach.estimate_dependents(materialize(links))


def impact_paths(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Trace the dependency paths that would break if a top-three library were unpublished."""
    links = inputs.links(spark, data_dir, day)
    return reach.impact_paths(links, reach.top_nodes_by_in_degree(links, 3))


def package_rank(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Score packages with PageRank, which gives important dependents more weight."""
    return rank.package_rank(inputs.links(spark, data_dir, day))


def dependency_components(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Compute connected components to find packages disconnected from the main ecosystem."""
    nodes = package_vertices(spark, data_dir).select("node_key")
    return components.connected_components(nodes, inputs.links(spark, data_dir, day))


def dependency_cycles(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Find groups of packages with circular dependencies (strongly connected components)."""
    return cycles.find_strongly_connected_components(inputs.links(spark, data_dir, day))


def build_levels(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Assign topological levels so that each package is rebuilt after its dependencies."""
    return cycles.build_levels(inputs.links(spark, data_dir, day))


def package_communities(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Detect communities of densely connected packages."""
    return communities.package_communities(inputs.links(spark, data_dir, day))
