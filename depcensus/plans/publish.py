"""Publish results to downstream systems: chart data, exports, summaries and backups."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depcensus.analytics.adoption import build_adopter_sketches
from depcensus.operators import serving
from depcensus.operators.intervals import usable_events
from depcensus.operators.vertices import (
    ENDPOINT_KEYS,
    find_missing_endpoints,
    package_vertices,
)
from depcensus.plans.ingest import Rule, graph_edges
from depcensus.sinks.database import UsageDatabase
from depcensus.sinks.files import (
    NODE_HEADER,
    RELATIONSHIP_HEADER,
    write_csv,
    write_json_lines,
    write_table,
)
from depcensus.sinks.usage_table import UsageTable
from depcensus.storage import materialize

_SKETCHES_TABLE = "adopter_sketches"


def answer_searches(
    searches: DataFrame, usage: DataFrame, output_dir: str
) -> DataFrame:
    """Write the usage series for each id in each search to `<output_dir>/answers` as JSON Lines."""
    series = serving.usage_series(serving.requested_ids(searches), usage)
    return write_json_lines(series, output_dir, "answers")


def answer_search(search_text: str, usage: DataFrame | UsageDatabase) -> DataFrame:
    """Return the (id, stats) rows for a single search, in request order.

    The few ids are pushed down as a scan filter, which skips files that cannot contain them,
    or used for a key lookup in the database.
    """
    is_database = isinstance(usage, UsageDatabase)
    search = (
        (usage.spark if is_database else usage.sparkSession).range(1).toDF("search_id")
    )
    requests = serving.requested_ids(
        search.withColumn("search_text", F.lit(search_text))
    )
    ids = [row.id for row in requests.collect()]
    matched_usage = (
        usage.read(ids) if is_database else usage.filter(F.col("package_id").isin(ids))
    )
    return (
        serving.with_stats(requests, matched_usage)
        .orderBy("id_no")
        .select("id", "stats")
    )


def export_graph(
    documents: DataFrame, output_dir: str, rule: Rule = "interval"
) -> dict[str, DataFrame]:
    """Write the multigraph as CSV datasets `packages` and `dependencies`; return both read back."""
    vertices = materialize(package_vertices(documents))
    edges = materialize(graph_edges(documents, rule).select(*ENDPOINT_KEYS))
    if dangling := find_missing_endpoints(edges, vertices).first():
        raise ValueError(f"an edge ends at {dangling.node_key!r}, which is no vertex")
    datasets = {
        "packages": vertices.select("node_key", F.lit("package"), "label").toDF(
            *NODE_HEADER
        ),
        "dependencies": edges.select(*ENDPOINT_KEYS, F.lit("dep")).toDF(
            *RELATIONSHIP_HEADER
        ),
    }
    return {name: write_csv(df, output_dir, name) for name, df in datasets.items()}


def store_adopter_sketches(documents: DataFrame, output_dir: str) -> DataFrame:
    """Write one adopter sketch per library and year to `<output_dir>/adopter_sketches`."""
    return write_table(
        build_adopter_sketches(usable_events(documents)), output_dir, _SKETCHES_TABLE
    )


def read_adopter_sketches(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the sketches written by `store_adopter_sketches`."""
    return spark.read.parquet(f"{output_dir}/{_SKETCHES_TABLE}")


def rebuild_from_backup(
    table: UsageTable, backup_dir: str, run_date: date
) -> DataFrame:
    """Back up, drop, recreate and restore the table, then return its control totals."""
    backup = table.dump(backup_dir, run_date)
    table.drop()
    table.create()
    table.restore(backup)
    return control_totals(table.read())


def control_totals(usage: DataFrame) -> DataFrame:
    """Compute daily control totals for detecting missing or altered rows in a copy."""
    return usage.groupBy("usage_date").agg(
        F.count("*").alias("package_count"),
        F.count_if(F.col("usage_count").isNull()).alias("null_counts"),
        F.coalesce(F.sum("usage_count"), F.lit(0)).alias("total_usage"),
        F.sum(F.octet_length("package_id")).alias("id_bytes"),
    )
