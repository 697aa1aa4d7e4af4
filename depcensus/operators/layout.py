"""Helpers to parallelize expensive per-row work and avoid recomputing it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions to use all cores. Large scans are left unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() * 2 <= parallelism
        else rows
    )


def computed_once(rows: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown on an expensive column so that it is evaluated only once.

    Spark pushes a filter down by inlining the column's expression, which would re-parse each
    document for every reference. Filters on a generator's output cannot be pushed below it.
    """
    return rows.withColumn(column, F.explode(F.array(column)))
