"""Streaming job that incrementally updates the usage table from incoming package documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depcensus.functions.dates import DaySpan
from depcensus.functions.names import node_key
from depcensus.operators.as_of import select_effective_rows, expand_effective_rows
from depcensus.operators.intervals import (
    EVENT_ORDER,
    HISTORY_KEYS,
    holds,
    usable_events,
)
from depcensus.operators.usage import reportable
from depcensus.operators.vertices import package_vertices
from depcensus.sinks.batch_tables import KeyedTable, partition_by_hash
from depcensus.storage import materialize
from depcensus.streaming.base import StreamJob


class UsageRefresh(StreamJob):
    """Maintains daily usage counts over `span` for all documents processed so far.

    For each history, only events in effect on one of those days are stored. Each batch compares
    the effective events before and after merging its own, and adds the delta to the stored counts.
    Usage rows are keyed by vertex, so a new label replaces the rows under the old one.
    """

    def __init__(self, folder: str, span: DaySpan) -> None:
        super().__init__(folder, first_day=str(span.first), last_day=str(span.last))
        self.days = span.days
        self.deciding = KeyedTable(
            f"{folder}/deciding_events",
            "package string, dependency string, since date, time bigint, commit string, "
            "event string, version string",
            HISTORY_KEYS,
            partition_by_hash(*HISTORY_KEYS),
            few_rows_per_key=True,
        )
        self.usage = KeyedTable(
            f"{folder}/usage",
            "node_key string, usage_date date, package_id string, usage_count int",
            ["node_key", "usage_date"],
            partition_by_hash("node_key"),
            few_rows_per_key=True,
        )

    def prepare(self, documents: DataFrame) -> DataFrame:
        return documents.select("name", "dependencies")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_events = usable_events(batch)
        affected_keys = new_events.select(*HISTORY_KEYS).distinct()
        previous_events = materialize(
            self.deciding.read(spark, before=batch_id, matching=affected_keys)
        )
        combined_events = previous_events.drop("since").unionByName(new_events)
        effective_events = select_effective_rows(
            combined_events, HISTORY_KEYS, EVENT_ORDER, self.days
        )
        current_events = self.deciding.replace(effective_events, batch_id)

        vertices = package_vertices(batch)
        daily_labels = vertices.select(
            "node_key",
            F.explode(F.lit(self.days)).alias("usage_date"),
            "label",
            F.lit(0).alias("gain"),
        )
        deltas = (
            daily_labels.unionByName(
                self._edges(previous_events, current_events), allowMissingColumns=True
            )
            .groupBy(*self.usage.keys)
            .agg(F.min("label").alias("label"), F.sum("gain").alias("gain"))
        )
        stored_usage = self.usage.read(
            spark, before=batch_id, matching=vertices.select("node_key")
        )
        label = F.least("package_id", "label")
        count = (F.zeroifnull("usage_count") + F.col("gain")).cast("int")
        upserts = (
            deltas.join(stored_usage, self.usage.keys, "left")
            .filter((F.col("gain") != 0) | ~label.eqNullSafe(F.col("package_id")))
            .select(
                *self.usage.keys, label.alias("package_id"), count.alias("usage_count")
            )
        )
        self.usage.replace(upserts, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return reportable(self.usage.read(spark)).select(
            "package_id", "usage_date", "usage_count"
        )

    def _edges(
        self, previous_events: DataFrame, current_events: DataFrame
    ) -> DataFrame:
        """Return the edge count delta per vertex and day between two sets of effective events."""
        signed_events = current_events.withColumn("sign", F.lit(1)).unionByName(
            previous_events.withColumn("sign", F.lit(-1))
        )
        return (
            expand_effective_rows(signed_events, [*HISTORY_KEYS, "sign"], self.days)
            .filter(holds())
            .groupBy(
                node_key("dependency").alias("node_key"),
                F.col("as_of").alias("usage_date"),
            )
            .agg(F.sum("sign").alias("gain"))
        )
