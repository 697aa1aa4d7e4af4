"""Base class for streaming jobs and a helper for replaying historical data as a stream."""

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depcensus.functions.arrays import count_below
from depcensus.functions.dates import to_utc_ntz
from depcensus.sinks.batch_tables import AppendTable
from depcensus.sources.landing import empty_snapshots, is_folder_stream
from depcensus.sources.tables import stream_reader
from depcensus.storage import (
    count_paths,
    new_work_folder,
    read_marker,
    work_scope,
    write_marker,
)


class StreamJob(ABC):
    """A streaming job that maintains tables in `folder` and resumes from the checkpoint there.

    Stored data depends on the job's `parameters`, so a folder cannot be reused with other values.
    To accept arbitrarily late data, state is kept in the job's tables, not in Spark's state store.
    """

    def __init__(self, folder: str, **parameters: int | str) -> None:
        self.folder = folder
        self._identity = json.dumps({"job": type(self).__name__, **parameters})

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger every `interval`, such as '1 minute'."""
        spark = streams[0].sparkSession
        self._claim_folder(spark)
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(partial(self._run_batch, streams))
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    def drain(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the output table."""
        self.start(*streams).awaitTermination()
        return self.read(streams[0].sparkSession)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply stateless transformations. Snapshot rows must retain `repo` and `file_name`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows. Must be idempotent."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the output table as of the last completed batch."""

    def superseded(self, spark: SparkSession) -> list[str]:
        """List the job's table folders left by earlier runs that no reader needs."""
        tables = (
            value for value in vars(self).values() if isinstance(value, AppendTable)
        )
        return [folder for table in tables for folder in table.superseded(spark)]

    def _claim_folder(self, spark: SparkSession) -> None:
        marker = f"{self.folder}/_job"
        if not (owner := read_marker(spark, marker)):
            write_marker(spark, marker, self._identity)
        elif owner != self._identity:
            raise ValueError(
                f"{self.folder} belongs to {owner}, not to {self._identity}"
            )

    def _run_batch(
        self, streams: Sequence[DataFrame], batch: DataFrame, batch_id: int
    ) -> None:
        batch.persist()
        try:
            with work_scope():
                self.apply(self._with_empty_files(streams, batch, batch_id), batch_id)
        finally:
            batch.unpersist()

    def _with_empty_files(
        self, streams: Sequence[DataFrame], batch: DataFrame, batch_id: int
    ) -> DataFrame:
        """Add rows for the zero-byte landing files assigned to this batch."""
        spark = batch.sparkSession
        for source_index, stream in enumerate(streams):
            if is_folder_stream(stream):
                batch_files = _read_batch_files(
                    spark, f"{self.folder}/checkpoint", source_index, batch_id
                )
                inputs = [
                    spark.read.schema(source.schema).parquet().limit(0)
                    for source in streams
                ]
                inputs[source_index] = empty_snapshots(batch_files, batch)
                batch = batch.unionByName(self.prepare(*inputs))
        return batch


def replay_as_stream(df: DataFrame, arrival: Column, num_batches: int = 3) -> DataFrame:
    """Replay a DataFrame as a stream with the same schema, in batches of ascending `arrival`.

    Use this to backfill a new streaming job. Every row is delivered exactly once.
    """
    spark = df.sparkSession
    staging_dir = new_work_folder(spark, "inbox")
    arrival_time = F.coalesce(arrival.cast("double"), F.lit(0.0))
    probabilities = [n / num_batches for n in range(1, num_batches)]
    boundaries = df.select(arrival_time.alias("moment")).approxQuantile(
        "moment", probabilities, 0.01
    )
    batch_index = count_below(
        F.lit(boundaries).cast("array<double>"), len(boundaries), arrival_time
    )
    for index in range(num_batches):
        df.filter(batch_index == index).write.parquet(staging_dir, mode="append")
    files_per_batch = math.ceil(
        count_paths(spark, f"{staging_dir}/part-*") / num_batches
    )
    return stream_reader(spark, files_per_batch).schema(df.schema).parquet(staging_dir)


def _read_batch_files(
    spark: SparkSession, checkpoint: str, source_index: int, batch_id: int
) -> DataFrame:
    """Return (uri, landed_at) for the files the checkpoint records for one source and batch."""

    def read_log_offset(target_batch_id: int) -> int:
        # The offset log has version and metadata lines, then one line per source ("-" if no data yet).
        line = read_marker(
            spark, f"{checkpoint}/offsets/{target_batch_id}"
        ).splitlines()[2 + source_index :][:1]
        return json.loads(line[0])["logOffset"] if line and line != ["-"] else -1

    previous_offset = read_log_offset(batch_id - 1)
    current_offset = read_log_offset(batch_id)
    offsets = range(previous_offset + 1, current_offset + 1)
    log_paths = [
        f"{checkpoint}/sources/{source_index}/{{{n},{n}.compact}}" for n in offsets
    ]
    entries = spark.read.json(
        log_paths, "path string, timestamp bigint, batchId bigint"
    )
    return entries.filter(F.col("batchId") > previous_offset).select(
        F.col("path").alias("uri"),
        to_utc_ntz(F.timestamp_millis("timestamp")).alias("landed_at"),
    )
