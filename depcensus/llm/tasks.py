"""Helpers for running vectorized Arrow functions in Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depcensus.llm.blocks import BLOCK_BYTES, run_offsets, iter_text_blocks
from depcensus.storage import shared_folder, write_bytes

_contexts_with_package: WeakSet = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package once per SparkContext, so executors do not need it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    root = Path(__file__).parents[1]
    if root.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in root.rglob("*.py"):
                archive.writestr(
                    source.relative_to(root.parent).as_posix(), source.read_bytes()
                )
        zip_path = f"{shared_folder(spark)}/depcensus-{uuid.uuid4().hex}.zip"
        write_bytes(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
    _contexts_with_package.add(spark.sparkContext)


def apply_text_udf(
    documents: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, one block at a time."""
    ship_package(documents.sparkSession)

    def process_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for block in iter_text_blocks(texts, block_bytes)]
        )

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for every reference.
    return F.arrow_udf(process_blocks, return_type).asNondeterministic()("text")


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.Array], dict],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each block of texts to output rows using `func`, which returns a dict of columns."""
    ship_package(documents.sparkSession)

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"], block_bytes):
                yield pa.record_batch(func(block))

    return documents.select("text").mapInArrow(process_blocks, schema)


def map_tiles(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[tuple]], *columns: str
) -> DataFrame:
    """Apply `func` to each `tile` group and return the resulting tuples as bigint `columns`.

    Callers must bound the tile size. Most tiles have only a few rows, so slicing them from sorted
    batches is much cheaper than sending each one to Python separately.
    """
    ship_package(df.sparkSession)
    row_type = pa.struct([(name, pa.int64()) for name in columns])

    def process_tiles(tiles: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
        distinct_rows = {row for tile in tiles for row in func(tile)}
        return pa.RecordBatch.from_struct_array(pa.array(list(distinct_rows), row_type))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = run_offsets(batch["tile"].to_numpy()).tolist()
            yield process_tiles(
                batch[start:end] for start, end in zip(offsets, offsets[1:-1])
            )
            pending = [batch[offsets[-2] :]]
        yield process_tiles(pending)

    schema = ", ".join(f"{name} bigint" for name in columns)
    return (
        df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )
