"""Pack tokenized documents into as few fixed-length training sequences as possible."""

from collections.abc import Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depcensus.llm.bin_search import improve_packing, pack_bins
from depcensus.llm.blocks import (
    iter_block_slices,
    split_bytes,
    run_offsets,
    prefix_sums,
    segment_ids,
)
from depcensus.llm.byte_pairs import WordwiseTokenizer, validate_tokenizer_definition
from depcensus.llm.relations import hash_bucket
from depcensus.llm.tasks import ship_package
from depcensus.storage import materialize_with_metrics

SEQUENCE_TOKENS = 2048

_BLOCK_BYTES = 4 << 20
_PLACEMENT_SCHEMA = (
    "number bigint, length bigint, leader bigint, at bigint, fill bigint"
)


def chunk_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns (doc_id, piece, start, length, ids), with `ids` encoded as little-endian uint32.
    `eos_id` is appended to every document, so null or empty text yields one token. Only documents
    longer than `capacity` are split, with the remainder in the first piece. Each row is treated as
    a separate document regardless of its id. The tokenizer file is only required on the driver.
    """
    spark = documents.sparkSession
    ship_package(spark)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    validate_tokenizer_definition(definition)
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordwiseTokenizer(broadcast_definition.value)
        for batch in batches:
            for row_slice in iter_block_slices(batch["text"], _BLOCK_BYTES):
                ids, offsets = tokenizer.encode(batch["text"][row_slice].fill_null(""))
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _build_piece_batch(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    capacity,
                )

    text = F.make_valid_utf8("text").alias("text")
    return documents.select(F.col("doc_id").cast("bigint"), text).mapInArrow(
        tokenize, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pieces_per_shard: int = 20_000
) -> DataFrame:
    """Bin-pack pieces into sequences, adding or replacing the `sequence_id` and `offset` columns.

    A full-length piece gets its own sequence. Shorter pieces are hash-partitioned so that each
    shard reflects the corpus's length distribution, then packed per shard using only their lengths.
    Underfull sequences are repeatedly resharded by fill level and repacked until their count stops
    decreasing or they have all been processed in a single shard.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    pieces = pieces.drop("sequence_id", "offset")
    indexed_pieces, input_metrics = materialize_with_metrics(
        pieces.select(
            F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")
        ),
        short=F.count_if(F.col("row.length") < capacity),
        unfit=F.count("*") - F.count_if(F.col("row.length").between(1, capacity)),
    )
    if input_metrics["unfit"]:
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("number")
        return _build_placements(
            shard, pack_bins(shard["length"].to_pylist(), capacity)
        )

    def repack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("leader", "ascending"), ("at", "ascending")])
        bin_offsets = run_offsets(shard["leader"].to_numpy()).tolist()
        bins = [
            list(range(start, end)) for start, end in zip(bin_offsets, bin_offsets[1:])
        ]
        return _build_placements(
            shard, improve_packing(bins, shard["length"].to_pylist(), capacity)
        )

    short_pieces = indexed_pieces.filter(F.col("row.length") < capacity)
    is_underfull = F.col("fill") < capacity
    is_first = F.col("at") == 0
    num_shards = input_metrics["short"] // pieces_per_shard + 1
    sharded = short_pieces.select(
        "number", "row.length", hash_bucket("number", num_shards).alias("shard")
    )
    pack_fn = pack_shard
    finalized = []
    prev_underfull = None
    while True:
        packed, metrics = materialize_with_metrics(
            sharded.repartition(num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(pack_fn, _PLACEMENT_SCHEMA),
            loose_pieces=F.count_if(is_underfull),
            underfull=F.count_if(is_underfull & is_first),
        )
        if (
            num_shards == 1
            or metrics["underfull"] < 2
            or metrics["underfull"] == prev_underfull
        ):
            break
        finalized.append(packed.filter(~is_underfull))
        sharded = _shard_by_fill(packed.filter(is_underfull), pieces_per_shard)
        pack_fn = repack_shard
        num_shards = metrics["loose_pieces"] // pieces_per_shard + 1
        prev_underfull = metrics["underfull"]

    placements = reduce(DataFrame.union, finalized, packed)
    full_pieces = indexed_pieces.filter(F.col("row.length") == capacity).select(
        "row", "number", F.lit(0)
    )
    packed_pieces = (
        short_pieces.join(placements, "number")
        .select("row", "leader", "at")
        .union(full_pieces)
    )
    return packed_pieces.select(
        "row.*", F.col("leader").alias("sequence_id"), F.col("at").alias("offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build one training row per sequence, with its token `ids`, document ids and piece offsets."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(
            sorted_pieces.ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces.doc_id.alias("doc_ids"),
        sorted_pieces.offset.alias("offsets"),
    )


def _shard_by_fill(placements: DataFrame, pieces_per_shard: int) -> DataFrame:
    """Add a `shard` column that groups bins by ascending fill level without splitting any bin."""
    preceding_count = F.sum("count").over(Window.orderBy("fill")) - F.col("count")
    # The number of distinct fill levels is bounded by the sequence capacity, so this stays small.
    fill_counts = (
        placements.groupBy("fill").count().withColumn("emptier", preceding_count)
    )
    rank = F.col("emptier") + F.pmod(F.xxhash64("leader"), F.col("count"))
    shard = F.floor(rank / pieces_per_shard).alias("shard")
    return placements.join(F.broadcast(fill_counts), "fill").select(
        *placements.columns, shard
    )


def _build_placements(shard: pa.Table, bins: list[list[int]]) -> pa.Table:
    """Return one placement row per piece.

    `leader` identifies the bin's first piece, `at` is the token offset within the bin, and `fill`
    is the bin's total token count.
    """
    order = np.concatenate(bins)
    bin_offsets = prefix_sums(np.array(list(map(len, bins))))
    piece_ids = shard["number"].to_numpy()[order]
    lengths = shard["length"].to_numpy()[order]
    bin_ids = segment_ids(bin_offsets)
    token_offsets = prefix_sums(lengths)
    return pa.table(
        {
            "number": piece_ids,
            "length": lengths.astype(np.int64),
            "leader": piece_ids[bin_offsets[bin_ids]],
            "at": token_offsets[:-1] - token_offsets[bin_offsets[bin_ids]],
            "fill": np.diff(token_offsets[bin_offsets])[bin_ids],
        }
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    num_full_pieces, remainders = np.divmod(doc_lengths.astype(np.int64) - 1, capacity)
    doc_offsets = prefix_sums(num_full_pieces + 1)
    doc_indices = segment_ids(doc_offsets)
    piece_indices = np.arange(doc_offsets[-1]) - doc_offsets[doc_indices]
    piece_lengths = np.where(piece_indices == 0, remainders[doc_indices] + 1, capacity)
    token_offsets = prefix_sums(piece_lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": token_offsets[:-1] - token_offsets[doc_offsets[doc_indices]],
            "length": piece_lengths,
            "ids": split_bytes(token_ids, token_offsets),
        }
    )
