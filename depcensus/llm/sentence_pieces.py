"""Distributed SentencePiece encoding and decoding.

Lattice segmentation runs per distinct word rather than per occurrence. Texts are stored in
dictionary-encoded blocks, as indices into a per-block word dictionary. Only the dictionaries are
shuffled: words go to the segmentation tasks and return to their block as compressed token ids.
The texts themselves are never shuffled.
"""

from collections.abc import Iterable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depcensus.llm.blocks import (
    iter_block_slices,
    split_bytes,
    flatten_bytes,
    hash_strings,
    run_offsets,
    prefix_sums,
    iter_text_blocks,
)
from depcensus.llm.lattice import segment_words
from depcensus.llm.piece_model import MAX_WORD_LENGTH, SPACE_MARK, PieceModel
from depcensus.llm.relations import hash_bucket
from depcensus.llm.tasks import ship_package
from depcensus.session import shuffle_partitions
from depcensus.storage import materialize_bucketed

# Words are deduplicated per pool of this many blocks, to bound the request list of frequent words.
BLOCKS_PER_POOL = 1_024

_SHARDS = 1_024
_WORDS_PER_TASK = 100_000
_DECODE_BATCH_ROWS = 256
_WORD_LIST_SCHEMA = "struct<shard int, first int, count int, joined string>"


def encode_pieces(
    documents: DataFrame, model: PieceModel, block_bytes: int = 16 << 20
) -> DataFrame:
    """Tokenize documents, returning (doc_id, ids, lossless) per input row regardless of its id.

    Token ids match those from the SentencePiece library. Null or empty text yields no tokens.
    `lossless` indicates whether the ids decode to the original text. It is false only if the model
    normalises the text or the text contains the space marker.
    """
    spark = documents.sparkSession
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def schema_with_doc_id(ddl: str) -> StructType:
        return StructType(
            [documents.schema["doc_id"], *StructType.fromDDL(ddl)]
        ).toNullable()

    def dictionary_encode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in iter_block_slices(batch["text"], block_bytes):
                yield _dictionary_encode_block(
                    next(block_ids), batch[row_slice], broadcast_model.value
                )
                pa.default_memory_pool().release_unused()

    def tokenize_block(block: pa.Table, packed_ids: pa.Table) -> pa.Table:
        token_lookup = _build_token_lookup(packed_ids)
        slices = iter_block_slices(block["numbers"].combine_chunks())
        return pa.concat_tables(
            _encode_block(block[row_slice], token_lookup, broadcast_model.value)
            for row_slice in slices
        )

    block_schema = f"block bigint, checksum bigint, numbers binary, words array<{_WORD_LIST_SCHEMA}>"
    texts = documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
    blocks = materialize_bucketed(
        texts.mapInArrow(dictionary_encode, schema_with_doc_id(block_schema)), "block"
    )
    ids_by_block = _lookup_token_ids(blocks, broadcast_model).groupBy("asker")
    cogrouped = blocks.drop("words").groupBy("block").cogroup(ids_by_block)
    return cogrouped.applyInArrow(
        tokenize_block, schema_with_doc_id("ids array<int>, lossless boolean")
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `ids` into a `text` column, preserving all rows and other columns.

    Null `ids` decode to an empty string. Invalid UTF-8 bytes become replacement characters.
    """
    ship_package(encoded.sparkSession)
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(ids: pa.Array) -> pa.Array:
        starts = range(0, len(ids), _DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            [
                broadcast_model.value.decode(ids[i : i + _DECODE_BATCH_ROWS])
                for i in starts
            ]
        )

    decoded = F.arrow_udf(decode, "binary")("ids")
    return encoded.withColumn("text", F.make_valid_utf8(decoded.cast("string")))


def _dictionary_encode_block(
    block: int, rows: pa.RecordBatch, model: PieceModel
) -> pa.RecordBatch:
    """Encode texts as indices (`numbers`) into a sharded dictionary (`words`) in the first row."""
    word_chunks, word_counts = zip(
        *map(model.split_words, iter_text_blocks(rows["text"])), strict=True
    )
    encoded_chunks = pa.chunked_array(word_chunks).dictionary_encode().chunks
    words = encoded_chunks[-1].dictionary if encoded_chunks else word_chunks[0]
    shards = (hash_strings(words) % _SHARDS).astype(np.int16)
    # Route words that exceed the lattice length limit to separate shards.
    shards[pc.utf8_length(words).to_numpy() > MAX_WORD_LENGTH] += _SHARDS
    order = np.argsort(shards, kind="stable")
    indices = pa.chunked_array(
        [chunk.indices for chunk in encoded_chunks], pa.int32()
    ).to_numpy()
    remapped_indices = np.argsort(order).astype("<i4")[indices]
    word_lists = _join_words_by_shard(words.take(order), shards[order])
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "block": np.full(len(rows), block),
            "checksum": hash_strings(rows["text"].fill_null("")).view(np.int64),
            "numbers": split_bytes(
                remapped_indices, prefix_sums(np.concatenate(word_counts))
            ),
            "words": pa.ListArray.from_arrays(
                [0] + [len(word_lists)] * len(rows), word_lists
            ),
        }
    )


def _join_words_by_shard(words: pa.Array, shards: np.ndarray) -> pa.Array:
    """Concatenate each shard's words, delimited by the space marker, which no word contains."""
    offsets = run_offsets(shards).astype(np.int32)
    fields = {
        "shard": shards[offsets[:-1]].astype(np.int32),
        "first": offsets[:-1],
        "count": np.diff(offsets),
        "joined": pc.binary_join(pa.ListArray.from_arrays(offsets, words), SPACE_MARK),
    }
    return pa.record_batch(fields).to_struct_array()


def _lookup_token_ids(blocks: DataFrame, broadcast_model: Broadcast) -> DataFrame:
    """Return token ids for each block's words, as `packed` chunks keyed by block id (`asker`)."""

    def encode_long_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = list(
                map(broadcast_model.value.encode_word, batch["word"].to_pylist())
            )
            yield from _pack_token_ids([batch.append_column("ids", pa.array(ids))])

    word_lists = blocks.select(F.col("block").alias("asker"), F.inline("words"))
    num_words, num_blocks = word_lists.agg(
        F.zeroifnull(F.sum("count")), F.count_distinct("asker")
    ).first()
    num_partitions = max(
        shuffle_partitions(blocks.sparkSession), num_words // _WORDS_PER_TASK
    )
    exploded_words = F.posexplode(F.split("joined", SPACE_MARK)).alias("place", "word")
    request = F.struct("asker", (F.col("first") + F.col("place")).alias("number"))
    words = (
        word_lists.withColumn(
            "pool", hash_bucket("asker", num_blocks // BLOCKS_PER_POOL + 1)
        )
        .repartition(num_partitions, "pool", "shard")
        .select("pool", "shard", "asker", "first", exploded_words)
        .groupBy("word", "pool", "shard")
        .agg(F.collect_list(request).alias("requests"))
    )
    is_long = F.col("shard") >= _SHARDS
    segmented = segment_words(
        words.filter(~is_long), broadcast_model.value, ["pool", "shard"], "requests"
    )
    schema = "asker bigint, packed binary"
    lattice_ids = segmented.select("requests", "ids").mapInArrow(
        _pack_token_ids, schema
    )
    return lattice_ids.union(
        words.filter(is_long).mapInArrow(encode_long_words, schema)
    )


def _pack_token_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the word count, index deltas, token counts and token ids per block in each batch."""
    for batch in batches:
        block_ids, word_indices = (
            field.to_numpy() for field in batch["requests"].flatten().flatten()
        )
        order = np.lexsort([word_indices, block_ids])
        row_indices = pc.list_parent_indices(batch["requests"])
        offsets = run_offsets(block_ids[order])
        packed = []
        for start, end in pairwise(offsets):
            ids = batch["ids"].take(row_indices.take(order[start:end]))
            deltas = np.diff(word_indices[order[start:end]], prepend=0)
            payload = np.concatenate(
                [[len(ids)], deltas, ids.value_lengths(), ids.flatten()]
            )
            packed.append(zstandard.compress(payload.astype("<i4").tobytes()))
        yield pa.record_batch(
            {"asker": block_ids[order[offsets[:-1]]], "packed": packed}
        )


def _build_token_lookup(packed_ids: pa.Table) -> pa.ListArray:
    """Unpack a block's token ids into a lookup array ordered by word index."""
    chunks = [np.zeros((3, 0), np.int32)]
    for packed in packed_ids["packed"].to_pylist():
        payload = np.frombuffer(zstandard.decompress(packed), "<i4")
        deltas, lengths, ids = np.split(payload[1:], [payload[0], 2 * payload[0]])
        chunks.append((np.cumsum(deltas), lengths, ids))
    word_indices, lengths, ids = map(np.concatenate, zip(*chunks, strict=True))
    return pa.ListArray.from_arrays(prefix_sums(lengths), ids).take(
        np.argsort(word_indices)
    )


def _encode_block(
    rows: pa.Table, token_lookup: pa.ListArray, model: PieceModel
) -> pa.Table:
    index_bytes, offsets = flatten_bytes(rows["numbers"].combine_chunks())
    ids_by_word = token_lookup.take(index_bytes.view("<i4"))
    ids = pa.ListArray.from_arrays(
        ids_by_word.offsets.take(offsets // 4), ids_by_word.values
    )
    lossless = (
        hash_strings(model.decode(ids)).view(np.int64) == rows["checksum"].to_numpy()
    )
    return pa.table({"doc_id": rows["doc_id"], "ids": ids, "lossless": lossless})
