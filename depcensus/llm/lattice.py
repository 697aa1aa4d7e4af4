"""Segment words into subword pieces using a vocabulary join and Viterbi decoding.

For a unigram model, a path's cost is the sum of its pieces' costs. BPE has no additive cost: it
greedily applies the highest-priority merge available. The same decoder reproduces BPE when a
path's cost is the sorted list of merge steps within its pieces, compared lexicographically.
This works because any other path first differs from the BPE path by missing one of its merges.
"""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depcensus.functions.binding import let
from depcensus.llm.piece_model import MERGE_STEPS_PER_POSITION, PieceModel

_INFINITE_COST = 2**63 - 1


def segment_words(
    words: DataFrame, model: PieceModel, key_cols: Sequence[str], passthrough_col: str
) -> DataFrame:
    """Segment each row of `words`, returning `key_cols`, `passthrough_col` and the piece `ids`.

    Rows must be unique on `key_cols` and `word`. No shuffle is needed if `words` is already
    partitioned by a subset of `key_cols`.
    """
    piece_table = model.piece_table()
    max_piece_length = pc.max(pc.utf8_length(piece_table["piece"])).as_py()
    pieces = F.broadcast(words.sparkSession.createDataFrame(piece_table))
    start = F.col("start")
    end = F.col("end")
    length = F.length("word")
    edges = (
        words.withColumn("start", F.explode(F.sequence(F.lit(0), length - 1)))
        .withColumn(
            "end",
            F.explode(F.sequence(start + 1, F.least(start + max_piece_length, length))),
        )
        .withColumn("piece", F.substring("word", start + 1, end - start))
        .join(pieces, "piece", "left")
        .filter(F.col("id").isNotNull() | (end == start + 1))
    )
    # Out-of-vocabulary characters also get an edge, with a negative ID encoding their position.
    oov_cost = (
        F.array() if model.is_bpe else F.lit(pc.max(piece_table["cost"]).as_py() + 10)
    )
    edge = F.struct(
        end,
        start,
        F.coalesce("id", -end).alias("id"),
        F.coalesce("cost", oov_cost).alias("cost"),
    )
    first_edge_value = F.when(end == 1, F.col(passthrough_col)).alias(passthrough_col)
    lattices = (
        edges.select(
            F.xxhash64("word").alias("hash"),
            *key_cols,
            "word",
            edge.alias("edge"),
            first_edge_value
        )
        .groupBy("hash", *key_cols, "word")
        .agg(
            F.sort_array(F.collect_list("edge")).alias("edges"),
            F.first(passthrough_col, ignorenulls=True).alias(passthrough_col),
        )
    )
    path = _best_path(F.col("edges"), model.is_bpe)
    ids = let(
        path, lambda ids: _apply_byte_fallback(ids, F.col("word"), model.first_byte_id)
    )
    return lattices.select(*key_cols, passthrough_col, ids.alias("ids"))


def _best_path(edges: Column, is_bpe: bool) -> Column:
    """Return the piece IDs on the minimum-cost path. `edges` must be sorted by (end, start).

    The accumulator holds `best`, the optimal path to each finalized position, and `leader`, the
    best candidate so far for the next position. The single-character edge sorts last among the
    edges ending at a position, so it finalizes that position.
    """

    def make_path(cost: Column, last_start: Column, ids: Column) -> Column:
        return F.struct(
            cost.alias("cost"), last_start.alias("last_start"), ids.alias("ids")
        )

    def make_state(best: Column, candidate: Column) -> Column:
        return F.struct(best.alias("best"), candidate.alias("leader"))

    def relax_edge(acc: Column, edge: Column) -> Column:
        prefix = acc.best[edge.start]

        def select_best_path(cost: Column) -> Column:
            ids = F.concat(prefix.ids, F.array(edge.id))
            return F.least(acc.leader, make_path(cost, edge.start, ids))

        if is_bpe:
            merge_steps = F.transform(
                edge.cost, lambda step: step + edge.start * MERGE_STEPS_PER_POSITION
            )
            cost_via_char = prefix.cost
            cost_via_piece = F.sort_array(F.concat(prefix.cost, merge_steps))
        else:
            cost_via_char = cost_via_piece = prefix.cost + edge.cost
        finalized_state = make_state(
            F.concat(acc.best, F.array(select_best_path(cost_via_char))), null_path
        )
        pending_state = make_state(acc.best, select_best_path(cost_via_piece))
        return F.when(edge.end == edge.start + 1, finalized_state).otherwise(
            pending_state
        )

    initial_cost = F.array(F.lit(_INFINITE_COST)) if is_bpe else F.lit(0.0)
    initial_paths = F.array(
        make_path(initial_cost, F.lit(0), F.array().cast("array<int>"))
    )
    null_path = F.get(initial_paths, 1)
    return F.element_at(
        F.aggregate(edges, make_state(initial_paths, null_path), relax_edge).best, -1
    ).ids


def _apply_byte_fallback(ids: Column, word: Column, first_byte_id: int) -> Column:
    """Replace out-of-vocabulary characters with the piece IDs of their UTF-8 bytes."""

    def expand_id(piece_id: Column) -> Column:
        hex_bytes = F.regexp_extract_all(
            F.hex(F.substring(word, -piece_id, 1)), F.lit(".."), 0
        )
        byte_ids = F.transform(
            hex_bytes, lambda byte: F.conv(byte, 16, 10).cast("int") + first_byte_id
        )
        return F.when(piece_id < 0, byte_ids).otherwise(F.array(piece_id))

    return F.when(
        F.array_min(ids) < 0, F.flatten(F.transform(ids, expand_id))
    ).otherwise(ids)
