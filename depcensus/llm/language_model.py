"""Score text likelihood with a context-mixing language model and a unigram baseline.

Both models are fitted on the full training set and frozen during scoring, so a document's score
does not depend on the other documents being scored, and held-out data never leaks into a model.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depcensus.llm.blocks import Words, dense_ids, prefix_sums, segment_sums
from depcensus.llm.context_mixing import (
    CONTEXT_ORDERS,
    ContextCounts,
    OnlineLearner,
    extract_events,
)
from depcensus.llm.relations import hash_bucket
from depcensus.llm.tasks import map_texts, apply_text_udf
from depcensus.operators.skew import join_skewed
from depcensus.storage import materialize_with_metrics

_BLOCK_BYTES = 2 << 20
_EVENTS_PER_SHARD = 500_000
_SHORT_WORD_BYTES = 64


@dataclass(frozen=True)
class UnigramCounts:
    """Corpus word `counts` (word, count) and totals. `ends` counts one end token per text."""

    counts: DataFrame
    words: int
    distinct_words: int
    ends: int

    def most_frequent(self, limit: int) -> pa.Table:
        """Collect up to `limit` most frequent short words, using a power-of-two count threshold."""
        short_words = self.counts.filter(F.octet_length("word") <= _SHORT_WORD_BYTES)
        return _most_frequent(short_words, limit).toArrow().combine_chunks()


@dataclass(frozen=True)
class CorpusModel:
    """A context-mixing model whose `counts` (event, count) grow with the corpus and stay in Spark.

    Only the `shortest` context's counts and the learners' summed `evidence` are collected to the
    driver.
    """

    counts: DataFrame
    distinct_events: int
    shortest: ContextCounts
    evidence: np.ndarray

    def event_bits(self, events: DataFrame, estimated_count: int) -> DataFrame:
        """Return (event, bits) for distinct `events`. `estimated_count` only affects sharding."""
        evidence = self.evidence

        def predict(counts: list[ContextCounts], shard: pa.Table) -> dict:
            query_events = np.sort(
                _events_to_numpy(shard)[shard["count"].to_numpy() == 0]
            )
            bits = OnlineLearner(counts).model(evidence).event_bits(query_events)
            return {"event": query_events.view(np.int64), "bits": bits.astype(float)}

        rows = self.counts.union(events.select("event", F.lit(0)))
        size = self.distinct_events + estimated_count
        return _map_shards(
            rows, size, self.shortest, predict, "event bigint, bits double"
        )


def count_unigrams(train_df: DataFrame) -> UnigramCounts:
    """Count word frequencies across all texts after ASCII lowercasing."""

    def count_batch_words(texts: pa.Array) -> dict:
        word_counts = (
            pc.ascii_split_whitespace(pc.ascii_lower(texts)).flatten().value_counts()
        )
        return {
            "word": word_counts.field("values"),
            "count": word_counts.field("counts"),
        }

    partial_counts = map_texts(
        train_df, count_batch_words, "word string, count bigint", _BLOCK_BYTES
    )
    counts, totals = materialize_with_metrics(
        partial_counts.filter("word != ''")
        .groupBy("word")
        .agg(F.sum("count").alias("count")),
        words=F.zeroifnull(F.sum("count")),
        distinct_words=F.count("*"),
    )
    return UnigramCounts(counts, **totals, ends=train_df.count())


def fit_mixing_model(train_df: DataFrame) -> CorpusModel:
    """Count events across all texts, then fit the context-mixing weights by online learning.

    Each task trains on its shard of events in deterministic hash order, and the weights are
    averaged across tasks. With an empty training set, every byte costs eight bits.
    """

    def count_batch_events(texts: pa.Array) -> dict:
        events, frequencies = np.unique(extract_events(texts)[0], return_counts=True)
        return {"event": events.view(np.int64), "count": frequencies}

    def fit_shard(counts: list[ContextCounts], shard: pa.Table) -> dict:
        shard = shard.sort_by("draw")
        learner = OnlineLearner(counts)
        learner.learn(_events_to_numpy(shard), shard["count"].to_numpy())
        evidence = learner.evidence()
        return {"place": np.arange(len(evidence)), "value": evidence}

    total = F.sum("count").alias("count")
    partial_counts = map_texts(
        train_df, count_batch_events, "event bigint, count bigint", _BLOCK_BYTES
    )
    counts, metrics = materialize_with_metrics(
        partial_counts.groupBy("event").agg(total), size=F.count("*")
    )
    suffix = F.pmod("event", F.lit(256 ** (CONTEXT_ORDERS[0] + 1))).alias("event")
    suffix_counts = counts.groupBy(suffix).agg(total).toArrow()
    shortest = ContextCounts.of(
        CONTEXT_ORDERS[0],
        _events_to_numpy(suffix_counts),
        suffix_counts["count"].to_numpy(),
    )

    hashed_df = counts.withColumn("draw", F.xxhash64("event"))
    shard_evidence = _map_shards(
        hashed_df, metrics["size"], shortest, fit_shard, "place bigint, value double"
    )
    indices, sums = shard_evidence.groupBy("place").sum("value").toArrow().columns
    evidence = OnlineLearner([]).evidence()
    evidence[indices.to_numpy()] = sums.to_numpy()
    return CorpusModel(counts, metrics["size"], shortest, evidence)


def score_texts(
    documents: DataFrame,
    model: CorpusModel,
    unigrams: UnigramCounts,
    frequent_words: int = 200_000,
    frequent_events: int = 2_000_000,
) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score, bits_per_byte) for each input row.

    Each text is tokenized into lowercased words plus an end token, so a null or empty text has
    only the end token. `score` is the log10 probability under `model`, and `base_score` is the
    log10 probability under the unigram model with add-0.5 smoothing.

    Up to `frequent_words` words and `frequent_events` events are broadcast, so only the rarer ones
    need a shuffle join. These limits do not affect the result. IDs may be null or duplicated.
    """
    estimated_count = min(frequent_events, model.distinct_events)
    frequent_costs = model.event_bits(
        _most_frequent(model.counts, frequent_events), estimated_count
    )
    lookups = frequent_costs.toArrow().sort_by("event"), unigrams.most_frequent(
        frequent_words
    )
    broadcast_lookups = documents.sparkSession.sparkContext.broadcast(lookups)
    result_schema = (
        "bits double, n_bytes bigint, rare_events array<bigint>, "
        "n_words bigint, known bigint, lift double, rare array<string>"
    )
    scores = apply_text_udf(
        documents,
        lambda x: _score_batch(x, *broadcast_lookups.value),
        result_schema,
        _BLOCK_BYTES,
    )
    scored_df = documents.select("doc_id", scores.alias("scored"))
    row_id = F.monotonically_increasing_id().alias("row")
    scored_df, metrics = materialize_with_metrics(
        scored_df.select(row_id, "doc_id", "scored.*"),
        events=F.zeroifnull(F.sum(F.size("rare_events"))),
    )
    rare_events = scored_df.select("row", F.explode("rare_events").alias("event"))
    rare_costs = model.event_bits(
        rare_events.select("event").distinct(), metrics["events"]
    )
    # Force a sort-merge join: size estimates for Python UDF output are too unreliable to broadcast.
    rare_event_scores = (
        join_skewed(rare_events, rare_costs.hint("merge"), "event")
        .groupBy("row")
        .agg(F.sum("bits").alias("rare_bits"))
    )
    rare_word_scores = (
        join_skewed(
            scored_df.select("row", F.explode("rare").alias("word")),
            unigrams.counts,
            "word",
        )
        .groupBy("row")
        .agg(F.count("*"), F.sum(F.log10(2 * F.col("count") + 1)))
        .toDF("row", "rare_known", "rare_lift")
    )

    # Each token scores the out-of-vocabulary log probability plus log10((count + 0.5) / 0.5).
    end_is_known = int(unigrams.ends > 0)
    vocab_size = unigrams.distinct_words + end_is_known + 1
    oov_log_prob = math.log10(0.5 / (unigrams.words + unigrams.ends + 0.5 * vocab_size))
    n_tokens = F.col("n_words") + 1
    lift = F.col("lift") + F.zeroifnull("rare_lift") + math.log10(2 * unigrams.ends + 1)
    bits = F.col("bits") + F.zeroifnull("rare_bits")
    scored_df = scored_df.join(rare_word_scores, "row", "left").join(
        rare_event_scores, "row", "left"
    )
    return scored_df.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("known") + F.zeroifnull("rare_known") + end_is_known).alias("n_known"),
        (n_tokens * oov_log_prob + lift).alias("base_score"),
        (-math.log10(2) * bits).alias("score"),
        (bits / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _score_batch(
    texts: pa.Array, event_costs: pa.Table, word_counts: pa.Table
) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    indices = pc.index_in(words.vocabulary, word_counts["word"].cast(pa.string()))
    counts = word_counts["count"].take(indices).fill_null(0).to_numpy()
    is_rare = (counts == 0)[words.ids]
    rare_words = words.vocabulary.take(words.ids[is_rare])
    fields = {
        **_score_frequent_events(texts, event_costs),
        "n_words": np.diff(words.offsets),
        "known": segment_sums(~is_rare, words.offsets),
        "lift": segment_sums(np.log10(2 * counts + 1)[words.ids], words.offsets),
        "rare": pa.ListArray.from_arrays(
            prefix_sums(is_rare)[words.offsets], rare_words
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _score_frequent_events(texts: pa.Array, event_costs: pa.Table) -> dict:
    """Sum the bits of each text's events found in `event_costs`, and list the unmatched events.

    `event_costs` holds (event, bits) rows and must be sorted by event.
    """
    events, offsets = extract_events(texts)
    ids, unique_events = dense_ids(events.view(np.int64))
    known_events = event_costs["event"].to_numpy()
    indices = known_events.searchsorted(unique_events)
    found = indices < len(known_events)
    found[found] = known_events[indices[found]] == unique_events[found]
    bits = np.zeros(len(unique_events))
    bits[found] = event_costs["bits"].to_numpy()[indices[found]]
    rare_indices = np.flatnonzero(~found[ids])
    return {
        "bits": segment_sums(bits[ids], offsets),
        "n_bytes": np.diff(offsets),
        "rare_events": pa.ListArray.from_arrays(
            rare_indices.searchsorted(offsets), unique_events[ids[rare_indices]]
        ),
    }


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` rows with the highest `count`, using a power-of-two threshold."""
    bit_length = F.length(F.bin("count"))
    total_rows = 0
    for n_bits, n_rows in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        if (total_rows := total_rows + n_rows) > limit:
            return counts.filter(F.col("count") >= 1 << n_bits)
    return counts


def _map_shards(
    rows: DataFrame,
    size: int,
    shortest: ContextCounts,
    shard_fn: Callable[[list[ContextCounts], pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Apply `shard_fn` to each shard of (event, count) `rows`. `size` estimates the total rows.

    Events are partitioned by the second-shortest context, which is a suffix of every longer one.
    Each shard therefore has complete corpus-wide counts for those contexts of its events.
    """

    def process_shard(shard: pa.Table) -> pa.Table:
        events = _events_to_numpy(shard)
        frequencies = shard["count"].to_numpy()
        higher_order_counts = [
            ContextCounts.of(order, events, frequencies) for order in CONTEXT_ORDERS[1:]
        ]
        return pa.table(shard_fn([shortest, *higher_order_counts], shard))

    n_shards = size // _EVENTS_PER_SHARD + 1
    context = F.pmod(F.shiftright("event", 8), F.lit(256 ** CONTEXT_ORDERS[1]))
    sharded_df = rows.withColumn("shard", hash_bucket(context, n_shards)).repartition(
        n_shards, "shard"
    )
    return sharded_df.groupBy("shard").applyInArrow(process_shard, schema)


def _events_to_numpy(rows: pa.Table) -> np.ndarray:
    return rows["event"].to_numpy().view(np.uint64)
