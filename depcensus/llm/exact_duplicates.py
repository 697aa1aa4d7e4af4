"""Exact deduplication using an index of previously seen texts.

The index is a minimal perfect hash over the distinct SHA-256 digests of historical documents,
partitioned into shards of bounded size. Each slot stores the full digest and the locator of the
canonical row. A document is a duplicate of a historical one only if both its digest and its text
match the slot's, byte for byte. All other documents are deduplicated against each other. Duplicates
are counted before the shuffle, so a text that makes up a third of the corpus is looked up once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depcensus.llm.blocks import flatten_bytes
from depcensus.llm.perfect_hash import build_levels, find_slots
from depcensus.llm.relations import (
    join_skewed_groups,
    locator,
    materialize_lookup_table,
    hash_bucket,
    filter_kept_documents,
)
from depcensus.llm.tasks import ship_package
from depcensus.session import shuffle_partitions
from depcensus.storage import materialize

_KEYS_PER_SHARD = 500_000
_INDEX_ENTRY_SCHEMA = "digest binary, keep_id bigint, locator bigint, group_size bigint"


@dataclass(frozen=True)
class DigestIndex:
    """Sharded digest index with one row per slot. Each shard's first slot stores its hash function."""

    slots: DataFrame
    shards: int

    @classmethod
    def build(cls, history_df: DataFrame) -> "DigestIndex":
        """Index the distinct texts in `history_df`, keeping the largest `doc_id` for each."""
        return cls.of_fingerprints(_compute_fingerprints(history_df))

    @classmethod
    def of_fingerprints(cls, fingerprints_df: DataFrame) -> "DigestIndex":
        """Build an index from (doc_id, digest, locator) rows."""
        spark = fingerprints_df.sparkSession
        ship_package(spark)
        num_shards = max(
            shuffle_partitions(spark), fingerprints_df.count() // _KEYS_PER_SHARD + 1
        )
        slots_df = (
            _group_by_digest(fingerprints_df)
            .withColumn("shard", hash_bucket("digest", num_shards))
            .groupBy("shard")
            .applyInArrow(
                _build_index_shard,
                f"{_INDEX_ENTRY_SCHEMA}, shard bigint, slot bigint, levels array<binary>",
            )
        )
        return cls(materialize(slots_df), num_shards)

    def save(self, path: str) -> None:
        """Write the index to a new directory for deduplicating later batches."""
        self.slots.withColumn("shards", F.lit(self.shards)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        """Load an index written by `save`."""
        index_df = spark.read.parquet(path)
        return cls(
            index_df.drop("shards"), index_df.agg(F.max("shards")).first()[0] or 1
        )

    def look_up(self, digests_df: DataFrame) -> DataFrame:
        """Return index entries matching `digests_df` on `digest`, with the query locator in `asked`."""
        ship_package(digests_df.sparkSession)
        queries_df = digests_df.select(
            F.col("digest").alias("wanted"),
            F.col("locator").alias("asked"),
            hash_bucket("digest", self.shards).alias("shard"),
        )
        cogrouped = queries_df.groupBy("shard").cogroup(self.slots.groupBy("shard"))
        return cogrouped.applyInArrow(
            _probe_index_shard, f"{_INDEX_ENTRY_SCHEMA}, asked bigint"
        )


def match_history(
    incoming_df: DataFrame, history_df: DataFrame, index: DigestIndex
) -> DataFrame:
    """Match new documents against indexed history, returning the `find_exact_duplicates` schema.

    A duplicate of a historical text maps to its canonical row in the history, and `group_size`
    counts rows in both tables. If that row's text is no longer in `history_df`, the incoming
    document is treated as new.
    """
    fingerprints_df = materialize(_compute_fingerprints(incoming_df))
    joined_df = join_skewed_groups(
        fingerprints_df,
        _resolve_duplicates(fingerprints_df, incoming_df, history_df, index),
        "digest",
    )
    history_count = F.col("earlier")
    return _build_results(
        joined_df, F.col("group_size") + history_count, may_stay=history_count == 0
    )


def find_exact_duplicates(documents_df: DataFrame) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256, locator) for each input row.

    The largest ID in each duplicate group is kept, so the upper half of the IDs is indexed as
    history and the remaining rows are matched against it. Null text is treated as an empty string.
    Null IDs rank lowest, and all rows sharing the canonical ID and text are marked `kept`.
    """
    fingerprints_df = materialize(_compute_fingerprints(documents_df))
    median_id = fingerprints_df.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    is_history = (F.col("doc_id") >= F.lit(median_id)).eqNullSafe(True)
    index = DigestIndex.of_fingerprints(fingerprints_df.filter(is_history))
    history_df = documents_df.filter(is_history)
    incoming_df = documents_df.filter(~is_history)
    incoming_groups_df = _resolve_duplicates(
        fingerprints_df.filter(~is_history), incoming_df, history_df, index
    )

    def build_join_key(history_flag: Column | bool) -> Column:
        return F.struct("digest", F.lit(history_flag).alias("is_history")).alias("text")

    group_dfs = (
        df.select(build_join_key(history_flag), "keep_id", "group_size")
        for history_flag, df in ((True, index.slots), (False, incoming_groups_df))
    )
    total_group_size = F.sum("group_size").over(
        Window.partitionBy("text.digest", "keep_id")
    )
    groups_df = DataFrame.union(*group_dfs).withColumn("in_both", total_group_size)
    joined_df = join_skewed_groups(
        fingerprints_df.select("*", build_join_key(is_history)), groups_df, "text"
    )
    return _build_results(joined_df, F.col("in_both"), may_stay=F.lit(True))


def drop_exact_duplicates(documents_df: DataFrame) -> DataFrame:
    """Return exactly one row per distinct text, preserving all columns."""
    return filter_kept_documents(documents_df, find_exact_duplicates(documents_df))


def _compute_fingerprints(documents_df: DataFrame) -> DataFrame:
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return documents_df.select(
        "doc_id", digest.alias("digest"), locator().alias("locator")
    )


def _group_by_digest(fingerprints_df: DataFrame) -> DataFrame:
    canonical_locator = F.coalesce(F.max_by("locator", "doc_id"), F.max("locator"))
    return fingerprints_df.groupBy("digest").agg(
        F.max("doc_id").cast("bigint").alias("keep_id"),
        canonical_locator.alias("locator"),
        F.count("*").alias("group_size"),
    )


def _resolve_duplicates(
    fingerprints_df: DataFrame,
    incoming_df: DataFrame,
    history_df: DataFrame,
    index: DigestIndex,
) -> DataFrame:
    """Return each distinct text's canonical ID, incoming count and historical count (`earlier`)."""
    groups_df = materialize(_group_by_digest(fingerprints_df))
    matches_df = _verify_hits(index.look_up(groups_df), incoming_df, history_df).select(
        "digest", F.col("keep_id").alias("winner"), F.col("group_size").alias("earlier")
    )
    keep_id = F.when(F.col("earlier").isNull(), F.col("keep_id")).otherwise(
        F.col("winner")
    )
    return groups_df.join(matches_df, "digest", "left").select(
        "digest",
        keep_id.alias("keep_id"),
        "group_size",
        F.zeroifnull("earlier").alias("earlier"),
    )


def _verify_hits(
    hits_df: DataFrame, incoming_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return index hits whose text is byte-identical to the historical text at the slot's locator."""
    hits_df = materialize_lookup_table(hits_df)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    candidates_df = incoming_df.select(
        locator().alias("asked"), text_bytes.alias("ours")
    ).join(hits_df, "asked")
    canonical_df = history_df.select(
        locator().alias("found"), text_bytes.alias("theirs")
    )
    locator_matches = F.col("found") == F.col("locator")
    canonical_df = canonical_df.join(hits_df.select("locator"), locator_matches, "semi")
    is_exact_match = locator_matches & (F.col("ours") == F.col("theirs"))
    return (
        candidates_df.distinct()
        .join(canonical_df.distinct(), is_exact_match, "semi")
        .drop("ours")
    )


def _build_results(
    joined_df: DataFrame, group_size: Column, may_stay: Column
) -> DataFrame:
    return joined_df.select(
        "doc_id",
        "keep_id",
        group_size.alias("group_size"),
        (may_stay & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "locator",
    )


def _digests_to_keys(digests: pa.ChunkedArray) -> np.ndarray:
    return flatten_bytes(digests.combine_chunks())[0].view("<u8").reshape(-1, 4)


def _build_index_shard(entries: pa.Table) -> pa.Table:
    keys = _digests_to_keys(entries["digest"])
    levels = build_levels(keys)
    slots = entries.append_column("slot", pa.array(find_slots(levels, keys))).sort_by(
        "slot"
    )
    levels_column = pa.array(
        [levels] + [None] * (len(slots) - 1), pa.list_(pa.binary())
    )
    return slots.append_column("levels", levels_column)


def _probe_index_shard(asked: pa.Table, slots: pa.Table) -> pa.Table:
    slots = slots.sort_by("slot")
    slot_indices = np.full(len(asked), -1)
    if len(slots) and len(asked):
        slot_indices = find_slots(
            slots["levels"][0].as_py(), _digests_to_keys(asked["wanted"])
        )
    asked = asked.filter(slot_indices >= 0)
    entries = slots.drop_columns(["shard", "slot", "levels"]).take(
        slot_indices[slot_indices >= 0]
    )
    digest_matches = pc.equal(entries["digest"], asked["wanted"])
    return entries.append_column("asked", asked["asked"]).filter(digest_matches)
