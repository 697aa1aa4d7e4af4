"""Bloom filter cascade: exact set membership in a few bits per key, over a known key universe.

The first filter holds the member keys. The second holds the first filter's false positives among
the non-members, the third holds the second's false positives among the members, and so on until a
filter has no false positives (Larisch et al., "CRLite", 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depcensus.llm.blocks import hash_strings, prefix_sums, splitmix64
from depcensus.llm.tasks import map_texts, ship_package
from depcensus.storage import materialize_with_metrics


@dataclass(frozen=True)
class BloomFilter:
    """One level of the cascade, with its bit array packed into 64-bit words."""

    words: np.ndarray
    probes: int
    seed: int

    def places(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word index and bit mask of every key, once per probe."""
        for salt in splitmix64(
            np.arange(self.probes, dtype=np.uint64) + (self.seed << 8 | 1)
        ):
            mixed = splitmix64(hashes + salt)
            yield ((mixed >> 6) % len(self.words)).astype(np.int64), np.uint64(1) << (
                mixed & 63
            )

    def may_hold(self, keys: pa.Array) -> np.ndarray:
        """Test each key for membership. False means the key was definitely not added."""
        hits = [
            self.words[index] & mask != 0
            for index, mask in self.places(self.hashes(keys))
        ]
        return np.logical_and.reduce(hits)

    def hashes(self, keys: pa.Array) -> np.ndarray:
        """Hash keys with this level's seed, so that no two keys collide at every level."""
        return hash_strings(keys, self.seed)


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    bits_per_key: int = 10,
    max_bytes: int = 256 << 20,
) -> list[BloomFilter]:
    """Build a cascade that separates the `key` values of `members` from the rest of `universe`.

    The universe is scanned once, and only its false positives are shuffled. Null keys are ignored.
    The cascade is broadcast to every task, so a ValueError is raised if it exceeds `max_bytes`.
    """
    spark = members.sparkSession
    included, num_keys = _materialize_keys(members.select("key").dropna().distinct())
    excluded = universe.select("key").dropna()
    levels = []
    while num_keys:
        num_words = num_keys * bits_per_key // 64 + 1
        if 8 * (num_words + sum(len(level.words) for level in levels)) > max_bytes:
            raise ValueError(f"the cascade needs more than {max_bytes} bytes")
        level = BloomFilter(
            np.zeros(num_words, np.uint64), round(bits_per_key * 0.69), len(levels)
        )
        _add_keys(level, included)
        false_positives = excluded.filter(
            F.size(filter_members(spark, [level], F.array("key"))) > 0
        )
        if not levels:
            false_positives = false_positives.distinct().exceptAll(included)
        levels.append(level)
        excluded, (included, num_keys) = included, _materialize_keys(false_positives)
    return levels


def filter_members(
    spark: SparkSession, levels: Sequence[BloomFilter], keys: Column
) -> Column:
    """Filter an array column to member keys. Exact for keys in the cascade's universe."""
    ship_package(spark)
    broadcast_levels = spark.sparkContext.broadcast(levels)

    def filter_batch(key_lists: pa.Array) -> pa.Array:
        flat_keys = key_lists.flatten()
        encoded = flat_keys.dictionary_encode()
        candidates = np.arange(len(encoded.dictionary))
        hit_counts = np.zeros(len(encoded.dictionary), int)
        for level in broadcast_levels.value:
            candidates = candidates[level.may_hold(encoded.dictionary.take(candidates))]
            hit_counts[candidates] += 1
        is_member = (hit_counts % 2 == 1)[encoded.indices.to_numpy()]
        offsets = prefix_sums(key_lists.value_lengths().fill_null(0).to_numpy())
        return pa.ListArray.from_arrays(
            prefix_sums(is_member)[offsets], flat_keys.filter(is_member)
        )

    return F.arrow_udf(filter_batch, "array<string>").asNondeterministic()(keys)


def _materialize_keys(keys: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(keys, size=F.count("*"))
    return materialized, metrics["size"]


def _add_keys(level: BloomFilter, keys: DataFrame) -> None:
    """Add keys to the filter. Executors OR the bits by word; only those words are collected."""
    broadcast_level = keys.sparkSession.sparkContext.broadcast(level)

    def compute_bit_masks(block: pa.Array) -> dict:
        indices, masks = zip(
            *broadcast_level.value.places(broadcast_level.value.hashes(block)),
            strict=True,
        )
        return {
            "word": np.concatenate(indices),
            "bits": np.concatenate(masks).view(np.int64),
        }

    bit_masks = map_texts(
        keys.toDF("text"), compute_bit_masks, "word bigint, bits bigint"
    )
    merged = bit_masks.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    level.words[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
