"""Find packages with similar library sets using an exact Jaccard similarity join.

Identical sets are first deduplicated to one representative. Each set is then sorted by ascending
library frequency. Similar sets must have overlapping prefixes in that order (the prefix and
positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008),
so sets are joined only on rare libraries, and ubiquitous libraries generate no candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depcensus.operators.pairs import join_in_tiles, with_group_size
from depcensus.operators.skew import Groups, join_skewed
from depcensus.storage import materialize

# Sets up to this size must share two prefix libraries, which is far more selective than one.
_NARROW = 64


def find_similar_packages(
    edges: DataFrame, threshold: Fraction = Fraction(4, 5), min_libraries: int = 8
) -> DataFrame:
    """Return all pairs (`key_a`, `key_b`) whose library sets meet the Jaccard threshold."""
    if min_libraries * threshold <= 1:
        raise ValueError("similar packages must have to share at least two libraries")
    members = _group_identical_sets(edges, min_libraries)
    sets = members.filter(F.col("src_key") == F.col("set_key"))
    self_pairs = sets.filter(F.col("copies") > 1).select(
        F.col("set_key").alias("a"),
        F.col("set_key").alias("b"),
        F.col("size").alias("shared_libraries"),
        F.lit(1.0).alias("jaccard"),
    )
    pairs = _find_similar_sets(_rank_by_rarity(edges, sets), threshold).unionByName(
        self_pairs
    )

    left = join_skewed(
        pairs, members.select("set_key", "src_key").toDF("a", "one"), "a"
    )
    left = join_skewed(
        left, sets.select("set_key", "copies").toDF("b", "group_size"), "b"
    )
    right = members.select("set_key", "src_key", "copies").toDF(
        "b", "other", "group_size"
    )
    return (
        join_in_tiles(left, right, ["b"], "one")
        .filter((F.col("a") != F.col("b")) | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other").alias("key_a"),
            F.greatest("one", "other").alias("key_b"),
            "shared_libraries",
            "jaccard",
        )
    )


def _group_identical_sets(edges: DataFrame, min_libraries: int) -> DataFrame:
    """Group packages that have identical library sets.

    Returns each package's set `size`, the smallest package key in its group (`set_key`) and the
    number of packages in the group (`copies`).
    """
    # An order-independent 128-bit digest identifies a set without collecting it.
    digest = [
        F.bit_xor(F.xxhash64(F.lit(half), "dst_key")).alias(half)
        for half in ("high", "low")
    ]
    packages = (
        edges.groupBy("src_key")
        .agg(F.count("*").alias("size"), *digest)
        .filter(F.col("size") >= min_libraries)
    )
    fingerprint_columns = ["size", "high", "low"]
    sets = packages.groupBy(*fingerprint_columns).agg(
        F.min("src_key").alias("set_key"), F.count("*").alias("copies")
    )
    return materialize(
        join_skewed(packages, sets, fingerprint_columns).drop("high", "low")
    )


def _rank_by_rarity(edges: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each set's edges with their `position` in ascending order of library frequency."""
    set_edges = join_skewed(edges, sets.select("src_key", "size"), "src_key")
    user_counts = edges.groupBy("dst_key").agg(F.count("*").alias("users"))
    ranked = Groups.measure(edges, "src_key").in_order(
        join_skewed(set_edges, user_counts, "dst_key"),
        ["users", "dst_key"],
        position="position",
    )
    return materialize(ranked.drop("users"))


def _find_similar_sets(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    def meets_threshold(overlap: Column) -> Column:
        union_size = F.col("a_size") + F.col("b_size") - overlap
        return overlap * threshold.denominator >= union_size * threshold.numerator

    signatures = materialize(
        with_group_size(_signatures(ranked, threshold), ["signature"])
    )
    a, b = (
        signatures.withColumnsRenamed(
            {"src_key": s, "size": f"{s}_size", "most": f"{s}_most"}
        )
        for s in "ab"
    )
    candidates = (
        join_in_tiles(a, b, ["signature"], "a")
        .filter(
            (F.col("a") < F.col("b")) & meets_threshold(F.least("a_most", "b_most"))
        )
        .select("a", "b", "a_size", "b_size")
        .distinct()
    )
    libraries = ranked.select("src_key", "dst_key")
    a_libraries = join_skewed(candidates, libraries.toDF("a", "dst_key"), "a")
    overlap = F.col("shared_libraries")
    return (
        join_skewed(
            a_libraries, libraries.toDF("b", "dst_key"), ["b", "dst_key"], "left_semi"
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_libraries"))
        .filter(meets_threshold(overlap))
        .withColumn("jaccard", overlap / (F.col("a_size") + F.col("b_size") - overlap))
        .drop("a_size", "b_size")
    )


def _signatures(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Hash each set's prefix libraries so that similar sets share at least one signature.

    `most` is an upper bound on the overlap with any set whose first match is that signature.
    """
    size, position = F.col("size"), F.col("position")
    max_unmatched = size - F.ceil(size * threshold.numerator / threshold.denominator)
    single_signatures = ranked.filter(
        (size > _NARROW) & (position <= max_unmatched)
    ).select(
        "src_key",
        "size",
        F.xxhash64("dst_key").alias("signature"),
        (size - position).alias("most"),
    )
    pair_signatures = (
        ranked.filter(
            (size <= int(_NARROW / threshold)) & (position <= max_unmatched + 1)
        )
        .groupBy("src_key", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "dst_key"))).dst_key.alias(
                "early"
            )
        )
        .select("*", F.posexplode("early").alias("position", "second"))
        .withColumn("first", F.explode(F.slice("early", 1, position)))
        .select("src_key", "size", F.xxhash64("first", "second"), size - position + 1)
    )
    return single_signatures.union(pair_signatures)
