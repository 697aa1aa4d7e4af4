"""Library co-occurrence, frequent itemsets and migrations between libraries."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depcensus.functions.names import node_key
from depcensus.operators.history import NEW, REMOVED
from depcensus.operators.pairs import TILE_SIZE, join_in_tiles, count_shared_users
from depcensus.operators.skew import join_skewed, top_per_group
from depcensus.session import shuffle_partitions
from depcensus.storage import materialize, materialize_with_metrics

_COMMIT_KEYS = ["user", "time", "commit"]
_MIGRATION_KEYS = ["from_library", "to_library"]


def find_co_occurring_libraries(
    edges: DataFrame, top_n: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return each library's top co-occurring libraries by Jaccard similarity of their users."""
    package_count = edges.select(F.count_distinct("src_key")).scalar()
    overlap = F.col("shared_users")
    library_users = F.col("library_users")
    companion_users = F.col("companion_users")
    pairs = count_shared_users(edges, min_shared).withColumn(
        "jaccard", overlap / (library_users + companion_users - overlap)
    )
    lift = (
        overlap.cast("double")
        * package_count
        / (library_users.cast("double") * companion_users)
    )
    return top_per_group(
        pairs, ["library"], [F.desc("jaccard"), "companion"], top_n
    ).select(
        "library", "place", "companion", "shared_users", "jaccard", lift.alias("lift")
    )


def find_frequent_itemsets(
    edges: DataFrame, min_percent: int = 1, min_packages: int = 8
) -> DataFrame:
    """Find all sets of two or more libraries that meet the minimum support across packages.

    Baskets contain only individually frequent libraries. Their number is at most
    100 / `min_percent` times the average library count per package, which bounds the size of every
    basket and FP-tree.
    """
    spark = edges.sparkSession
    package_count = edges.select("src_key").distinct().count()
    min_count = max(min_packages, -(-package_count * min_percent // 100))
    frequent_libraries = (
        edges.groupBy("dst_key").count().filter(F.col("count") >= min_count)
    )
    baskets, metrics = materialize_with_metrics(
        join_skewed(edges, frequent_libraries, "dst_key", "left_semi")
        .groupBy("src_key")
        .agg(F.collect_list("dst_key").alias("items"))
        .filter(F.size("items") > 1),
        baskets=F.count("*"),
    )
    if metrics["baskets"] < min_count:
        itemsets = baskets.limit(0).withColumn("freq", F.lit(0).cast("bigint"))
    else:
        # FPGrowth rounds its count threshold up; subtracting 0.5 makes it exactly `min_count`.
        min_support = (min_count - 0.5) / metrics["baskets"]
        fp_growth = FPGrowth(
            minSupport=min_support, numPartitions=shuffle_partitions(spark)
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.filter(F.size("items") > 1).select(
        F.sort_array("items").alias("libraries"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("package_count"),
        F.try_divide("freq", F.lit(package_count)).alias("support"),
    )


def find_migrations(events: DataFrame) -> DataFrame:
    """Find library pairs where at least two packages replaced one with the other in a commit.

    A single package cannot qualify a pair, so the package with the largest commit has its oversized
    commits excluded from pair generation. They are only checked for pairs found in other commits.
    """
    changes, metrics = materialize_with_metrics(
        _get_candidate_changes(events), largest=F.max(F.struct("group_size", "user"))
    )
    largest_commit = metrics["largest"]
    if largest_commit and largest_commit.group_size > TILE_SIZE:
        is_oversized = (F.col("user") == largest_commit.user) & (
            F.col("group_size") > TILE_SIZE
        )
        swaps = materialize(_find_swaps(changes.filter(~is_oversized)))
        swaps = swaps.unionByName(
            _find_matching_swaps(changes.filter(is_oversized), swaps)
        )
    else:
        swaps = _find_swaps(changes)

    # Both directions of a pair share a window partition, which avoids a self-join on the counts.
    migration_counts = swaps.groupBy(*_MIGRATION_KEYS).agg(
        F.count_distinct("user").alias("package_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    pair_window = Window.partitionBy(
        F.least(*_MIGRATION_KEYS), F.greatest(*_MIGRATION_KEYS)
    )
    bidirectional_count = F.sum("package_count").over(pair_window)
    return (
        migration_counts.withColumn(
            "reverse_count", bidirectional_count - F.col("package_count")
        )
        .filter(F.col("package_count") >= 2)
        .select(
            *_MIGRATION_KEYS,
            "package_count",
            "reverse_count",
            "first_time",
            "last_time"
        )
    )


def _get_candidate_changes(events: DataFrame) -> DataFrame:
    """Return removals and additions from commits with both, for libraries with multiple users."""
    changes = events.filter(
        F.col("event").isin(NEW, REMOVED) & F.col("commit").isNotNull()
    ).select(
        node_key("package").alias("user"),
        "time",
        "commit",
        node_key("dependency").alias("library"),
        (F.col("event") == REMOVED).alias("dropped"),
    )
    changes = materialize(changes.distinct())
    multi_user_libraries = (
        changes.groupBy("library", "dropped")
        .agg(F.count_distinct("user").alias("users"))
        .filter(F.col("users") >= 2)
    )
    changes = join_skewed(changes, multi_user_libraries, "library", "left_semi")
    commits = (
        changes.groupBy(*_COMMIT_KEYS)
        .agg(F.count_if("dropped").alias("group_size"), F.count("*").alias("changes"))
        .filter(F.col("group_size").between(1, F.col("changes") - 1))
    )
    return join_skewed(changes, commits.drop("changes"), _COMMIT_KEYS)


def _split_removals_and_additions(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    removals = changes.filter("dropped").withColumnRenamed("library", "from_library")
    additions = changes.filter(~F.col("dropped")).withColumnRenamed(
        "library", "to_library"
    )
    return removals.drop("dropped"), additions.drop("dropped")


def _find_swaps(changes: DataFrame) -> DataFrame:
    swaps = join_in_tiles(
        *_split_removals_and_additions(changes), _COMMIT_KEYS, "from_library"
    )
    return swaps.filter(F.col("from_library") != F.col("to_library")).select(
        *_MIGRATION_KEYS, "user", "time"
    )


def _find_matching_swaps(changes: DataFrame, known_swaps: DataFrame) -> DataFrame:
    """Find swaps in `changes` whose library pair appears in `known_swaps` in either direction."""
    removals, additions = _split_removals_and_additions(changes.drop("group_size"))
    pairs = (
        known_swaps.select(*_MIGRATION_KEYS)
        .union(known_swaps.select(*reversed(_MIGRATION_KEYS)))
        .distinct()
    )
    matched_removals = join_skewed(pairs, removals, "from_library")
    return join_skewed(
        matched_removals, additions, [*_COMMIT_KEYS, "to_library"]
    ).select(*_MIGRATION_KEYS, "user", "time")
