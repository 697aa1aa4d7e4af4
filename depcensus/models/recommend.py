"""Library recommendations based on dependency co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depcensus.operators.pairs import (
    TILE_SIZE,
    join_in_tiles,
    count_shared_users,
    with_group_size,
)
from depcensus.operators.skew import Groups, join_skewed, top_per_group
from depcensus.operators.vertices import ENDPOINT_KEYS
from depcensus.session import shuffle_partitions
from depcensus.storage import materialize

# Minimum support and confidence for a library pair to qualify as an association rule.
_MIN_SHARED_USERS = 3
_MIN_CONFIDENCE = 0.1
# Pseudocount added to the denominator to avoid overestimating confidence for rare libraries.
_SHRINKAGE = 10


def recommend(links: DataFrame, popular: DataFrame, top_k: int = 10) -> DataFrame:
    """Recommend the `top_k` libraries that each package (`package_key`) does not already use.

    Candidates are scored by summing the confidence of the association rules from the package's
    current libraries. Packages with too few candidates fall back to `popular`, the output of
    `recommend_popular`, for the remainder.
    """
    confidence = F.col("shared_users") / (F.col("library_users") + _SHRINKAGE)
    # Decimal sums are order-independent, which keeps the ranking deterministic.
    rules = (
        count_shared_users(links, _MIN_SHARED_USERS)
        .filter(confidence >= _MIN_CONFIDENCE)
        .select(
            "library", "library_users", "companion", confidence.cast("decimal(8,7)")
        )
        .toDF("dst_key", "group_size", "companion", "vote")
    )
    antecedents = with_group_size(links, ["dst_key"], _MIN_SHARED_USERS)
    candidates = join_in_tiles(antecedents, rules, ["dst_key"], "src_key").select(
        "src_key", F.col("companion").alias("dst_key"), "vote"
    )
    existing_links = links.withColumn("used", F.lit(True))
    fallback = popular.select("package_key", "library", "score").toDF(
        *ENDPOINT_KEYS, "score"
    )
    score = F.coalesce(F.sum("vote").cast("double"), F.max("score"))
    scored = (
        candidates.unionByName(existing_links, allowMissingColumns=True)
        .unionByName(fallback, allowMissingColumns=True)
        .groupBy(*ENDPOINT_KEYS)
        .agg(score.alias("score"), F.bool_or("used").alias("used"))
    )
    return _top_recommendations(scored.filter(F.col("used").isNull()), top_k)


def recommend_popular(links: DataFrame, top_k: int = 10) -> DataFrame:
    """Recommend the most popular libraries that each package does not already use, as a baseline.

    Scores are negative so that these rank below all rule-based recommendations.
    """
    libraries = materialize(
        links.groupBy("dst_key").agg(
            (-F.count("*")).alias("rarity"), F.lit(0).alias("chart")
        )
    )
    ranking = Groups.measure(libraries, "chart").in_order(
        libraries, ["rarity", "dst_key"], position="position"
    )
    score = (-1.0 - F.col("position")).alias("score")
    candidates = join_skewed(
        _candidate_positions(links, top_k), ranking, "position"
    ).select(*ENDPOINT_KEYS, score)
    return _top_recommendations(
        candidates.join(links, list(ENDPOINT_KEYS), "left_anti"), top_k
    )


def mark_adopted(recommendations: DataFrame, later_links: DataFrame) -> DataFrame:
    """Add an `adopted` flag indicating whether each recommendation appears in `later_links`."""
    labels = later_links.select(*ENDPOINT_KEYS, F.lit(True)).toDF(
        "package_key", "library", "adopted"
    )
    labelled = recommendations.join(labels, ["package_key", "library"], "left").fillna(
        False
    )
    return labelled.select(*recommendations.columns, "adopted")


def _candidate_positions(links: DataFrame, top_k: int) -> DataFrame:
    """Generate enough ranks to leave `top_k` after excluding each package and its dependencies."""
    first, last = F.col("first"), F.col("last")
    positions = F.sequence(first, F.least(first + TILE_SIZE - 1, last))
    return (
        links.groupBy("src_key")
        .agg((F.count("*") + top_k).alias("last"))
        .withColumn("first", F.explode(F.sequence(F.lit(0), last, F.lit(TILE_SIZE))))
        .repartition(shuffle_partitions(links.sparkSession), "src_key", "first")
        .select("src_key", F.explode(positions).alias("position"))
    )


def _top_recommendations(candidates: DataFrame, top_k: int) -> DataFrame:
    eligible = candidates.filter(F.col("src_key") != F.col("dst_key"))
    return top_per_group(
        eligible, ["src_key"], [F.desc("score"), "dst_key"], top_k
    ).select(
        F.col("src_key").alias("package_key"),
        "place",
        F.col("dst_key").alias("library"),
        "score",
    )
