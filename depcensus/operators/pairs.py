"""Count co-occurrences without letting a skewed group stall the job.

Nothing is capped or sampled. Groups are first pruned to members that can still reach the minimum
support, and any remaining large group is salted into tiles that are distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depcensus.operators.skew import join_skewed
from depcensus.session import shuffle_partitions
from depcensus.storage import materialize

# Target number of a group's left-side rows per tile (salt bucket).
TILE_SIZE = 256


def with_group_size(df: DataFrame, keys: Sequence[str], min_size: int = 2) -> DataFrame:
    """Add `group_size` and keep only groups with at least `min_size` rows."""
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("group_size"))
    return join_skewed(df, group_sizes.filter(F.col("group_size") >= min_size), keys)


def join_in_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *salt_cols: str
) -> DataFrame:
    """Run a salted join for keys with high fan-out. Both sides must have a `group_size` column.

    Each group's left side is hashed into tiles by `salt_cols`, and its right side is replicated
    to every tile so that tiles can be joined in parallel. Adaptive query execution cannot do this:
    it sees only a join's small input, not its large output.
    """
    num_tiles = F.ceil(F.col("group_size") / TILE_SIZE)
    salted_df = left.withColumn("_tile", F.pmod(F.xxhash64(*salt_cols), num_tiles))
    replicated_df = right.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    join_keys = [*keys, "_tile"]
    num_partitions = shuffle_partitions(left.sparkSession)
    salted_df, replicated_df = (
        df.repartition(num_partitions, *join_keys) for df in (salted_df, replicated_df)
    )
    return salted_df.join(replicated_df, join_keys).drop("_tile", "group_size")


def count_shared_users(edges: DataFrame, min_support: int) -> DataFrame:
    """Return the ordered (`library`, `companion`) pairs with at least `min_support` shared users.

    Includes `shared_users`, `library_users` and `companion_users`. The `min_support - 1` packages
    with the most libraries cannot meet the threshold alone, so they can skip the self-join: each
    library tracks them in a bitmask, and the bits common to a pair are added to its count.
    """
    out_degrees = edges.groupBy("src_key").count().filter(F.col("count") > TILE_SIZE)
    hot_keys = [
        row.src_key
        for row in out_degrees.orderBy(F.desc("count")).take(min(min_support - 1, 62))
    ]
    libraries = (
        edges.groupBy("dst_key")
        .agg(
            F.count("*").alias("users"),
            F.bit_or(_value_bitmask("src_key", hot_keys)).alias("wide_users"),
        )
        .filter(F.col("users") >= min_support)
    )
    eligible_edges = join_skewed(
        edges.filter(~F.col("src_key").isin(hot_keys)), libraries, "dst_key"
    )
    usage_df = materialize(with_group_size(eligible_edges, ["src_key"]))
    left, right = (
        usage_df.withColumnsRenamed(
            {"dst_key": s, "users": f"{s}_users", "wide_users": f"{s}_wide"}
        )
        for s in "ab"
    )
    shared_hot_key_count = F.bit_count(F.col("a_wide").bitwiseAND(F.col("b_wide")))
    pairs = (
        join_in_tiles(left, right, ["src_key"], "a")
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b", "a_users", "b_users")
        .agg((F.count("*") + F.max(shared_hot_key_count)).alias("shared_users"))
        .filter(F.col("shared_users") >= min_support)
    )
    symmetric_pairs = F.stack(
        F.lit(2), "a", "b", "a_users", "b_users", "b", "a", "b_users", "a_users"
    )
    return pairs.select(
        symmetric_pairs.alias(
            "library", "companion", "library_users", "companion_users"
        ),
        "shared_users",
    )


def _value_bitmask(column: str, values: Sequence[str]) -> Column:
    bits = [F.when(F.col(column) == value, 1 << n) for n, value in enumerate(values)]
    return F.coalesce(*bits, F.lit(0)).cast("bigint")
