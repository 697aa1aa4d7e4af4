"""Skew-resistant window and join operators.

One repository can account for a third of all commits, and one library for a third of all links.
A plain window or join would send all rows of that key to a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depcensus.functions.arrays import count_below
from depcensus.session import shuffle_partitions
from depcensus.storage import materialize

# Groups up to this many rows are never split: the extra pass would cost more than it saves.
HOT_ROWS_SETTING = "spark.depcensus.hotGroupRows"
_DEFAULT_HOT_ROWS = 20_000

_BUCKETS_PER_TASK = 16
_SLICES_PER_TASK = 8
# Maximum number of slice boundaries to collect or broadcast, per shuffle partition.
_MAX_BOUNDARIES_PER_TASK = 2 * _SLICES_PER_TASK


@dataclass(frozen=True)
class Groups:
    """Grouping keys with skew statistics that identify groups too large for one task.

    A hot group is split into slices of about `slice_rows` consecutive rows, which are sorted by
    separate tasks. `largest` is an upper bound on the row count of any group.
    """

    keys: tuple[str, ...]
    is_hot: Column | None
    slice_rows: int
    largest: int

    @classmethod
    def measure(cls, df: DataFrame, *keys: str, weight: Column | int = 1) -> "Groups":
        """Detect groups that exceed the per-task row threshold, reading only the key columns.

        Rows are counted per hash bucket, so the amount shuffled and collected depends on the number
        of tasks and not on the data. The result is also valid for any subset of `df`. For rows that
        will be exploded, pass the element count as `weight`.
        """
        spark = df.sparkSession
        num_partitions = shuffle_partitions(spark)
        bucket = F.pmod(F.xxhash64(*keys), F.lit(num_partitions * _BUCKETS_PER_TASK))
        bucket_sizes = dict(
            df.groupBy(bucket).agg(F.zeroifnull(F.sum(F.lit(weight)))).collect()
        )
        min_threshold = int(spark.conf.get(HOT_ROWS_SETTING, str(_DEFAULT_HOT_ROWS)))
        threshold = max(min_threshold, sum(bucket_sizes.values()) // num_partitions)
        hot_buckets = [
            bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
        ]
        return cls(
            keys,
            is_hot=bucket.isin(hot_buckets) if hot_buckets else None,
            slice_rows=threshold // _SLICES_PER_TASK + 1,
            largest=max(bucket_sizes.values(), default=0),
        )

    def in_order(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        *,
        previous: Sequence[str] = (),
        position: str | None = None,
        descending: bool = False,
        distinct: bool = False,
    ) -> DataFrame:
        """Add lag and row number columns per group, sorted by `order_by` with nulls lowest.

        Each column `c` in `previous` is lagged as `previous_<c>`, and `position` names a zero-based
        row number column. Keys must not be null, and `order_by` must be unique within each group.
        With `distinct`, rows are deduplicated first.
        """
        partition_cols = list(self.keys)
        if self.is_hot is not None:
            df = df.distinct() if distinct else df
            df = self._sliced(df, order_by, descending)
            partition_cols.append("_slice")
        partitioned = df.repartition(*partition_cols)
        if distinct and self.is_hot is None:
            partitioned = partitioned.distinct()

        direction = F.desc if descending else F.asc
        # Sorting by a hash first halves the cost by avoiding most string comparisons on the keys.
        window = Window.partitionBy("_prefix", *partition_cols).orderBy(
            *map(direction, order_by)
        )
        ordered = partitioned.withColumn(
            "_prefix", F.xxhash64(*partition_cols)
        ).withColumns({f"previous_{c}": F.lag(c).over(window) for c in previous})
        if position:
            ordered = ordered.withColumn(
                position, F.row_number().over(window).cast("bigint") - 1
            )
        ordered = ordered.drop("_prefix")
        if self.is_hot is None:
            return ordered

        ordered = ordered.filter(~F.col("_borrowed"))
        if position:
            ordered = ordered.join(
                F.broadcast(self._offsets(df, descending)), partition_cols, "left"
            )
            ordered = ordered.withColumn(
                position, F.col(position) + F.zeroifnull("_offset")
            )
        return ordered.drop("_slice", "_borrowed", "_offset")

    def stored_if_hot(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive input if any group is hot, since `in_order` then rereads it."""
        return df if self.is_hot is None else materialize(df)

    def _sliced(
        self, df: DataFrame, order_by: Sequence[str], descending: bool
    ) -> DataFrame:
        """Assign each row a `_slice`, copying boundary rows into the next slice as `_borrowed`.

        About one row in `slice_rows` is sampled as a boundary by hashing its sort key. Boundaries
        only affect how the work is distributed, never the result.
        """
        sort_key = F.struct(*self.keys, *order_by)
        is_boundary = F.pmod(F.xxhash64(sort_key), F.lit(self.slice_rows)) == 0
        sampled = df.filter(self.is_hot & is_boundary).select(sort_key.alias("cut"))
        bounds_json, num_bounds = (
            sampled.limit(
                shuffle_partitions(df.sparkSession) * _MAX_BOUNDARIES_PER_TASK
            )
            .select(F.to_json(F.sort_array(F.collect_list("cut"))), F.count("*"))
            .first()
        )
        bounds = F.from_json(
            F.lit(bounds_json),
            f"array<{sampled.schema['cut'].dataType.simpleString()}>",
        )

        slice_id = F.col("_below")
        adjacent_ids = (
            [slice_id + 1, slice_id] if descending else [slice_id, slice_id + 1]
        )
        slice_ids = F.when(
            F.get(bounds, slice_id) == sort_key, F.array(*adjacent_ids)
        ).otherwise(F.array(slice_id))
        return (
            df.withColumn(
                "_below", F.when(self.is_hot, count_below(bounds, num_bounds, sort_key))
            )
            .fillna(-1, "_below")
            .select(*df.columns, F.posexplode(slice_ids).alias("_borrowed", "_slice"))
            .withColumn("_borrowed", F.col("_borrowed") == 1)
        )

    def _offsets(self, sliced: DataFrame, descending: bool) -> DataFrame:
        """Return the position in its group of each slice's `_borrowed` row, one per boundary."""
        direction = F.desc if descending else F.asc
        window = Window.partitionBy(*self.keys).orderBy(direction("_slice"))
        slice_size = F.count_if(~F.col("_borrowed"))
        return (
            sliced.filter(self.is_hot)
            .groupBy(*self.keys, "_slice")
            .agg((F.sum(slice_size).over(window) - slice_size - 1).alias("_offset"))
            .filter(F.col("_offset") >= 0)
        )


def join_skewed(
    facts: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key of `facts`.

    Spark splits a skewed partition only if both sides come straight from a shuffle and nothing
    downstream relies on the join's partitioning. Joining to an aggregate on the key, or grouping
    by the key afterwards, silently disables this. A second, derived join key gives the join its
    own partitioning, so both conditions hold.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left, right = (
        df.withColumn("_key_hash", F.hash(*join_keys)) for df in (facts, other)
    )
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their one-based rank in `place`.

    Spark applies the limit in every task before the shuffle, so hot groups shuffle few rows.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= limit)
