"""Point-in-time (as-of) lookups over many keys and dates, using aggregation.

Only the latest row as of each midnight matters, so full histories are never sorted: a hot key is
partially aggregated within each task, leaving at most one row per day after the shuffle.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depcensus.functions.dates import midnight_epoch_seconds


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`, with nulls sorting first."""
    return _one_per_key(df, keys, order_by, F.min, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`, with nulls sorting first."""
    return _one_per_key(df, keys, order_by, F.max, F.max_by)


def select_effective_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], days: Sequence[date]
) -> DataFrame:
    """Return the rows in effect at 00:00 on any of `days`, with the first such day as `since`.

    The first column of `order_by` must be the row's timestamp in epoch seconds.
    """
    time = F.col(order_by[0])
    since = F.coalesce(
        *(
            F.when(time <= midnight_epoch_seconds(day), F.lit(day))
            for day in sorted(days)
        )
    )
    dated_df = df.filter(time <= midnight_epoch_seconds(max(days))).withColumn(
        "since", since
    )
    return last_per_key(dated_df, [*keys, "since"], order_by)


def expand_effective_rows(
    effective_df: DataFrame, keys: Sequence[str], days: Sequence[date]
) -> DataFrame:
    """Explode the output of `select_effective_rows` to one row per effective day (`as_of`)."""
    if len(days) == 1:
        return effective_df.withColumnRenamed("since", "as_of")
    next_since = F.lead("since").over(Window.partitionBy(*keys).orderBy("since"))
    effective_days = F.filter(
        F.lit(sorted(set(days))),
        lambda day: (day >= F.col("since"))
        & F.coalesce(day < F.col("until"), F.lit(True)),
    )
    intervals = effective_df.withColumn("until", next_since)
    return intervals.withColumn("as_of", F.explode(effective_days)).drop(
        "since", "until"
    )


def rows_as_of(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], days: Sequence[date]
) -> DataFrame:
    """Return the latest row per key at or before 00:00 on each day (`as_of`)."""
    return expand_effective_rows(
        select_effective_rows(df, keys, order_by, days), keys, days
    )


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable,
    agg_by_fn: Callable,
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    sort_key = F.struct(*order_by)
    aggregated_df = df.groupBy(*keys).agg(
        agg_fn(sort_key).alias("_rank"),
        *(agg_by_fn(name, sort_key).alias(name) for name in value_cols)
    )
    return aggregated_df.select(*keys, "_rank.*", *value_cols)
