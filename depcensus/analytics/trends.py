"""Time series reports on the usage table.

The table has at most one row per package and day, so the date range bounds each per-package window.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depcensus.functions.arrays import array_median
from depcensus.operators.layout import computed_once
from depcensus.operators.skew import join_skewed, top_per_group
from depcensus.storage import materialize


def find_series_gaps(usage: DataFrame) -> DataFrame:
    """Find ranges of missing days between a package's consecutive non-null usage counts."""
    daily_window = Window.partitionBy("package_id").orderBy("usage_date")
    previous_day = F.lag("usage_date").over(daily_window)
    return (
        _drop_null_counts(usage)
        .select(
            "package_id",
            F.date_add(previous_day, 1).alias("first_day"),
            F.date_sub("usage_date", 1).alias("last_day"),
            (F.datediff("usage_date", previous_day) - 1).alias("missing_days"),
            F.lag("usage_count").over(daily_window).alias("count_before"),
            F.col("usage_count").alias("count_after"),
        )
        .filter(F.col("missing_days") > 0)
    )


def rank_top_packages(usage: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's most used packages with their usage share and previous-day rank.

    To avoid a full ranking, each day is split into buckets with the next day's top packages as
    boundaries. One pass aggregates package counts and usage per bucket, and summing those gives
    the previous-day ranks and the daily total.
    """
    positive_usage = usage.filter(F.col("usage_count") > 0)
    top_packages = materialize(
        top_per_group(
            positive_usage, ["usage_date"], [F.desc("usage_count"), "package_id"], top_n
        )
    )
    previous_day_keys = top_packages.select(
        "package_id", F.date_sub("usage_date", 1).alias("usage_date")
    )
    sort_key = F.struct((-F.col("usage_count")).alias("negated_count"), "package_id")
    boundaries = (
        positive_usage.join(
            previous_day_keys, ["package_id", "usage_date"], "left_semi"
        )
        .groupBy("usage_date")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("cuts"))
    )
    bucket_index = F.size(F.filter("cuts", lambda boundary: boundary < sort_key))
    buckets = materialize(
        join_skewed(positive_usage, boundaries, "usage_date", "left")
        .withColumn("stretch", bucket_index)
        .groupBy(
            "usage_date",
            "stretch",
            F.get("cuts", "stretch").package_id.alias("package_id"),
        )
        .agg(F.count("*").alias("packages"), F.sum("usage_count").alias("total"))
    )
    boundary_rank = F.sum("packages").over(
        Window.partitionBy("usage_date").orderBy("stretch")
    )
    previous_ranks = buckets.select(
        F.date_add("usage_date", 1).alias("next_day"),
        "package_id",
        boundary_rank.cast("int").alias("previous_place"),
    ).withColumnRenamed("next_day", "usage_date")
    totals = buckets.groupBy("usage_date").agg(F.sum("total").alias("total"))
    return (
        top_packages.join(totals, "usage_date")
        .join(previous_ranks, ["usage_date", "package_id"], "left")
        .withColumn("share", F.col("usage_count") / F.col("total"))
        .select(
            "usage_date",
            "place",
            "package_id",
            "usage_count",
            "share",
            "previous_place",
        )
    )


def find_trending_packages(
    usage: DataFrame, lookback_days: int = 28, min_count: int = 10, top_n: int = 50
) -> DataFrame:
    """Find the fastest growing and declining packages over the table's last `lookback_days`."""
    end_date = usage.select(F.max("usage_date")).scalar()
    is_end_date = F.col("usage_date") == end_date
    is_start_date = F.col("usage_date") == F.date_sub(end_date, lookback_days)
    start_count = F.col("count_before")
    end_count = F.col("count_now")
    changes = (
        usage.filter(is_end_date | is_start_date)
        .withColumn("is_now", is_end_date)
        .groupBy("package_id")
        .agg(
            F.max(F.when(~F.col("is_now"), F.col("usage_count"))).alias("count_before"),
            F.max(F.when(F.col("is_now"), F.col("usage_count"))).alias("count_now"),
        )
        .filter((start_count >= min_count) & (end_count != start_count))
        .withColumn(
            "growth", F.try_divide(end_count.cast("bigint") - start_count, start_count)
        )
        .withColumn(
            "direction", F.when(end_count > start_count, "rising").otherwise("falling")
        )
    )
    trending = top_per_group(
        changes, ["direction"], [F.abs("growth").desc(), "package_id"], top_n
    )
    return trending.select(
        "direction", "place", "package_id", "count_before", "count_now", "growth"
    )


def aggregate_weekly_usage(usage: DataFrame) -> DataFrame:
    """Aggregate usage per package and week (starting Monday), with the week-over-week change."""
    week_start = F.date_sub("usage_date", F.weekday("usage_date")).alias("week_start")
    weekly_window = Window.partitionBy("package_id").orderBy("week_start")
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(weekly_window)) == 7
    )
    change = F.col("closing_count").cast("bigint") - F.lag("closing_count").over(
        weekly_window
    )
    return (
        _drop_null_counts(usage)
        .groupBy("package_id", week_start)
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.min("usage_count").alias("min_count"),
            F.max("usage_count").alias("max_count"),
            F.avg("usage_count").alias("mean_count"),
            F.max_by("usage_count", "usage_date").alias("closing_count"),
        )
        .withColumn("weekly_change", F.when(is_consecutive, change))
    )


def detect_usage_anomalies(
    usage: DataFrame, lookback_days: int = 7, min_periods: int = 4, min_change: int = 10
) -> DataFrame:
    """Find days whose count deviates by over 50% from the median of the prior `lookback_days`."""
    daily_window = Window.partitionBy("package_id").orderBy(F.unix_date("usage_date"))
    recent = F.col("recent")
    change = F.col("usage_count") - F.col("baseline")
    return (
        _drop_null_counts(usage)
        .withColumn(
            "recent",
            F.collect_list("usage_count").over(
                daily_window.rangeBetween(-lookback_days, -1)
            ),
        )
        .withColumn(
            "baseline", F.when(F.size(recent) >= min_periods, array_median(recent))
        )
        .transform(computed_once, "baseline")
        .filter((F.abs(change) >= min_change) & (F.abs(change) > F.abs("baseline") / 2))
        .withColumn("direction", F.when(change > 0, "up").otherwise("down"))
        .select("package_id", "usage_date", "usage_count", "baseline", "direction")
    )


def _drop_null_counts(usage: DataFrame) -> DataFrame:
    return usage.filter(F.col("usage_count").isNotNull())
