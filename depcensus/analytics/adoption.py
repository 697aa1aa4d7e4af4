"""Library adoption, retention and churn metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depcensus.functions.dates import (
    SECONDS_PER_DAY,
    epoch_seconds_to_date,
    midnight_epoch_seconds,
)
from depcensus.functions.names import node_key
from depcensus.operators.history import REMOVED, UPDATED
from depcensus.operators.intervals import holds
from depcensus.operators.vertices import ENDPOINT_KEYS, with_endpoint_keys

# 2**13 registers give a standard error of about 1.2%.
_HLL_LG_CONFIG_K = 13
_QUANTILE_ACCURACY = 1000


def compute_monthly_churn(events: DataFrame) -> DataFrame:
    """Count additions, updates and removals per library and month, with a running net total."""
    event = F.col("event")
    cumulative_window = Window.partitionBy("library").orderBy("month_start")
    return (
        events.distinct()
        .groupBy(
            node_key("dependency").alias("library"),
            F.trunc(epoch_seconds_to_date(F.col("time")), "month").alias("month_start"),
        )
        .agg(
            F.count_if(~event.isin(UPDATED, REMOVED)).alias("added_count"),
            F.count_if(event == UPDATED).alias("updated_count"),
            F.count_if(event == REMOVED).alias("removed_count"),
            F.count_distinct(node_key("package")).alias("package_count"),
        )
        .withColumn(
            "net_total",
            F.sum(F.col("added_count") - F.col("removed_count")).over(
                cumulative_window
            ),
        )
    )


def adoption_cohorts(intervals: DataFrame, end_date: date) -> DataFrame:
    """Compute each quarterly adoption cohort's retention at the start of every later quarter."""
    last_quarter = _quarter_number(F.lit(end_date))
    first_active = _quarter_number(epoch_seconds_to_date(F.col("valid_from") - 1)) + 1
    last_active = F.least(
        _quarter_number(epoch_seconds_to_date(F.col("valid_to") - 1)), last_quarter
    )
    active_span = F.when(
        first_active <= last_active, F.array(first_active, last_active)
    )
    # Both collections (quarter spans and per-quarter counts) are bounded by the date range.
    adoptions = (
        with_endpoint_keys(intervals)
        .groupBy(*ENDPOINT_KEYS)
        .agg(
            _quarter_number(epoch_seconds_to_date(F.min("valid_from"))).alias(
                "quarter"
            ),
            F.collect_set(active_span).alias("spans"),
        )
    )
    quarter = F.col("quarter")
    ages = F.flatten(
        F.transform(
            "spans", lambda span: F.sequence(span[0] - quarter, span[1] - quarter)
        )
    )
    # The count at age 0 is the cohort size.
    cohorts = (
        adoptions.filter(quarter < last_quarter)
        .select("quarter", F.explode(F.array_union(F.lit([0]), ages)).alias("age"))
        .groupBy("quarter", "age")
        .count()
        .groupBy("quarter")
        .agg(F.map_from_entries(F.collect_list(F.struct("age", "count"))).alias("held"))
    )
    counts_by_age = F.col("held")
    quarter_offsets = F.sequence(F.lit(1), last_quarter - quarter)
    return (
        cohorts.withColumn("quarters_later", F.explode(quarter_offsets))
        .select(
            F.make_date(F.floor(quarter / 4), quarter % 4 * 3 + 1, F.lit(1)).alias(
                "cohort"
            ),
            "quarters_later",
            counts_by_age[0].alias("adoptions"),
            F.coalesce(counts_by_age[F.col("quarters_later")], F.lit(0)).alias(
                "retained"
            ),
        )
        .withColumn("retention", F.col("retained") / F.col("adoptions"))
    )


def estimate_survival(
    spells: DataFrame,
    day: date,
    horizons: Sequence[int] = (90, 365, 730),
    min_spells: int = 10,
) -> DataFrame:
    """Estimate the Kaplan-Meier probability of retaining a library at each horizon, as of `day`."""
    as_of_time = midnight_epoch_seconds(day)
    duration = F.floor(
        (F.least("valid_to", F.lit(as_of_time)) - F.col("valid_from")) / SECONDS_PER_DAY
    )
    # One row per library and duration in days, so the date range bounds each window partition.
    duration_counts = (
        spells.filter(F.col("valid_from") < as_of_time)
        .groupBy(node_key("dependency").alias("library"), duration.alias("days"))
        .agg(
            F.count("*").alias("spells"),
            F.count_if(F.col("valid_to") <= as_of_time).alias("ended"),
        )
    )
    at_risk = F.sum("spells").over(
        Window.partitionBy("library").orderBy(F.desc("days"))
    )
    within_horizon = F.col("days") <= F.col("horizon_days")
    return (
        duration_counts.withColumn("kept", 1 - F.col("ended") / at_risk)
        .withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .groupBy("library", "horizon_days")
        .agg(
            F.sum("spells").alias("spells"),
            F.sum("ended").alias("ended_spells"),
            F.product(F.when(within_horizon, F.col("kept")).otherwise(1.0)).alias(
                "survival"
            ),
        )
        .filter(F.col("spells") >= min_spells)
    )


def build_adopter_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the packages adding or updating each library, per `year`."""
    year = F.year(epoch_seconds_to_date(F.col("time")))
    return (
        events.filter(holds())
        .groupBy(node_key("dependency").alias("library"), year.alias("year"))
        .agg(
            F.hll_sketch_agg(F.xxhash64(node_key("package")), _HLL_LG_CONFIG_K).alias(
                "sketch"
            )
        )
    )


def estimate_adopters_between(
    sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Estimate each library's distinct adopters over a range of years by merging its sketches."""
    return _estimate_from_sketches(
        sketches.filter(F.col("year").between(first_year, last_year))
    )


def estimate_adopters_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate each library's distinct adopters per year and overall (period 'all')."""
    periods = F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
    return _estimate_from_sketches(sketches.withColumn("period", periods), "period")


def estimate_version_lifetimes(intervals: DataFrame) -> DataFrame:
    """Estimate per-library percentiles of the seconds until a declared version was replaced."""
    percents = (50, 90, 99)
    quantiles = F.percentile_approx(
        F.col("valid_to") - F.col("valid_from"),
        [p / 100 for p in percents],
        _QUANTILE_ACCURACY,
    )
    return (
        intervals.filter(F.col("valid_to").isNotNull())
        .groupBy(node_key("dependency").alias("library"))
        .agg(
            F.count("*").alias("interval_count"),
            *(
                quantiles[i].alias(f"p{percent}_seconds")
                for i, percent in enumerate(percents)
            ),
        )
    )


def _estimate_from_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupBy("library", *keys).agg(estimate.alias("adopters"))


def _quarter_number(day: Column) -> Column:
    return F.year(day) * 4 + F.quarter(day) - 1
