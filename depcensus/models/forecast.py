"""Usage forecasting with a damped trend that is robust to spikes and level shifts."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depcensus.functions.arrays import array_median
from depcensus.storage import materialize

log = logging.getLogger(__name__)

_DAYS_PER_WEEK = 7
_TREND_DAYS = 42
_DAMPING_FACTORS = (0.6, 0.8, 1.0)
# Prevents low-volume series from dominating the relative error.
_ERROR_FLOOR = 10


def forecast_usage(
    usage: DataFrame, cutoff: date, horizon: int = 14, min_observations: int = 28
) -> DataFrame:
    """Forecast usage for `horizon` days after `cutoff`, using counts up to that date.

    Each package's slope is the median of its recent week-over-week changes. A single damping
    factor is selected for all packages by backtesting on the days leading up to the cutoff.
    `baseline` is the count on the cutoff date, and `actual` is the observed count, if available.
    """
    offset = F.datediff("usage_date", F.lit(cutoff))
    window_entry = F.when(
        offset.between(-_TREND_DAYS - horizon, horizon), F.struct(offset, "usage_count")
    )
    series = materialize(
        usage.filter(F.col("usage_count").isNotNull())
        .groupBy("package_id")
        .agg(
            F.count_if(offset <= 0).alias("known"),
            F.map_from_entries(F.collect_list(window_entry)).alias("counts"),
        )
        .filter((F.col("known") >= min_observations) & F.col("counts")[0].isNotNull())
    )
    backtest = _extrapolate(series, -horizon, horizon)
    errors = forecast_errors(
        backtest, {str(d): _prediction(d) for d in _DAMPING_FACTORS}
    )
    damping = float(min(errors, key=errors.get))
    log.info("carrying forward %.0f%% of each trend", damping * 100)
    return _extrapolate(series, 0, horizon).select(
        "package_id",
        F.date_add(F.lit(cutoff), "ahead").alias("usage_date"),
        _prediction(damping).alias("forecast"),
        "actual",
        "baseline",
    )


def forecast_errors(
    df: DataFrame, predictions: Mapping[str, Column] | None = None
) -> dict[str, float]:
    """Return the total relative error per prediction (`forecast` and `baseline` by default)."""
    predictions = predictions or {
        name: F.col(name) for name in ("forecast", "baseline")
    }
    actual = F.col("actual").cast("double")
    scale = F.abs(actual) + _ERROR_FLOOR
    errors = df.select(
        [F.sum(F.abs(p - actual) / scale) for p in predictions.values()]
    ).first()
    return {name: error or 0.0 for name, error in zip(predictions, errors, strict=True)}


def _extrapolate(series: DataFrame, origin: int, horizon: int) -> DataFrame:
    """Return a row per forecast day (`ahead`), with level and slope as of day offset `origin`."""
    counts = F.col("counts")
    weekly_changes = F.transform(
        F.sequence(F.lit(origin - _TREND_DAYS + _DAYS_PER_WEEK), F.lit(origin)),
        lambda day: counts[day].cast("double") - counts[day - _DAYS_PER_WEEK],
    )
    latest, slope = counts[origin], F.col("slope")
    expected = array_median(
        F.array(*(counts[origin - lag] + slope * lag for lag in range(5)))
    )
    is_spike = F.abs(latest - expected) > F.abs(expected) / 4 + _ERROR_FLOOR
    return (
        series.filter(latest.isNotNull())
        .withColumn(
            "slope",
            F.coalesce(array_median(weekly_changes), F.lit(0.0)) / _DAYS_PER_WEEK,
        )
        .withColumns(
            {"baseline": latest, "level": F.when(is_spike, expected).otherwise(latest)}
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("actual", counts[F.col("ahead") + origin])
    )


def _prediction(damping: float) -> Column:
    return F.greatest(
        F.col("level") + F.col("slope") * F.col("ahead") * damping, F.lit(0.0)
    )
