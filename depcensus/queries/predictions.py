"""Queries that train models on earlier history and evaluate them on a later holdout period."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depcensus.models import forecast, recommend, removal, stacks
from depcensus.queries import inputs
from depcensus.queries.inputs import REPORT_DAY
from depcensus.storage import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Training cutoff for link models, which are evaluated against the links as of the report day.
TRAINING_DAY = date(2016, 1, 1)


def forecast_usage(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    """Backtest the usage forecast, holding out the table's last `horizon` days."""
    usage = inputs.stored_usage(spark, data_dir)
    latest_day = usage.select(F.max("usage_date")).first()[0] or REPORT_DAY
    forecasts = forecast.forecast_usage(
        usage, latest_day - timedelta(days=horizon), horizon
    )
    log.info("summed relative errors: %s", forecast.forecast_errors(forecasts))
    return forecasts


def recommend_dependencies(
    spark: SparkSession,
    data_dir: str,
    training_day: date = TRAINING_DAY,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Recommend ten new libraries for each package and flag those it later adopted."""
    train_links, test_links = (
        inputs.links(spark, data_dir, as_of) for as_of in (training_day, day)
    )

    def evaluate(model_name: str, recommendations: DataFrame) -> DataFrame:
        labelled, metrics = materialize_with_metrics(
            recommend.mark_adopted(recommendations, test_links),
            adopted=F.count_if("adopted"),
        )
        log.info(
            "%d suggestions of the %s were adopted", metrics["adopted"], model_name
        )
        return labelled

    baseline = evaluate("popularity baseline", recommend.recommend_popular(train_links))
    return evaluate("model", recommend.recommend(train_links, baseline))


def predict_dependency_removal(
    spark: SparkSession,
    data_dir: str,
    training_day: date = TRAINING_DAY,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Predict link removals between `training_day` and `day`, and flag the actual removals."""
    horizon = (day - training_day).days
    predictions = removal.predict_removals(
        inputs.events(spark, data_dir), training_day, horizon
    )
    labelled = materialize(
        removal.mark_removed(predictions, inputs.links(spark, data_dir, day))
    )
    log.info("area under the ROC curve: %.3f", removal.area_under_roc(labelled))
    return labelled


def cluster_package_stacks(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Cluster packages into ten typical technology stacks."""
    return stacks.cluster_stacks(inputs.links(spark, data_dir, day))
