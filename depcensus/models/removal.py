"""Dependency removal prediction using logistic regression."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depcensus.functions.dates import SECONDS_PER_DAY
from depcensus.operators.intervals import holds
from depcensus.operators.skew import join_skewed
from depcensus.operators.vertices import ENDPOINT_KEYS, links_as_of, with_endpoint_keys
from depcensus.storage import materialize, materialize_with_metrics

_REGULARISATION = 1e-4


def predict_removals(events: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Predict the `probability` that each link active on `cutoff` is absent `horizon_days` later.

    Events after `cutoff` are not used. The model is trained on links from one horizon earlier,
    whose labels are known by `cutoff`.
    """
    train_date = cutoff - timedelta(days=horizon_days)
    links = materialize(links_as_of(events, [train_date, cutoff]).drop("edge_count"))
    features_df = materialize(
        _add_features(links, events, [train_date, cutoff], horizon_days)
    )
    past_df, current_df = (
        features_df.filter(F.col("as_of") == as_of) for as_of in (train_date, cutoff)
    )
    train_df, metrics = materialize_with_metrics(
        mark_removed(past_df, current_df),
        links=F.count("*"),
        removed=F.count_if("removed"),
    )
    if metrics["removed"] in (0, metrics["links"]):
        base_rate = (metrics["removed"] + 1) / (metrics["links"] + 2)
        return current_df.select(*ENDPOINT_KEYS, F.lit(base_rate).alias("probability"))

    features = array_to_vector(F.col("signals")).alias("features")
    model = LogisticRegression(regParam=_REGULARISATION).fit(
        train_df.select(features, F.col("removed").cast("double").alias("label"))
    )
    # Round for reproducibility, since the trailing digits depend on task completion order.
    *weights, intercept = (
        round(float(w), 4) for w in (*model.coefficients, model.intercept)
    )
    terms = (F.col("signals")[i] * weight for i, weight in enumerate(weights))
    log_odds = sum(terms, F.lit(intercept))
    return current_df.select(
        *ENDPOINT_KEYS, (1 / (1 + F.exp(-log_odds))).alias("probability")
    )


def mark_removed(links: DataFrame, later_links: DataFrame) -> DataFrame:
    """Add a `removed` flag indicating whether each link is missing from `later_links`."""
    labels = later_links.select(*ENDPOINT_KEYS, F.lit(False).alias("removed"))
    return links.join(labels, list(ENDPOINT_KEYS), "left").fillna(True, "removed")


def area_under_roc(predictions: DataFrame) -> float:
    """Compute ROC AUC: the probability that a removed link scores higher than a retained one."""
    labelled = predictions.select(
        "probability", F.col("removed").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )


def _add_features(
    links: DataFrame, events: DataFrame, as_of_dates: list[date], lookback_days: int
) -> DataFrame:
    """Add a `signals` array of point-in-time link, package and library features."""
    age = (
        F.unix_date("as_of").cast("bigint") * SECONDS_PER_DAY - F.col("time")
    ) / SECONDS_PER_DAY
    is_recent = F.col("age") < lookback_days
    pair_stats = materialize(
        with_endpoint_keys(events)
        .withColumn("as_of", F.explode(F.lit(as_of_dates)))
        .withColumn("age", age)
        .filter(F.col("age") >= 0)
        .groupBy("as_of", *ENDPOINT_KEYS)
        .agg(
            F.max("age").alias("age"),
            F.min("age").alias("idle"),
            F.count("*").alias("events"),
            F.count_if(is_recent).alias("recent_events"),
            F.count_if(~holds()).alias("removals"),
            F.count_if(~holds() & is_recent).alias("recent_removals"),
        )
    )
    package_features = pair_stats.groupBy("as_of", "src_key").agg(
        F.array(
            F.log1p(F.min("idle")),
            F.log1p(F.sum("recent_events") / F.count("*")),
            F.log1p(F.count("*")),
            _smoothed_log_rate("removals"),
        ).alias("of_package")
    )
    library_features = pair_stats.groupBy("as_of", "dst_key").agg(
        F.array(
            _smoothed_log_rate("removals"),
            _smoothed_log_rate("recent_removals"),
            F.log1p(F.count("*")),
        ).alias("of_library")
    )
    joined = links.join(pair_stats, ["as_of", *ENDPOINT_KEYS])
    joined = join_skewed(joined, package_features, ["as_of", "src_key"])
    joined = join_skewed(joined, library_features, ["as_of", "dst_key"])
    link_features = F.array(F.log1p("age"), F.log1p("idle"), F.log1p("events"))
    features = F.concat(link_features, "of_package", "of_library")
    return joined.select("as_of", *ENDPOINT_KEYS, features.alias("signals"))


def _smoothed_log_rate(count_col: str) -> Column:
    """Return the log of the mean count per pair, smoothed towards a prior of 0.05."""
    return F.log((F.sum(count_col) + 0.5) / (F.count("*") + 10))
