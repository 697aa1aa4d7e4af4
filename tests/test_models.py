"""Tests that models outperform their baselines on held-out data, without data leakage."""

import logging
import math
from collections import Counter
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from depcensus.functions.dates import midnight_epoch_seconds
from depcensus.models import forecast, recommend, removal
from depcensus.queries import inputs, predictions
from depcensus.queries.predictions import TRAINING_DAY
from tests.builders import to_multiset, group_by_key, collect_multiset


def test_forecast_outperforms_last_value_baseline(spark, data_dir):
    forecasts = predictions.forecast_usage(spark, data_dir).toPandas()
    errors = forecasts[["forecast", "baseline"]].sub(forecasts.actual, axis=0).abs()
    errors = errors.div(forecasts.actual.abs() + 10, axis=0).sum()
    assert errors.forecast < errors.baseline
    assert (forecasts.forecast >= 0).all()
    assert (forecasts.groupby("package_id").usage_date.nunique() == 14).all()


def test_forecast_ignores_outliers_and_data_after_cutoff(table):
    cutoff = date(2016, 6, 1)
    linear_trend = {offset: 200 + 2 * offset for offset in range(-60, 4)}
    counts = {
        "steady": linear_trend,
        "spiked": linear_trend | {0: 900, -9: None},
        "surprising": linear_trend | {1: 0, 2: 5000, 3: None},
        "too short": {offset: 1 for offset in range(-26, 4)},
        "unknown at the cutoff": linear_trend | {0: None},
    }
    rows = [
        (name, cutoff + timedelta(offset), count)
        for name in counts
        for offset, count in counts[name].items()
    ]
    forecasts = forecast.forecast_usage(table(rows, "stored_usage"), cutoff, horizon=3)
    expected = [(name, count) for name in list(counts)[:3] for count in (202, 204, 206)]
    assert collect_multiset(forecasts, "package_id", "forecast") == to_multiset(
        expected
    )


def test_recommendations_outperform_popularity_baseline(
    spark, data_dir, stored_links, caplog
):
    caplog.set_level(logging.INFO, "depcensus")
    training_links = inputs.links(spark, data_dir, TRAINING_DAY).collect()
    dependencies = group_by_key(training_links)
    dependent_counts = Counter(link.dst_key for link in training_links)
    popular = sorted(
        dependent_counts, key=lambda library: (-dependent_counts[library], library)
    )
    rows = predictions.recommend_dependencies(spark, data_dir).collect()

    baseline_hits = 0
    rows_by_package = group_by_key((row.package_key, row) for row in rows)
    assert rows_by_package.keys() == dependencies.keys()
    for package, recommendations in rows_by_package.items():
        candidates = [
            library
            for library in popular
            if library not in {package, *dependencies[package]}
        ]
        baseline_hits += sum(
            (package, library) in stored_links for library in candidates[:10]
        )
        ranked = sorted(recommendations, key=lambda row: (-row.score, row.library))
        assert [row.place for row in ranked] == list(range(1, 11))
        assert len({row.library for row in ranked}.intersection(candidates)) == 10
    assert all(
        row.adopted == ((row.package_key, row.library) in stored_links) for row in rows
    )
    assert sum(row.adopted for row in rows) >= 1.1 * baseline_hits
    assert (
        f"{baseline_hits} suggestions of the popularity baseline were adopted"
        in caplog.messages
    )


def test_recommends_all_candidates_when_below_limit(graph):
    links = graph(
        [("a", "b"), ("a", "c"), ("b", "d"), ("e", "b"), ("e", "c"), ("e", "d")]
    )
    recommendations = recommend.recommend(links, recommend.recommend_popular(links))
    assert collect_multiset(recommendations, "package_key", "library") == to_multiset(
        [("a", "d"), ("b", "c")]
    )


def test_removals_are_predicted_without_data_leakage(spark, data_dir, stored_links):
    key_columns = ["src_key", "dst_key"]
    scored = (
        predictions.predict_dependency_removal(spark, data_dir)
        .orderBy(key_columns)
        .toPandas()
    )
    assert list(~scored.removed) == list(
        pd.MultiIndex.from_frame(scored[key_columns]).isin(stored_links)
    )
    num_removed = scored.removed.sum()
    num_retained = (~scored.removed).sum()
    mann_whitney_u = (
        scored.probability.rank()[scored.removed].sum()
        - num_removed * (num_removed + 1) / 2
    )
    assert mann_whitney_u / (num_removed * num_retained) > 0.7
    assert 0.5 < scored.probability.mean() / scored.removed.mean() < 2

    training_events = inputs.events(spark, data_dir).where(
        F.col("time") <= midnight_epoch_seconds(TRAINING_DAY)
    )
    horizon = (inputs.REPORT_DAY - TRAINING_DAY).days
    scored_at_cutoff = (
        removal.predict_removals(training_events, TRAINING_DAY, horizon)
        .orderBy(key_columns)
        .toPandas()
    )
    pd.testing.assert_frame_equal(scored_at_cutoff, scored.drop(columns="removed"))


def test_stack_clusters_have_lower_inertia_than_single_cluster(
    spark, data_dir, stored_links
):
    dependencies = {
        package: libraries
        for package, libraries in group_by_key(stored_links).items()
        if len(libraries) >= 3
    }

    def compute_squared_distances(members):
        centroid = Counter()
        for package in members:
            centroid.update(
                dict.fromkeys(
                    dependencies[package],
                    len(dependencies[package]) ** -0.5 / len(members),
                )
            )
        squared_norm = sum(value**2 for value in centroid.values())
        dot_products = {
            p: sum(map(centroid.get, dependencies[p])) / math.sqrt(len(dependencies[p]))
            for p in members
        }
        return {
            package: 1 - 2 * dot_products[package] + squared_norm for package in members
        }

    clustered = predictions.cluster_package_stacks(spark, data_dir).collect()
    rows_by_package = {row.package_key: row for row in clustered}
    assert to_multiset(row[:2] for row in clustered) == to_multiset(
        (p, len(libraries)) for p, libraries in dependencies.items()
    )
    for cluster_id, members in group_by_key(
        (row.cluster_id, row.package_key) for row in clustered
    ).items():
        dependent_counts = Counter(
            library for package in members for library in dependencies[package]
        )
        top_libraries = sorted(
            dependent_counts, key=lambda library: (-dependent_counts[library], library)
        )[:5]
        assert 0 <= cluster_id < 10
        assert all(
            rows_by_package[package].top_libraries == top_libraries
            for package in members
        )
        assert {p: rows_by_package[p].distance for p in members} == pytest.approx(
            compute_squared_distances(members), abs=1e-9
        )
    assert sum(row.distance for row in clustered) <= 0.95 * sum(
        compute_squared_distances(dependencies).values()
    )
    clusters_by_stack = group_by_key(
        (frozenset(libraries), rows_by_package[p].cluster_id)
        for p, libraries in dependencies.items()
    )
    assert all(len(clusters) == 1 for clusters in clusters_by_stack.values())
