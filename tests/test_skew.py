"""Tests that skew handling splits hot keys across tasks without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from depcensus.operators.pairs import TILE_SIZE, join_in_tiles, with_group_size
from depcensus.operators.skew import Groups, join_skewed
from depcensus.queries.catalog import named_queries
from depcensus.session import temporary_settings
from tests.builders import collect_multiset

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def max_partition_fraction(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("descending", [False, True])
def test_skewed_group_ordering_matches_window_functions(
    table, small_groups_are_hot, descending
):
    rng = random.Random(4)
    keys = rng.choices(["hot", 'also "hot"', "cold"], [10, 10, 1], k=600)
    tags = [None, "", "é", "📦", "\uffff", '"\\']
    df = table(
        [(key, rng.choice([None, *range(40)]), rng.choice(tags)) for key in keys],
        "key string, time bigint, tag string",
    )
    groups = Groups.measure(df, "key")
    assert groups.is_hot is not None
    ordered = groups.in_order(
        df,
        ["time", "tag"],
        previous=["tag"],
        position="n",
        descending=descending,
        distinct=True,
    )
    direction = F.desc if descending else F.asc
    window = Window.partitionBy("key").orderBy(direction("time"), direction("tag"))
    window_columns = F.lag("tag").over(window), F.row_number().over(window) - 1
    assert collect_multiset(ordered) == collect_multiset(
        df.distinct().select("*", *window_columns)
    )


def test_hot_key_is_sorted_across_multiple_partitions(spark):
    df = spark.range(60_000).withColumn("key", F.lit("hot"))
    with temporary_settings(spark, NO_COALESCING):
        ordered = Groups.measure(df, "key").in_order(
            df, ["id"], previous=["id"], position="n"
        )
        assert max_partition_fraction(ordered) < 0.5
        assert (
            ordered.filter("n = id AND previous_id <=> nullif(id - 1, -1)").count()
            == 60_000
        )


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark, plan_of):
    facts = spark.range(40_000).withColumn("key", F.expr("if(id % 50 = 0, id, 0)"))
    totals = facts.groupBy("key").count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(spark, NO_BROADCAST | low_skew_thresholds):
        plain_join = facts.join(totals, "key")
        skew_join = join_skewed(facts, totals, "key")
        assert sorted(skew_join.collect()) == sorted(plain_join.collect())
    assert "skew=true" in plan_of(skew_join)
    assert "skew=true" not in plan_of(plain_join)


def test_tiled_join_returns_each_match_exactly_once(spark):
    left = with_group_size(
        spark.range(40 * TILE_SIZE).withColumn("key", F.lit(1)), ["key"]
    )
    right = left.filter("id < 3").withColumnRenamed("id", "other")
    matches = join_in_tiles(left, right, ["key"], "id")
    assert matches.count() == matches.distinct().count() == 120 * TILE_SIZE
    assert max_partition_fraction(matches) < 0.5


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("pending_commits", "body:"),
        ("stale_repos", "payload:"),
        ("stale_repos", "body:"),
        ("package_vertices", "usage:"),
        ("missing_archive_hours", "repo:"),
    ],
)
def test_scans_prune_large_columns(spark, data_dir, plan_of, name, unread):
    plan = plan_of(named_queries()[name](spark, data_dir))
    read_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas
    assert not [schema for schema in read_schemas if unread in schema]


@pytest.mark.parametrize(
    "name", ["decode_envelopes", "dependency_events", "dependencies_as_of"]
)
def test_filter_pushdown_does_not_duplicate_parsing(spark, data_dir, plan_of, name):
    plan = plan_of(named_queries()[name](spark, data_dir))
    assert plan.count("StructField(content,VariantType") == 1
    assert "EvalPython" not in plan
