"""Tests for version conflict detection in synthetic, overlapping dependency trees."""

import random
import re

from depcensus.graph import trees
from depcensus.queries.libraries import version_conflicts
from depcensus.schemas import TABLES
from tests.builders import (
    to_multiset,
    run_sql_definition,
    make_document,
    event,
    collect_multiset,
)


def make_document_with_ranges(package, ranges):
    return make_document(
        package,
        {
            name: [event("new", 1, version_range)]
            for name, version_range in ranges.items()
        },
    )


def test_shared_subtree_is_not_shuffled_per_package(spark, table, tmp_path, capsys):
    apps = [f"app{n}" for n in range(300)]
    libraries = [f"lib{n}" for n in range(100)]
    rows = [
        *(make_document_with_ranges(app, {"old": "*", "new": "*"}) for app in apps),
        make_document_with_ranges("old", dict.fromkeys(libraries, "^1.0.0")),
        make_document_with_ranges("new", dict.fromkeys(libraries, "^2.0.0")),
    ]
    table(rows, "package_docs", tmp_path / "package_docs.parquet")
    conflicts_df = version_conflicts(spark, str(tmp_path))
    expected = [(app, library, 2, 2, False) for app in apps for library in libraries]
    assert to_multiset(conflicts_df.collect()) == to_multiset(expected)

    conflicts_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", capsys.readouterr().out
    )
    # Each edge is shuffled once with its package, then with its version constraint to
    # every tile that reaches it.
    app_edge_count = 2 * len(apps)
    shared_edge_count = 2 * len(libraries)
    tile_count = spark.sparkContext.defaultParallelism
    assert (
        0
        < sum(map(float, shuffle_row_counts))
        <= 2 * app_edge_count + (1 + 2 * tile_count) * shared_edge_count
    )


def test_conflicts_match_reference_sql_across_tiles_and_batches(
    spark, table, tmp_path, monkeypatch
):
    rng = random.Random(3)
    names = ["", "📦", "P-7", *(f"p{n}" for n in range(57))]
    version_ranges = [
        "*",
        None,
        "^1.0.0",
        "~1.2.0",
        "1.2.3",
        "^0.1.0",
        "^0.0.1",
        "^999999999.0.0",
    ]
    rows = [
        make_document_with_ranges(
            name,
            {rng.choice(names[: n + 3]): rng.choice(version_ranges) for _ in range(3)},
        )
        for n, name in enumerate(names)
    ]
    for name in TABLES:
        table(
            rows if name == "package_docs" else [], name, tmp_path / f"{name}.parquet"
        )
    monkeypatch.setattr(trees, "TILE_LINKS", 20)
    monkeypatch.setattr(trees, "_ROWS_AT_ONCE", 40)
    expected = run_sql_definition("version_conflicts", tmp_path).fetchall()
    assert len(expected) > 100
    assert collect_multiset(version_conflicts(spark, str(tmp_path))) == to_multiset(
        expected
    )
