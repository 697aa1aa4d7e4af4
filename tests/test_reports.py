"""Tests for named queries on small inputs with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from depcensus.functions.dates import SECONDS_PER_DAY, midnight_epoch_seconds
from depcensus.operators.snapshots import DELETED_BODY
from depcensus.queries.catalog import named_queries
from tests.builders import (
    to_multiset,
    make_document,
    event,
    make_activity_line,
    collect_multiset,
    make_snapshot,
    make_manifest,
)

NOON = datetime(2016, 6, 10, 12)
NOW = midnight_epoch_seconds(date(2016, 6, 30))


def june_date(day):
    return date(2016, 6, day)


def event_days_ago(days, event_type="new", version="1.0.0"):
    return event(event_type, NOW - days * SECONDS_PER_DAY, version)


def listing(second, email=None, repo="ann/app"):
    signature = None, email, f"1970-01-01T00:00:0{second}Z"
    return repo, 1, f"c{second}", signature, signature, "", NOON


GRAPH_DOCUMENTS = [
    make_document(
        "App",
        {
            "lib": [event_days_ago(3)],
            "L-ib": [event_days_ago(1)],
            "ext": [event_days_ago(3), event_days_ago(0, "removed")],
        },
    ),
    make_document("App", {"app": [event_days_ago(0)], "ext": None}),
    make_document(
        "lib",
        {"ext": [event_days_ago(2)], "later": [event("new", NOW + 1)], "alone": []},
    ),
    make_document("alone"),
]
# Edges: a -> b -> c -> z, d -> c and y -> x. a -> b is one year old; e -> c was removed at NOW.
TREE_DOCUMENTS = [
    *(
        make_document(src, {dst: [event_days_ago(1_200)]})
        for src, dst in ("bc", "dc", "cz", "yx")
    ),
    make_document("a", {"b": [event_days_ago(365)]}),
    make_document("e", {"c": [event_days_ago(1_200), event_days_ago(0, "removed")]}),
]
REPO_SNAPSHOTS = [
    make_snapshot(1, make_manifest(lib="1", old="1")),
    make_snapshot(2, {"dependencies": {"lib": "2"}, "devDependencies": {"LIB": "1"}}),
    make_snapshot(1, {"devDependencies": {"lib": "1"}}, "ann/tool"),
    make_snapshot(3, {"devDependencies": {"lib": "1"}}, "ann/tool"),
    make_snapshot(3, make_manifest(lib="1", forked="1"), "bob/fork"),
    make_snapshot(NOW + 1, make_manifest(lib="1"), "cid/late"),
]


@pytest.fixture
def result(spark, table, tmp_path):
    """Run a named query on the given tables."""

    def run_query(query_name, **tables):
        for table_name, rows in tables.items():
            table(rows, table_name, tmp_path / f"{table_name}.parquet")
        return collect_multiset(named_queries()[query_name](spark, str(tmp_path)))

    return run_query


def test_dependency_links(result):
    assert result("dependency_links", package_docs=GRAPH_DOCUMENTS * 2) == to_multiset(
        [("app", "lib", "App", "L-ib", 2), ("lib", "ext", "L-ib", "ext", 1)]
    )


def test_crawled_subgraph(result):
    assert result("crawled_subgraph", package_docs=GRAPH_DOCUMENTS) == to_multiset(
        [("app", "App", 0, 1, 0), ("lib", "L-ib", 1, 0, 1), ("alone", "alone", 0, 0, 0)]
    )


def test_graph_size_daily(result):
    active_counts = {27: (2, 1, 2), 28: (3, 2, 2), 29: (4, 2, 2), 30: (4, 2, 3)}
    expected = [
        (june_date(day), 5, 6, *active_counts.get(day, (0, 0, 0)))
        for day in range(1, 31)
    ]
    assert result("graph_size_daily", package_docs=GRAPH_DOCUMENTS * 2) == to_multiset(
        expected
    )


def test_package_doc_stats(result):
    assert result("package_doc_stats", package_docs=GRAPH_DOCUMENTS) == to_multiset(
        [
            ("App", 2, 4, 4, 5, 2, "ext"),
            ("lib", 1, 3, 2, 2, 1, "ext"),
            ("alone", 1, *[0] * 4, None),
        ]
    )


def test_event_sequence_audit(result):
    event_types = ["updated", "new", "removed", "removed", "add", "updated"]
    documents = [
        make_document(
            "app",
            {
                "a": [
                    event(event_type, time)
                    for time, event_type in enumerate(event_types)
                ]
            },
        )
    ]
    assert result("event_sequence_audit", package_docs=documents * 2) == to_multiset(
        [
            ("app", "a", 0, "updated", 0, None, "updated_while_absent"),
            ("app", "a", 1, "new", 1, "updated", "new_while_held"),
            ("app", "a", 3, "removed", 3, "removed", "removed_while_absent"),
            ("app", "a", 4, "add", 4, "removed", "unknown_word"),
        ]
    )


def test_usage_rule_comparison(result):
    usage = {
        "a": [
            event_days_ago(4),
            *(event_days_ago(days, "updated") for days in (3, 2, 1)),
        ],
        "A": [event_days_ago(1)],
    }
    assert result(
        "usage_rule_comparison", package_docs=[make_document("null", usage)]
    ) == to_multiset([("A", 4, 2, 1, 2)])


def test_dependency_churn_monthly(result):
    documents = [
        make_document(
            "one",
            {
                "a": [
                    event_days_ago(70),
                    event_days_ago(5, "updated"),
                    event_days_ago(4, "removed"),
                ]
            },
        ),
        make_document("two", {"A": [event_days_ago(65, "add")]}),
    ]
    assert result(
        "dependency_churn_monthly", package_docs=documents * 2
    ) == to_multiset(
        [("a", date(2016, 4, 1), 2, 0, 0, 2, 2), ("a", june_date(1), 0, 1, 1, 1, 1)]
    )


def test_adoption_cohorts(result):
    usage = {
        "kept": [event_days_ago(150)],
        "back": [
            event_days_ago(150),
            event_days_ago(120, "removed"),
            event_days_ago(9),
        ],
        "new": [event_days_ago(9)],
    }
    q1_start = date(2016, 1, 1)
    q2_start = date(2016, 4, 1)
    assert result(
        "adoption_cohorts", package_docs=[make_document("app", usage)]
    ) == to_multiset(
        [(q1_start, 1, 2, 1, 0.5), (q1_start, 2, 2, 2, 1.0), (q2_start, 1, 1, 1, 1.0)]
    )


def test_dependency_survival(result):
    histories = (
        [[event_days_ago(900), event_days_ago(810, "removed")]] * 2
        + [[event_days_ago(100)]] * 4
        + [[event_days_ago(800)]] * 3
    )
    histories.append(
        [
            event_days_ago(900),
            event_days_ago(700, "updated"),
            event_days_ago(500, "removed"),
        ]
    )
    documents = [
        make_document(f"p{n}", {"a": history}) for n, history in enumerate(histories)
    ]
    assert result(
        "dependency_survival", package_docs=[*documents, *GRAPH_DOCUMENTS]
    ) == to_multiset(
        [("a", 90, 10, 3, 0.8), ("a", 365, 10, 3, 0.8), ("a", 730, 10, 3, 0.6)]
    )


def test_version_share(result):
    ranges = ["^1", " ^1 ", None, "2"]
    documents = [
        make_document(f"p{n}", {"a": [event_days_ago(1, version=version)]})
        for n, version in enumerate(ranges)
    ]
    assert result("version_share", package_docs=documents) == to_multiset(
        [("a", "^1", 2, 0.5, 1), ("a", "", 1, 0.25, 2), ("a", "2", 1, 0.25, 3)]
    )


def test_version_bump_kinds(result):
    versions = [
        "1.9.0",
        "^1.10.0",
        "~1.10.0",
        "1.10.1",
        "1.10.2",
        "v2.0.0",
        "1.0.0",
        "1.x",
    ]
    history = [event("updated", time, version) for time, version in enumerate(versions)]
    bump_counts = {
        "minor": 1,
        "same": 1,
        "patch": 2,
        "major": 1,
        "downgrade": 1,
        "unclear": 1,
    }
    assert result(
        "version_bump_kinds", package_docs=[make_document("app", {"a": history})]
    ) == to_multiset(("a", kind, count, 1) for kind, count in bump_counts.items())


def test_upgrade_lag(result):
    adoptions = [
        (100, "1.2.0"),
        (110, "^1.2.5"),
        (130, "1.2.0"),
        (170, "~1.2.1"),
        (90, "1.3.0"),
    ]
    documents = [
        make_document(f"p{time}", {"a": [event("new", time, version)]})
        for time, version in adoptions
    ]
    assert result("upgrade_lag", package_docs=documents) == to_multiset(
        [("a", 1, 2, 100, 4, 10, 70)]
    )


def test_version_conflicts(result):
    def make_package(package, **ranges):
        return make_document(
            package,
            {
                name: [event_days_ago(1, version=version)]
                for name, version in ranges.items()
            },
        )

    documents = [
        make_package("app", left="*", old="*", lib="^1.2.0", zero="^0.1.0"),
        make_package("left", right="*", lib="~1.3.0", zero="0.1.9"),
        make_package("right", left="*", lib="1.4.0"),
        make_package("old", lib="^0.0.3"),
        make_package("top", right="*"),
    ]
    assert result("version_conflicts", package_docs=documents) == to_multiset(
        [
            ("app", "lib", 4, 3, True),
            ("left", "lib", 2, 2, True),
            ("right", "lib", 2, 2, True),
            ("top", "lib", 2, 2, False),
        ]
    )


def test_dormant_libraries(result):
    documents = [
        make_document("Idle", {"x": [event_days_ago(366), event("updated", NOW + 1)]}),
        make_document("busy", {"x": [event_days_ago(365)]}),
        make_document(
            "loyal",
            {
                "idle": [
                    event_days_ago(400),
                    event_days_ago(300, "removed"),
                    event_days_ago(5),
                ],
                "busy": [event_days_ago(5)],
            },
        ),
        make_document("recent", {"idle": [event_days_ago(365)]}),
    ]
    assert result("dormant_libraries", package_docs=documents) == to_multiset(
        [("idle", "Idle", NOW - 366 * SECONDS_PER_DAY, 366, 2, 1)]
    )


def test_impact_paths(result):
    assert result("impact_paths", package_docs=TREE_DOCUMENTS) == to_multiset(
        [
            *((dst, src, 1, dst) for src, dst in ("ab", "bc", "dc", "yx")),
            ("c", "a", 2, "b"),
        ]
    )


def test_dependency_components(result):
    expected = [
        (node, component[0], len(component))
        for component in ("abcdz", "e", "xy")
        for node in component
    ]
    assert result("dependency_components", package_docs=TREE_DOCUMENTS) == to_multiset(
        expected
    )


def test_build_levels(result):
    levels = {"z": 0, "c": 1, "b": 2, "d": 2, "a": 3, "x": 0, "y": 1}
    assert result("build_levels", package_docs=TREE_DOCUMENTS) == to_multiset(
        (n, n, levels[n]) for n in levels
    )


def test_approx_transitive_dependents(result):
    initial_counts = [("c", 3, 3), ("z", 1, 4), ("x", 1, 1)]
    counts_by_day = {
        date(2014, 1, 1): initial_counts,
        date(2015, 1, 1): initial_counts,
        date(2016, 1, 1): [("b", 1, 1), ("c", 3, 4), ("z", 1, 5), ("x", 1, 1)],
        june_date(30): [("b", 1, 1), ("c", 2, 3), ("z", 1, 4), ("x", 1, 1)],
    }
    expected = [(day, *row) for day, rows in counts_by_day.items() for row in rows]
    assert result(
        "approx_transitive_dependents", package_docs=TREE_DOCUMENTS
    ) == to_multiset(expected)


def test_package_rank(result):
    raw_scores = {"app": (1, 0), "lib": (1.85, 1), "ext": (2.5725, 1)}
    expected = [
        (node, 3 * score / 5.4225, in_degree)
        for node, (score, in_degree) in raw_scores.items()
    ]
    assert result("package_rank", package_docs=GRAPH_DOCUMENTS) == to_multiset(expected)


def test_package_communities(result):
    assert result("package_communities", package_docs=GRAPH_DOCUMENTS) == to_multiset(
        [("app", "app", 3, 1), ("lib", "app", 3, 2), ("ext", "app", 3, 1)]
    )


def test_runtime_dev_usage(result):
    assert result("runtime_dev_usage", snapshot_files=REPO_SNAPSHOTS) == to_multiset(
        [("lib", 2, 1, 2, 2 / 3), ("forked", 1, 0, 1, 1.0)]
    )


def test_star_weighted_usage(result):
    metadata = {
        "ann/tool": '{"stargazers_count": 7}',
        "bob/fork": '{"fork": true}',
        "ann/app": "{",
    }
    files = [(repo, body, NOON) for repo, body in metadata.items()]
    assert result(
        "star_weighted_usage", snapshot_files=REPO_SNAPSHOTS, repo_files=files
    ) == to_multiset([("lib", 2, 7, "ann/tool")])


def test_dependency_changes_by_author(result):
    # The email addresses are synthetic test data.
    listings = [
        listing(1, " Ann@a.example"),
        listing(2, "ann@a.example"),
        listing(2, "z@a.example"),
    ]
    tables = {"snapshot_files": REPO_SNAPSHOTS, "commit_listings": listings}
    assert result("dependency_changes_by_author", **tables) == to_multiset(
        [("ann@a.example", 3, 1, 1, 1, 2), ("unknown", 4, 0, 0, 3, 3)]
    )


def test_fork_families(result):
    assert result("fork_families", snapshot_files=REPO_SNAPSHOTS) == to_multiset(
        [
            ("ann/app", "ann/app", 3, 1, 1),
            ("ann/tool", "ann/app", 3, 2, 0),
            ("bob/fork", "ann/app", 3, 1, 0),
            ("cid/late", "cid/late", 1, 0, 1),
        ]
    )


def test_package_releases(result):
    states = [
        ("1.0.0", make_manifest(a="1", b="1")),
        ("1.0.0", make_manifest(undone="1")),
        ("1.1.0", make_manifest(a="2", c="1", d=None)),
        ("1.0.0", make_manifest()),
        (2, make_manifest()),
        ("next", make_manifest(a="2", c="1", d=None)),
    ]
    files = [
        make_snapshot(10 * n, {**manifest, "version": version})
        for n, (version, manifest) in enumerate(states)
    ]
    assert result("package_releases", snapshot_files=files) == to_multiset(
        [
            ("ann/app", "1.0.0", 1, 0, "c0", None, "first", 2, 0, 0),
            ("ann/app", "1.1.0", 2, 20, "c20", 20, "minor", 2, 1, 1),
            ("ann/app", "next", 3, 50, "c50", 30, "unclear", 0, 0, 0),
        ]
    )


def test_crawl_coverage(result):
    files = [
        make_snapshot(n, body)
        for n, body in enumerate([make_manifest(), make_manifest(), DELETED_BODY, ""])
    ]
    listings = [*map(listing, range(5)), listing(1, repo="bob/new")]
    assert result(
        "crawl_coverage", snapshot_files=files, commit_listings=listings
    ) == to_multiset([("ann/app", 2, 1, 1, 1, 0.6), ("bob/new", 0, 0, 0, 1, 0.0)])


def test_usage_table_gaps(result):
    counts = {1: None, 2: 5, 3: 0, 5: None, 7: 8, 9: None}
    usage_rows = [("a", june_date(day), count) for day, count in counts.items()]
    gap = "a", june_date(4), june_date(6), 3, 0, 8
    assert result("usage_table_gaps", stored_usage=usage_rows) == to_multiset([gap])


def test_top_used_packages(result):
    first_day = [(f"p{n:02}", june_date(1), 4) for n in range(1, 26)]
    second_day = [
        ("p25", june_date(2), 3),
        ("fresh", june_date(2), 1),
        ("p01", june_date(2), 0),
    ]
    expected = [(june_date(1), n, f"p{n:02}", 4, 0.04, None) for n in range(1, 21)]
    expected += [
        (june_date(2), 1, "p25", 3, 0.75, 25),
        (june_date(2), 2, "fresh", 1, 0.25, None),
    ]
    assert result(
        "top_used_packages", stored_usage=first_day + second_day
    ) == to_multiset(expected)


def test_trending_packages(result):
    counts = {
        "a": (10, 15),
        "b": (20, 40),
        "c": (40, 30),
        "small": (9, 90),
        "flat": (50, 50),
    }
    usage_rows = [
        (name, june_date(day), n)
        for name in counts
        for day, n in zip((1, 29), counts[name])
    ]
    assert result("trending_packages", stored_usage=usage_rows) == to_multiset(
        [
            ("rising", 1, "b", 20, 40, 1.0),
            ("rising", 2, "a", 10, 15, 0.5),
            ("falling", 1, "c", 40, 30, -0.25),
        ]
    )


def test_usage_weekly(result):
    counts = {6: 8, 11: 3, 12: None, 13: 5, 27: 6}
    usage_rows = [("a", june_date(day), count) for day, count in counts.items()]
    assert result("usage_weekly", stored_usage=usage_rows) == to_multiset(
        [
            ("a", june_date(6), 2, 3, 8, 5.5, 3, None),
            ("a", june_date(13), 1, 5, 5, 5.0, 5, 2),
            ("a", june_date(27), 1, 6, 6, 6.0, 6, None),
        ]
    )


def test_usage_jumps(result):
    counts = {1: 20, 2: 22, 3: 90, 4: 18, 5: 32, 6: 11, 7: 2, 20: 500}
    usage_rows = [("a", june_date(day), count) for day, count in counts.items()]
    assert result("usage_jumps", stored_usage=usage_rows) == to_multiset(
        [("a", june_date(5), 32, 21.0, "up"), ("a", june_date(7), 2, 21.0, "down")]
    )


def test_missing_archive_hours(result):
    file_names = [
        "2016-06-01-22.json.gz",
        "2016-06-02-1.json.gz",
        *["2016-06-02-0.json.gz.tmp"] * 2,
    ]
    missing = [
        (datetime(2016, 6, 1, 23), "2016-06-01-23", 0),
        (datetime(2016, 6, 2), "2016-06-02-0", 2),
    ]
    lines = [make_activity_line(1, NOON, filed=name) for name in file_names]
    assert result("missing_archive_hours", activity_events=lines) == to_multiset(
        (
            hour,
            f"{name}.json.gz",
            f"http://archive.example/{name}.json.gz",
            partial_line_count,
        )
        for hour, name, partial_line_count in missing
    )


def test_stale_repos(result):
    later = NOON + timedelta(hours=1)
    lines = [
        make_activity_line(1, NOON),
        *[make_activity_line(2, later, "ANN/app")] * 2,
        make_activity_line(3, later, kind="WatchEvent"),
    ]
    lines += [
        make_activity_line(4, NOON, repo)
        for repo in ("bob/new", "cid/fresh", "not/watched")
    ]
    assert result(
        "stale_repos",
        crawl_requests=[("host", repo) for repo in ("Ann/App", "bob/new", "cid/fresh")],
        activity_events=lines,
        snapshot_files=[make_snapshot(1, "", landed_at=NOON)],
        repo_files=[("cid/fresh", "", later)],
    ) == to_multiset(
        [("ann/app", NOON, 1, later, later), ("bob/new", None, 1, NOON, NOON)]
    )


def test_approx_busiest_repos(result):
    lines = [
        make_activity_line(1, NOON, repo)
        for repo in ("z/z", "Z/Z", "b/b", "a/a", "ann/app", None)
    ]
    tables = {"activity_events": lines, "crawl_requests": [("host", "Ann/App")]}
    assert result("approx_busiest_repos", **tables) == to_multiset(
        [(1, "z/z", 2), (2, "a/a", 1), (3, "b/b", 1)]
    )
