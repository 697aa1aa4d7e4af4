"""Tests for deriving dependency events, package names and documents from repository snapshots."""

import json
import random
from collections import defaultdict
from datetime import date

import pytest

from depcensus.operators import history
from depcensus.operators.healing import repair_manifests
from depcensus.operators.snapshots import DELETED_BODY, parse_snapshots
from depcensus.plans.normalise import normalise, normalise_tree
from depcensus.queries.repositories import dependency_events_healed
from depcensus.sources.landing import read_snapshot_tree
from depcensus.sources.tables import load_table
from tests.builders import (
    LANDED_AT,
    to_multiset,
    make_snapshot_body,
    collect_multiset,
    make_snapshot,
    make_manifest,
    write_landing_folder,
)

# Synthetic snapshot body with deliberately invalid base64 content.
MALFORMED_BODY = '{"content": "not base64!"}'
CHANGE_COLUMNS = ("snapshot_no", "dependency", "event", "version")


@pytest.fixture
def parsed(table):
    return lambda files: parse_snapshots(table(files, "snapshot_files"))


def test_dependency_events_for_short_histories(parsed):
    initial = make_manifest(a="1")
    first_event = (0, "a", "new", "1")
    histories = {
        "single": ([initial], [first_event]),
        "identical": ([initial, initial], [first_event]),
        "added": (
            [initial, make_manifest(a="1", b="2")],
            [first_event, (1, "b", "new", "2")],
        ),
        "removed": (
            [initial, make_manifest()],
            [first_event, (1, "a", "removed", "1")],
        ),
        "updated": (
            [initial, make_manifest(a="2")],
            [first_event, (1, "a", "updated", "2")],
        ),
        "nulled": (
            [initial, make_manifest(a=None), make_manifest(a=None)],
            [first_event, (1, "a", "updated", None)],
        ),
        "moved": ([initial, {"devDependencies": {"a": "1"}}], [first_event]),
        "overridden": ([{**initial, "devDependencies": {"a": "9"}}], [first_event]),
        "gap": (
            [initial, MALFORMED_BODY, make_manifest(a="2"), make_manifest(a="3")],
            [first_event, (3, "a", "updated", "3")],
        ),
        "broken start": ([MALFORMED_BODY, initial], []),
        "deleted": ([initial, DELETED_BODY], [first_event]),
    }
    files = [
        make_snapshot(second, body, repo)
        for repo, (bodies, _) in histories.items()
        for second, body in reversed(list(enumerate(bodies, start=9)))
    ]
    files.append(
        (
            "single",
            "package_NaN_c.json",
            make_snapshot_body(make_manifest(z="1")),
            LANDED_AT,
        )
    )
    events = history.dependency_events(history.compare_snapshots(parsed(files)))
    expected = [
        (repo, *change)
        for repo, (_, changes) in histories.items()
        for change in changes
    ]
    assert collect_multiset(events, "repo", *CHANGE_COLUMNS) == to_multiset(expected)


def test_commits_in_same_second_are_ordered_by_id(parsed):
    files = [
        (
            "ann/app",
            "package_1001_b.json",
            make_snapshot_body(make_manifest(a="2")),
            LANDED_AT,
        ),
        (
            "ann/app",
            "package_1999_a.json",
            make_snapshot_body(make_manifest(a="1")),
            LANDED_AT,
        ),
    ]
    events = history.dependency_events(history.compare_snapshots(parsed(files)))
    assert collect_multiset(events, *CHANGE_COLUMNS) == to_multiset(
        [(0, "a", "new", "1"), (1, "a", "updated", "2")]
    )


def test_repair_recovers_events_from_malformed_manifest(spark, table, tmp_path):
    trailing_comma = make_snapshot_body('{"dependencies": {"a": "2",}}')
    invalid_dependencies = {"dependencies": "none"}
    bodies = [
        make_manifest(a="1"),
        trailing_comma,
        invalid_dependencies,
        make_manifest(a="2", b="1"),
    ]
    bodies += [MALFORMED_BODY, make_manifest(b="1"), DELETED_BODY]
    files = [make_snapshot(second, body) for second, body in enumerate(bodies)]
    table(files, "snapshot_files", tmp_path / "snapshot_files.parquet")
    assert collect_multiset(
        dependency_events_healed(spark, str(tmp_path)), *CHANGE_COLUMNS
    ) == to_multiset(
        [
            (0, "a", "new", "1"),
            (1, "a", "updated", "2"),
            (3, "b", "new", "1"),
            (5, "a", "removed", "2"),
            (6, "b", "removed", "1"),
        ]
    )


def test_replaying_repaired_events_matches_latest_valid_manifest(spark, data_dir):
    replayed = defaultdict(dict)
    for row in sorted(dependency_events_healed(spark, data_dir).collect()):
        replayed[row.repo][row.dependency] = row.version
        if row.event == "removed":
            del replayed[row.repo][row.dependency]
    repaired = parse_snapshots(
        repair_manifests(load_table(spark, data_dir, "snapshot_files"))
    )
    valid_rows = (row for row in repaired.collect() if row.status in ("ok", "deleted"))
    sorted_rows = sorted(
        valid_rows, key=lambda row: (row.commit_time, row.commit_id, row.file_name)
    )
    latest_by_repo = {row.repo: row.development | row.runtime for row in sorted_rows}
    assert {repo: replayed[repo] for repo in latest_by_repo} == latest_by_repo


def reference_dependency_changes(states, bridged):
    previous = {}
    for snapshot_no, state in enumerate(states):
        current = {} if bridged and state == DELETED_BODY else state
        if isinstance(previous, dict) and isinstance(current, dict):
            for name in previous.keys() - current.keys():
                yield snapshot_no, name, "removed", previous[name]
            for name, version in current.items() - previous.items():
                yield snapshot_no, name, (
                    "updated" if name in previous else "new"
                ), version
        if isinstance(current, dict) or not bridged:
            previous = current


@pytest.mark.parametrize("bridged", [False, True])
def test_skewed_repository_events_match_reference(
    parsed, small_groups_are_hot, bridged
):
    rng = random.Random(1)

    def make_random_state():
        versions = {
            name: rng.choice(["1", "2", None]) for name in rng.sample("abcd", 3)
        }
        return rng.choices([versions, MALFORMED_BODY, DELETED_BODY], [6, 2, 1])[0]

    repos = {
        "hot": [make_random_state() for _ in range(300)],
        "cold": [make_random_state() for _ in range(9)],
    }
    files = [
        make_snapshot(
            second, make_manifest(**state) if isinstance(state, dict) else state, repo
        )
        for repo, states in repos.items()
        for second, state in enumerate(states)
    ]
    options = {"bridge_gaps": bridged, "deleted_is_empty": bridged}
    events = history.dependency_events(
        history.compare_snapshots(parsed(files), **options)
    )
    expected = [
        (repo, *row)
        for repo in repos
        for row in reference_dependency_changes(repos[repo], bridged)
    ]
    assert collect_multiset(events, "repo", *CHANGE_COLUMNS) == to_multiset(expected)


def test_package_name_comes_from_first_valid_comparison(parsed):
    bodies = [
        MALFORMED_BODY,
        make_manifest("lonely"),
        MALFORMED_BODY,
        make_manifest("First"),
        make_manifest("first"),
        {"name": 7},
    ]
    snapshots = parsed(
        [make_snapshot(second, body) for second, body in enumerate(bodies)]
    )
    names = history.package_names(history.compare_snapshots(snapshots))
    assert names.collect() == [("ann/app", "First", "unknown", 3, "c3", 6, 2)]
    assert collect_multiset(
        history.package_renames(snapshots), "new_name", "same_vertex"
    ) == to_multiset([("First", False), ("first", True), ("unknown", False)])


def test_dependencies_as_of_skips_malformed_snapshots(parsed):
    seconds_per_day = 86_400
    bodies = {
        seconds_per_day: make_manifest(a="1"),
        seconds_per_day + 1: make_manifest(a="2"),
        2 * seconds_per_day: MALFORMED_BODY,
        4 * seconds_per_day: DELETED_BODY,
    }
    snapshots = parsed([make_snapshot(second, body) for second, body in bodies.items()])
    states = history.dependencies_as_of(
        snapshots, [date(1970, 1, n) for n in range(1, 6)]
    )
    assert {row.as_of.day: row.version for row in states.collect()} == {
        2: "1",
        3: "2",
        4: "2",
    }


def test_replay_detects_changes_lost_to_malformed_snapshot(parsed):
    bodies = [make_manifest(a="1", b="1"), MALFORMED_BODY, make_manifest(a="2", c="1")]
    snapshots = parsed(
        [make_snapshot(second, body) for second, body in enumerate(bodies)]
    )
    events = history.dependency_events(history.compare_snapshots(snapshots))
    assert collect_multiset(
        history.find_replay_mismatches(events, snapshots).drop("repo")
    ) == to_multiset(
        [
            ("a", "version", "1", "2"),
            ("b", "extra", "1", None),
            ("c", "missing", None, "1"),
        ]
    )


def test_normalise_merges_forks_sorts_documents_and_overwrites_output(table, tmp_path):
    normalise(
        table([make_snapshot(1, make_manifest("stale"))], "snapshot_files"),
        str(tmp_path),
    )
    files = [
        make_snapshot(
            9, make_snapshot_body(make_manifest(a="1"), source="origin"), "ann/app"
        ),
        make_snapshot(
            9, make_snapshot_body(make_manifest(a="1"), source="fork"), "bob/app"
        ),
        make_snapshot(10, make_manifest(), "bob/app"),
        make_snapshot(1, make_manifest("Zero"), "cid/zero"),
        make_snapshot(1, MALFORMED_BODY, "dee/broken"),
    ]
    result = normalise(table(files, "snapshot_files"), str(tmp_path))
    part_files = sorted(tmp_path.glob("packages/part-*"))
    documents = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    added = {"version": "1", "event": "new", "time": "9", "commit": "c9"}
    removed = {"version": "1", "event": "removed", "time": "10", "commit": "c10"}
    dependency = {"name": "a", "usage": [added, added, removed]}
    assert documents == [
        {"name": "Zero", "source": "unknown", "dependencies": []},
        {"name": "app", "source": "origin", "dependencies": [dependency]},
    ]
    assert result.repositories == 4
    assert collect_multiset(result.quarantine, "repo", "status") == to_multiset(
        [("dee/broken", "bad_base64")]
    )


def test_unnamed_packages_merge_into_one_document(table, small_groups_are_hot):
    unnamed_manifests = [{"dependencies": {"a": str(second)}} for second in range(20)]
    files = [
        make_snapshot(*state, f"owner/{n}")
        for n in range(30)
        for state in enumerate(unnamed_manifests)
    ]
    (document,) = normalise(table(files, "snapshot_files")).documents.collect()
    times = [int(event.time) for event in document.dependencies[0].usage]
    assert times == sorted([*range(20)] * 30)


def test_monorepo_history_is_tracked_per_manifest_path(spark, tmp_path):
    files = [
        make_snapshot(1, make_manifest("root", a="1")),
        make_snapshot(3, make_manifest("root", a="2")),
        make_snapshot(1, make_manifest("site", a="1"), "ann/app/packages/my site"),
        make_snapshot(2, "", "ann/app/packages/my site"),
        make_snapshot(3, make_manifest("site", a="2"), "ann/app/packages/my site"),
    ]
    write_landing_folder(tmp_path / "landing", files)
    events = normalise_tree(
        read_snapshot_tree(spark, f"{tmp_path}/landing"), str(tmp_path)
    )
    assert collect_multiset(
        events, "repo", "manifest_path", "package", "event"
    ) == to_multiset(
        [
            ("ann/app", "package.json", "root", "new"),
            ("ann/app", "package.json", "root", "updated"),
            ("ann/app", "packages/my site/package.json", "site", "new"),
        ]
    )
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/quarantine"), "path", "status"
    ) == to_multiset([("ann/app/packages/my site/package_2000_c2.json", "empty")])
    assert collect_multiset(
        spark.read.json(f"{tmp_path}/packages"), "name"
    ) == to_multiset([("root",), ("site",)])
