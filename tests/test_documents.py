"""Test parsing and merging package documents, and deriving validity intervals from their events."""

import json
import random
from collections import Counter
from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from depcensus.functions.dates import midnight_epoch_seconds
from depcensus.operators import documents, intervals
from depcensus.queries.documents import read_package_files
from depcensus.queries.usage import ingest_package_files
from tests.builders import to_multiset, make_document, event, collect_multiset


def reference_parse_documents(body):
    docs, remaining = [], body.strip()
    try:
        while remaining:
            value, end = json.JSONDecoder().raw_decode(remaining)
            docs += value if isinstance(value, list) else [value]
            remaining = remaining[end:].lstrip()
    except ValueError:
        return []
    return docs if all(isinstance(value, dict) for value in docs) else []


def reference_usage_ranges(usage):
    events = [
        (usage_event["event"], int(time))
        for usage_event in filter(None, usage)
        if usage_event.get("event") is not None
        and (time := usage_event.get("time") or "").isdigit()
        and len(time) <= 10
    ]
    for (prev_type, start), (next_type, end) in pairwise(
        events * 2 if len(events) == 1 else events
    ):
        if prev_type in ("new", "updated") and next_type in ("updated", "removed"):
            yield from (
                [(start, end), (end, None)]
                if next_type == "updated"
                else [(start, end)]
            )
        else:
            yield (end if prev_type == next_type == "removed" else start), None


@pytest.fixture(scope="module")
def stored_files(data_dir):
    files = pq.read_table(f"{data_dir}/package_files.parquet").to_pylist()
    data_files = (
        file for file in files if file["file_path"].split("/")[-1].startswith("part-")
    )
    return {
        file["file_path"]: reference_parse_documents(file["body"])
        for file in data_files
    }


def test_flattened_package_files_match_reference(spark, data_dir, stored_files):
    def enumerate_outer(items):
        return (
            [(n, item or {}) for n, item in enumerate(items)] if items else [(-1, {})]
        )

    expected = [
        (path, doc_no, entry_no, event_no, doc.get("name"), doc.get("source"))
        + (
            entry.get("name"),
            *map(usage_event.get, ["version", "event", "time", "commit"]),
        )
        for path, docs in stored_files.items()
        for doc_no, doc in enumerate(docs)
        for entry_no, entry in enumerate_outer(doc.get("dependencies"))
        for event_no, usage_event in enumerate_outer(entry.get("usage"))
    ]
    assert collect_multiset(read_package_files(spark, data_dir)) == to_multiset(
        expected
    )


def test_usage_from_package_files_matches_reference(spark, data_dir, stored_files):
    def to_node_key(name):
        return name.lower().replace(" ", "").replace("-", "")

    days = [date(2016, 6, n) for n in (28, 29, 30)]
    names = set()
    counts = Counter()
    for doc in (doc for docs in stored_files.values() for doc in docs):
        names.add(doc.get("name"))
        for entry in filter(None, doc.get("dependencies") or []):
            names.add(entry.get("name"))
            if None in (doc.get("name"), entry.get("name")):
                continue
            counts.update(
                (to_node_key(entry["name"]), day)
                for start, end in reference_usage_ranges(entry.get("usage") or [])
                for day in days
                if start <= midnight_epoch_seconds(day)
                and (end is None or midnight_epoch_seconds(day) < end)
            )
    labels = {to_node_key(name): name for name in sorted(names - {None}, reverse=True)}
    reported_labels = set(labels.values()) - {"null"}
    expected = [
        (label, day, counts[to_node_key(label), day])
        for label in reported_labels
        for day in days
    ]
    assert collect_multiset(ingest_package_files(spark, data_dir)) == to_multiset(
        expected
    )


def test_merge_concatenates_events_sorts_by_commit_and_is_idempotent(table):
    early = event("new", 1, commit="z")
    late = event("updated", 2, commit="a")
    invalid_event = event(None, None, commit=None)
    rows = [
        make_document("app", {"b": [early, None], "a": None}),
        (
            "app",
            "unknown",
            [("b", [late, early]), ("b", [invalid_event]), (None, [early]), None],
        ),
        ("bare", None, None),
        make_document(None, {"a": [early]}),
    ]
    merged_df = documents.merge_documents(table(rows, "package_docs"))
    expected_app = make_document(
        "app", {"a": [], "b": [invalid_event, late, early, early]}
    )
    assert collect_multiset(merged_df) == to_multiset(
        [expected_app, ("bare", None, [])]
    )
    assert collect_multiset(documents.merge_documents(merged_df)) == collect_multiset(
        merged_df
    )


def test_skewed_package_merges_into_one_document(spark, table, small_groups_are_hot):
    events = [event("new", 1, commit=f"{n:03}") for n in range(500)]
    docs_df = table(
        [make_document("hot", {"a": events[::-1], "b": events[:1]})], "package_docs"
    )
    duplicated_df = docs_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(450)))
    ).drop("copy")
    merged_df = documents.merge_documents(
        duplicated_df.union(table([make_document("small")], "package_docs"))
    )
    sizes = F.transform("dependencies.usage", lambda usage: F.size(usage))
    is_sorted = F.forall(
        "dependencies.usage", lambda usage: usage.commit == F.sort_array(usage.commit)
    )
    assert collect_multiset(merged_df, "name", sizes, is_sorted) == to_multiset(
        [("hot", [225_000, 450], True), ("small", [], True)]
    )


def test_intervals_merge_and_sort_events_and_skip_invalid_ones(table):
    rows = [
        make_document(
            "app",
            {"a": [event("removed", 30), event("add", 10, "1"), event("new", "soon")]},
        ),
        make_document(
            "app", {"a": [event("add", 10, "1"), event(None, 15), event("new", 10**10)]}
        ),
        make_document(
            "app",
            {"a": [event("updated", 20, "3", "b"), event("updated", 20, "2", None)]},
        ),
        make_document(
            "app", {"a": [event("new", 2**32, None)], None: [event("new", 1)]}
        ),
    ]
    events_df = intervals.usable_events(table(rows, "package_docs"))
    intervals_df = intervals.dependency_intervals(events_df).drop(
        *intervals.HISTORY_KEYS
    )
    assert collect_multiset(intervals_df) == to_multiset(
        [(10, 20, "1"), (20, 30, "3"), (2**32, None, None)]
    )
    continuous_df = intervals.continuous_dependency_intervals(events_df).drop(
        *intervals.HISTORY_KEYS
    )
    assert collect_multiset(continuous_df) == to_multiset([(10, 30), (2**32, None)])


def test_intervals_ignore_duplicate_events_in_skewed_history(
    table, small_groups_are_hot
):
    rng = random.Random(2)
    changes = [(rng.randrange(150), rng.choice(["new", "removed"])) for _ in range(200)]
    usage_events = [
        event(event_type, time) for time, event_type in changes + changes[:1] * 100
    ]
    events_df = intervals.usable_events(
        table([make_document("app", {"a": usage_events})], "package_docs")
    )
    expected = [
        (start, end)
        for (start, event_type), (end, _) in pairwise(
            [*sorted(set(changes)), (None, None)]
        )
        if event_type == "new" and start != end
    ]
    intervals_df = intervals.dependency_intervals(events_df)
    assert collect_multiset(intervals_df, "valid_from", "valid_to") == to_multiset(
        expected
    )


def test_pairwise_ranges_for_event_sequences(table):
    closed = (10, 20)
    open_from_first = (10, None)
    open_from_second = (20, None)
    cases = {
        "new": [open_from_first],
        "updated": [(0, 0), open_from_first],
        "removed": [open_from_first],
        "new updated": [closed, open_from_second],
        "updated updated": [closed, open_from_second],
        "new removed": [closed],
        "updated removed": [closed],
        "removed removed": [open_from_second],
        "removed new": [open_from_first],
        "add removed": [open_from_first],
        "new updated removed": [closed, open_from_second, (20, 30)],
        "": [],
    }
    usage = {
        case: [
            event(event_type, 10 * n) for n, event_type in enumerate(case.split(), 1)
        ]
        for case in cases
    }
    ranges_df = intervals.pairwise_ranges(
        table([make_document("app", usage)], "package_docs")
    )
    expected = [(case, *bounds) for case in cases for bounds in cases[case]]
    assert collect_multiset(
        ranges_df, "dependency", "valid_from", "valid_to"
    ) == to_multiset(expected)
