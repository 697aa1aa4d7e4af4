"""Tests for aggregating and storing daily usage."""

import random
from collections import defaultdict
from datetime import date

import pytest

from depcensus.functions.dates import DaySpan, midnight_epoch_seconds
from depcensus.plans import publish
from tests.builders import to_multiset, make_document, event, collect_multiset

MONDAY, TUESDAY, WEDNESDAY = (date(2016, 6, day) for day in (27, 28, 29))
ADOPTION_EVENTS = [event("new", midnight_epoch_seconds(TUESDAY))]


def collect_usage_series(usage_df):
    counts = defaultdict(list)
    for row in usage_df.orderBy("usage_date").collect():
        counts[row.package_id].append(row.usage_count)
    return counts


def test_search_results_preserve_request_order(table):
    usage_df = table(
        [("a", WEDNESDAY, None), ("a", MONDAY, 2), ("b", MONDAY, 1)], "stored_usage"
    )
    series_a = (["2016-06-27", "2016-06-29"], [2, None])
    empty_series = ([], [])
    results = publish.answer_search(" a,A,\t,a", usage_df).collect()
    assert results == [
        ("a", series_a),
        ("A", empty_series),
        ("", empty_series),
        ("a", series_a),
    ]


def test_graph_export_preserves_special_characters_in_names(table, tmp_path):
    names = [
        "",
        '"a,b"',
        "\tpad\t",
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "#ü",
        "null",
        "\\N",
    ]
    rows = [make_document("app", dict.fromkeys(names, ADOPTION_EVENTS))]
    exported_tables = publish.export_graph(table(rows, "package_docs"), str(tmp_path))
    assert collect_multiset(exported_tables["packages"]) == to_multiset(
        (n.lower(), "package", n) for n in [*names, "app"]
    )
    assert collect_multiset(exported_tables["dependencies"]) == to_multiset(
        ("app", name.lower(), "dep") for name in names
    )
    headers = {
        part_file.read_text().partition("\n")[0]
        for part_file in tmp_path.glob("*/part-*")
    }
    assert headers == {":ID,:LABEL,name", ":START_ID,:END_ID,:TYPE"}
