"""Tests for idempotent ingestion of crawl results into the landing zone."""

import gzip
import json
from datetime import datetime
from hashlib import sha1

import pytest

from depcensus.plans import landing
from depcensus.sinks.manifest_store import ManifestStore
from depcensus.sources.archive import read_archive
from depcensus.sources.tables import load_table
from tests.builders import (
    to_multiset,
    make_snapshot_body,
    make_activity_line,
    collect_multiset,
    make_snapshot,
)

EARLY = datetime(2016, 6, 1, 7, 0, 0, 123456)
LATE = datetime(2016, 6, 1, 8)


def listing(second, date=None):
    committer = None, None, date or f"1970-01-01T01:00:0{second}+01:00"
    return "ann/app", 1, f"c{second}", None, committer, "", EARLY


def make_metadata_response(response_id, repo, etag, status="200 OK", stars=5):
    details = 1, repo, None, None, False, EARLY, None, stars, 0, None, "main"
    return response_id, repo, LATE, *details, (etag, None, status)


def test_malformed_requests_are_quarantined(spark, table, tmp_path):
    rejected = [
        (None, "ann/app"),
        *(("host", repo) for repo in (None, "ann", "ann/", "/app")),
    ]
    requests = table(
        [("host", " ann/App/tree "), ("host", "ann/App"), *rejected], "crawl_requests"
    )
    stored = table([("ann/App", '{"meta": {"etag": "e1"}}', EARLY)], "repo_files")
    planned = landing.plan_crawl(requests, stored, str(tmp_path)).collect()
    assert planned == [("host", "ann", "App", "host:ann/App", 2, "e1", "ann/app")]
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/quarantine")
    ) == to_multiset(rejected)


def test_landed_snapshots_are_never_overwritten(spark, table, tmp_path):
    def land_responses(responses):
        response_rows = [
            (n, "ann/app", *response) for n, response in enumerate(responses)
        ]
        landed = landing.land_snapshots(
            table(
                [*map(listing, [1, 2, 2, 3, 4]), listing(5, "soon")], "commit_listings"
            ),
            table(response_rows, "content_responses"),
            table([make_snapshot(1, "")], "snapshot_files"),
            str(tmp_path),
        )
        return [
            (row.outcome, row.body) for row in landed.orderBy("file_name").collect()
        ]

    initial_responses = [
        ("c1", 200, "again", EARLY),
        ("c2", 200, "second", LATE),
        ("c2", 200, "first", EARLY),
        ("c3", 404, "gone", EARLY),
        ("c4", 502, "busy", EARLY),
        ("c9", 200, "stray", EARLY),
    ]
    expected = [("kept", ""), ("fetched", "first"), ("deleted", '"{}"')]
    assert land_responses(initial_responses) == expected
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/pending"), "sha"
    ) == to_multiset([("c4",)])
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/quarantine"), "sha"
    ) == to_multiset([("c5",)])
    assert land_responses([("c2", 200, "new", LATE), ("c4", 200, None, LATE)]) == [
        *expected,
        ("fetched", ""),
    ]


@pytest.mark.parametrize("pretty", [True, False])
def test_metadata_is_upserted_only_when_changed(spark, table, tmp_path, pretty):
    body = '{"meta": {"etag": "old"},  "stargazers_count": 1}'
    stored = [(repo, body, EARLY) for repo in ("same", "changed", "unmodified")]
    stored.append(("cut", "{", EARLY))
    responses = table(
        [
            make_metadata_response(1, "same", "old"),
            make_metadata_response(2, "changed", "superseded"),
            make_metadata_response(3, "changed", "new", stars=None),
            make_metadata_response(4, "unmodified", "new", "304 Not Modified"),
            make_metadata_response(5, "cut", None),
            make_metadata_response(6, "fresh", "new"),
        ],
        "repo_responses",
    )
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    report = landing.refresh_metadata(
        table(stored, "repo_files"), responses, first_dir, pretty=pretty
    )
    assert collect_multiset(report) == to_multiset(
        [
            ("same", "kept", "old", 1, None),
            ("changed", "updated", "new", None, 3),
            ("unmodified", "kept", "old", 1, None),
            ("cut", "updated", None, 5, 5),
            ("fresh", "inserted", "new", 5, 6),
        ]
    )
    written = load_table(spark, first_dir, "repo_files")
    bodies = {row.repo: row.body for row in written.collect()}
    assert bodies["same"] == body
    assert ("\n" in bodies["fresh"]) == pretty
    landing.refresh_metadata(written, responses, second_dir, pretty=pretty)
    assert collect_multiset(
        load_table(spark, second_dir, "repo_files")
    ) == collect_multiset(written)


def test_rerun_publishes_only_missing_hours(spark, table, tmp_path):
    def publish(lines):
        return landing.publish_archive(table(lines, "activity_events"), str(tmp_path))

    tmp_file_row = make_activity_line(9, LATE, filed="2016-06-01-8.json.gz.tmp")
    assert publish([tmp_file_row]).isEmpty()
    hour_7_rows = [
        make_activity_line(1, EARLY, payload='{"é":\n'),
        make_activity_line(1, EARLY, repo=None),
    ]
    publish([*hour_7_rows, tmp_file_row])
    part_files = set(tmp_path.glob("archive/*/*.json.gz"))
    assert {part_file.parent.name for part_file in part_files} == {
        "file_name=2016-06-01-7.json.gz"
    }
    json_lines = [
        line
        for part_file in part_files
        for line in gzip.decompress(part_file.read_bytes()).splitlines()
    ]
    assert [json.loads(line)["event_id"] for line in json_lines] == [1, 1]

    hour_8_rows = [
        make_activity_line(2, LATE),
        make_activity_line(3, EARLY, filed="2016-06-01-8.json.gz"),
    ]
    summary_columns = "archive_hour", "line_count", "event_count", "late_lines"
    assert collect_multiset(
        publish(hour_7_rows + hour_8_rows), *summary_columns
    ) == to_multiset([(7, 2, 1, 0), (8, 2, 2, 1)])
    assert part_files < set(tmp_path.glob("archive/*/*.json.gz"))
    published = read_archive(spark, f"{tmp_path}/archive").drop("corrupt_line")
    assert collect_multiset(published) == to_multiset(hour_7_rows + hour_8_rows)


def test_downloads_are_flattened_once_and_truncated_lines_are_quarantined(
    spark, tmp_path
):
    def simulate_download(file_name, *lines):
        (tmp_path / "downloads").mkdir(exist_ok=True)
        (tmp_path / "downloads" / file_name).write_bytes(
            gzip.compress("\n".join(lines).encode())
        )
        return read_archive(spark, f"{tmp_path}/downloads")

    # Both the complete and the truncated lines are synthetic test data.
    push_event = (
        '{"id": "1", "type": "PushEvent", "actor": {"id": 2, "login": "ann"}, "public": true,'
        ' "repo": {"id": 3, "name": "ann/app"}, "created_at": "2016-06-01T07:00:00.123456Z",'
        ' "payload": {"ref": "old", "ref": "main", "head": 5, "size": 4}}'
    )
    sparse_event = (
        '{"id": "2", "actor": null, "created_at": "2016-06-01T01:00:00-07:00"}'
    )
    landing.ingest_archive(
        simulate_download("2016-06-01-7.json.gz", push_event, push_event[:-9]),
        str(tmp_path),
    )
    simulate_download("2016-06-01-9.json.gz.tmp", push_event)
    downloads = simulate_download("2016-06-01-8.json.gz", sparse_event)
    hour_7_fields = "2016-06-01-7.json.gz", datetime(2016, 6, 1, 7)
    assert collect_multiset(
        landing.ingest_archive(downloads, str(tmp_path))
    ) == to_multiset(
        [
            (
                *hour_7_fields,
                "ok",
                1,
                "PushEvent",
                2,
                "ann",
                3,
                "ann/app",
                EARLY,
                "main",
                None,
                4,
            ),
            (*hour_7_fields, "corrupt", *[None] * 10),
            (
                "2016-06-01-8.json.gz",
                LATE,
                "ok",
                2,
                *[None] * 5,
                LATE,
                None,
                None,
                None,
            ),
        ]
    )
    assert load_table(spark, str(tmp_path), "activity_events").dropna().count() == 1

    totals = landing.publish_archive(downloads, f"{tmp_path}/published")
    assert collect_multiset(totals, "line_count") == {(1,): 2}
    for output_dir in tmp_path, tmp_path / "published":
        assert spark.read.parquet(f"{output_dir}/quarantine").collect() == [
            (push_event[:-9], hour_7_fields[0])
        ]


def test_manifest_store_deduplicates_blobs_across_runs(spark, table, tmp_path):
    latin1_manifest = '{"name": "é"}'.encode("latin-1")
    blob_id = sha1(b"blob 13\0" + latin1_manifest).hexdigest()
    files = [
        make_snapshot(1, make_snapshot_body(latin1_manifest, sha=blob_id, size=13)),
        make_snapshot(2, '{"cut'),
        make_snapshot(
            3, make_snapshot_body(latin1_manifest, sha=blob_id, size="13"), "bob/fork"
        ),
    ]
    store = ManifestStore(spark, str(tmp_path))
    for batch in files[:2], files:
        store.add(table(batch, "snapshot_files"))
    assert collect_multiset(
        store.files().drop("repo", "file_name", "landed_at")
    ) == to_multiset(
        [
            *(("bad_json", blob_id, 13, 2, ok) for ok in (True, False)),
            ("bad_envelope", *[None] * 4),
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/blobs").count() == 1
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/index"), "body") == {
        (None,): 2,
        ('{"cut',): 1,
    }
    assert [store.manifest(*file[:2]) for file in files] == [
        latin1_manifest,
        None,
        latin1_manifest,
    ]
