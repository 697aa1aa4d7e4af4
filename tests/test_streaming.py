"""Tests for streaming jobs across restarts, with late, duplicate and replayed input."""

from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from depcensus.functions.dates import DaySpan, midnight_epoch_seconds
from depcensus.operators import history
from depcensus.operators.snapshots import (
    DELETED_BODY,
    parse_snapshots,
    invalid_snapshots,
)
from depcensus.session import temporary_settings
from depcensus.sinks.batch_tables import (
    AppendTable,
    KeyedTable,
    partition_by_day,
    partition_by_hash,
)
from depcensus.sources.landing import read_snapshot_folder, stream_snapshot_folder
from depcensus.sources.tables import stream_table
from depcensus.streaming.activity import (
    CrawlRequests,
    HourlyActivity,
    PushBursts,
    PushLandingLag,
)
from depcensus.streaming.snapshots import DependencyEvents, LiveUsage, SnapshotIngest
from depcensus.streaming.usage import UsageRefresh
from tests.builders import (
    to_multiset,
    make_document,
    event,
    make_activity_line,
    collect_multiset,
    make_snapshot,
    make_manifest,
    write_landing_folder,
)

NOON = datetime(2016, 6, 10, 12)


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def count_file_scans(df):
    """Count the scans of each input file in the optimized query plan."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    nodes = (leaves.apply(n) for n in range(leaves.size()))
    relations = (
        node.relation() for node in nodes if node.nodeName() == "LogicalRelation"
    )
    return Counter(file for relation in relations for file in relation.inputFiles())


def max_scan_count(scans, folder):
    return max(
        (count for file, count in scans.items() if f"{folder}/" in file), default=0
    )


@pytest.fixture
def scans(monkeypatch):
    """Track scan counts per input file across all query plans that write Parquet."""
    counts = Counter()
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, *args, **kwargs):
        counts.update(count_file_scans(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return counts


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, table, tmp_path, monkeypatch):
    """Return a helper that appends input rows and runs a job from its checkpoint until caught up.

    With `crash`, the job first fails after writing the batch, forcing a replay on restart.
    """

    def run_job(job, crash=False, **rows_by_table):
        for name, rows in rows_by_table.items():
            table(rows, name, tmp_path / name)
        streams = [
            stream_table(spark, str(tmp_path / name), name) for name in rows_by_table
        ]
        original_apply = job.apply

        def apply_and_fail(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

        if crash:
            with monkeypatch.context() as patch:
                patch.setattr(job, "apply", apply_and_fail)
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    job.drain(*streams)
        return job.drain(*streams)

    return run_job


def test_append_table_ignores_uncommitted_and_replayed_batches(spark, folder):
    append_table = AppendTable(folder, "id bigint")
    spark.range(50).write.parquet(f"{folder}/batch_id=0")
    assert append_table.read(spark).isEmpty()
    for size in (2, 9):
        append_table.append(spark.range(size), 0)
    assert append_table.read(spark).count() == 2


@pytest.mark.parametrize("few_rows", [False, True])
def test_upserts_and_deletes_persist_across_compaction(spark, table, folder, few_rows):
    schema = "key string, value int"
    keyed_table = KeyedTable(
        folder,
        schema,
        ["key"],
        partition_by_hash("0"),
        consolidate_every=2,
        few_rows_per_key=few_rows,
    )
    batches = [("aabc", ""), ("d", "b"), ("a", "ad"), ("b", "")]
    for batch_id, (upsert_keys, delete_keys) in enumerate(batches):
        batch_df = table([(key, batch_id) for key in upsert_keys], schema)
        keyed_table.replace(batch_df, batch_id, table(zip(delete_keys), "key string"))
    assert collect_multiset(keyed_table.read(spark)) == to_multiset(
        [("a", 2), ("b", 3), ("c", 0)]
    )
    assert collect_multiset(keyed_table.read(spark, before=2)) == to_multiset(
        [("a", 0), ("a", 0), ("c", 0), ("d", 1)]
    )


@pytest.mark.parametrize("few_rows", [False, True])
def test_null_keys_are_dropped_after_next_batch(spark, table, folder, few_rows):
    schema = "key string, value int"
    keyed_table = KeyedTable(
        folder, schema, ["key"], partition_by_hash("key"), few_rows_per_key=few_rows
    )
    initial_rows = [(None, 0), ("a", None), ("a", None)]
    keyed_table.replace(table(initial_rows, schema), 0)
    assert collect_multiset(keyed_table.read(spark)) == to_multiset(initial_rows)
    keyed_table.replace(table([("b", 1)], schema), 1)
    assert collect_multiset(keyed_table.read(spark)) == to_multiset(
        [("a", None), ("a", None), ("b", 1)]
    )


def test_compaction_rewrites_only_fragmented_partitions_and_expires_old_folders(
    spark, table, tmp_path
):
    def open_table():
        return AppendTable(
            str(tmp_path),
            "at timestamp_ntz",
            partition_by_day("at"),
            consolidate_every=2,
        )

    open_table().append(
        table([(NOON,), (minutes_after_noon(-24 * 60),)], "at timestamp_ntz"), 0
    )
    daily_table = open_table()
    for batch_id in range(1, 5):
        daily_table.append(table([(NOON,)], "at timestamp_ntz"), batch_id)
    assert collect_multiset(daily_table.read(spark)) == {
        (NOON,): 5,
        (minutes_after_noon(-24 * 60),): 1,
    }
    remaining_batch_ids = sorted(
        partition_dir.parent.name[-1]
        for partition_dir in tmp_path.glob("batch_id=*/part=*")
    )
    assert remaining_batch_ids == ["0", "0", "2", "3", "4"]
    assert daily_table.superseded(spark) == [f"{tmp_path}/batch_id=0/part=16962"]


def test_single_repo_batch_prunes_other_partitions(deliver, folder, tmp_path):
    job = DependencyEvents(folder)
    deliver(
        job,
        snapshot_files=[
            make_snapshot(1, make_manifest(a="1"), f"owner/{n}") for n in range(40)
        ],
    )
    stored_files = list(tmp_path.glob("job/*/batch_id=0/*/*.parquet"))
    unrelated_files = {
        file: file.read_bytes()
        for file in stored_files
        if "owner/7" not in pq.ParquetFile(file).read()["repo"].to_pylist()
    }
    assert len(unrelated_files) == len(stored_files) - 2 > 0
    for file in unrelated_files:
        file.write_bytes(b"unreadable while the batch runs")
    events_df = deliver(
        job, snapshot_files=[make_snapshot(2, make_manifest(a="2"), "owner/7")]
    )
    for file, content in unrelated_files.items():
        file.write_bytes(content)
    assert collect_multiset(job.read(events_df.sparkSession), "event") == {
        ("new",): 40,
        ("updated",): 1,
    }


def test_batch_and_streaming_handle_empty_files_consistently(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    bodies = [make_manifest(a="1"), "", make_manifest(a="2")]
    write_landing_folder(
        landing_dir,
        [make_snapshot(*file, "bob/c++ 100%") for file in enumerate(bodies)],
    )
    parsed_df = parse_snapshots(read_snapshot_folder(spark, str(landing_dir)))
    expected = collect_multiset(
        history.package_events(history.compare_snapshots(parsed_df))
    )
    stream_df = stream_snapshot_folder(spark, str(landing_dir))
    events_df = DependencyEvents(f"{tmp_path}/events").drain(stream_df)
    assert collect_multiset(events_df) == expected and len(expected) == 1

    ingest_job = SnapshotIngest(f"{tmp_path}/ingest")
    with temporary_settings(
        spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}
    ):
        ingest_job.drain(
            stream_snapshot_folder(spark, str(landing_dir), files_per_batch=1)
        )
    assert (
        collect_multiset(ingest_job.quarantine.read(spark))
        == collect_multiset(invalid_snapshots(parsed_df))
        != {}
    )


def test_each_file_is_ingested_exactly_once(spark, deliver, folder):
    job = SnapshotIngest(folder)
    deliver(
        job,
        snapshot_files=[
            make_snapshot(2, make_manifest(b="1", a=None)),
            make_snapshot(3, ""),
        ],
    )
    second_batch = [make_snapshot(1, {}), make_snapshot(4, DELETED_BODY)]
    manifests_df = deliver(job, crash=True, snapshot_files=second_batch)
    assert collect_multiset(
        manifests_df, "manifest_name", "dependencies"
    ) == to_multiset([("app", [("a", None), ("b", "1")]), ("unknown", [])])
    assert collect_multiset(job.quarantine.read(spark), "status") == to_multiset(
        [("empty",), ("deleted",)]
    )


def test_late_file_retracts_renumbers_and_renames_events(deliver, folder):
    job = DependencyEvents(folder)
    initial_files = [
        make_snapshot(2, make_manifest(a="2"), repo)
        for repo in ("renamed", "broken", "untouched")
    ]
    deliver(job, snapshot_files=initial_files)
    late_files = [
        make_snapshot(1, make_manifest("older", a="1"), "renamed"),
        make_snapshot(1, "", "broken"),
    ]
    events_df = deliver(job, crash=True, snapshot_files=late_files)
    assert collect_multiset(
        events_df, "repo", "snapshot_no", "event", "package"
    ) == to_multiset(
        [
            ("renamed", 0, "new", "older"),
            ("renamed", 1, "updated", "older"),
            ("untouched", 0, "new", "app"),
        ]
    )


def test_dependency_events_do_not_rescan_current_batch(deliver, folder, scans):
    job = DependencyEvents(folder)
    for batch_id in range(2):
        events_df = deliver(
            job,
            snapshot_files=[make_snapshot(batch_id, make_manifest(a=str(batch_id)))],
        )
        assert max_scan_count(scans, f"{job.snapshots.path}/batch_id={batch_id}") == 0
    assert max_scan_count(scans, f"{job.snapshots.path}/batch_id=0") == 1
    assert collect_multiset(events_df, "snapshot_no", "event") == to_multiset(
        [(0, "new"), (1, "updated")]
    )


def test_hot_key_history_is_ordered_across_batches(
    deliver, folder, small_groups_are_hot
):
    job = DependencyEvents(folder)
    files = [make_snapshot(n, make_manifest(a=str(n))) for n in range(40)]
    deliver(job, snapshot_files=files[1::2])
    events_df = deliver(job, snapshot_files=files[::2])
    assert collect_multiset(events_df, "snapshot_no", "version") == to_multiset(
        (n, str(n)) for n in range(40)
    )


def test_dependency_events_handle_null_repos_invalid_files_and_duplicates(
    deliver, folder
):
    job = DependencyEvents(folder)
    duplicate_file = make_snapshot(2, make_manifest(a="2"))
    # Synthetic files with a null repository, a null body, or an invalid or null file name.
    malformed_files = [
        make_snapshot(1, make_manifest(b="1"), None),
        make_snapshot(1, None, "no/body"),
        ("ann/app", "misnamed.json", *duplicate_file[2:]),
        ("ann/app", None, *duplicate_file[2:]),
    ]
    for files in (
        [duplicate_file, duplicate_file, *malformed_files],
        [],
        [duplicate_file, *malformed_files, make_snapshot(3, make_manifest(a=None))],
    ):
        events_df = deliver(job, snapshot_files=files)
    assert collect_multiset(
        events_df, "repo", "snapshot_no", "event", "version"
    ) == to_multiset([("ann/app", 0, "new", "2"), ("ann/app", 3, "updated", None)])


def test_live_usage_uses_latest_commit_regardless_of_arrival_order(deliver, folder):
    job = LiveUsage(folder)
    deliver(
        job,
        snapshot_files=[
            make_snapshot(5, make_manifest(a="1", A="1")),
            make_snapshot(5, make_manifest(b="1"), "gone"),
        ],
    )
    later_files = [
        make_snapshot(4, make_manifest(c="1")),
        make_snapshot(6, DELETED_BODY, "gone"),
    ]
    counts_df = deliver(
        job,
        crash=True,
        snapshot_files=[*later_files, make_snapshot(1, make_manifest(a="2"), "new")],
    )
    assert counts_df.collect() == [("a", 2)]


def test_live_usage_scans_each_stored_file_once(deliver, folder, scans):
    job = LiveUsage(folder)
    for commit_time, library in enumerate("aba"):
        scans.clear()
        counts_df = deliver(
            job,
            snapshot_files=[
                make_snapshot(commit_time, make_manifest(**{library: "1"}))
            ],
        )
    assert (
        max_scan_count(scans, job.newest.path)
        == max_scan_count(scans, job.counts.path)
        == 1
    )
    assert max_scan_count(count_file_scans(counts_df), folder) == 1
    assert counts_df.collect() == [("a", 1)]


def test_live_usage_handles_null_repos_invalid_files_and_duplicates(deliver, folder):
    job = LiveUsage(folder)
    duplicate_file = make_snapshot(1, make_manifest(a=None))
    # Synthetic files with a null repository or a null body.
    null_repo_file = make_snapshot(1, make_manifest(b="1"), None)
    null_body_file = make_snapshot(2, None)
    for files in (
        [duplicate_file, duplicate_file, null_repo_file],
        [null_body_file],
        [],
        [duplicate_file, null_repo_file],
    ):
        counts_df = deliver(job, snapshot_files=files)
    assert collect_multiset(counts_df) == to_multiset([("a", 1), ("b", 2)])


def test_live_usage_recovers_from_failure_between_table_writes(
    deliver, folder, monkeypatch
):
    def fail(*args, **kwargs):
        raise InterruptedError("stopped by the test")

    job = LiveUsage(folder)
    deliver(
        job,
        snapshot_files=[
            make_snapshot(1, make_manifest(a="1", b="1")),
            make_snapshot(1, make_manifest(b="1"), "kept"),
        ],
    )
    with monkeypatch.context() as patch:
        patch.setattr(job.counts, "replace", fail)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            deliver(job, snapshot_files=[make_snapshot(2, make_manifest(c="1"))])
    assert collect_multiset(deliver(job, snapshot_files=[])) == to_multiset(
        [("b", 1), ("c", 1)]
    )


def test_later_documents_decrement_usage_and_update_package_id(deliver, folder):
    start_date = date(2016, 6, 29)
    end_date = date(2016, 6, 30)
    job = UsageRefresh(folder, DaySpan(start_date, end_date))
    adoption_events = {"lib": [event("new", 1)]}
    deliver(job, package_docs=[make_document("app", adoption_events)])
    removal_doc = make_document(
        "app", {"lib": [event("removed", midnight_epoch_seconds(end_date))]}
    )
    second_batch = [
        make_document("app", adoption_events),
        removal_doc,
        make_document("Lib"),
    ]
    usage_df = deliver(job, crash=True, package_docs=second_batch)
    expected = [
        ("app", start_date, 0),
        ("app", end_date, 0),
        ("Lib", start_date, 1),
        ("Lib", end_date, 0),
    ]
    assert collect_multiset(usage_df) == to_multiset(expected)


def test_usage_refresh_scans_each_stored_file_once(deliver, folder, scans):
    date_range = DaySpan.ending(date(2016, 6, 30), 2)
    job = UsageRefresh(folder, date_range)
    for event_time, event_type in enumerate(["new", "removed", "new"]):
        scans.clear()
        usage_df = deliver(
            job,
            package_docs=[
                make_document("app", {"lib": [event(event_type, event_time)]})
            ],
        )
    assert (
        max_scan_count(scans, job.deciding.path)
        == max_scan_count(scans, job.usage.path)
        == 1
    )
    assert max_scan_count(count_file_scans(usage_df), folder) == 1
    assert collect_multiset(usage_df, "package_id", "usage_count") == {
        ("app", 0): 2,
        ("lib", 1): 2,
    }


def test_usage_refresh_handles_null_names_empty_documents_and_duplicates(
    deliver, folder
):
    job = UsageRefresh(folder, DaySpan.ending(date(2016, 6, 30), 2))
    adoption_events = [event("new", 1, version=None, commit=None)]
    # Synthetic documents with missing names, event lists, event types and timestamps.
    malformed_docs = [
        make_document(None, {"orphan": adoption_events}),
        ("bare", None, None),
        make_document(
            "app",
            {
                None: adoption_events,
                "idle": None,
                "vague": [event(None, 1), event("new", "")],
            },
        ),
        make_document(
            "app",
            {
                "lib": adoption_events,
                "l-ib": adoption_events,
                "null": adoption_events,
                "": adoption_events,
            },
        ),
    ]
    for documents in (
        malformed_docs + malformed_docs,
        [],
        [*malformed_docs, make_document("LIB", {"lib": adoption_events})],
    ):
        usage_df = deliver(job, package_docs=documents)
    expected_counts = {
        "orphan": 0,
        "bare": 0,
        "app": 0,
        "idle": 0,
        "vague": 0,
        "LIB": 3,
        "": 1,
    }
    assert collect_multiset(usage_df, "package_id", "usage_count") == dict.fromkeys(
        expected_counts.items(), 2
    )


def test_crawl_requests_are_upserted_without_duplicates(table, deliver, folder):
    job = CrawlRequests(
        folder, table([("host", "Ann/App"), ("host", "ann/app")], "crawl_requests")
    )
    deliver(
        job,
        activity_events=[
            make_activity_line(1, NOON),
            make_activity_line(2, NOON, "not/watched"),
        ],
    )
    temp_file_event = make_activity_line(4, NOON, filed="2016-06-10-12.json.gz.tmp")
    second_batch = [
        make_activity_line(1, NOON),
        make_activity_line(3, minutes_after_noon(5), "ANN/app"),
        temp_file_event,
    ]
    requests_df = deliver(job, crash=True, activity_events=second_batch)
    assert requests_df.collect() == [("host", "ann/app", NOON, "host:ann/app", 2)]


def test_event_counts_as_late_until_on_time_duplicate_arrives(deliver, folder):
    job = HourlyActivity(folder)
    late_events = [
        make_activity_line(n, NOON, kind=None, filed="2016-06-29-0.json.gz")
        for n in (1, 2)
    ]
    assert deliver(job, activity_events=late_events).collect() == [
        (NOON, "unknown", 2, 2)
    ]
    hourly_df = deliver(
        job,
        crash=True,
        activity_events=[make_activity_line(1, minutes_after_noon(59), kind=None)],
    )
    assert hourly_df.collect() == [(NOON, "unknown", 2, 1)]


def test_late_push_merges_two_bursts(deliver, folder):
    job = PushBursts(folder)
    pushes = [
        make_activity_line(minute, minutes_after_noon(minute))
        for minute in (-90, -20, 0, 60, 91)
    ]
    assert deliver(job, activity_events=pushes).count() == 4
    bursts_df = deliver(
        job,
        crash=True,
        activity_events=[
            make_activity_line(30, minutes_after_noon(30), "Ann/App"),
            pushes[3],
        ],
    )
    expected = [
        (minutes_after_noon(-90), minutes_after_noon(-90), 1),
        (minutes_after_noon(-20), minutes_after_noon(60), 4),
        (minutes_after_noon(91), minutes_after_noon(91), 1),
    ]
    assert collect_multiset(bursts_df.drop("repo_key")) == to_multiset(expected)
    with pytest.raises(ValueError, match="belongs to"):
        deliver(PushBursts(folder, gap_minutes=5), activity_events=[])


def test_pushes_join_to_snapshots_regardless_of_arrival_order(deliver, folder):
    def make_push(n, minute):
        return make_activity_line(
            n, minutes_after_noon(minute), "ANN/app", payload=f'{{"head": "c{n}"}}'
        )

    def make_landed_snapshot(n, minute):
        return make_snapshot(n, "", landed_at=minutes_after_noon(minute))

    job = PushLandingLag(folder)
    max_lag_minutes = 48 * 60
    deliver(
        job,
        activity_events=[make_push(1, 0), make_push(3, 0), make_push(4, 5)],
        snapshot_files=[make_landed_snapshot(2, 0), make_landed_snapshot(4, 9)],
    )
    matched_df = deliver(
        job,
        crash=True,
        activity_events=[make_push(2, 0), make_push(4, 5), make_push(4, 1)],
        snapshot_files=[
            make_landed_snapshot(1, max_lag_minutes),
            make_landed_snapshot(3, max_lag_minutes + 1),
        ],
    )
    expected = [(1, max_lag_minutes * 60), (2, 0), (4, 480)]
    assert collect_multiset(matched_df, "event_id", "lag_seconds") == to_multiset(
        expected
    )
