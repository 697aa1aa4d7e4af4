"""End-to-end CLI tests, from raw landing files to the chart response."""

import gzip
import json
import shlex

import pytest

from depcensus.cli.main import main
from tests.builders import (
    to_multiset,
    make_snapshot_body,
    collect_multiset,
    make_snapshot,
    make_manifest,
    write_landing_folder,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        main(shlex.split(command))
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def landing(tmp_path):
    # The corrupted files are synthetic test data.
    files = [
        make_snapshot(SECONDS_PER_DAY, make_manifest(lib="1")),
        make_snapshot(3 * SECONDS_PER_DAY, make_manifest()),
        make_snapshot(
            2 * SECONDS_PER_DAY, make_manifest("tool", lib="2"), "bob/c++ 100%"
        ),
        make_snapshot(3 * SECONDS_PER_DAY - 1, "", "bob/c++ 100%"),
        make_snapshot(3 * SECONDS_PER_DAY, make_manifest("tool"), "bob/c++ 100%"),
        make_snapshot(
            SECONDS_PER_DAY, make_snapshot_body('{"name": "sloppy",}'), "cid/app"
        ),
        ("ann/app", "repository.json", '{"meta": {"etag": "e1"}}', None),
    ]
    write_landing_folder(tmp_path / "landing", files)
    return tmp_path / "landing"


@pytest.fixture
def target(spark, tmp_path):
    """Yield CLI options for a per-test usage table, dropping the table on teardown."""
    yield f"--table cli_usage --location {tmp_path}/usage"
    spark.sql("DROP TABLE IF EXISTS cli_usage")


def test_pipeline_produces_chart_data_from_landing_folder(
    spark, run, landing, target, tmp_path
):
    assert (
        run(f"normalise {landing} --output {tmp_path}/docs --pretty")
        == "Read 3 repositories.\n"
    )
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/docs/quarantine"), "repo", "status"
    ) == to_multiset([("bob/c++ 100%", "empty"), ("cid/app", "bad_json")])
    run(f"ingest {tmp_path}/docs --start-day 1970-01-04 --days 2 {target}")
    run(f"backfill {tmp_path}/docs --days 3 {target}")
    response = json.loads(run(f"serve --search lib {target}"))
    assert response["stats"]["usage"] == [0, 1, 2, 1]

    ingest_options = f"--start-day 1970-01-03 --no-table --output {tmp_path}/out"
    run(f"ingest-files {tmp_path}/docs/pretty {ingest_options}")
    counts_df = spark.read.csv(f"{tmp_path}/out/counts", header=True)
    assert collect_multiset(counts_df) == to_multiset(
        [("app", "0"), ("tool", "0"), ("lib", "2")]
    )


def test_repairs_manifests_and_exports_graph_and_adopters(
    spark, run, landing, tmp_path
):
    assert "bad_json" in run(f"validate {landing} --output {tmp_path}/statuses")
    assert "beyond_repair" in run(f"heal {landing} --output {tmp_path}/repairs")
    run(f"normalise {landing} --heal --bridge-gaps --output {tmp_path}")
    run(f"export-graph {tmp_path} --output {tmp_path}/graph")
    nodes_df = spark.read.csv(f"{tmp_path}/graph/packages", header=True)
    assert collect_multiset(nodes_df, "name") == to_multiset(
        zip(["app", "lib", "sloppy", "tool"])
    )

    run(f"adopters --documents {tmp_path} --output {tmp_path}")
    run(f"adopters --years 1970 1971 --output {tmp_path}")
    assert spark.read.parquet(f"{tmp_path}/adopters").collect() == [("lib", 2)]


def test_chain_and_table_maintenance_commands(run, landing, target, tmp_path):
    options = "--start-day 1970-01-02 --days 1 --dependents"
    report = run(
        f"chain {landing} --pattern '/ann/*/p*' --output {tmp_path}/docs {options} {target}"
    )
    assert "repositories=1, packages=1, vertices=2, edges=1" in report
    table_rows = sorted(run(f"table list {target}").splitlines())
    assert table_rows == ["app\t1970-01-02\t0\t0", "lib\t1970-01-02\t1\t1"]

    dump_path = run(f"table dump --folder {tmp_path}/dumps {target}").strip()
    run(f"table restore --folder {dump_path} --table restored --dependents")
    assert sorted(run("table list --table restored").splitlines()) == table_rows
    with pytest.raises(ValueError, match="restored has the columns"):
        run(f"table restore --folder {dump_path} --table restored")
    run("table drop --table restored")
    run("table create --table restored")
    assert run("table list --table restored") == ""


def test_reads_manifest_from_compacted_store(run, landing, tmp_path):
    run(f"compact {landing} --output {tmp_path}/store")
    repo, file_name, *_ = make_snapshot(SECONDS_PER_DAY, "")
    assert json.loads(
        run(f"manifest {tmp_path}/store {repo} {file_name}")
    ) == make_manifest(lib="1")


def test_plans_crawl_from_raw_files(spark, run, landing, tmp_path):
    (tmp_path / "watched.txt").write_text("ann/app\n\ndee/new\n")
    watch_options = f"--watch-list {tmp_path}/watched.txt --host host"
    run(f"plan-crawl {watch_options} --metadata {landing} --output {tmp_path}/plan")
    requests_df = spark.read.parquet(f"{tmp_path}/plan/requests")
    etags = {row.label: row.etag for row in requests_df.collect()}
    assert etags == {"host:ann/app": "e1", "host:dee/new": None}

    (tmp_path / "downloads").mkdir()
    push_event = b'{"event_id": 1, "event_type": "PushEvent", "repo": "ann/app"}'
    (tmp_path / "downloads/2016-06-01-7.json.gz").write_bytes(gzip.compress(push_event))
    (tmp_path / "downloads/2016-06-01-8.json.gz.tmp").write_bytes(
        gzip.compress(b"{}")[:12]
    )
    publish_output = run(f"publish-archive {tmp_path}/downloads --output {tmp_path}")
    assert publish_output == "The archive holds 1 hours.\n"
    events_option = f"--activity-events {tmp_path}/archive"
    run(
        f"stream crawl-requests {events_option} {watch_options} --output {tmp_path}/job --export"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/job/current.parquet").first().label
        == "host:ann/app"
    )


def test_streams_snapshots_from_landing_folder(spark, run, landing, tmp_path):
    options = f"--output {tmp_path}/job --files-per-batch 4 --list-superseded"
    assert run(f"stream snapshot-ingest --snapshot-files {landing} {options}") == ""
    manifests_df = spark.read.parquet(f"{tmp_path}/job/manifests")
    assert collect_multiset(manifests_df, "repo") == {
        ("ann/app",): 2,
        ("bob/c++ 100%",): 2,
    }


def test_lists_and_runs_named_queries(spark, run, data_dir, tmp_path):
    assert "usage_weekly: Roll daily usage up to weeks" in run("query")
    run(f"query usage_weekly --data {data_dir} --output {tmp_path}")
    assert not spark.read.parquet(f"{tmp_path}/usage_weekly").isEmpty()
    with pytest.raises(SystemExit, match="--data is required"):
        run("query usage_weekly")
