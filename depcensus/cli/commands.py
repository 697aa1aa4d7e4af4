"""CLI subcommand handlers. The first line of each docstring is the subcommand's help text."""

import inspect
import os
import sys
from argparse import Namespace as Args
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from depcensus.analytics.adoption import estimate_adopters_between
from depcensus.cli import inputs
from depcensus.functions.dates import DaySpan
from depcensus.operators.healing import repair_manifests
from depcensus.plans import ingest, landing, normalise, publish
from depcensus.queries.catalog import named_queries
from depcensus.sinks.database import UsageDatabase
from depcensus.sinks.files import write_csv, write_pretty_documents, write_table
from depcensus.sinks.manifest_store import ManifestStore
from depcensus.sinks.usage_table import UsageTable
from depcensus.sources.tables import read_table
from depcensus.streaming.activity import (
    CrawlRequests,
    HourlyActivity,
    PushBursts,
    PushLandingLag,
)
from depcensus.streaming.snapshots import DependencyEvents, LiveUsage, SnapshotIngest
from depcensus.streaming.usage import UsageRefresh

# Maps each streaming job name to its class and source tables.
STREAMS = {
    "snapshot-ingest": (SnapshotIngest, "snapshot_files"),
    "dependency-events": (DependencyEvents, "snapshot_files"),
    "live-usage": (LiveUsage, "snapshot_files"),
    "usage-refresh": (UsageRefresh, "package_docs"),
    "crawl-requests": (CrawlRequests, "activity_events"),
    "hourly-activity": (HourlyActivity, "activity_events"),
    "push-bursts": (PushBursts, "activity_events"),
    "push-landing-lag": (PushLandingLag, "activity_events", "snapshot_files"),
}


def run_normalise(spark: SparkSession, args: Args) -> None:
    """Turn landed snapshots into one dependency-history document per package."""
    files_df = inputs.snapshot_files(spark, args.source, args.pattern)
    result = normalise.normalise(
        repair_manifests(files_df) if args.heal else files_df,
        args.output,
        bridge_gaps=args.bridge_gaps,
        deleted_is_empty=args.deleted_is_empty,
    )
    if args.output and args.pretty:
        write_pretty_documents(result.documents, args.output)
    print(f"Read {result.repositories} repositories.")


def run_normalise_tree(spark: SparkSession, args: Args) -> None:
    """Normalise repositories that also keep manifests in subfolders, each as its own package."""
    normalise.normalise_tree(inputs.read_snapshot_tree(spark, args.source), args.output)


def run_compact(spark: SparkSession, args: Args) -> None:
    """Add landed files to a store that holds each distinct manifest once."""
    ManifestStore(spark, args.output).add(
        inputs.snapshot_files(spark, args.source, args.pattern)
    )


def run_manifest(spark: SparkSession, args: Args) -> None:
    """Print the manifest of one file from a store."""
    content = ManifestStore(spark, args.store).manifest(args.repo, args.file_name)
    if content is None:
        raise SystemExit("depcensus: that file holds no manifest")
    sys.stdout.buffer.write(content)


def run_validate(spark: SparkSession, args: Args) -> None:
    """Give every snapshot file a status, and quarantine the unusable ones."""
    files_df = inputs.snapshot_files(spark, args.source, args.pattern)
    normalise.validate(files_df, args.output).groupBy("status").count().orderBy(
        "status"
    ).show()


def run_heal(spark: SparkSession, args: Args) -> None:
    """Write repaired copies of sloppy manifests."""
    files_df = inputs.snapshot_files(spark, args.source, args.pattern)
    normalise.heal(files_df, args.output).groupBy("outcome").count().orderBy(
        "outcome"
    ).show()


def run_ingest(spark: SparkSession, args: Args) -> None:
    """Count daily usage from package documents, and store it."""
    ingest.ingest(
        inputs.package_docs(spark, args.documents),
        _get_usage_table(spark, args),
        args.start_day,
        args.days,
        rule=args.rule,
        database=_get_database(spark, args),
    )


def run_ingest_files(spark: SparkSession, args: Args) -> None:
    """Count daily usage from document files of any layout, by default with the pair rule."""
    ingest.ingest_files(
        inputs.read_package_files(spark, args.source, args.pattern),
        args.output,
        None if args.no_table else _get_usage_table(spark, args),
        args.start_day,
        args.days,
        rule=args.rule,
        database=_get_database(spark, args),
    )


def run_backfill(spark: SparkSession, args: Args) -> None:
    """Extend the usage table into the past from its oldest day."""
    documents_df = inputs.package_docs(spark, args.documents)
    if database := _get_database(spark, args):
        span = ingest.backfill_database(documents_df, database, args.days)
    else:
        span = ingest.backfill(documents_df, _get_usage_table(spark, args), args.days)
    print(f"Stored {span.first} to {span.last}.")


def run_chain(spark: SparkSession, args: Args) -> None:
    """Go from snapshots to the usage table; without a source, restart from the documents."""
    files_df = (
        inputs.snapshot_files(spark, args.source, args.pattern) if args.source else None
    )
    table = _get_usage_table(spark, args)
    database = _get_database(spark, args)
    print(
        ingest.run_chain(
            files_df, args.output, table, args.start_day, args.days, database=database
        )
    )


def run_serve(spark: SparkSession, args: Args) -> None:
    """Answer one search text as JSON, or a whole search log into a folder."""
    table = _get_usage_table(spark, args)
    database = _get_database(spark, args)
    if args.search is not None:
        results_df = publish.answer_search(args.search, database or table.read())
        for json_row in results_df.toJSON().collect():
            print(json_row)
    else:
        searches_df = read_table(spark, args.searches, "search_log")
        publish.answer_searches(
            searches_df, (database or table).read(), _require_option(args, "output")
        )


def run_export_graph(spark: SparkSession, args: Args) -> None:
    """Export the dependency graph as CSV for a graph database."""
    publish.export_graph(
        inputs.package_docs(spark, args.documents), args.output, args.rule
    )


def run_adopters(spark: SparkSession, args: Args) -> None:
    """Store yearly sketches of each library's adopters, or estimate a span of years from them."""
    if args.documents:
        publish.store_adopter_sketches(
            inputs.package_docs(spark, args.documents), args.output
        )
    else:
        sketches_df = publish.read_adopter_sketches(spark, args.output)
        write_table(
            estimate_adopters_between(sketches_df, *args.years), args.output, "adopters"
        )


def run_table(spark: SparkSession, args: Args) -> None:
    """Create, drop, dump, restore or list the usage table."""
    table = _get_usage_table(spark, args)
    match args.action:
        case "create":
            table.create()
        case "drop":
            if previous_location := table.drop():
                print(f"The former days are still in {previous_location}.")
        case "dump":
            print(table.dump(_require_option(args, "folder"), datetime.now(UTC).date()))
        case "restore":
            table.restore(_require_option(args, "folder"))
        case "list" if args.output:
            write_csv(table.read(), args.output, "usage")
        case "list":
            for row in table.read().toLocalIterator():
                print(*row, sep="\t")


def run_plan_crawl(spark: SparkSession, args: Args) -> None:
    """Turn a watch list into clean crawl requests with their stored ETags."""
    requests_df = inputs.crawl_requests(spark, args.watch_list, args.host)
    landing.plan_crawl(
        requests_df, inputs.repo_files(spark, args.metadata), args.output
    )


def run_land(spark: SparkSession, args: Args) -> None:
    """Add the fetched manifests of listed commits to a copy of the landing zone."""
    landing.land_snapshots(
        read_table(spark, args.listings, "commit_listings"),
        read_table(spark, args.responses, "content_responses"),
        inputs.snapshot_files(spark, args.source, args.pattern),
        args.output,
    )


def run_refresh_metadata(spark: SparkSession, args: Args) -> None:
    """Upsert fetched repository metadata into a copy of the stored files."""
    landing.refresh_metadata(
        inputs.repo_files(spark, args.metadata),
        read_table(spark, args.responses, "repo_responses"),
        args.output,
        pretty=not args.compact,
    )


def run_publish_archive(spark: SparkSession, args: Args) -> None:
    """Publish the finished hours among downloaded activity files."""
    downloads_df = inputs.activity_events(spark, args.downloads)
    print(
        f"The archive holds {landing.publish_archive(downloads_df, args.output).count()} hours."
    )


def run_ingest_archive(spark: SparkSession, args: Args) -> None:
    """Turn downloaded activity files into the activity table, quarantining corrupt lines."""
    landing.ingest_archive(inputs.activity_events(spark, args.downloads), args.output)


def run_stream(spark: SparkSession, args: Args) -> None:
    """Keep a table current from arriving files, resuming where the last run stopped."""
    job_class, *source_tables = STREAMS[args.job]
    if job_class is UsageRefresh:
        job = job_class(
            args.output, DaySpan.ending(_require_option(args, "start_day"), args.days)
        )
    elif job_class is CrawlRequests:
        watch_list_df = inputs.crawl_requests(
            spark, _require_option(args, "watch_list"), args.host
        )
        job = job_class(args.output, watch_list_df)
    else:
        job = job_class(args.output)
    streams = [
        inputs.arrivals(
            spark, _require_option(args, table), table, args.files_per_batch
        )
        for table in source_tables
    ]
    job.start(*streams, interval=args.interval).awaitTermination()
    if args.export:
        write_table(job.read(spark), args.output, "current.parquet")
    if args.list_superseded:
        for folder in job.superseded(spark):
            print(folder)


def run_query(spark: SparkSession, args: Args) -> None:
    """Run a named query on a data folder; without a name, list the queries."""
    queries = named_queries()
    if not args.name:
        for name, query in queries.items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    result_df = queries[args.name](spark, _require_option(args, "data"))
    if args.output:
        write_table(result_df, args.output, args.name)
    else:
        result_df.show(truncate=60)


def _get_usage_table(spark: SparkSession, args: Args) -> UsageTable:
    return UsageTable(spark, args.table, args.location, args.dependents)


def _get_database(spark: SparkSession, args: Args) -> UsageDatabase | None:
    if not args.jdbc_url:
        return None
    # Read credentials from environment variables to keep them out of the process list.
    env_vars = {"user": "DEPCENSUS_JDBC_USER", "password": "DEPCENSUS_JDBC_PASSWORD"}
    credentials = {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }
    return UsageDatabase(spark, args.jdbc_url, args.jdbc_table, credentials)


def _require_option(args: Args, option: str) -> Any:
    if (value := getattr(args, option)) is None:
        raise SystemExit(f"depcensus: --{option.replace('_', '-')} is required here")
    return value
