"""CLI argument parsing and entry point."""

import logging
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

import depcensus
from depcensus.cli import commands
from depcensus.queries.catalog import named_queries
from depcensus.session import build_session
from depcensus.sources.landing import SNAPSHOT_PATTERN
from depcensus.sources.package_files import DOCUMENT_PATTERN
from depcensus.storage import work_scope

_DOCUMENTS_HELP = "a document table (*.parquet), or the output folder of `normalise`"
_LANDING_HELP = "a landing folder, or its table (*.parquet)"
_JDBC_STORE_HELP = "also store the days in this relational database"

AddCommand = Callable[..., ArgumentParser]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, then clean up its intermediate tables."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("depcensus").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    with work_scope():
        args.run(spark, args)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="depcensus", description=depcensus.__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str, handler: Callable, *, needs_output: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if needs_output:
            subparser.add_argument(
                "--output", required=True, help="the folder for the job's outputs"
            )
        return subparser

    for add_group in (
        _add_crawl_commands,
        _add_snapshot_commands,
        _add_usage_commands,
        _add_read_commands,
    ):
        add_group(add)
    return parser


def _add_crawl_commands(add: AddCommand) -> None:
    plan = add("plan-crawl", commands.run_plan_crawl, needs_output=True)
    _add_watch_list_options(plan, required=True)
    plan.add_argument("--metadata", required=True, help=_LANDING_HELP)

    land = add("land", commands.run_land, needs_output=True)
    _add_snapshot_options(land)
    land.add_argument("--listings", required=True, help="the table of commit listings")
    land.add_argument(
        "--responses", required=True, help="the table of content responses"
    )

    refresh = add("refresh-metadata", commands.run_refresh_metadata, needs_output=True)
    refresh.add_argument("metadata", help=_LANDING_HELP)
    refresh.add_argument(
        "--responses", required=True, help="the table of metadata responses"
    )
    refresh.add_argument(
        "--compact", action="store_true", help="write JSON without indentation"
    )

    for archive in (
        add("publish-archive", commands.run_publish_archive, needs_output=True),
        add("ingest-archive", commands.run_ingest_archive, needs_output=True),
    ):
        archive.add_argument(
            "downloads", help="a folder of hourly files, or a table (*.parquet)"
        )

    _add_snapshot_options(add("compact", commands.run_compact, needs_output=True))
    manifest = add("manifest", commands.run_manifest)
    manifest.add_argument("store", help="the output folder of `compact`")
    manifest.add_argument("repo", help="owner/name")
    manifest.add_argument("file_name")


def _add_snapshot_commands(add: AddCommand) -> None:
    _add_snapshot_options(add("validate", commands.run_validate, needs_output=True))
    _add_snapshot_options(add("heal", commands.run_heal, needs_output=True))

    tree = add("normalise-tree", commands.run_normalise_tree, needs_output=True)
    tree.add_argument(
        "source", help="a landing folder, or a table of path and body (*.parquet)"
    )

    normalise = add("normalise", commands.run_normalise)
    _add_snapshot_options(normalise)
    normalise.add_argument(
        "--output", help="where to write; without it nothing is written"
    )
    normalise.add_argument(
        "--pretty", action="store_true", help="also write indented documents"
    )
    normalise.add_argument(
        "--heal", action="store_true", help="repair sloppy manifests first"
    )
    normalise.add_argument(
        "--bridge-gaps", action="store_true", help="compare across broken files"
    )
    normalise.add_argument(
        "--deleted-is-empty",
        action="store_true",
        help="let a deleted manifest remove everything",
    )


def _add_usage_commands(add: AddCommand) -> None:
    ingest = add("ingest", commands.run_ingest)
    ingest.add_argument("documents", help=_DOCUMENTS_HELP)
    _add_counting_options(ingest, days=30, rule="interval")

    ingest_files = add("ingest-files", commands.run_ingest_files, needs_output=True)
    ingest_files.add_argument(
        "source", help="a folder of document files, or their table (*.parquet)"
    )
    ingest_files.add_argument(
        "--pattern", default=DOCUMENT_PATTERN, help="default: %(default)s"
    )
    ingest_files.add_argument(
        "--no-table", action="store_true", help="leave the usage table alone"
    )
    _add_counting_options(ingest_files, days=3, rule="pairwise")

    backfill = add("backfill", commands.run_backfill)
    backfill.add_argument("documents", help=_DOCUMENTS_HELP)
    backfill.add_argument(
        "--days", type=_parse_positive_int, default=30, help="default: %(default)s"
    )
    _add_table_options(backfill)
    _add_database_options(
        backfill, "extend the table in this relational database instead"
    )

    chain = add("chain", commands.run_chain, needs_output=True)
    _add_snapshot_options(chain, nargs="?")
    _add_day_options(chain, days=30)
    _add_table_options(chain)
    _add_database_options(chain, _JDBC_STORE_HELP)

    table = add("table", commands.run_table)
    table.add_argument("action", choices=["create", "drop", "dump", "restore", "list"])
    table.add_argument(
        "--folder", help="where to put a dated dump, or the dump to restore"
    )
    table.add_argument(
        "--output", help="list into CSV files here, in place of printing"
    )
    _add_table_options(table)

    stream = add("stream", commands.run_stream, needs_output=True)
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument("--snapshot-files", help=_LANDING_HELP)
    stream.add_argument(
        "--activity-events", help="an archive folder, or its table (*.parquet)"
    )
    stream.add_argument(
        "--package-docs", help="a folder in which Parquet documents arrive"
    )
    stream.add_argument(
        "--files-per-batch",
        type=_parse_positive_int,
        default=10_000,
        help="default: %(default)s",
    )
    stream.add_argument(
        "--list-superseded",
        action="store_true",
        help="at the end, name the folders that can go",
    )
    mode_group = stream.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--interval", help="keep running, looking e.g. every '1 minute'"
    )
    mode_group.add_argument(
        "--export",
        action="store_true",
        help="at the end, write the result to current.parquet",
    )
    _add_watch_list_options(stream, required=False)
    _add_day_options(stream, days=3)


def _add_read_commands(add: AddCommand) -> None:
    serve = add("serve", commands.run_serve)
    search_group = serve.add_mutually_exclusive_group(required=True)
    search_group.add_argument("--search", help="package ids separated by commas")
    search_group.add_argument("--searches", help="the table of logged searches")
    serve.add_argument("--output", help="the folder for the answers to --searches")
    _add_table_options(serve)
    _add_database_options(serve, "answer from this relational database instead")

    export = add("export-graph", commands.run_export_graph, needs_output=True)
    export.add_argument("documents", help=_DOCUMENTS_HELP)
    _add_rule_option(export, "interval")

    adopters = add("adopters", commands.run_adopters, needs_output=True)
    mode_group = adopters.add_mutually_exclusive_group(required=True)
    mode_group.add_argument("--documents", help=_DOCUMENTS_HELP)
    mode_group.add_argument("--years", nargs=2, type=int, metavar=("FIRST", "LAST"))

    query = add("query", commands.run_query)
    query.add_argument("name", nargs="?", choices=named_queries(), metavar="NAME")
    query.add_argument("--data", help="the folder that holds the tables")
    query.add_argument(
        "--output", help="write the result here in full, in place of a preview"
    )


def _add_snapshot_options(parser: ArgumentParser, nargs: str | None = None) -> None:
    parser.add_argument("source", nargs=nargs, help=_LANDING_HELP)
    parser.add_argument(
        "--pattern", default=SNAPSHOT_PATTERN, help="default: %(default)s"
    )


def _add_watch_list_options(parser: ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--watch-list",
        required=required,
        help="a file of owner/name lines, or a table (*.parquet)",
    )
    parser.add_argument(
        "--host", default="github", help="the code host of a list in a text file"
    )


def _add_table_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table", default="package_usage", help="its name in the catalog"
    )
    parser.add_argument(
        "--location", help="its folder; needed if the catalog does not last"
    )
    parser.add_argument(
        "--dependents",
        action="store_true",
        help="it also counts distinct dependent packages",
    )


def _add_day_options(parser: ArgumentParser, days: int) -> None:
    parser.add_argument(
        "--start-day", type=date.fromisoformat, help="the latest day to count"
    )
    parser.add_argument(
        "--days", type=_parse_positive_int, default=days, help="default: %(default)s"
    )


def _add_rule_option(parser: ArgumentParser, rule: str) -> None:
    parser.add_argument(
        "--rule",
        choices=["interval", "pairwise"],
        default=rule,
        help="default: %(default)s",
    )


def _add_counting_options(parser: ArgumentParser, days: int, rule: str) -> None:
    _add_day_options(parser, days)
    _add_rule_option(parser, rule)
    _add_table_options(parser)
    _add_database_options(parser, _JDBC_STORE_HELP)


def _add_database_options(parser: ArgumentParser, url_help: str) -> None:
    parser.add_argument("--jdbc-url", help=url_help)
    parser.add_argument(
        "--jdbc-table", default="package_usage", help="default: %(default)s"
    )


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError("expected a number of at least 1")
    return int(text)
