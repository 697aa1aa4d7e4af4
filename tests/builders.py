"""Builders for synthetic input rows and helpers for order-independent result comparison."""

import base64
import json
from collections import Counter, defaultdict
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from depcensus import schemas
from depcensus.queries.definitions import sql_definition

LANDED_AT = datetime(2016, 7, 1)


def make_snapshot_body(manifest, **fields):
    """Build a JSON snapshot body from a manifest given as a JSON value, string or bytes."""
    if not isinstance(manifest, str | bytes):
        manifest = json.dumps(manifest)
    content = manifest.encode() if isinstance(manifest, str) else manifest
    return json.dumps({"content": base64.encodebytes(content).decode(), **fields})


def make_snapshot(
    epoch_seconds, body, repo="ann/app", commit=None, landed_at=LANDED_AT
):
    """Build a snapshot row committed at `epoch_seconds`. A dict body is treated as a manifest."""
    body = make_snapshot_body(body) if isinstance(body, dict) else body
    return (
        repo,
        f"package_{epoch_seconds * 1000}_{commit or f'c{epoch_seconds}'}.json",
        body,
        landed_at,
    )


def make_manifest(name="app", **dependencies):
    """Build a manifest with the given runtime dependencies."""
    return {"name": name, "dependencies": dependencies}


def event(event_type, timestamp, version="1.0.0", commit="c"):
    """Build a dependency event for a package document."""
    return version, event_type, None if timestamp is None else str(timestamp), commit


def make_document(name, usage=None, source="unknown"):
    """Build a package document from a mapping of dependency names to events."""
    return name, source, list((usage or {}).items())


def make_activity_line(
    event_id, created_at, repo="ann/app", kind="PushEvent", filed=None, payload=None
):
    """Build an activity archive row. The file name defaults to the hourly file for `created_at`."""
    file_name = filed or f"{created_at:%Y-%m-%d}-{created_at.hour}.json.gz"
    return event_id, kind, 1, "ann", 1, repo, payload, created_at, file_name


def write_landing_folder(landing_dir, snapshots):
    """Write snapshots to the landing directory as raw crawl files."""
    for repo, file_name, body, _ in snapshots:
        (landing_dir / repo).mkdir(parents=True, exist_ok=True)
        (landing_dir / repo / file_name).write_text(body)


def to_arrow_table(rows, ddl):
    """Convert tuples to an Arrow table using a Spark DDL schema."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def copy_with_rows(data_dir, target_dir, extra_rows):
    """Copy the tables in `data_dir`, appending rows to those named in `extra_rows`."""
    for name, ddl in schemas.TABLES.items():
        tables = pq.read_table(f"{data_dir}/{name}.parquet"), to_arrow_table(
            extra_rows.get(name, []), ddl
        )
        combined = pa.concat_tables(tables, promote_options="default")
        pq.write_table(combined, f"{target_dir}/{name}.parquet")


def run_sql_definition(name, data_dir):
    """Run the named SQL definition against `data_dir` and return a DuckDB relation."""
    connection = duckdb.connect()
    for table in schemas.TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(sql_definition(name))


def plain(value):
    """Normalize rows, lists and dicts to nested tuples, rounding floats to 9 significant digits."""
    if isinstance(value, dict):
        return plain(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return float(f"{value:.9g}") if isinstance(value, float) else value


def to_multiset(rows):
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(plain, rows))


def collect_multiset(df, *columns):
    """Collect a DataFrame into a multiset, optionally selecting only the given columns."""
    return to_multiset(df.select(*columns or "*").collect())


def group_by_key(pairs):
    """Group (key, value) pairs into a set of values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups
