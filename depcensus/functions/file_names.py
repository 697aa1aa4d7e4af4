"""Parsing and formatting of snapshot and hourly archive file names."""

from pathlib import PurePosixPath

from pyspark.sql import Column
from pyspark.sql import functions as F

from depcensus.functions.dates import format_date

MANIFEST_PATH = "package.json"
UNFINISHED_SUFFIX = ".tmp"

# package_<epoch millis>_<commit>.json, and <date>-<hour without leading zero>.json.gz
_SNAPSHOT_NAME_PATTERN = r"^package_(\d{1,13})_([A-Za-z0-9]+)\.json\z"
_ARCHIVE_NAME_PATTERN = r"^(\d{4}-\d\d-\d\d-(?:1?\d|2[0-3]))\.json\.gz\z"


def parse_snapshot_time(file_name: Column | str) -> Column:
    """Extract the commit time in epoch seconds from a snapshot file name; null if invalid."""
    epoch_millis = F.regexp_extract(file_name, _SNAPSHOT_NAME_PATTERN, 1).try_cast(
        "bigint"
    )
    return F.floor(epoch_millis / 1000)


def parse_snapshot_commit(file_name: Column | str) -> Column:
    """Extract the commit SHA from a snapshot file name; null if invalid."""
    return F.nullif(F.regexp_extract(file_name, _SNAPSHOT_NAME_PATTERN, 2), F.lit(""))


def format_snapshot_name(
    epoch_millis: Column, sha: Column, manifest_path: str = MANIFEST_PATH
) -> Column:
    """Build the path of a commit's manifest snapshot, relative to the repository folder."""
    path = PurePosixPath(manifest_path)
    stem = F.lit(f"{path.with_suffix('')}_")
    return F.concat(
        stem, epoch_millis.cast("string"), F.lit("_"), sha, F.lit(path.suffix)
    )


def archive_hour(file_name: Column | str) -> Column:
    """Parse the hour's start timestamp from a completed archive file's name; null otherwise."""
    day_and_hour = F.overlay(
        F.regexp_extract(file_name, _ARCHIVE_NAME_PATTERN, 1), F.lit(" "), 11
    )
    return F.concat(day_and_hour, F.lit(":00")).try_cast("timestamp_ntz")


def format_archive_name(hour_start: Column) -> Column:
    """Build the archive file name for the hour starting at `hour_start` (a `timestamp_ntz`)."""
    return F.format_string(
        "%s-%d.json.gz", format_date(hour_start.cast("date")), F.hour(hour_start)
    )


def path_tail(uri: Column | str, num_segments: int) -> Column:
    """Return the last `num_segments` path segments of a file URI, percent-decoded."""
    return _percent_decode(F.substring_index(uri, "/", -num_segments))


def strip_path_prefix(uri: Column | str, depth: int) -> Column:
    """Return the path of a file URI without its first `depth` segments, percent-decoded."""
    return _percent_decode(
        F.regexp_replace(uri, f"^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/", "")
    )


def _percent_decode(path: Column) -> Column:
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
