"""Column expressions for package and repository names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def node_key(name: Column | str) -> Column:
    """Build a package's graph node key by lowercasing its name and removing spaces and hyphens."""
    return F.replace(F.replace(F.lower(name), F.lit(" ")), F.lit("-"))


def polynomial_hash(text: Column | str) -> Column:
    """Compute Java's `String.hashCode`: a signed 32-bit base-31 hash over UTF-16 code units."""
    code_units = F.regexp_extract_all(
        F.hex(F.encode(text, "UTF-16BE")), F.lit(".{4}"), 0
    )
    return F.aggregate(
        code_units,
        F.lit(0).cast("bigint"),
        lambda acc, code_unit: (acc * 31 + F.conv(code_unit, 16, 10).cast("bigint"))
        % 2**32,
        lambda acc: F.when(acc >= 2**31, acc - 2**32).otherwise(acc),
    )


def repo_owner(repo: Column | str) -> Column:
    """Return the first segment of `owner/name`, or the whole string if there is no slash."""
    return F.substring_index(repo, "/", 1)


def repo_name(repo: Column | str) -> Column:
    """Return the second segment of `owner/name`, or null if there is no slash."""
    return F.get(F.split(repo, "/"), 1)


def request_label(source: Column | str, repo: Column | str) -> Column:
    """Format a crawl request for display as `source:owner/name`."""
    return F.concat(source, F.lit(":"), repo)
