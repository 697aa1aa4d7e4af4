"""Filter URLs against host and path allowlists and blocklists without a join.

Each URL expands to candidate keys, each made of a host suffix and a path prefix. A Bloom filter
cascade is built over the listed keys, using the candidate keys of all pages as its universe.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depcensus.llm.bloom_cascade import build_cascade, filter_members
from depcensus.storage import materialize

# Whole words in a hostname that indicate adult, gambling, pharmacy or advertising sites.
UNWANTED_HOST_WORDS = (
    *("adult", "porn", "xxx"),
    *("bets", "betting", "casino", "poker"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam"),
)

# A key's first character identifies its source list. The higher tag wins ties.
_BLOCKED_HOST, _ALLOW, _BLOCK = "0", "1", "2"


def filter_urls(
    pages: DataFrame, rules: DataFrame, blocked_hosts: DataFrame | None = None
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict) for each input row, regardless of its id.

    A rule (verdict, host, path) matches URLs on its host or any subdomain whose path starts with
    the rule's path. The longest match takes precedence, and `block` wins ties. An unmatched URL is
    blocked if its host or a parent domain is a `host` in `blocked_hosts`, and allowed otherwise.
    Null URLs and URLs without `://` get an empty host and path. Rules with nulls are ignored.
    """
    tag = F.when(F.col("verdict") == "allow", _ALLOW).when(
        F.col("verdict") == "block", _BLOCK
    )
    entries = rules.select(tag.alias("tag"), "host", "path")
    if blocked_hosts is not None:
        entries = entries.union(
            blocked_hosts.select(F.lit(_BLOCKED_HOST), "host", F.lit(""))
        )
    is_valid = F.col("host").rlike("^[^/]+$") & F.col("path").rlike("^(/|$)")
    entries = materialize(
        entries.dropna()
        .filter(is_valid)
        .withColumn("host", _ascii_lower(F.col("host")))
    )

    parsed_urls = split_urls(pages)
    keys = _candidate_join_keys(entries)
    cascade = build_cascade(
        entries.select(F.concat("tag", "host", "path").alias("key")),
        parsed_urls.select(F.explode(keys).alias("key")),
    )
    with_matches = parsed_urls.withColumn(
        "fitting", filter_members(pages.sparkSession, cascade, keys)
    )
    ranked_matches = F.transform(
        "fitting",
        lambda key: F.struct(
            ~key.startswith(_BLOCKED_HOST), F.length(key), key.alias("key")
        ),
    )
    best_match = F.array_max(ranked_matches).key
    return with_matches.select(
        *parsed_urls.columns,
        F.when(
            ~best_match.startswith(_BLOCKED_HOST), F.substr(best_match, F.lit(2))
        ).alias("rule"),
        F.when(~best_match.startswith(_ALLOW), "block")
        .otherwise("allow")
        .alias("verdict"),
    )


def split_urls(pages: DataFrame) -> DataFrame:
    """Return (page_id, host, path), dropping query and fragment and ASCII-lowercasing the host."""
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))


def find_hosts_with_words(
    pages: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Build a blocklist of hosts containing any of `words` as a dot- or hyphen-delimited token."""
    has_keyword = F.arrays_overlap(F.split("host", "[.-]"), F.lit(list(words)))
    return split_urls(pages).filter(has_keyword).select("host").distinct()


def _candidate_join_keys(entries: DataFrame) -> Column:
    """Build a URL's lookup key for each distinct (tag, label count, path length) in `entries`."""
    key_specs = entries.select(
        "tag",
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("length"),
    )
    specs_json = (
        key_specs.distinct().agg(F.to_json(F.collect_list(F.struct("*")))).first()[0]
    )

    def build_key(spec: Column) -> Column:
        suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -spec.labels
        )
        return F.concat(spec.tag, suffix, F.left("path", spec.length))

    specs_array = F.from_json(
        F.lit(specs_json), f"array<{key_specs.schema.simpleString()}>"
    )
    return F.array_distinct(F.transform(specs_array, build_key))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
