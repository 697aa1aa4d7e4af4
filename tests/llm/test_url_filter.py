"""Test URL filtering against a brute-force check of every rule on every URL."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from depcensus.llm import queries
from depcensus.llm.bloom_cascade import build_cascade, filter_members
from depcensus.llm.url_filter import filter_urls
from tests.builders import to_multiset, collect_multiset
from tests.llm.corpora import write_data_folder, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def brute_force_verdict(host, path):
    matching_rules = [
        (len(rule_host + rule_path), rule_host + rule_path, verdict)
        for verdict, rule_host, rule_path in queries.URL_RULES
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return (
        max(matching_rules)[1:]
        if matching_rules
        else (None, "block" if "casino-" in host else "allow")
    )


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    hosts = [
        "",
        "com",
        "Example.COM",
        "a.www.example.com",
        "xexample.com",
        "wwww.example.com",
    ]
    hosts += [
        "example.com:80",
        "É.net",
        ".net",
        "net.",
        "casino-x.com",
        "a.casino-x.org",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/1",
        "/en/a://b",
        "/es/1",
        "/fr/",
        "/x/fr/",
        "/es/\n",
    ]
    url_parts = list(product(hosts, paths, ["", "?q=/en/", "#/fr/"]))
    urls = [f"https://{host}{path}{suffix}" for host, path, suffix in url_parts]
    parsed_urls = [
        (host.replace("Example.COM", "example.com"), path)
        for host, path, _ in url_parts
    ]
    urls, parsed_urls = [None, "", "example.com/en/", *urls], [
        ("", "")
    ] * 3 + parsed_urls
    result_df = queries.url_verdicts(spark, write_data_folder(tmp_path, urls=urls))
    assert collect_multiset(result_df) == to_multiset(
        (n, *parts, *brute_force_verdict(*parts)) for n, parts in enumerate(parsed_urls)
    )


def test_filter_urls_handles_ties_invalid_rules_and_empty_tables(table):
    pages_df = with_conflicting_columns(
        table([(None, "x://a.org/b"), *[(1, "x://b.org")] * 2], PAGES_SCHEMA)
    )
    edge_case_rules = [
        ("allow", "A.org", "/"),
        ("block", "a.org", "/"),
        ("block", None, "/"),
        ("?", "org", ""),
    ]
    assert collect_multiset(
        filter_urls(pages_df, table(edge_case_rules, RULES_SCHEMA)),
        "page_id",
        "rule",
        "verdict",
    ) == to_multiset([(None, "a.org/", "block"), *[(1, None, "allow")] * 2])
    assert collect_multiset(
        filter_urls(pages_df, table([], RULES_SCHEMA)), "verdict"
    ) == to_multiset([("allow",)] * 3)
    assert filter_urls(
        table([], PAGES_SCHEMA), table(edge_case_rules, RULES_SCHEMA)
    ).isEmpty()


def test_bloom_cascade_membership_is_exact_with_few_bits_per_key(spark):
    universe_df = spark.range(3_000).select(F.col("id").cast("string").alias("key"))
    members_df = universe_df.filter(F.col("key").endswith("77"))
    levels = build_cascade(members_df, universe_df, bits_per_key=3)
    assert len(levels) > 2
    result_df = universe_df.select(
        F.explode(filter_members(spark, levels, F.array("key")))
    )
    assert collect_multiset(result_df) == collect_multiset(members_df)
    with pytest.raises(ValueError, match="more than 8 bytes"):
        build_cascade(members_df, universe_df, max_bytes=8)
