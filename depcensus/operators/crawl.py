"""Crawl transformations: plan requests and process their responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depcensus.functions.dates import iso_millis
from depcensus.functions.file_names import format_snapshot_name
from depcensus.functions.json_values import (
    allow_duplicate_keys,
    as_boolean,
    as_integer,
    as_string,
    parse_json_fields,
    get_variant_field,
)
from depcensus.functions.names import repo_name, repo_owner, request_label
from depcensus.operators.as_of import last_per_key
from depcensus.operators.layout import computed_once
from depcensus.operators.skew import join_skewed
from depcensus.operators.snapshots import BAD_NAME, DELETED, DELETED_BODY, OK

_HTTP_OK = 200
_HTTP_NOT_FOUND = 404


def watch_list(requests: DataFrame) -> DataFrame:
    """Return valid requests with `owner`, `repo_name`, a normalized `repo` and its `watch_key`."""
    return (
        _split_requests(requests)
        .filter(_is_well_formed())
        .withColumn("repo", F.concat_ws("/", "owner", "repo_name"))
        .withColumn("watch_key", F.lower("repo"))
    )


def watched_repo_keys(requests: DataFrame) -> DataFrame:
    """Return the distinct lowercase names of the watched repositories."""
    return watch_list(requests).select("watch_key").distinct()


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that are missing a source, owner or repository name."""
    return (
        _split_requests(requests).filter(~_is_well_formed()).select(*requests.columns)
    )


def plan_requests(requests: DataFrame, repo_files: DataFrame) -> DataFrame:
    """Deduplicate requests by repository and source, adding the ETag for a conditional fetch."""
    return (
        watch_list(requests)
        .groupBy("source", "owner", "repo_name", "repo", "watch_key")
        .agg(F.count("*").alias("listed"))
        .join(parse_stored_metadata(repo_files).select("repo", "etag"), "repo", "left")
        .withColumn("label", request_label("source", "repo"))
        .select("source", "owner", "repo_name", "label", "listed", "etag", "watch_key")
    )


def parse_stored_metadata(repo_files: DataFrame) -> DataFrame:
    """Add `etag`, `stargazers_count` and `fork` from each body; null where parsing fails."""
    allow_duplicate_keys(repo_files.sparkSession)
    fields = parse_json_fields(F.col("body"), "meta", "stargazers_count", "fork")
    return repo_files.withColumn("fields", fields).select(
        *repo_files.columns,
        as_string(get_variant_field(F.col("fields.meta"), "etag")).alias("etag"),
        as_integer(F.col("fields.stargazers_count")).alias("stargazers_count"),
        as_boolean(F.col("fields.fork")).alias("fork"),
    )


def upsert_metadata(
    repo_files: DataFrame, responses: DataFrame, pretty: bool = True
) -> DataFrame:
    """Upsert each repository's latest HTTP 200 response into the metadata files.

    A response that matches the stored ETag is a no-op. `action` records whether a file was
    'inserted', 'updated' or 'kept', and `response_id` identifies the response that was written.
    """
    ok_responses = responses.filter(F.col("meta.status").startswith(str(_HTTP_OK)))
    latest_responses = last_per_key(
        ok_responses, ["repo"], ["fetched_at", "response_id"]
    ).select(
        "repo",
        "response_id",
        "fetched_at",
        F.col("meta.etag").alias("fetched_etag"),
        _metadata_document(pretty).alias("fetched_body"),
    )
    is_unchanged = F.col("response_id").isNull() | (
        F.col("fetched_etag") == F.col("etag")
    )
    action = (
        F.when(F.col("body").isNull(), "inserted")
        .when(is_unchanged, "kept")
        .otherwise("updated")
    )
    should_write = F.col("action") != "kept"
    return (
        parse_stored_metadata(repo_files.select("repo", "body", "landed_at"))
        .join(latest_responses, "repo", "full")
        .withColumn("action", action)
        .select(
            "repo",
            F.when(should_write, F.col("fetched_body"))
            .otherwise(F.col("body"))
            .alias("body"),
            F.when(should_write, F.col("fetched_at"))
            .otherwise(F.col("landed_at"))
            .alias("landed_at"),
            "action",
            F.when(should_write, F.col("response_id")).alias("response_id"),
        )
    )


def undated_listings(listings: DataFrame) -> DataFrame:
    """Return listed commits that cannot be stored because their committer date does not parse."""
    undated_df = listings.filter(iso_millis(F.col("committer.date")).isNull())
    return undated_df.select(
        "repo", "page_no", "sha", F.col("committer.date").alias("committer_date")
    )


def pending_commits(listings: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Return the distinct commits, across all pages and crawls, with no file in `landed_files`."""
    return (
        listings.select(
            "repo", "sha", iso_millis(F.col("committer.date")).alias("commit_millis")
        )
        .transform(computed_once, "commit_millis")
        .filter(F.col("commit_millis").isNotNull())
        .distinct()
        .withColumn(
            "file_name", format_snapshot_name(F.col("commit_millis"), F.col("sha"))
        )
        .join(landed_files, ["repo", "file_name"], "left_anti")
        .withColumn("landing_path", F.concat_ws("/", "repo", "file_name"))
    )


def build_snapshot_files(pending_df: DataFrame, responses: DataFrame) -> DataFrame:
    """Build a snapshot file from each pending commit's earliest HTTP 200 or 404 response, if any.

    A manifest deleted by the commit is stored as a tombstone so that it is not requested again.
    """
    earliest_responses = (
        responses.filter(F.col("http_status").isin(_HTTP_OK, _HTTP_NOT_FOUND))
        .groupBy("repo", "sha")
        .agg(
            F.min(F.struct("fetched_at", "response_id", "http_status", "body")).alias(
                "answer"
            )
        )
    )
    is_deleted = F.col("answer.http_status") == _HTTP_NOT_FOUND
    return join_skewed(pending_df, earliest_responses, ["repo", "sha"]).select(
        "repo",
        "file_name",
        F.when(is_deleted, DELETED_BODY)
        .otherwise(F.coalesce("answer.body", F.lit("")))
        .alias("body"),
        F.col("answer.fetched_at").alias("landed_at"),
        F.when(is_deleted, "deleted").otherwise("fetched").alias("outcome"),
        "answer.response_id",
    )


def coverage(statuses: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Count the `usable`, `deleted`, `broken` and `pending` commits per repository.

    `coverage` is the fraction of commits at which the repository's dependencies are known.
    """
    status = F.col("status")
    pending_status = "pending"
    is_known = status.isin(OK, DELETED)
    return (
        statuses.filter(status != BAD_NAME)
        .select("repo", "status")
        .union(pending_df.select("repo", F.lit(pending_status)))
        .groupBy("repo")
        .agg(
            F.count_if(status == OK).alias("usable"),
            F.count_if(status == DELETED).alias("deleted"),
            F.count_if(~is_known & (status != pending_status)).alias("broken"),
            F.count_if(status == pending_status).alias("pending"),
            (F.count_if(is_known) / F.count("*")).alias("coverage"),
        )
    )


def _split_requests(requests: DataFrame) -> DataFrame:
    repo = F.trim("repo")
    return requests.withColumns(
        {"owner": repo_owner(repo), "repo_name": repo_name(repo)}
    )


def _is_well_formed() -> Column:
    has_full_name = (F.col("owner") != "") & (F.col("repo_name") != "")
    return F.col("source").isNotNull() & F.coalesce(has_full_name, F.lit(False))


def _metadata_document(pretty: bool) -> Column:
    """Serialize a response to the JSON document stored in a repository's metadata file."""
    document = F.struct(
        F.col("repo_id").alias("id"),
        repo_name("full_name").alias("name"),
        "full_name",
        "owner",
        "description",
        "fork",
        "created_at",
        "pushed_at",
        "stargazers_count",
        "language",
        "forks_count",
        "default_branch",
        F.struct(
            "meta.etag",
            F.col("meta.last_modified").alias("last-modified"),
            "meta.status",
        ).alias("meta"),
    )
    options = {
        "pretty": str(pretty).lower(),
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
    }
    return F.to_json(document, options)
