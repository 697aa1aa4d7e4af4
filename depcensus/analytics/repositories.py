"""Reports on repositories, their owners and their commit authors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depcensus.functions.names import UNKNOWN, node_key, repo_owner
from depcensus.graph.components import connected_components
from depcensus.operators.crawl import parse_stored_metadata
from depcensus.operators.history import NEW, REMOVED, UPDATED
from depcensus.operators.skew import join_skewed
from depcensus.operators.snapshots import RUNTIME, with_commit
from depcensus.storage import materialize


def count_runtime_and_dev_usage(dependencies: DataFrame) -> DataFrame:
    """Count runtime and dev-only repositories per library from (repo, dependency, section) rows."""
    return (
        dependencies.groupBy(node_key("dependency").alias("library"), "repo")
        .agg(F.bool_or(F.col("section") == RUNTIME).alias("at_runtime"))
        .groupBy("library")
        .agg(
            F.count_if("at_runtime").alias("runtime_repos"),
            F.count_if(~F.col("at_runtime")).alias("dev_only_repos"),
            F.count_distinct(repo_owner("repo")).alias("owner_count"),
            (F.count_if("at_runtime") / F.count("*")).alias("runtime_share"),
        )
    )


def star_weighted_usage(dependencies: DataFrame, repo_files: DataFrame) -> DataFrame:
    """Weight each library by the stars of the repositories that declare it, excluding forks."""
    metadata = parse_stored_metadata(repo_files).select(
        "repo", "stargazers_count", "fork"
    )
    stars = F.coalesce("stargazers_count", F.lit(0))
    return (
        dependencies.select("repo", node_key("dependency").alias("library"))
        .distinct()
        .join(metadata, "repo", "left")
        .filter(~F.col("fork").eqNullSafe(True))
        .groupBy("library")
        .agg(
            F.count("*").alias("repo_count"),
            F.sum(stars).alias("total_stars"),
            F.min(F.struct(-stars, "repo")).repo.alias("top_repo"),
        )
    )


def count_changes_by_author(events: DataFrame, commit_listings: DataFrame) -> DataFrame:
    """Count repository dependency events by commit author."""
    count_columns = {f"{event}_count": event for event in (NEW, UPDATED, REMOVED)}
    commits = events.groupBy("repo", "commit_id").agg(
        *(
            F.count_if(F.col("event") == event).alias(name)
            for name, event in count_columns.items()
        )
    )
    authors = commit_listings.groupBy("repo", F.col("sha").alias("commit_id")).agg(
        F.min(F.nullif(F.lower(F.trim("author.email")), F.lit(""))).alias("email")
    )
    return (
        commits.join(authors, ["repo", "commit_id"], "left")
        .groupBy(F.coalesce("email", F.lit(UNKNOWN)).alias("author_email"))
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.count_distinct("repo").alias("repo_count"),
            F.count("*").alias("commit_count"),
        )
    )


def fork_families(files: DataFrame) -> DataFrame:
    """Group repositories that share commits, using only snapshot file names.

    Each repository containing a commit is linked to the one whose name sorts first, so the number
    of edges per commit is linear rather than quadratic in the number of forks.
    """
    commits = with_commit(files).select("repo", "commit_id").dropna().distinct()
    shared_commits = (
        commits.groupBy("commit_id")
        .agg(F.min("repo").alias("least_repo"), F.count("*").alias("repos"))
        .filter(F.col("repos") > 1)
    )
    edges = materialize(
        join_skewed(commits, shared_commits, "commit_id", "left")
        .groupBy(F.col("repo").alias("src_key"), F.col("least_repo").alias("dst_key"))
        .count()
    )
    is_shared = F.col("dst_key").isNotNull()
    repos = edges.groupBy(F.col("src_key").alias("node_key")).agg(
        F.sum(F.when(is_shared, F.col("count")).otherwise(0)).alias("shared_commits"),
        F.sum(F.when(~is_shared, F.col("count")).otherwise(0)).alias("own_commits"),
    )
    return connected_components(repos, edges.filter(is_shared)).select(
        F.col("node_key").alias("repo"),
        F.col("component").alias("family"),
        F.col("component_size").alias("family_size"),
        "shared_commits",
        "own_commits",
    )
