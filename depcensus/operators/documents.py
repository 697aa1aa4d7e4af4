"""Package documents: one package's dependencies, each with its list of events.

Transformations run on flat event rows, which are nested only when the output is a document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depcensus import schemas
from depcensus.storage import materialize

_EVENT_FIELDS = ("version", "event", "time", "commit")
_BY_TIME = ("time", "commit", "event", "version")
_BY_COMMIT = ("commit", "time", "event", "version")


def build_documents(document_rows: DataFrame) -> DataFrame:
    """Build one document per package from `history.package_document_rows`, sorted by name.

    Events are sorted by time. `source` comes from the first repository to use the package name.
    """
    events = F.array(F.struct(*_BY_TIME)).alias("events")
    entries = document_rows.select(
        "package", F.col("claim").alias("source"), "dependency", events
    )
    # Range partitioning samples its input in an extra pass, so materialize the lists first.
    event_lists = materialize(_merge_event_lists(entries)).repartitionByRange("package")
    return (
        _nest_dependencies(event_lists)
        .sortWithinPartitions("name")
        .withColumn("source", F.col("source.source"))
    )


def merge_documents(documents: DataFrame) -> DataFrame:
    """Merge documents with the same name, concatenating the event lists of each dependency.

    Events are sorted by commit and are not deduplicated.
    """
    events = _select_event_fields(F.array_compact("usage"), _BY_COMMIT)
    entries = (
        documents.filter(F.col("name").isNotNull())
        .select(
            F.col("name").alias("package"), "source", F.inline_outer("dependencies")
        )
        .select(
            "package",
            "source",
            F.col("name").alias("dependency"),
            events.alias("events"),
        )
    )
    return _nest_dependencies(_merge_event_lists(entries))


def dependency_entries(documents: DataFrame) -> DataFrame:
    """Return one (package, dependency, usage) row per entry where both names are non-null."""
    return (
        documents.select(F.col("name").alias("package"), F.inline("dependencies"))
        .withColumnRenamed("name", "dependency")
        .filter(F.col("package").isNotNull() & F.col("dependency").isNotNull())
    )


def flatten_documents(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Losslessly flatten documents to one row per event, with its array positions.

    A document without dependencies, or a dependency without events, produces one row with -1 for
    the missing positions.
    """
    return (
        documents.select(
            "*", F.posexplode_outer("dependencies").alias("dependency_no", "entry")
        )
        .select(
            *passthrough_cols,
            "name",
            "source",
            "dependency_no",
            F.col("entry.name").alias("dependency"),
            "entry.usage",
        )
        .select("*", F.posexplode_outer("usage").alias("event_no", "listed"))
        .select(
            *passthrough_cols,
            F.coalesce("dependency_no", F.lit(-1)).alias("dependency_no"),
            F.coalesce("event_no", F.lit(-1)).alias("event_no"),
            F.col("name").alias("package"),
            "source",
            "dependency",
            "listed.version",
            "listed.event",
            F.col("listed.time").alias("event_time"),
            F.col("listed.commit").alias("commit_id"),
        )
    )


def document_stats(documents: DataFrame) -> DataFrame:
    """Count each package's documents, dependencies and events, and find its busiest dependency."""
    entries = documents.filter(F.col("name").isNotNull()).select(
        F.col("name").alias("package"),
        F.posexplode_outer("dependencies").alias("place", "entry"),
    )
    dependency_stats = entries.groupBy(
        "package", F.col("entry.name").alias("dependency")
    ).agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("documents_opened"),
        F.sum(F.coalesce(F.array_size("entry.usage"), F.lit(0))).alias("events"),
    )
    event_count = F.when(F.col("dependency").isNotNull(), F.col("events"))
    sort_key = F.when(event_count.isNotNull(), F.struct(-event_count, "dependency"))
    return dependency_stats.groupBy("package").agg(
        F.sum("documents_opened").alias("document_count"),
        F.count("dependency").alias("dependency_count"),
        F.count_if(event_count > 0).alias("used_count"),
        F.coalesce(F.sum(event_count), F.lit(0)).alias("event_count"),
        F.coalesce(F.max(event_count), F.lit(0)).alias("max_events"),
        F.min_by("dependency", sort_key).alias("busiest_dependency"),
    )


def _merge_event_lists(entries: DataFrame) -> DataFrame:
    """Aggregate (package, source, dependency, events) rows to one sorted `usage` per dependency.

    Events sort in struct field order. Sorting a package's lists is distributed across tasks, so
    the single task that builds its document only has to assemble them.
    """
    usage = _select_event_fields(
        F.sort_array(F.flatten(F.collect_list("events"))), _EVENT_FIELDS
    )
    return entries.groupBy("package", "dependency").agg(
        F.min("source").alias("source"), usage.alias("usage")
    )


def _nest_dependencies(event_lists: DataFrame) -> DataFrame:
    """Collect one row per package. The job fails if a document exceeds Spark's 2 GB row limit."""
    entry = F.when(F.col("dependency").isNotNull(), F.struct("dependency", "usage"))
    dependencies = F.sort_array(F.collect_list(entry)).cast(schemas.DEPENDENCIES)
    grouped_df = event_lists.groupBy("package").agg(F.min("source"), dependencies)
    return grouped_df.toDF("name", "source", "dependencies")


def _select_event_fields(events: Column, fields: Sequence[str]) -> Column:
    """Select `fields` from each event in the given order, cast to strings."""
    return F.transform(
        events, lambda e: F.struct(*(e[f].cast("string").alias(f) for f in fields))
    )
