"""Join helpers that avoid shuffling document text and mitigate skew from hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depcensus.session import shuffle_partitions
from depcensus.storage import materialize_with_metrics

# A table is broadcast only if its measured size is within this threshold.
BROADCAST_SETTING = "spark.depcensus.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 48 << 20

_HOT_GROUPS_PER_TASK = 8


def locator() -> Column:
    """Hash `doc_id` and `text` into a join key that works even with null or duplicate ids."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")))


def hash_bucket(key: Column | str, num_buckets: Column | int) -> Column:
    """Hash a key into one of `num_buckets` buckets."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize one side of a join, to be broadcast if small enough and shuffled otherwise."""
    lookup, can_broadcast, _ = _materialize_with_metrics(df)
    return F.broadcast(lookup) if can_broadcast else lookup


def join_skewed_groups(
    df: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to per-group attributes on a potentially skewed key.

    `groups` has one row per key, with `group_size` giving that key's row count in `df`. A key is
    hot if it exceeds a fixed fraction of the average rows per task, so only a few per task can be.
    Hot groups are broadcast to avoid shuffling their rows.
    """
    lookup, can_broadcast, metrics = _materialize_with_metrics(
        groups, total=F.sum("group_size")
    )
    if can_broadcast:
        return df.join(F.broadcast(lookup), key, how)
    max_hot_groups = shuffle_partitions(df.sparkSession) * _HOT_GROUPS_PER_TASK
    hot_groups = F.broadcast(
        lookup.filter(F.col("group_size") > metrics["total"] / max_hot_groups)
    )
    return (
        df.join(hot_groups, key, "anti")
        .join(lookup, key, how)
        .unionByName(df.join(hot_groups, key))
    )


def filter_kept_documents(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop documents rejected by `verdicts` (doc_id, locator, kept), preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    rejected_or_duplicated = (
        verdicts.groupBy(F.struct("doc_id", "locator").alias("address"))
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("times"))
        .filter(~F.col("kept") | (F.col("times") > 1))
    )
    lookup, can_broadcast, metrics = _materialize_with_metrics(
        rejected_or_duplicated, repeated=F.count_if("kept")
    )
    lookup = F.broadcast(lookup) if can_broadcast else lookup
    join_key = F.struct("doc_id", locator().alias("locator"))
    keyed_rows = documents.select(join_key.alias("address"), F.struct("*").alias("row"))
    retained_rows = keyed_rows.join(lookup, "address", "anti")
    if metrics["repeated"]:
        duplicate_rows = keyed_rows.join(lookup.filter("kept"), "address", "semi")
        retained_rows = retained_rows.unionByName(
            duplicate_rows.dropDuplicates(["address"])
        )
    return retained_rows.select("row.*")


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` labelled ids by their hash, `draw`.

    Returns (draw, text, quality). Labels other than 0 and 1 are ignored, and conflicting labels
    for an id resolve to 0.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    sampled_labels = (
        valid_labels.filter(
            hash_bucket("doc_id", max(valid_labels.count(), 1)) < 2 * max_rows
        )
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.xxhash64("doc_id").alias("draw"))
        .orderBy("draw")
        .limit(max_rows)
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def _materialize_with_metrics(
    df: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, bool, dict]:
    size_bytes = F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))
    materialized, metrics = materialize_with_metrics(
        df, size=F.zeroifnull(size_bytes), **metric_exprs
    )
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    return materialized, metrics["size"] <= threshold, metrics
