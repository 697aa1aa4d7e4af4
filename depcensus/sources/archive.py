"""Reader for the hourly activity archive: gzipped JSON Lines files named by hour.

Records use either the code host's raw nested schema or the flat activity table schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depcensus.functions.dates import to_utc_ntz
from depcensus.functions.file_names import archive_hour
from depcensus.functions.json_values import (
    allow_duplicate_keys,
    as_integer,
    as_string,
    parse_json_fields,
    get_variant_field,
)
from depcensus.operators.layout import computed_once
from depcensus.session import shuffle_partitions, temporary_settings
from depcensus.sources.tables import stream_reader

# Spark's default format would truncate timestamps to milliseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]['Z']"

# Each hour is either a downloaded file `<name>` or a published partition `file_name=<name>`.
_HOUR_PARTITION_PREFIX = "/file_name="

_TEXT_FIELDS = "id type created_at payload event_id event_type actor_id actor_login repo_id".split()
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def read_archive(
    spark: SparkSession,
    folder: str,
    *,
    streaming: bool = False,
    files_per_batch: int | None = None
) -> DataFrame:
    """Read the completed downloads in a folder as activity table rows.

    A line that is not a single strictly valid JSON object yields only `file_name`, plus the raw
    text in `corrupt_line`. Unknown fields are ignored.
    """
    reader = stream_reader(spark, files_per_batch) if streaming else spark.read
    # Cap listing parallelism: by default, Spark launches one task per hourly folder.
    with temporary_settings(
        spark, {_LISTING_PARALLELISM_SETTING: str(shuffle_partitions(spark))}
    ):
        raw_df = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    path = F.col("_metadata.file_path")
    partition_value = F.substring_index(
        F.substring_index(path, _HOUR_PARTITION_PREFIX, -1), "/", 1
    )
    file_name = F.when(
        path.contains(_HOUR_PARTITION_PREFIX), partition_value
    ).otherwise(F.col("_metadata.file_name"))
    return _parse_lines(
        raw_df.filter(archive_hour(file_name).isNotNull()).withColumn(
            "file_name", file_name
        )
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    allow_duplicate_keys(lines.sparkSession)
    fields = parse_json_fields(
        F.col("value"), "actor", "repo", **dict.fromkeys(_TEXT_FIELDS, "string")
    )
    line = F.col("line")
    created_at = line.created_at
    created_at_utc = F.when(
        created_at.rlike(r"[+-]\d\d:\d\d$"),
        to_utc_ntz(created_at.try_cast("timestamp")),
    )
    columns = {
        "event_id": F.coalesce(line.id, line.event_id).try_cast("bigint"),
        "event_type": F.coalesce(line.type, line.event_type),
        "actor_id": F.nvl(
            as_integer(get_variant_field(line.actor, "id")),
            line.actor_id.try_cast("bigint"),
        ),
        "actor_login": F.nvl(
            as_string(get_variant_field(line.actor, "login")), line.actor_login
        ),
        "repo_id": F.nvl(
            as_integer(get_variant_field(line.repo, "id")),
            line.repo_id.try_cast("bigint"),
        ),
        "repo": F.nvl(
            as_string(get_variant_field(line.repo, "name")), as_string(line.repo)
        ),
        "payload": line.payload,
        "created_at": F.coalesce(created_at_utc, created_at.try_cast("timestamp_ntz")),
        "file_name": F.col("file_name"),
        "corrupt_line": F.when(line.isNull(), F.col("value")),
    }
    parsed = computed_once(lines.withColumn("line", fields), "line")
    return parsed.select(*(column.alias(name) for name, column in columns.items()))
