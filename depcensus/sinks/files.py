"""File sinks. Each writes to a fixed path in the job's folder and overwrites it on reruns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depcensus import schemas

# The headers that graph databases expect for a bulk import of nodes and relationships.
NODE_HEADER = (":ID", ":LABEL", "name")
RELATIONSHIP_HEADER = (":START_ID", ":END_ID", ":TYPE")

# Partitioned writes overwrite only the partitions that receive rows. The task count scales with
# data size, but opening many folders is slow enough that even small writes are worth parallelizing.
PARTITION_WRITE_SETTINGS = {
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}

# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `df` to `<folder>/<name>` as Parquet and read it back."""
    path = f"{folder}/{name}"
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_quarantine(df: DataFrame, folder: str) -> DataFrame:
    """Write a job's rejected input records to `<folder>/quarantine`."""
    return write_table(df, folder, "quarantine")


def write_json_lines(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `df` to `<folder>/<name>` as JSON Lines and read it back."""
    path = f"{folder}/{name}"
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return df.sparkSession.read.json(path, df.schema, mode="FAILFAST")


def write_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Write package documents to `<folder>/packages` as JSON Lines, preserving their order."""
    return write_json_lines(documents, folder, "packages")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the package documents written by `write_documents`."""
    return spark.read.json(f"{folder}/packages", schemas.PACKAGE_DOC, mode="FAILFAST")


def write_pretty_documents(documents: DataFrame, folder: str) -> None:
    """Write pretty-printed JSON documents to `<folder>/pretty`, sorted by name."""
    pretty_json = F.to_json(
        F.struct("*"), {"pretty": "true", "ignoreNullFields": "false"}
    )
    documents.orderBy("name").select(pretty_json).write.mode("overwrite").text(
        f"{folder}/pretty"
    )


def write_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `df` to `<folder>/<name>` as CSV with a header and read it back.

    CSV cannot represent nulls, so null strings are read back as empty strings.
    """
    path = f"{folder}/{name}"
    df.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")
    reader = df.sparkSession.read.options(**_CSV_OPTIONS)
    return reader.csv(path, df.schema, multiLine=True).fillna("")
