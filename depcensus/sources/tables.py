"""Readers for the Parquet tables in a data folder, stored at `<folder>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from depcensus import schemas


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `schemas.TABLES` from a data folder."""
    return read_table(spark, f"{data_dir}/{name}.parquet", name)


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a data folder."""
    return [load_table(spark, data_dir, name) for name in names]


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files at any path with the schema of the table `name`."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder with the schema of the table `name`."""
    return (
        stream_reader(spark, files_per_batch).schema(schemas.TABLES[name]).parquet(path)
    )


def stream_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Create a file stream reader. With no limit, each micro-batch reads all pending files."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.options(**options)


def read_watch_list(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Read crawl requests for one code host from a text file with one `owner/name` per line."""
    lines = spark.read.text(path).filter(F.trim("value") != "")
    return lines.select(F.lit(source).alias("source"), F.col("value").alias("repo"))
