"""Input tables and tokenizer files for the named queries."""

import os

from pyspark.sql import DataFrame, SparkSession

from depcensus.operators.layout import repartition_small_scan


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id` and `text` from `documents`, with enough partitions to use all cores."""
    return repartition_small_scan(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def tokenizer_file(name: str) -> str:
    """Return the path to `name` in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
