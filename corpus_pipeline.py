"""From raw documents to packed training sequences: filter, deduplicate, sanitise and pack.

Each stage takes (spark, docs, sf_dir). All but the last preserve the input columns, including any
extra ones, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depcensus.llm.exact_duplicates import drop_exact_duplicates
from depcensus.llm.near_duplicates import drop_near_duplicates
from depcensus.llm.quality_rules import drop_low_quality, fit_quality_rules
from depcensus.llm.queries import build_packing_plan
from depcensus.llm.sanitising import sanitise
from depcensus.llm.tables import load_documents, load_table
from depcensus.operators.layout import repartition_small_scan
from depcensus.storage import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality texts, including null and empty ones, using rules fitted on `labels`."""
    forest = fit_quality_rules(
        load_documents(spark, sf_dir), load_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(repartition_small_scan(docs), forest)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping each group's smallest id."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them. No rows are dropped."""
    sanitised = sanitise(docs)
    if "n_chars" not in docs.columns:
        return sanitised
    return sanitised.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document and assign each chunk a position in a 2048-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each result to shared storage."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
