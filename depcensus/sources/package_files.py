"""Read and parse package document files in every format their producers have used.

A file may contain a single document, a JSON array, JSON Lines, or concatenated pretty-printed
documents. For the last format, Spark's JSON reader would return only the first document.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depcensus import schemas
from depcensus.functions.binding import let
from depcensus.functions.encoding import WHITE_SPACE
from depcensus.functions.json_values import STRING_LITERAL, parse_strictly
from depcensus.operators.layout import computed_once

DOCUMENT_PATTERN = "/part-*"

# Match up to a closing bracket followed by an opening one, ignoring string literals. Nested values
# would be separated by a comma, so in a well-formed file each match is a top-level value.
_TOP_LEVEL_VALUE = (
    rf'(?s)(?!\z)(?:[^"}}\]]++|{STRING_LITERAL}|[}}\]](?!\s*+[{{\[]))*+(?:[}}\]]|.*+)'
)


def read_package_folder(
    spark: SparkSession, source: str, pattern: str = DOCUMENT_PATTERN
) -> DataFrame:
    """Read whole files as (file_path, body) rows."""
    files = spark.read.text(source + pattern, wholetext=True)
    return files.select("_metadata.file_path", F.col("value").alias("body"))


def filter_files_by_pattern(
    files: DataFrame, pattern: str = DOCUMENT_PATTERN
) -> DataFrame:
    """Keep rows whose path suffix matches `pattern`, where * matches within one path segment.

    The default pattern excludes marker files and hidden temporary files in a run's output.
    """
    suffix_regex = "[^/]*".join(
        re.escape(part) for part in pattern.lstrip("/").split("*")
    )
    return files.filter(F.col("file_path").rlike(rf"(^|/){suffix_regex}\z"))


def parse_package_files(files: DataFrame) -> DataFrame:
    """Parse each non-blank file into `documents`, or keep its `body` if any part is malformed."""
    json_values = F.regexp_extract_all("body", F.lit(_TOP_LEVEL_VALUE), 0)
    return (
        files.filter(F.col("body").rlike(f"[^{WHITE_SPACE}]"))
        .withColumn("documents", F.flatten(F.transform(json_values, _parse_documents)))
        .withColumn("body", F.when(F.col("documents").isNull(), F.col("body")))
    )


def explode_documents(parsed: DataFrame) -> DataFrame:
    """Return one row per document in the valid files, with its `file_path` and `doc_no`."""
    exploded = computed_once(parsed, "documents").select(
        "file_path", F.posexplode("documents").alias("doc_no", "document")
    )
    return exploded.select("file_path", "doc_no", "document.*")


def unreadable_files(parsed: DataFrame) -> DataFrame:
    """Return the path and full body of each malformed file."""
    return parsed.filter(F.col("body").isNotNull()).select("file_path", "body")


def _parse_documents(value: Column) -> Column:
    """Parse a top-level document or array of documents into an array; return null otherwise."""
    document_type = f"struct<{schemas.PACKAGE_DOC}>"
    parsed_array = F.when(
        value.rlike(r"^\s*+\["), parse_strictly(value, f"array<{document_type}>")
    )
    documents = parsed_array.otherwise(F.array(parse_strictly(value, document_type)))
    return let(documents, lambda docs: F.when(F.forall(docs, F.isnotnull), docs))
