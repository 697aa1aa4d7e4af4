"""Content-addressed storage for the landing zone: a file index and deduplicated manifests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depcensus.functions.json_values import as_integer, as_string
from depcensus.operators.layout import repartition_small_scan
from depcensus.operators.skew import join_skewed
from depcensus.operators.snapshots import BAD_JSON, BAD_SHAPE, OK, decode_file_layers
from depcensus.storage import make_folder, materialize

_FILE_KEY = ["repo", "file_name"]
_SCHEMAS = {
    "blobs": "blob_id string, content binary",
    "index": (
        "repo string, file_name string, landed_at timestamp_ntz, status string, blob_id string, "
        "blob_bytes bigint, intact boolean, body string"
    ),
}


@dataclass(frozen=True)
class ManifestStore:
    """Parquet index and blob tables in `folder`. Blobs are manifest bytes keyed by Git object ID.

    Files that cannot be decoded have no blob, so the index stores their full body.
    """

    spark: SparkSession
    folder: str

    def add(self, files: DataFrame) -> None:
        """Insert the files and blobs that are not already in the store.

        Blobs are written first, so an interrupted run never leaves a dangling index reference.
        """
        new_files = repartition_small_scan(files).join(
            self._table("index"), _FILE_KEY, "left_anti"
        )
        entries = materialize(_with_blobs(new_files))
        new_blobs = (
            entries.select("blob_id", "content")
            .dropna()
            .distinct()
            .join(self._table("blobs"), "blob_id", "left_anti")
        )
        self._append(new_blobs.sortWithinPartitions("blob_id"), "blobs")
        self._append(entries.drop("content").sortWithinPartitions(_FILE_KEY), "index")

    def files(self) -> DataFrame:
        """Return the file index with blob reference counts (`copies`) and integrity (`intact`)."""
        index = self._table("index").drop("body")
        ref_counts = index.groupBy("blob_id").agg(F.count("*").alias("copies"))
        joined = join_skewed(index, ref_counts, "blob_id", "left")
        return joined.select(*index.drop("intact").columns, "copies", "intact")

    def manifest(self, repo: str, file_name: str) -> bytes | None:
        """Return a file's manifest bytes, or None if it has no blob. Raise KeyError if not found."""
        matches_key = (F.col("repo") == repo) & (F.col("file_name") == file_name)
        if not (
            entry := self._table("index").filter(matches_key).select("blob_id").first()
        ):
            raise KeyError(f"{repo}/{file_name}")
        blob = self._table("blobs").filter(F.col("blob_id") == entry.blob_id).first()
        return blob and bytes(blob.content)

    def _table(self, name: str) -> DataFrame:
        make_folder(self.spark, f"{self.folder}/{name}")
        return self.spark.read.schema(_SCHEMAS[name]).parquet(f"{self.folder}/{name}")

    def _append(self, df: DataFrame, name: str) -> None:
        df.write.parquet(f"{self.folder}/{name}", mode="append", compression="zstd")


def _with_blobs(files: DataFrame) -> DataFrame:
    has_blob = F.col("status").isin(OK, BAD_JSON, BAD_SHAPE)
    content = F.when(has_blob, F.col("content"))
    size = F.octet_length(content).cast("bigint")
    blob_id = F.sha1(
        F.concat(F.format_string("blob %d\0", size).cast("binary"), content)
    )
    matches_envelope = as_string(F.col("envelope.sha")).eqNullSafe(F.col("blob_id"))
    matches_envelope &= as_integer(F.col("envelope.size")).eqNullSafe(size)
    return (
        decode_file_layers(files, "sha", "size")
        .withColumn("blob_id", blob_id)
        .select(
            *_FILE_KEY,
            "landed_at",
            "status",
            "blob_id",
            size.alias("blob_bytes"),
            F.when(has_blob, matches_envelope).alias("intact"),
            F.when(~has_blob, F.col("body")).alias("body"),
            content.alias("content"),
        )
    )
