"""Queries that run each operator on a full table in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depcensus.llm.exact_duplicates import find_exact_duplicates
from depcensus.llm.identifiers import KINDS
from depcensus.llm.language_model import count_unigrams, fit_mixing_model, score_texts
from depcensus.llm.licenses import fit_license_classifier, scan_licenses
from depcensus.llm.minhash import MinHash
from depcensus.llm.near_duplicates import find_near_duplicates
from depcensus.llm.packing import chunk_documents, pack_pieces
from depcensus.llm.piece_model import PieceModel
from depcensus.llm.quality_classifier import fit_quality_classifier, score_quality
from depcensus.llm.quality_rules import fit_quality_rules, evaluate_quality
from depcensus.llm.sanitising import find_personal_data
from depcensus.llm.sentence_pieces import encode_pieces
from depcensus.llm.tables import load_documents, load_table, tokenizer_file
from depcensus.llm.url_filter import filter_urls, find_hosts_with_words

# Crawl allow/block rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 80% word-bigram similarity threshold."""
    documents = load_documents(spark, data_dir)
    return find_near_duplicates(documents, MinHash(shingle_words=2)).drop("locator")


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids and report whether the text round-trips."""
    model = PieceModel.load(tokenizer_file("piece_bpe_32k.model"))
    encoded = encode_pieces(load_documents(spark, data_dir), model)
    return encoded.withColumn("n_pieces", F.size("ids").cast("bigint"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's license families and the paragraphs that declare them."""
    documents = load_table(spark, data_dir, "documents")
    return scan_licenses(documents, fit_license_classifier(documents))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    documents = load_documents(spark, data_dir)
    forest = fit_quality_rules(documents, load_table(spark, data_dir, "labels"))
    return evaluate_quality(documents, forest)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spans of personal identifiers, and terms that disclose them, in each document."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KINDS
        ),
        F.sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained with a 20% holdout."""
    documents = load_documents(spark, data_dir)
    training_data = documents.filter(~_is_held_out(5))
    unigrams = count_unigrams(training_data)
    return score_texts(documents, fit_mixing_model(training_data), unigrams).select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigrams.words + unigrams.ends).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to the words in its hostname."""
    pages = load_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return filter_urls(pages, rules, find_hosts_with_words(pages))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality using a classifier trained with a third of the labels held out."""
    documents = load_documents(spark, data_dir)
    labels = load_table(spark, data_dir, "labels").filter(~_is_held_out(3))
    return score_quality(documents, fit_quality_classifier(documents, labels)).select(
        "doc_id",
        _is_held_out(3).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "attention",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    return find_exact_duplicates(load_table(spark, data_dir, "documents")).drop(
        "locator"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece to a position in a 2048-token sequence."""
    return build_packing_plan(load_documents(spark, data_dir))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Chunk and pack documents, replacing each piece's token ids with a CRC32 checksum."""
    pieces = chunk_documents(documents, tokenizer_file("byte_bpe_50k.json"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _is_held_out(num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)
