"""Score document quality using attention over passages, trained on document-level labels."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depcensus.llm.attention import AttentionNetwork, fit_network
from depcensus.llm.blocks import (
    Words,
    byte_class,
    split_bytes,
    flatten_bytes,
    hash_strings,
    prefix_sums,
    segment_ids,
    segment_sums,
)
from depcensus.llm.relations import sample_labelled_documents
from depcensus.llm.tasks import apply_text_udf
from depcensus.storage import materialize

PASSAGE_WORDS = 64

_CHARACTER_CLASSES = [
    byte_class(characters)
    for characters in (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        ".,;:",
        "!?",
        "#*$%&<>",
        "|",
    )
]
_WORD_BUCKETS = 32
_NUM_FEATURES = len(_CHARACTER_CLASSES) + 4 + _WORD_BUCKETS


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_passages: int = 200_000,
) -> AttentionNetwork:
    """Train a classifier to predict `labels.quality` on a sample of labelled documents.

    The sample contains only whole documents and is capped at `max_rows` documents and
    `max_passages` total passages. Without valid labels, the model scores every text 0.5.
    """

    def serialize_passage_features(texts: pa.Array) -> pa.Array:
        features, offsets = encode_passages(texts)
        return split_bytes(features.ravel(), offsets * _NUM_FEATURES)

    sample = sample_labelled_documents(documents, labels, max_rows)
    bags = sample.withColumn(
        "bag", apply_text_udf(sample, serialize_passage_features, "binary")
    ).drop("text")
    bags = bags.withColumn("passages", F.octet_length("bag") / (4 * _NUM_FEATURES))
    bags = materialize(bags.filter(F.col("passages") <= max_passages))
    running_total = (
        F.sum(F.sum("passages")).over(Window.orderBy("draw")).alias("so_far")
    )
    within_budget = (
        bags.groupBy("draw").agg(running_total).filter(F.col("so_far") <= max_passages)
    )
    hash_cutoff = within_budget.agg(F.max("draw")).first()[0]
    training_data = (
        bags.filter(F.col("draw") <= F.lit(hash_cutoff)).toArrow().sort_by("draw")
    )
    data, offsets = flatten_bytes(training_data["bag"].combine_chunks())
    features = data.view(np.float32).reshape(-1, _NUM_FEATURES)
    return fit_network(
        features, offsets // (4 * _NUM_FEATURES), training_data["quality"].to_numpy()
    )


def score_quality(documents: DataFrame, network: AttentionNetwork) -> DataFrame:
    """Return `doc_id`, `score` and per-passage `attention` for every input row, regardless of id.

    The score depends only on the text. Null text or text with no words counts as one empty passage.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features, offsets = encode_passages(texts)
        result = network.forward(features, offsets)
        attention = pa.ListArray.from_arrays(
            offsets, result.attention.astype(np.float32)
        )
        return pa.record_batch(
            {"score": result.score, "attention": attention}
        ).to_struct_array()

    prediction = apply_text_udf(
        documents, score_batch, "score double, attention array<float>"
    )
    return documents.select("doc_id", prediction.alias("scored")).select(
        "doc_id", "scored.*"
    )


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages and return the feature matrix and per-text offsets.

    Features cover character class frequencies, repetition, length and hashed word counts.
    """
    words = Words.of(texts)
    word_counts = np.diff(words.offsets)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    offsets = prefix_sums(passage_counts)
    text_ids = segment_ids(offsets)
    local_starts = (
        (np.arange(len(text_ids)) - offsets[text_ids])
        * word_counts[text_ids]
        // passage_counts[text_ids]
    )
    boundaries = np.append(words.offsets[text_ids] + local_starts, len(words.ids))

    words_per_passage = np.maximum(np.diff(boundaries), 1)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    char_counts = np.maximum(segment_sums(word_lengths, boundaries), 1)
    buckets = hash_strings(pc.ascii_lower(words.vocabulary)) % _WORD_BUCKETS
    flat_indices = (
        segment_ids(boundaries) * _WORD_BUCKETS + buckets.astype(np.intp)[words.ids]
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(text_ids) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    features = [
        *(
            segment_sums(words.characters_of(char_class), boundaries) / char_counts
            for char_class in _CHARACTER_CLASSES
        ),
        segment_sums(words.stutters(), boundaries) / words_per_passage,
        segment_sums(words.in_repeated_triple(), boundaries) / words_per_passage,
        words_per_passage / char_counts,
        np.diff(boundaries) / PASSAGE_WORDS,
    ]
    # The square root transform increases sensitivity to low frequencies of rare character classes.
    return (
        np.column_stack([*np.sqrt(features), bucket_counts / PASSAGE_WORDS]).astype(
            np.float32
        ),
        offsets,
    )
