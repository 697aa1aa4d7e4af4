"""Filter low-quality documents by text statistics, using two fixed rules and boosted trees."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from depcensus.llm.blocks import Words, byte_class, segment_ids, segment_sums
from depcensus.llm.boosting import Forest, fit_forest
from depcensus.llm.relations import sample_labelled_documents
from depcensus.llm.tasks import apply_text_udf

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Ratio features as (numerator, denominator, monotonic constraint). The constraint on the score is
# 1 (non-decreasing), -1 (non-increasing) or 0 (unconstrained).
FEATURES = (
    ("word_chars", "n_words", 0),
    ("n_symbols", "n_words", -1),
    ("n_exclamations", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_stutters", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_finished_lines", "n_lines", 1),
)

_CHARACTER_COUNTS = {
    "n_symbols": byte_class("#*$%&|<>"),
    "n_exclamations": byte_class("!"),
    "n_capitals": byte_class(string.ascii_uppercase),
    "n_digits": byte_class(string.digits),
}
_REPORTED_STATS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def fit_quality_rules(
    documents: DataFrame, labels: DataFrame, max_rows: int = 40_000
) -> Forest:
    """Train boosted trees to predict `labels.quality` on at most `max_rows` labelled documents.

    Without valid labels the model is neutral, so only the fixed rules reject documents.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_build_features(_counts(texts))), pa.list_(pa.float64()))

    sample = sample_labelled_documents(documents, labels, max_rows)
    features = apply_text_udf(sample, extract_features, "array<double>").alias(
        "features"
    )
    training_data = (
        sample.select("draw", "quality", features)
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    matrix = (
        pc.list_flatten(training_data["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_forest(
        matrix,
        training_data["quality"].to_numpy(),
        [constraint for *_, constraint in FEATURES],
    )


def evaluate_quality(documents: DataFrame, forest: Forest) -> DataFrame:
    """Return `doc_id`, text statistics and the filter result for every input row, regardless of id.

    `base_failed` flags texts that are too short (including null or empty) or mostly repetitive.
    The remaining texts are marked `kept` if the model's `score` is at least 0.5.
    """
    results = documents.select(
        "doc_id", _quality_result(documents, forest).alias("verdict")
    )
    return results.select("doc_id", "verdict.*")


def drop_low_quality(documents: DataFrame, forest: Forest) -> DataFrame:
    """Filter to rows that pass `evaluate_quality`, preserving all columns without a shuffle."""
    return documents.filter(_quality_result(documents, forest).kept)


def _quality_result(documents: DataFrame, forest: Forest) -> Column:
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        counts = _counts(texts)
        num_words = counts["n_words"]
        num_repeated = counts["n_repeat_words"]
        failed = (num_words < MIN_WORDS) | (
            100 * num_repeated > MAX_REPEATED_PERCENT * num_words
        )
        score = forest.probability(_build_features(counts))
        fields = {name: counts[name] for name in _REPORTED_STATS}
        fields |= {
            "base_failed": failed,
            "kept": ~failed & (score >= 0.5),
            "score": score,
        }
        return pa.record_batch(fields).to_struct_array()

    stats_schema = ", ".join(f"{name} bigint" for name in _REPORTED_STATS)
    return apply_text_udf(
        documents,
        evaluate_batch,
        f"{stats_schema}, base_failed boolean, kept boolean, score double",
    )


def _build_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [counts[numer] / np.maximum(counts[denom], 1) for numer, denom, _ in FEATURES]
    )


def _counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    word_stats = {
        name: words.characters_of(char_class)
        for name, char_class in _CHARACTER_COUNTS.items()
    } | {
        "word_chars": pc.utf8_length(words.vocabulary).to_numpy()[words.ids],
        "n_repeat_words": words.in_repeated_triple(),
        "n_stutters": words.stutters(),
    }
    counts = {
        name: segment_sums(values, words.offsets) for name, values in word_stats.items()
    }
    return counts | {"n_words": np.diff(words.offsets)} | _count_lines(texts)


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count each text's non-blank lines, and how many are duplicates or end with a period."""
    lines = pc.split_pattern(texts, "\n")
    offsets = lines.offsets.to_numpy()
    encoded = lines.flatten().dictionary_encode()
    line_ids = encoded.indices.to_numpy()
    dictionary_size = len(encoded.dictionary)
    trimmed = pc.ascii_trim_whitespace(encoded.dictionary)
    is_non_blank = pc.binary_length(trimmed).to_numpy()[line_ids] > 0
    ends_with_period = pc.ends_with(trimmed, ".").to_numpy(zero_copy_only=False)[
        line_ids
    ]
    distinct_keys = np.unique(
        (segment_ids(offsets) * dictionary_size + line_ids)[is_non_blank]
    )
    line_counts = segment_sums(is_non_blank, offsets)
    return {
        "n_lines": line_counts,
        "n_dup_lines": line_counts
        - np.bincount(distinct_keys // dictionary_size, minlength=len(texts)),
        "n_finished_lines": segment_sums(ends_with_period, offsets),
    }
