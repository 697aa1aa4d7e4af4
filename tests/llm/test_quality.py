"""Tests for the quality rules and classifier: reference statistics and held-out accuracy."""

import zlib
from collections import Counter
from dataclasses import astuple

import numpy as np
import pyarrow.parquet as pq
import pytest

from depcensus.llm import queries
from depcensus.llm.attention import AttentionNetwork
from depcensus.llm.boosting import fit_forest
from depcensus.llm.quality_classifier import fit_quality_classifier, score_quality
from depcensus.llm.quality_rules import (
    drop_low_quality,
    fit_quality_rules,
    evaluate_quality,
)
from depcensus.llm.relations import sample_labelled_documents
from tests.builders import to_multiset, collect_multiset
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, junk, prose, split_words

LABELS_SCHEMA = "doc_id bigint, quality int"


def base_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_rules_match_reference_statistics_and_reject_unseen_low_quality_text(
    documents, table
):
    train_df = documents([(n, prose(n) if n % 2 else junk(n)) for n in range(120)])
    labels_df = table(
        [*((n, n % 2) for n in range(120)), (None, 1), (500, None), (1, 1)],
        LABELS_SCHEMA,
    )
    forest = fit_quality_rules(train_df, labels_df)

    clean_texts = [*map(prose, range(200, 210)), prose(0, 50), prose(1, 200_000)]
    repeated_phrase = " ".join(f"w{n}" for n in range(15))
    other_texts = [*EDGE_CASE_TEXTS, *map(junk, range(200, 209)), prose(0, 49)]
    other_texts += [
        f"{repeated_phrase} {repeated_phrase} {prose(1, length)}" for length in (29, 30)
    ]
    rows = [
        *enumerate(clean_texts + other_texts),
        (None, clean_texts[0]),
        (0, clean_texts[0]),
    ]
    results = evaluate_quality(documents(rows), forest).collect()
    assert to_multiset(row[:7] for row in results) == to_multiset(
        (n, *base_statistics(text)) for n, text in rows
    )
    accepted_ids = to_multiset((row.doc_id,) for row in results if row.kept)
    assert accepted_ids.keys() - {(len(rows) - 3,)} == {
        (n,) for n in (None, *range(len(clean_texts)))
    }
    assert (
        collect_multiset(drop_low_quality(documents(rows), forest), "doc_id")
        == accepted_ids
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((1_500, 3))
    labels = (
        np.sin(9 * features[:, 0]) + features[:, 0] - features[:, 1]
        > features[:, 2] - 0.5
    )
    unconstrained, constrained = (
        fit_forest(features, labels * 1, constraints)
        for constraints in ([0] * 3, [1, -1, 0])
    )
    assert np.mean((unconstrained.probability(features) > 0.5) == labels) > 0.93
    for delta in [0.1, 0, 0], [0, -0.1, 0]:
        assert (
            constrained.probability(features + delta)
            >= constrained.probability(features)
        ).all()
    assert (
        unconstrained.probability(features + [0.1, 0, 0])
        < unconstrained.probability(features)
    ).any()


def test_labelled_sample_respects_size_limit(documents, table):
    labels_df = table([(n, 1) for n in range(300)], LABELS_SCHEMA)
    assert (
        sample_labelled_documents(
            documents([(n, "text") for n in range(300)]), labels_df, 40
        ).count()
        == 40
    )


def test_classifier_is_accurate_on_held_out_labels(spark, data_dir):
    rows = collect_by_id(queries.quality_scores(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 3 == 1) for n, row in rows.items()
    )
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    for quality in 0, 1:
        class_rows = [
            rows[label["doc_id"]] for label in labels if label["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in class_rows if row.held_out])
            > 0.9
        )


def test_attention_peaks_on_low_quality_passage(documents, table):
    def make_text(seed):
        passages = [prose(10 * seed + i, 64) for i in range(5)]
        passages[seed % 5] = passages[seed % 5] if seed % 2 else junk(3 * seed, 64)
        return " ".join(passages)

    labels_df = table([(n, n % 2) for n in range(80)], LABELS_SCHEMA)
    network = fit_quality_classifier(
        documents([(n, make_text(n)) for n in range(80)]), labels_df
    )
    unseen_rows = [
        *((n, make_text(n)) for n in range(100, 120)),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    scored_rows = score_quality(documents(unseen_rows), network).collect()
    assert len(scored_rows) == len(unseen_rows)
    for doc_id, score, attention in scored_rows:
        assert 0 <= score <= 1 and sum(attention) == pytest.approx(1)
        if doc_id:
            assert round(score) == doc_id % 2
            assert doc_id % 2 or np.argmax(attention) == doc_id % 5


def test_classifier_without_labels_scores_one_half(documents, table):
    network = fit_quality_classifier(documents([]), table([], LABELS_SCHEMA))
    assert collect_multiset(
        score_quality(documents([(1, "a")]), network), "score"
    ) == to_multiset([(0.5,)])
    assert score_quality(documents([]), network).isEmpty()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [weight.shape for weight in astuple(AttentionNetwork.untrained(3, rng))]
    weights = [rng.normal(0, 0.5, shape) for shape in shapes]
    instances = rng.random((6, 3))
    offsets = np.array([0, 1, 4, 6])
    labels = np.array([1, 0, 1])

    def compute_loss(index, delta):
        perturbed = [
            weight + delta if i == index else weight for i, weight in enumerate(weights)
        ]
        score = AttentionNetwork(*perturbed).forward(instances, offsets).score
        return -np.log(np.where(labels, score, 1 - score)).mean()

    for i, gradient in enumerate(
        AttentionNetwork(*weights).gradients(instances, offsets, labels)
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        assert compute_loss(i, step) - compute_loss(i, -step) == pytest.approx(
            2 * (gradient * step).sum(), rel=1e-4
        )
