"""Tests for the unigram baseline against a reference and for context mixing on held-out texts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from depcensus.llm import language_model
from depcensus.llm.context_mixing import (
    CONTEXT_ORDERS,
    ContextCounts,
    OnlineLearner,
    extract_events,
)
from depcensus.llm.language_model import count_unigrams, fit_mixing_model, score_texts
from depcensus.llm.queries import language_model_scores
from tests.builders import to_multiset, collect_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    write_data_folder,
    prose,
    read_texts,
    split_words,
)


def tokenize(text):
    return [*split_words(text, lower=True), None]


def baseline(text, counts):
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    score = sum(
        math.log10((counts[token] + 0.5) / smoothed_total) for token in tokenize(text)
    )
    return len(tokenize(text)), sum(token in counts for token in tokenize(text)), score


def get_models_before_and_after_training(texts, seed=0):
    events, counts = np.unique(extract_events(pa.array(texts))[0], return_counts=True)
    learner = OnlineLearner(
        [ContextCounts.of(order, events, counts) for order in CONTEXT_ORDERS]
    )
    initial_model = learner.model(learner.evidence())
    permutation = np.random.default_rng(seed).permutation(len(events))
    learner.learn(events[permutation], counts[permutation])
    return initial_model, learner.model(learner.evidence())


@pytest.fixture(scope="module")
def model():
    return get_models_before_and_after_training(map(prose, range(300)))[1]


def test_held_out_text_is_more_likely_than_reversed_text(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(200))]
    held_out_ids = [n for n in range(len(texts)) if zlib.crc32(b"%d" % n) % 5 == 1]
    *_, original_id, reversed_id = held_out_ids
    texts[reversed_id] = texts[original_id][::-1]
    rows = collect_by_id(
        language_model_scores(spark, write_data_folder(tmp_path, texts))
    )
    counts = Counter(
        t
        for n, text in enumerate(texts)
        if n not in held_out_ids
        for t in tokenize(text)
    )
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        assert (row.held_out, row.train_tokens) == (
            doc_id in held_out_ids,
            counts.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            baseline(text, counts)
        )
        assert -math.inf < row.score < 0
    assert rows[original_id].bits_per_byte < 2.6 and rows[reversed_id].bits_per_byte > 5


def test_unigram_scores_match_reference_for_rare_and_frequent_words(documents):
    rows = [*enumerate(map(prose, range(20))), (None, prose(30)), *[(1, None)] * 2]
    counts = Counter(token for _, text in rows[:15] for token in tokenize(text))
    model = fit_mixing_model(documents(rows[:15]))
    unigrams = count_unigrams(documents(rows[:15]))
    scored_df = score_texts(documents(rows), model, unigrams, frequent_words=25)
    assert collect_multiset(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score"
    ) == to_multiset((doc_id, *baseline(text, counts)) for doc_id, text in rows)


def test_untrained_model_scores_eight_bits_per_byte(documents):
    models = fit_mixing_model(documents([])), count_unigrams(documents([]))
    row = score_texts(documents([(1, " Two  words ")]), *models).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.score == pytest.approx(-math.log10(256) * len("two words\n"))
    assert score_texts(documents([]), *models).isEmpty()


@pytest.mark.parametrize("seed", range(6))
def test_learned_weights_outperform_unweighted_mean_for_any_event_order(data_dir, seed):
    texts = list(read_texts(data_dir).values())
    models = get_models_before_and_after_training(texts[:800], seed)
    bits_before, bits_after = (
        model.code_lengths(pa.array(texts[800:]))[0].sum() for model in models
    )
    assert bits_after < 0.98 * bits_before


def test_next_byte_probabilities_sum_to_one(model):
    for event in extract_events(pa.array(["anbe ciquire 日"]))[0]:
        bits = model.event_bits(event >> 8 << 8 | np.arange(256, dtype="u8"))
        assert np.exp2(-bits).sum() == pytest.approx(1, abs=1e-4)


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [prose(1), *EDGE_CASE_TEXTS[1:], "a", "", "be"]
    unbatched_bits = [model.code_lengths(pa.array([text]))[0][0] for text in texts]
    assert model.code_lengths(pa.array(texts))[0] == pytest.approx(unbatched_bits)


def test_context_counts_have_no_collisions_at_high_cardinality():
    seen, unseen = np.random.default_rng(0).integers(0, 2**64, (2, 600_000), np.uint64)
    counts = ContextCounts.of(7, seen, np.ones(len(seen), int))
    assert not counts.bit_counts(unseen).any()
    zeros, ones = counts.bit_counts(seen)
    assert (ones == np.unpackbits(seen.astype(np.uint8)[None], axis=0)).all()
    assert (zeros == 1 - ones).all()


def test_sharded_and_joined_scores_match_in_memory_model(documents, model, monkeypatch):
    monkeypatch.setattr(language_model, "_EVENTS_PER_SHARD", 20_000)
    train_df = documents(list(enumerate(map(prose, range(300)))))
    fitted = fit_mixing_model(train_df)
    texts = [*map(prose, range(295, 305)), *EDGE_CASE_TEXTS[1:]]
    scored_df = score_texts(
        documents(list(enumerate(texts))),
        fitted,
        count_unigrams(train_df),
        frequent_events=2_000,
    )
    bits, n_bytes = (
        OnlineLearner(model.counts).model(fitted.evidence).code_lengths(pa.array(texts))
    )
    assert [row.bits_per_byte for row in sorted(scored_df.collect())] == pytest.approx(
        bits / n_bytes
    )
