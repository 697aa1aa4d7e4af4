"""Test exact deduplication against a pure-Python reference implementation."""

from hashlib import sha256

import numpy as np
import pytest

from depcensus.llm.exact_duplicates import (
    DigestIndex,
    find_exact_duplicates,
    match_history,
)
from depcensus.llm.perfect_hash import build_levels, find_slots
from depcensus.llm.relations import filter_kept_documents
from tests.builders import to_multiset, collect_multiset
from tests.llm.corpora import EDGE_CASE_TEXTS


@pytest.mark.parametrize("size", [0, 1, 2, 20_000])
def test_hash_is_minimal_perfect_and_compact(size):
    keys = np.random.default_rng(size).integers(2**64, size=(size, 4), dtype=np.uint64)
    keys[: size // 2, :3] = 0
    levels = build_levels(keys)
    assert sorted(find_slots(levels, keys)) == list(range(size))
    assert 8 * sum(map(len, levels)) <= 4 * size + 128


def test_keeps_largest_id_per_duplicate_group(documents, nothing_is_small):
    texts = [
        *EDGE_CASE_TEXTS,
        "early",
        "early",
        *["hot"] * 40,
        *EDGE_CASE_TEXTS,
        "late",
        "late",
        "late ",
    ]
    rows = [
        *enumerate(texts),
        (None, "hot"),
        (None, "nameless"),
        *[(99, "twice")] * 2,
        (99, "hot"),
    ]
    rows += rows[3:5]
    expected = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            group_ids, key=lambda other_id: -1 if other_id is None else other_id
        )
        digest = sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep_id, len(group_ids), doc_id == keep_id, digest))
    documents_df = documents(rows)
    results_df = find_exact_duplicates(documents_df)
    assert collect_multiset(results_df.drop("locator")) == to_multiset(expected)

    deduplicated_df = filter_kept_documents(documents_df, results_df)
    assert deduplicated_df.columns == documents_df.columns
    canonical_rows = {
        row for row, result in zip(rows, expected, strict=True) if result[3]
    }
    assert collect_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        canonical_rows
    )


def test_saved_index_only_matches_texts_still_in_history(spark, documents, tmp_path):
    history_rows = [(1, "old"), (2, "old"), (3, "rewritten")]
    DigestIndex.build(documents(history_rows)).save(str(tmp_path / "index"))
    index = DigestIndex.load(spark, str(tmp_path / "index"))
    incoming_df = documents(
        [*[(10, "old")] * 2, (11, "new"), (12, "new"), (13, "rewritten")]
    )
    results_df = match_history(
        incoming_df, documents([*history_rows[:2], (3, "since changed")]), index
    )
    assert collect_multiset(
        results_df, "doc_id", "keep_id", "group_size", "kept"
    ) == to_multiset(
        [
            *[(10, 2, 4, False)] * 2,
            (11, 12, 2, False),
            (12, 12, 2, True),
            (13, 13, 1, True),
        ]
    )
