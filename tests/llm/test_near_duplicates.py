"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa

from depcensus.llm import near_duplicates, queries
from depcensus.llm.minhash import MinHash
from depcensus.llm.stars import star_components
from tests.builders import to_multiset, collect_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    replace_random_words,
    prose,
    split_words,
)


def shingles(text, size):
    words = split_words(text, lower=True)
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return {tuple(words[start : start + size]) for start in starts}


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return components


def brute_force_near_duplicates(rows, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    for i, component in connected_components(range(len(rows)), edges).items():
        min_id = min(
            (rows[j][0] for j in component if rows[j][0] is not None), default=None
        )
        yield rows[i][0], len(shingle_sets[i]), min_id, rows[i][0] == min_id


def test_clusters_match_brute_force(spark, tmp_path):
    chain = [prose(1)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 3, step))
    boundary_texts = ["a b c d e f", "a b c d e", "p q r s t", "p q r s"]
    long_text = prose(2, 20_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *boundary_texts,
        long_text,
        replace_random_words(long_text, 900, 0),
    ]
    random.Random(0).shuffle(texts)
    result_df = queries.near_duplicates(spark, write_data_folder(tmp_path, texts))
    assert collect_multiset(result_df) == to_multiset(
        brute_force_near_duplicates(list(enumerate(texts)), 2)
    )


def test_tiling_preserves_connectivity_of_large_cluster(
    documents, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(near_duplicates, "TILE_SIGNATURES", 16)
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 2_000)
    base_text = prose(3, 200)
    variants = [replace_random_words(base_text, seed % 9, seed) for seed in range(120)]
    # Each leaf connects to the cluster through at most one variant.
    leaves = [
        replace_random_words(variant, 4, 1000 + i)
        for i, variant in enumerate(variants[:40])
    ]
    rows = [
        *enumerate(variants + leaves),
        (None, base_text),
        (None, "alone"),
        (7, prose(4)),
    ]
    rows += rows[:3]
    result_df = near_duplicates.find_near_duplicates(documents(rows)).drop("locator")
    assert collect_multiset(result_df) == to_multiset(
        brute_force_near_duplicates(rows, 5)
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    texts = prose(5, 400), replace_random_words(prose(5, 400), 20, 0)
    signature_a, signature_b = (
        row["signature"] for row in MinHash().sketch(pa.array(texts)).to_pylist()
    )
    shingles_a, shingles_b = (shingles(text, 5) for text in texts)
    estimate = sum(x == y for x, y in zip(signature_a, signature_b, strict=True)) / len(
        signature_a
    )
    assert (
        abs(estimate - len(shingles_a & shingles_b) / len(shingles_a | shingles_b))
        < 0.1
    )


def test_minhash_handles_batch_of_blank_texts():
    assert MinHash().sketch(pa.array(["", " "])).field("n_shingles").to_pylist() == [
        0,
        0,
    ]


def test_star_components_finds_min_node_for_long_paths_and_hubs(table):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((200, node) for node in range(100, 150)),
        (300, 300),
    ]
    components = connected_components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert collect_multiset(
        star_components(table(edges * 2, "a bigint, b bigint"))
    ) == to_multiset(expected)
