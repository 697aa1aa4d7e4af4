"""Tests for sequence packing against the reference tokenizer and an exhaustive move/swap search."""

import random
import zlib
from itertools import combinations, permutations, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from depcensus.llm import queries
from depcensus.llm.bin_search import best_fit_decreasing, pack_bins
from depcensus.llm.byte_pairs import WordwiseTokenizer
from depcensus.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from depcensus.llm.tables import tokenizer_file
from tests.builders import to_multiset, group_by_key
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, read_texts

TOKENIZER_FILE = tokenizer_file("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)


def split_into_pieces(doc_id, text, capacity):
    token_ids = TOKENIZER.encode(text or "", add_special_tokens=False).ids + [0]
    ends = range(len(token_ids), 0, -capacity)[::-1]
    for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, piece_index, start, end - start, np.array(
            token_ids[start:end], "<u4"
        ).tobytes()


def count_gapless_sequences(rows, capacity):
    sequences = group_by_key(
        (row.sequence_id, (row.offset, row.length)) for row in rows
    )
    assert sum(map(len, sequences.values())) == len(rows)
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert [*offsets, sum(lengths)] == [0, *np.cumsum(lengths)]
        assert sum(lengths) <= capacity
    return len(sequences)


def test_wordwise_token_ids_match_reference_tokenizer():
    fragments = [
        *" \n\t\r'.,!#|<1é\u00a0\u2003\x85\x1c日🙂",
        "  ",
        "s",
        "ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1_500)]
    token_ids, offsets = WordwiseTokenizer(Path(TOKENIZER_FILE).read_text()).encode(
        pa.array(texts)
    )
    expected = [
        encoding.ids
        for encoding in TOKENIZER.encode_batch(texts, add_special_tokens=False)
    ]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_corpus_packing_is_near_optimal(spark, data_dir):
    rows = queries.sequence_packing(spark, data_dir).collect()
    pieces = (
        p
        for item in read_texts(data_dir).items()
        for p in split_into_pieces(*item, 2048)
    )
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    )
    assert (
        count_gapless_sequences(rows, 2048)
        <= sum(row.length for row in rows) / 2048 + 2
    )


def test_sharded_packing_preserves_edge_case_rows(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        *("a" + " a" * n for n in (61, 62, 63, 126)),
        *map(prose, range(30)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "same id")]
    pieces_df = chunk_documents(documents(rows), TOKENIZER_FILE, capacity=64)
    packed_df = pack_pieces(pieces_df, capacity=64, pieces_per_shard=10)
    packed_rows = packed_df.collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        p for r in rows for p in split_into_pieces(*r, 64)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_gapless_sequences(packed_rows, 64)
    assert all(
        sequences[r.sequence_id][4 * r.offset :].startswith(r.ids) for r in packed_rows
    )


def test_merges_underfilled_sequences_across_shards(table):
    rows = pack_pieces(
        table([(1,)] * 128, "length bigint"), 16, pieces_per_shard=30
    ).collect()
    assert len(rows) == 128 and count_gapless_sequences(rows, 16) == 8
    assert pack_pieces(table([], "length bigint")).isEmpty()


def test_local_search_uses_fewer_bins_than_best_fit_decreasing():
    sizes = [4, 4, 3, 3, 3, 3]
    assert len(best_fit_decreasing(sizes, 10)) == 3
    assert len(pack_bins(sizes, 10)) == 2


@pytest.mark.parametrize("seed", range(5))
def test_packing_is_locally_optimal_under_moves_and_swaps(seed):
    sizes = random.Random(seed).choices(range(90, 520), k=80)
    bins = pack_bins(sizes, 1000)
    assert sorted(sum(bins, [])) == list(range(80))
    sizes_by_bin = [[sizes[item] for item in items] for items in bins]
    assert max(map(sum, sizes_by_bin)) <= 1000
    for target, source in permutations(sizes_by_bin, 2):
        for n_out, n_in in (
            ((0, 1), (1, 1), (2, 1), (1, 2)) if sum(target) > sum(source) else ()
        ):
            for removed, added in product(
                combinations(target, n_out), combinations(source, n_in)
            ):
                assert not 0 < sum(added) - sum(removed) <= 1000 - sum(target)


def test_rejects_unsupported_tokenizers_and_oversized_pieces(documents, table):
    with pytest.raises(ValueError, match="byte-level"):
        chunk_documents(documents([]), tokenizer_file("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(table([(9,)], "length bigint"), capacity=8)
