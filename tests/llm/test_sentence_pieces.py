"""Tests for lattice-based tokenization against the SentencePiece library."""

import random
import re
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from depcensus.llm import queries, sentence_pieces
from depcensus.llm.piece_model import PieceModel
from depcensus.llm.sentence_pieces import decode_pieces, encode_pieces
from depcensus.llm.tables import tokenizer_file
from tests.builders import to_multiset, collect_multiset
from tests.llm.corpora import EDGE_CASE_TEXTS, write_data_folder, prose, read_texts

MODEL_FILE = tokenizer_file("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_FILE)


def test_bpe_ids_match_reference_and_round_trip(spark, data_dir, tmp_path):
    rng = random.Random(0)
    pieces = [
        REFERENCE_TOKENIZER.id_to_piece(n).replace("▁", " ")
        for n in range(259, len(REFERENCE_TOKENIZER))
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *list(read_texts(data_dir).values())[:40],
        "a ▁ mark",
        "<s> <0x41>",
    ]
    texts += ["".join(rng.choices(pieces, k=30)) for _ in range(100)]
    texts += [
        f"a{fragment * repeats}b"
        for fragment in (" ", "-", "=", "a", "an")
        for repeats in range(1, 40)
    ]
    encoded_df = queries.sentence_pieces(spark, write_data_folder(tmp_path, texts))
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = REFERENCE_TOKENIZER.encode(text or "")
        decoded_text = (text or "").replace("▁", " ")
        expected.append(
            (
                doc_id,
                token_ids,
                decoded_text == (text or ""),
                len(token_ids),
                decoded_text,
            )
        )
    assert collect_multiset(
        decode_pieces(encoded_df, PieceModel.load(MODEL_FILE))
    ) == to_multiset(expected)


def test_unigram_ids_match_reference_across_blocks_and_pools(documents, monkeypatch):
    # Build a unigram model from the BPE vocabulary with random log probabilities.
    proto = ModelProto.FromString(Path(MODEL_FILE).read_bytes())
    rng = random.Random(0)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.uniform(4, 12)
    serialized_model = proto.SerializeToString()
    reference_tokenizer = SentencePieceProcessor(model_proto=serialized_model)

    monkeypatch.setattr(sentence_pieces, "BLOCKS_PER_POOL", 2)
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        *[(None, prose(1))] * 2,
        (1, prose(2, 200)),
        (2, None),
    ]
    encoded_df = encode_pieces(
        documents(rows), PieceModel(serialized_model), block_bytes=400
    )
    expected = [
        (doc_id, reference_tokenizer.encode(text or ""), True) for doc_id, text in rows
    ]
    assert collect_multiset(encoded_df) == to_multiset(expected)
    plan = encoded_df._jdf.queryExecution().toString()
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == {
        "pool",
        "asker",
    }


def test_handles_edge_case_token_ids_and_empty_input(documents, table):
    model = PieceModel.load(MODEL_FILE)
    hello_ids = REFERENCE_TOKENIZER.encode("Hello")
    invalid_utf8_id = REFERENCE_TOKENIZER.piece_to_id("<0xFF>")
    cases = [
        (None, ""),
        ([], ""),
        ([1, *hello_ids, 2, None, -5, 99_999], "Hello"),
        ([invalid_utf8_id], "�"),
    ]
    encoded_df = table(
        [(token_ids, "replaced") for token_ids, _ in cases],
        "ids array<int>, text string",
    )
    assert collect_multiset(decode_pieces(encoded_df, model)) == to_multiset(cases)
    assert encode_pieces(documents([]), model).isEmpty()
