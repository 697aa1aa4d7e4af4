"""Byte-level BPE tokenization that caches the token ids of each distinct word within a task."""

import json
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from depcensus.llm.blocks import (
    byte_class,
    split_bytes,
    flatten_bytes,
    to_python_bytes,
    prefix_sums,
)

_IS_SPACE = byte_class(string.whitespace)
_IS_VISIBLE = byte_class(string.ascii_letters + string.digits + string.punctuation)
# Byte pairs between which the byte-level pre-tokenizer always splits.
_IS_SPLIT_POINT = (
    np.outer(_IS_VISIBLE, _IS_SPACE)
    | np.outer(byte_class(string.ascii_letters), byte_class(".,;:!?)#*$%&"))
).ravel()

_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 130
_WORDS_PER_CALL = 128


class WordwiseTokenizer:
    """Produces the same ids as tokenizing whole texts, several times faster.

    Texts are split at pre-tokenizer boundaries, and the ids of each word are cached.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer, self._token_bytes = _load_tokenizer(definition)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 32-bit token ids and the offsets that delimit each text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _IS_SPLIT_POINT[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = split_bytes(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return ids.view("<u4"), id_offsets[np.searchsorted(boundaries, offsets)] // 4

    def _encode_words(self, distinct_words: pa.Array) -> pa.Array:
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        words = to_python_bytes(distinct_words)
        batchable = []
        for word in words:
            if word in self._known:
                continue
            # Each input byte produces at most one 4-byte token id.
            self._known_bytes += _CACHE_ENTRY_BYTES + 5 * len(word)
            if word[:1].isspace() and 32 < word[-1] < 127:
                batchable.append(word)
            else:
                self._known[word] = np.array(self._ids(word), "<u4").tobytes()
        self._known.update(zip(batchable, self._encode_chain(batchable), strict=True))
        return pa.array(list(map(self._known.get, words)), pa.binary())

    def _encode_chain(self, words: list[bytes]) -> list[bytes]:
        """Batch-encode words that can be concatenated without tokens merging across them."""
        id_list = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            id_list += self._ids(b"".join(words[start : start + _WORDS_PER_CALL]))
        ids = np.array(id_list, "<u4")
        word_offsets = prefix_sums(np.fromiter(map(len, words), np.int64, len(words)))
        token_offsets = np.searchsorted(
            prefix_sums(self._token_bytes[ids]), word_offsets
        )
        return to_python_bytes(split_bytes(ids, token_offsets))

    def _ids(self, text: bytes) -> list[int]:
        texts = [text.decode(errors="replace")]
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids


def validate_tokenizer_definition(definition: str) -> None:
    """Raise ValueError if splitting texts into words would change the tokenizer's output."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if config["normalizer"] or any(
        pre_tokenizer.get(key, True) != expected[key] for key in expected
    ):
        raise ValueError(
            "expected a byte-level tokenizer without normalisation or prefix space"
        )
    for token in config["added_tokens"]:
        data = np.frombuffer(token["content"].encode(), np.uint8).astype(np.uint16)
        if (
            token["lstrip"]
            or token["rstrip"]
            or _IS_SPLIT_POINT[data[:-1] << 8 | data[1:]].any()
        ):
            raise ValueError(
                f"the added token {token['content']!r} spans several words"
            )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, np.ndarray]:
    """Return the tokenizer and each token's byte length (one byte per vocabulary character)."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return tokenizer, lengths
