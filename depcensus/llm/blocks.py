"""Process texts as flat arrays in blocks, keeping task memory independent of input size."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 1 << 20


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Return slices of whole texts, each exceeding `block_bytes` by at most its last text."""
    starts = prefix_sums(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[:-1]
    boundaries = run_offsets(starts // block_bytes).tolist()
    return map(slice, boundaries[:-1], boundaries[1:])


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield blocks of texts, replacing nulls with empty strings."""
    for block_slice in iter_block_slices(texts, block_bytes):
        yield texts[block_slice].fill_null("").cast(pa.string())


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `values` at `offsets` into a binary array, without copying."""
    buffers = (offsets * values.itemsize).astype(np.int32), np.ascontiguousarray(values)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def to_python_bytes(values: pa.Array) -> list[bytes]:
    """Convert a string or binary array to a list of Python bytes."""
    return values.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    totals = np.zeros(
        len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    np.cumsum(values, dtype=totals.dtype, out=totals[1:])
    return totals


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment between consecutive offsets. The offsets must cover all values."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.r_[0, np.flatnonzero(values[1:] != values[:-1]) + 1, len(values)]


def dense_ids(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values` and return (indices, distinct values)."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.intp), encoded.dictionary.to_numpy()


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit keys with full avalanche."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def hash_strings(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    hashes = map(xxhash.xxh3_64_intdigest, to_python_bytes(values), repeat(seed))
    return np.fromiter(hashes, np.uint64, len(values))


def byte_class(characters: str) -> np.ndarray:
    """Build a byte-indexed lookup table that is True for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


@dataclass(frozen=True)
class Words:
    """The words of a block: text `i` is `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.intp)
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
        return cls(
            ids[is_word],
            prefix_sums(is_word)[tokens.offsets.to_numpy()],
            encoded.dictionary,
        )

    def characters_of(self, char_class: np.ndarray) -> np.ndarray:
        """Count the characters of each word that belong to a `byte_class`."""
        data, offsets = flatten_bytes(self.vocabulary)
        return segment_sums(char_class[data], offsets)[self.ids]

    def left_in_text(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.ids)
        )

    def stutters(self) -> np.ndarray:
        """Return a mask of the words that equal the next word in the same text."""
        return (self.ids == np.roll(self.ids, -1)) & (self.left_in_text() > 1)

    def in_repeated_triple(self) -> np.ndarray:
        """Return a mask of the words in any trigram that occurs more than once in its text."""
        vocab_size = len(self.vocabulary)
        starts = np.flatnonzero(self.left_in_text() >= 3)
        unigram_keys = segment_ids(self.offsets)[starts] * vocab_size + self.ids[starts]
        bigram_ids, _ = dense_ids(unigram_keys * vocab_size + self.ids[starts + 1])
        is_candidate = np.bincount(bigram_ids)[bigram_ids] > 1
        starts = starts[is_candidate]
        trigram_ids, _ = dense_ids(
            bigram_ids[is_candidate] * vocab_size + self.ids[starts + 2]
        )
        starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
        is_repeated = np.zeros(len(self.ids), bool)
        is_repeated[np.r_[starts, starts + 1, starts + 2]] = True
        return is_repeated
