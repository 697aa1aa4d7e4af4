"""Shingle sets, their MinHash signatures, and the comparison of both inside a task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from depcensus.llm.blocks import (
    Words,
    split_bytes,
    flatten_bytes,
    hash_strings,
    to_python_bytes,
    prefix_sums,
    splitmix64,
    segment_sums,
)

# A signature may underestimate a similarity by so many standard errors and still pass.
_TOLERANCE = 5


@dataclass(frozen=True)
class MinHash:
    """What counts as a near duplicate, and how candidates are found.

    With the default bands, a pair exactly at 80 percent is missed about once in a million, and
    one at 85 percent once in ten billion. Shingles are compared by their 64-bit hashes.
    """

    shingle_words: int = 5
    similarity_percent: int = 80
    bands: int = 48
    rows_per_band: int = 6
    seed: int = 1

    @property
    def minima(self) -> int:
        """The length of a signature, which keeps one byte of each minimum."""
        return self.bands * self.rows_per_band

    def sketch(self, texts: pa.Array) -> pa.Array:
        """For each text: n_shingles, a set_digest that equal sets share, and the signature."""
        shingles, offsets = self._shingle_sets(texts)
        signatures = self._signatures(shingles, offsets)
        fields = {
            "n_shingles": np.diff(offsets),
            "set_digest": _hash_sets(split_bytes(shingles, offsets)),
            "signature": split_bytes(
                signatures.ravel(), np.arange(len(texts) + 1) * self.minima
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    def full_sets(self, texts: pa.Array) -> pa.Array:
        """For each text: its set_digest, and all its shingles in ascending order."""
        sets = split_bytes(*self._shingle_sets(texts))
        return pa.record_batch(
            {"set_digest": _hash_sets(sets), "shingles": sets}
        ).to_struct_array()

    def likely_cells(self, tile: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        """(node, cell) wherever a probe's signature is close to that of a higher-ranking target."""
        signatures = flatten_bytes(tile["signature"])[0].reshape(-1, self.minima)
        is_probe = tile["is_probe"].to_numpy(zero_copy_only=False)
        nodes, cells, ranks = (
            tile[name].to_numpy() for name in ("node", "cell", "rank")
        )
        targets, target_cells, target_ranks = (
            x[~is_probe] for x in (signatures, cells, ranks)
        )
        wanted = self.similarity_percent / 100
        least = self.minima * wanted - _TOLERANCE * math.sqrt(
            self.minima * wanted * (1 - wanted)
        )
        for probe in np.flatnonzero(is_probe):
            close = (targets == signatures[probe]).sum(axis=1, dtype=np.int32) >= least
            for cell in set(
                target_cells[close & (target_ranks > ranks[probe])].tolist()
            ):
                yield int(nodes[probe]), cell

    def confirmed_links(self, tile: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        """Pairs of components in which a probe and a target are similar by their full sets."""
        probes = tile.filter(tile["is_probe"])
        targets = tile.filter(pc.invert(tile["is_probe"]))
        if not len(probes) or not len(targets):
            return
        data, offsets = flatten_bytes(targets["shingles"])
        known, places = np.unique(data.view("<u8"), return_inverse=True)
        offsets = offsets // 8
        components = targets["component"].to_numpy()
        for component, packed in zip(
            probes["component"].to_pylist(),
            to_python_bytes(probes["shingles"]),
            strict=True,
        ):
            own = np.frombuffer(packed, "<u8")
            nearest = np.searchsorted(known, own).clip(max=len(known) - 1)
            is_own = np.zeros(len(known), bool)
            is_own[nearest[known[nearest] == own]] = True
            shared = segment_sums(is_own[places], offsets)
            union = np.diff(offsets) + len(own) - shared
            for other in set(
                components[100 * shared >= self.similarity_percent * union].tolist()
            ):
                yield component, other

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        hashes = hash_strings(words.vocabulary)[words.ids]
        left = words.left_in_text()
        shingles = splitmix64(hashes)
        for step in range(1, self.shingle_words):
            shingles = np.where(
                left > step, splitmix64(shingles + np.roll(hashes, -step)), shingles
            )
        starts_shingle = _include_first_elements(
            left >= self.shingle_words, words.offsets
        )
        shingles = shingles[starts_shingle]
        offsets = prefix_sums(starts_shingle)[words.offsets]
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_new = _include_first_elements(shingles != np.roll(shingles, 1), offsets)
        return shingles[is_new], prefix_sums(is_new)[offsets]

    def _signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Minima under multiply-add-shift hashing, which is strongly universal for 32-bit keys."""
        counters = np.arange(2 * self.minima, dtype=np.uint64) + np.uint64(
            self.seed << 32 | 1
        )
        keys = shingles >> 32
        filled = np.diff(offsets) > 0
        starts = offsets[:-1][filled]
        hashed = np.empty_like(shingles)
        minima = np.empty((self.minima, len(starts)), np.uint64)
        for row, (factor, shift) in zip(
            minima, splitmix64(counters).reshape(-1, 2), strict=True
        ):
            np.multiply(keys, factor, out=hashed)
            hashed += shift
            np.minimum.reduceat(hashed, starts, out=row)
        signatures = np.zeros((len(filled), self.minima), np.uint8)
        signatures[filled] = splitmix64(minima >> 32).astype(np.uint8).T
        return signatures


def _include_first_elements(chosen: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Choose also the first element of every text that has one."""
    chosen[offsets[offsets < len(chosen)]] = True
    return chosen


def _hash_sets(sets: pa.Array) -> pa.Array:
    return pa.array(map(xxhash.xxh3_128_digest, to_python_bytes(sets)), pa.binary())
