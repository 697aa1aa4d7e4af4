"""Bit-level text prediction by logistic mixing of context models with exact counts.

The design follows Mahoney, "Adaptive weighing of context models for lossless data compression"
(2005). Each context model estimates the logit of the next bit from its counts. A mixer takes their
weighted sum, with weights gated by the counts of the highest-order contexts, and an adaptive
probability map (APM) refines the result. The mixer and the APM are trained online.

An event is a 64-bit integer with the current byte in the low bits and its history above. The
history extends to the start of the word, but covers at least three and at most seven bytes.
Duplicate events are computed once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from depcensus.llm.blocks import (
    dense_ids,
    flatten_bytes,
    run_offsets,
    prefix_sums,
    segment_sums,
)
from depcensus.llm.boosting import sigmoid

# Context length in bytes for each predictor.
CONTEXT_ORDERS = (1, 3, 5, 7)

_NUM_CONFIDENCE_LEVELS = 8
_NUM_GATES = _NUM_CONFIDENCE_LEVELS**2 * 8
_MAX_LOGIT = 12
_NUM_CELLS = 256 * (2 * _MAX_LOGIT + 1)
_PSEUDO_COUNT = np.float32(0.3)
_DAMPING = 50
_MAX_STEP_SIZE = 0.05
_EVENTS_PER_STEP = 2_000

_END, _SPACE = ord("\n"), ord(" ")
_HISTORY_MASKS = np.array(
    [(1 << 8 * (length + 1)) - 1 for length in range(8)], np.uint64
)
# Lookup tables by (bit position, byte): the bit value, and the preceding bits with a leading 1.
_BIT_POSITIONS = np.arange(8)[:, None]
_BIT = (np.arange(256) >> 7 - _BIT_POSITIONS & 1).astype(np.float32)
_PREFIX = (np.arange(256) | 256) >> 8 - _BIT_POSITIONS


def extract_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return events and offsets for lowercased, whitespace-normalised texts with an end marker."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts)), "\n", ""
    )
    data, _ = flatten_bytes(terminated)
    data = np.where(data - np.uint8(9) < 5, np.uint8(_SPACE), data)
    data[np.cumsum(pc.binary_length(terminated).to_numpy()) - 1] = _END
    data = data[(data != _SPACE) | (np.roll(data, 1) != _SPACE)]

    padded = np.concatenate([np.full(7, _END, np.uint8), data])
    history_len = np.ones(len(data), np.uint8)
    in_word = np.ones(len(data), bool)
    for lag in range(1, 7):
        previous = padded[7 - lag : -lag]
        in_word &= (previous != _END) & (previous != _SPACE)
        history_len += in_word
    in_text = padded[6:-1] != _END
    history_len = np.maximum(
        history_len, np.uint8(1) + in_text + (in_text & (padded[5:-2] != _END))
    )
    windows = np.ndarray(len(data), ">u8", padded, strides=(1,))
    return windows & _HISTORY_MASKS[history_len], np.append(
        0, np.flatnonzero(data == _END) + 1
    )


@dataclass(frozen=True)
class ContextCounts:
    """Sorted (context, next byte) keys for one `length`, with count prefix sums in `before`."""

    length: int
    keys: np.ndarray
    before: np.ndarray

    @classmethod
    def of(
        cls, length: int, events: np.ndarray, frequencies: np.ndarray
    ) -> "ContextCounts":
        """Count events by their last `length` bytes of history."""
        keys = events & _HISTORY_MASKS[length]
        order = np.argsort(keys)
        offsets = run_offsets(keys[order])
        return cls(
            length, keys[order[offsets[:-1]]], prefix_sums(frequencies[order])[offsets]
        )

    def bit_counts(self, events: np.ndarray) -> np.ndarray:
        """Return next-bit counts given context and bit prefix, by (value, bit position, event)."""
        keys, inverse = np.unique(
            events & _HISTORY_MASKS[self.length], return_inverse=True
        )
        low = self.before[self.keys.searchsorted(keys >> 8 << 8)]
        high = self.before[self.keys.searchsorted(keys | 255, "right")]
        counts = np.empty((2, 8, len(keys)), np.float32)
        for position in range(8):
            bits = keys >> 7 - position
            mid = self.before[self.keys.searchsorted((bits | 1) << 7 - position)]
            counts[0, position], counts[1, position] = mid - low, high - mid
            low, high = np.where(bits & 1, (mid, high), (low, mid))
        return counts.take(inverse, axis=2)


@dataclass(frozen=True)
class MixingModel:
    """Trained model: context counts, mixer weights per gate, and APM corrections."""

    counts: list[ContextCounts]
    weights: np.ndarray
    corrections: np.ndarray

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and its normalised length in bytes."""
        events, offsets = extract_events(texts)
        indices, distinct_events = dense_ids(events)
        return segment_sums(
            self.event_bits(distinct_events)[indices], offsets
        ), np.diff(offsets)

    def event_bits(self, events: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each event."""
        batches = np.array_split(events, len(events) // _EVENTS_PER_STEP + 1)
        return np.concatenate([self._step_bits(batch) for batch in batches])

    def _step_bits(self, events: np.ndarray) -> np.ndarray:
        byte = events.astype(np.uint8)
        mixed = _mix_logits(self.weights, *_compute_context_logits(self.counts, events))
        refined = mixed + self.corrections.take(_cell_indices(mixed, byte))
        log_loss = np.log1p(np.exp(((1 - 2 * _BIT)[:, byte] * refined).clip(-30, 30)))
        return log_loss.sum(axis=0) / np.log(2)


class OnlineLearner:
    """Trains the mixer and the APM on a stream of events already included in `counts`."""

    def __init__(self, counts: list[ContextCounts]) -> None:
        self._counts = counts
        self._mixer = _GatedRegression(
            len(CONTEXT_ORDERS), _NUM_GATES, 1 / len(CONTEXT_ORDERS)
        )
        self._map = _GatedRegression(1, _NUM_CELLS, 0.0)

    def learn(self, events: np.ndarray, frequencies: np.ndarray) -> None:
        """Predict each bit from leave-one-out counts, then update the weights from the error."""
        for start in range(0, len(events), _EVENTS_PER_STEP):
            batch = slice(start, start + _EVENTS_PER_STEP)
            byte = events[batch].astype(np.uint8)
            bits = _BIT[:, byte]
            logits, gates = _compute_context_logits(
                self._counts, events[batch], left_out=bits
            )
            mixed = _mix_logits(self._mixer.weights, logits, gates)
            cells = _cell_indices(mixed, byte)
            refined = mixed + self._map.weights.take(cells)
            self._mixer.adapt(logits, gates, sigmoid(mixed), bits, frequencies[batch])
            self._map.adapt(
                np.ones((1, *bits.shape)),
                cells,
                sigmoid(refined),
                bits,
                frequencies[batch],
            )

    def evidence(self) -> np.ndarray:
        """Return training statistics that can be summed across learners."""
        return np.concatenate([self._mixer.evidence(), self._map.evidence()])

    def model(self, stats: np.ndarray) -> MixingModel:
        """Build a model with averaged weights from the learners' summed `evidence()` output."""
        mixer_stats, apm_stats = np.split(stats, [len(self._mixer.evidence())])
        return MixingModel(
            self._counts, self._mixer.mean(mixer_stats), self._map.mean(apm_stats)
        )


class _GatedRegression:
    """One logistic regression per gate, fitted by online Newton steps."""

    def __init__(self, num_inputs: int, num_gates: int, start: float) -> None:
        self.weights = np.full((num_inputs, num_gates), start)
        self._curvature = np.zeros((num_gates, num_inputs, num_inputs))
        self._seen = np.zeros(num_gates)

    def adapt(
        self,
        inputs: np.ndarray,
        gates: np.ndarray,
        probs: np.ndarray,
        bits: np.ndarray,
        frequencies: np.ndarray,
    ) -> None:
        def sum_by_gate(values: np.ndarray) -> np.ndarray:
            return np.bincount(gates.ravel(), values.ravel(), len(self._seen))

        self._seen += sum_by_gate(np.broadcast_to(frequencies, bits.shape))
        # Curvature vanishes for confident mispredictions, where a plain Newton step would diverge.
        curvature = np.maximum(probs * (1 - probs), (bits - probs) ** 2)
        for i, weighted in enumerate(inputs * (frequencies * curvature)):
            for j in range(i + 1):
                self._curvature[:, i, j] += sum_by_gate(weighted * inputs[j])
                self._curvature[:, j, i] = self._curvature[:, i, j]
        gradient = np.column_stack(
            [sum_by_gate(row) for row in inputs * (frequencies * (bits - probs))]
        )
        damped_hessian = self._curvature + _DAMPING * np.eye(len(inputs))
        step = np.linalg.solve(damped_hessian, gradient[..., None])[..., 0].T
        self.weights += step / np.maximum(
            1, np.linalg.norm(step, axis=0) / _MAX_STEP_SIZE
        )

    def evidence(self) -> np.ndarray:
        return np.vstack([self.weights * self._seen, self._seen]).ravel()

    def mean(self, stats: np.ndarray) -> np.ndarray:
        *weighted_sums, counts = stats.reshape(-1, len(self._seen))
        return ((self.weights + weighted_sums) / (1 + counts)).astype(np.float32)


def _compute_context_logits(
    counts: list[ContextCounts], events: np.ndarray, left_out: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-context logits and the gate index for each bit of each event."""
    zeros, ones = (
        np.stack([table.bit_counts(events) for table in counts], axis=1) + _PSEUDO_COUNT
    )
    if left_out is not None:
        zeros -= 1 - left_out
        ones -= left_out
    confidence = (0.5 * np.log2(zeros[-2:] + ones[-2:]) + 0.7).astype(np.intp)
    shorter, longest = np.minimum(confidence, _NUM_CONFIDENCE_LEVELS - 1)
    return (
        np.log(ones / zeros),
        (shorter * _NUM_CONFIDENCE_LEVELS + longest) * 8 + _BIT_POSITIONS,
    )


def _mix_logits(
    weights: np.ndarray, logits: np.ndarray, gates: np.ndarray
) -> np.ndarray:
    return sum(
        row.take(gates) * logit for row, logit in zip(weights, logits, strict=True)
    )


def _cell_indices(logits: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """Compute APM cell indices from the byte's bit prefix and the mixer's rounded logits."""
    buckets = (logits.clip(-_MAX_LOGIT, _MAX_LOGIT) + _MAX_LOGIT + 0.5).astype(np.intp)
    return _PREFIX[:, byte] * (2 * _MAX_LOGIT + 1) + buckets
