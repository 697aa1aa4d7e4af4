"""A gated-attention network that learns instance importance from bag-level labels.

Pooling follows Ilse et al., "Attention-based deep multiple instance learning" (2018).
Bags are passed as one instance matrix plus the offsets that delimit them, and must be non-empty.
"""

from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np

from depcensus.llm.blocks import prefix_sums, segment_ids
from depcensus.llm.boosting import sigmoid

_HIDDEN = 16
_ATTENTION = 8
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-4


class Activations(NamedTuple):
    """Forward pass outputs, including `attention` per instance and `score` per bag."""

    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    """The weights of the instance encoder, the gated attention and the bag classifier."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_features: int, rng: np.random.Generator
    ) -> "AttentionNetwork":
        """Create a network with random hidden weights that scores every bag 0.5."""
        return cls(
            rng.normal(0, 0.5, (num_features, _HIDDEN)),
            np.zeros(_HIDDEN),
            *rng.normal(0, _HIDDEN**-0.5, (2, _HIDDEN, _ATTENTION)),
            rng.normal(0, _ATTENTION**-0.5, _ATTENTION),
            np.zeros(_HIDDEN),
            np.zeros(1),
        )

    def forward(self, instances: np.ndarray, offsets: np.ndarray) -> Activations:
        """Encode the instances, apply attention pooling within each bag, and score the bags."""
        bag_ids = segment_ids(offsets)
        starts = offsets[:-1]
        hidden = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(hidden @ self.content)
        gate = sigmoid(hidden @ self.gate)
        logits = (content * gate) @ self.relevance
        attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_ids])
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * hidden, starts)
        score = sigmoid(pooled @ self.classifier + self.classifier_bias)
        return Activations(hidden, content, gate, attention, pooled, score)

    def gradients(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean log loss, in dataclass field order."""
        bag_ids = segment_ids(offsets)
        hidden, content, gate, attention, pooled, score = self.forward(
            instances, offsets
        )
        error = (score - labels) / len(labels)
        grad_pooled = np.outer(error, self.classifier)[bag_ids]
        grad_logits = attention * (grad_pooled * (hidden - pooled[bag_ids])).sum(axis=1)
        grad_product = np.outer(grad_logits, self.relevance)
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_hidden = attention[:, None] * grad_pooled
        grad_hidden += grad_content @ self.content.T + grad_gate @ self.gate.T
        grad_encoding = grad_hidden * (1 - hidden**2)
        return [
            instances.T @ grad_encoding,
            grad_encoding.sum(axis=0),
            hidden.T @ grad_content,
            hidden.T @ grad_gate,
            (content * gate).T @ grad_logits,
            pooled.T @ error,
            error.sum(keepdims=True),
        ]


def fit_network(
    instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int = 1_500
) -> AttentionNetwork:
    """Train with Adam on random mini-batches of bags. A fixed seed makes this deterministic."""
    rng = np.random.default_rng(0)
    weights = astuple(AttentionNetwork.untrained(instances.shape[1], rng))
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, steps + 1 if len(labels) else 0):
        bag_ids = rng.integers(len(labels), size=_BAGS_PER_STEP)
        batch_offsets = prefix_sums(offsets[bag_ids + 1] - offsets[bag_ids])
        row_ids = (
            np.arange(batch_offsets[-1])
            + (offsets[bag_ids] - batch_offsets[:-1])[segment_ids(batch_offsets)]
        )
        gradients = AttentionNetwork(*weights).gradients(
            instances[row_ids], batch_offsets, labels[bag_ids]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments, strict=True
        ):
            gradient += _WEIGHT_DECAY * weight
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return AttentionNetwork(*weights)
