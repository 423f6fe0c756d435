"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each instance in a bag is encoded separately and weighted by
``softmax(w @ (tanh(Vh) * sigmoid(Uh)))``. The weighted sum of the encodings is then classified.
Training uses only bag-level labels.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

from meterworks.llm.batches import lengths_to_offsets

_ENCODING, _GATES = 32, 16
_BAGS_PER_STEP = 32
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 0.05
# Standard Adam decay rates (beta1, beta2) for the first and second moments of the gradient.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


class PoolingOutput(NamedTuple):
    """Activations and scores from attention pooling over a batch of concatenated bags."""

    content: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork(NamedTuple):
    """Weights of the encoder, attention and classifier layers."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, rng: np.random.Generator) -> Self:
        """Initialize random weights with a zeroed output layer, so every bag scores 0.5."""
        shapes = [
            (num_features, _ENCODING),
            _ENCODING,
            *[(_ENCODING, _GATES)] * 2,
            _GATES,
        ]
        weights = (0.1 * rng.standard_normal(shape, np.float32) for shape in shapes)
        return cls(*weights, np.zeros(_ENCODING, np.float32), np.zeros(1, np.float32))

    def encode(self, instances: np.ndarray) -> np.ndarray:
        """Encode each row of the feature matrix."""
        return np.tanh(instances @ self.encoder + self.encoder_bias)

    def pool(self, encodings: np.ndarray, bag_sizes: Sequence[int]) -> PoolingOutput:
        """Apply attention pooling to the concatenated encodings and score each bag."""
        offsets = lengths_to_offsets(bag_sizes)[:-1]
        content = np.tanh(encodings @ self.content)
        gates = _sigmoid(encodings @ self.gate)
        energy = (content * gates) @ self.relevance
        energy = np.exp(energy - np.maximum.reduceat(energy, offsets).repeat(bag_sizes))
        attention = energy / np.add.reduceat(energy, offsets).repeat(bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encodings, offsets)
        scores = _sigmoid(pooled @ self.output + self.output_bias)
        return PoolingOutput(content, gates, attention, pooled, scores)

    def gradient(
        self, instances: np.ndarray, bag_sizes: Sequence[int], labels: np.ndarray
    ) -> Self:
        """Compute the gradient of the mean cross-entropy loss over the bags."""
        encodings = self.encode(instances)
        content, gates, attention, pooled, scores = self.pool(encodings, bag_sizes)
        errors = (scores - labels) / len(labels)
        weighted_errors = attention * errors.repeat(bag_sizes)
        d_energy = weighted_errors * (
            (encodings - pooled.repeat(bag_sizes, axis=0)) @ self.output
        )
        d_product = np.outer(d_energy, self.relevance)
        d_content = d_product * gates * (1 - content**2)
        d_gate = d_product * content * gates * (1 - gates)
        d_encoding = np.outer(weighted_errors, self.output)
        d_encoding += d_content @ self.content.T + d_gate @ self.gate.T
        d_encoding *= 1 - encodings**2
        return AttentionNetwork(
            encoder=instances.T @ d_encoding,
            encoder_bias=d_encoding.sum(axis=0),
            content=encodings.T @ d_content,
            gate=encodings.T @ d_gate,
            relevance=d_energy @ (content * gates),
            output=errors @ pooled,
            output_bias=errors.sum(keepdims=True),
        )


def train(
    bags: list[np.ndarray], labels: np.ndarray, num_features: int, steps: int
) -> AttentionNetwork:
    """Train a network with AdamW on random mini-batches, using a fixed seed for reproducibility."""
    rng = np.random.default_rng(0)
    network = AttentionNetwork.untrained(num_features, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if bags else 0):
        indices = rng.integers(len(bags), size=_BAGS_PER_STEP)
        instances = np.concatenate([bags[i] for i in indices], dtype=np.float32)
        grads = network.gradient(
            instances, [len(bags[i]) for i in indices], labels[indices]
        )
        lr = _LEARNING_RATE * (1 - (step - 1) / steps)
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += (1 - _MEAN_DECAY) * (grad - m)
            v += (1 - _SQUARE_DECAY) * (grad**2 - v)
            denom = np.sqrt(v / (1 - _SQUARE_DECAY**step)) + 1e-8
            weights -= lr * (
                m / (1 - _MEAN_DECAY**step) / denom + _WEIGHT_DECAY * weights
            )
    return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
