"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A bag has one label and a variable number of instances. Each instance is encoded as `h = tanh(W x + b)` and weighted by
a per-bag softmax of `w . (tanh(V h) * sigmoid(U h))`. A logistic unit scores the weighted sum of the encodings.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tabml.llm.batches import lengths_to_offsets, ragged_indices

Weights = dict[str, np.ndarray]

_ENCODING_SIZE = 32
_ATTENTION_SIZE = 16
_BAGS_PER_BATCH = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4
# Prevents a feature with near-zero training variance from dominating at inference time.
_MIN_STD = 0.05


class ForwardPass(NamedTuple):
    """Forward pass activations. `pooled` and `scores` are per bag; the other fields are per instance."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def forward(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray
) -> ForwardPass:
    """Run a forward pass on `instances`, concatenated in bag order. All `bag_sizes` must be positive."""
    offsets = lengths_to_offsets(bag_sizes)[:-1]
    encoded = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    attn_logits = (content * gate) @ weights["relevance"]
    exp_logits = np.exp(
        attn_logits - np.repeat(np.maximum.reduceat(attn_logits, offsets), bag_sizes)
    )
    attention = exp_logits / np.repeat(np.add.reduceat(exp_logits, offsets), bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
    scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return ForwardPass(encoded, content, gate, attention, pooled, scores)


def compute_gradients(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean bag-level cross-entropy loss with respect to the weights."""
    encoded, content, gate, attention, pooled, scores = forward(
        weights, instances, bag_sizes
    )
    d_logits = (scores - labels) / len(labels)
    d_instance = attention * np.repeat(d_logits, bag_sizes)
    d_attn_logits = d_instance * (
        (encoded - np.repeat(pooled, bag_sizes, axis=0)) @ weights["output"]
    )
    d_gated = np.outer(d_attn_logits, weights["relevance"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (
        np.outer(d_instance, weights["output"])
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_preactivation = d_encoded * (1 - encoded**2)
    return {
        "encoder": instances.T @ d_preactivation,
        "encoder_bias": d_preactivation.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "relevance": (content * gate).T @ d_attn_logits,
        "output": pooled.T @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights with a zeroed output layer, so that every bag initially scores 0.5."""

    def init_layer(*shape: int) -> np.ndarray:
        return rng.standard_normal(shape) / np.sqrt(shape[0])

    return {
        "encoder": init_layer(num_features, _ENCODING_SIZE) / 4,
        "encoder_bias": np.zeros(_ENCODING_SIZE),
        "content": init_layer(_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": init_layer(_ENCODING_SIZE, _ATTENTION_SIZE),
        "relevance": init_layer(_ATTENTION_SIZE),
        "output": np.zeros(_ENCODING_SIZE),
        "output_bias": np.zeros(1),
    }


@dataclass(frozen=True)
class GatedAttention:
    """A trained gated attention model, with the `mean` and standard deviation (`spread`) used to standardise inputs."""

    mean: np.ndarray
    spread: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ):
        """Train with Adam on bag labels in [0, 1]. If there are no bags, return a model with the initial weights."""
        rng = np.random.default_rng(seed)
        weights = init_weights(instances.shape[1], rng)
        if not len(labels):
            return cls(
                np.zeros(instances.shape[1]), np.ones(instances.shape[1]), weights
            )
        mean = instances.mean(axis=0)
        std = np.maximum(instances.std(axis=0), _MIN_STD)
        offsets = lengths_to_offsets(bag_sizes)
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(values) for name, values in weights.items()}
            for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_bags = rng.integers(len(labels), size=_BAGS_PER_BATCH)
            bag_indices, positions = ragged_indices(bag_sizes[batch_bags])
            batch = (
                instances[offsets[batch_bags][bag_indices] + positions] - mean
            ) / std
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, gradient in compute_gradients(
                weights, batch, bag_sizes[batch_bags], labels[batch_bags]
            ).items():
                gradient += _WEIGHT_DECAY * weights[name]
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.001 * (gradient**2 - exp_avg_sq[name])
                weights[name] -= (
                    step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                )
        return cls(mean, std, weights)

    def apply(self, instances: np.ndarray, bag_sizes: np.ndarray) -> ForwardPass:
        """Standardise the inputs and compute bag scores and per-instance attention weights."""
        return forward(self.weights, (instances - self.mean) / self.spread, bag_sizes)
