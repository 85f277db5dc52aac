"""A gated attention network that scores a bag of instances.

Implements Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning"
(ICML 2018). Bags are passed as a single instance matrix plus the start offset of each bag.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from feedmart.llm.arrays import counts_to_offsets, offsets_to_segment_ids, concat_ranges

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and AdamW training hyperparameters."""

    hidden: int = 32
    attention: int = 16
    steps: int = 600
    bags_per_step: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 0.01
    seed: int = 0


class ForwardPass:
    """The network's activations for a batch of bags. Every bag must be non-empty."""

    def __init__(
        self, weights: Weights, instances: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._weights = weights
        self._instances = instances
        self._bag = offsets_to_segment_ids(offsets)
        starts = offsets[:-1]
        self._encoded = np.tanh(
            instances @ weights["encoder"] + weights["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = _sigmoid(self._encoded @ weights["gate"])
        logits = (self._content * self._gate) @ weights["relevance"]
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, starts)[self._bag])
        self.attention = exp_logits / np.add.reduceat(exp_logits, starts)[self._bag]
        self._pooled = np.add.reduceat(self.attention[:, None] * self._encoded, starts)
        self.scores = _sigmoid(
            self._pooled @ weights["output"] + weights["output_bias"]
        )

    def gradients(self, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss over the bags."""
        weights = self._weights
        encoded = self._encoded
        content = self._content
        gate = self._gate
        error = (self.scores - labels) / len(labels)
        instance_error = error[self._bag] * self.attention
        grad_logits = instance_error * (
            (encoded - self._pooled[self._bag]) @ weights["output"]
        )
        grad_gated = np.outer(grad_logits, weights["relevance"])
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded = np.outer(instance_error, weights["output"])
        grad_encoded += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_encoded *= 1 - encoded**2
        return {
            "encoder": self._instances.T @ grad_encoded,
            "encoder_bias": grad_encoded.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "relevance": (content * gate).T @ grad_logits,
            "output": self._pooled.T @ error,
            "output_bias": error.sum(keepdims=True),
        }


def train(
    instances: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> Weights:
    """Train all weights on bag-level ``labels``. With no bags, the model always predicts 0.5."""
    rng = np.random.default_rng(config.seed)
    weights = _initialize_weights(instances.shape[1], config, rng)
    if not len(labels):
        return weights
    exp_avg = {name: np.zeros_like(value) for name, value in weights.items()}
    exp_avg_sq = {name: np.zeros_like(value) for name, value in weights.items()}
    bag_sizes = np.diff(offsets)
    for step in range(1, config.steps + 1):
        bag_ids = rng.integers(len(labels), size=config.bags_per_step)
        batch = instances[concat_ranges(offsets[bag_ids], bag_sizes[bag_ids])].astype(
            np.float64
        )
        forward = ForwardPass(weights, batch, counts_to_offsets(bag_sizes[bag_ids]))
        for name, gradient in forward.gradients(labels[bag_ids]).items():
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.001 * (gradient**2 - exp_avg_sq[name])
            denom = np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-8
            update = (
                exp_avg[name] / (1 - 0.9**step) / denom
                + config.weight_decay * weights[name]
            )
            weights[name] -= config.learning_rate * update
    return weights


def _initialize_weights(
    num_features: int, config: TrainingConfig, rng: np.random.Generator
) -> Weights:
    def sample_weights(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    return {
        "encoder": sample_weights(num_features, config.hidden),
        "encoder_bias": np.zeros(config.hidden),
        "content": sample_weights(config.hidden, config.attention),
        "gate": sample_weights(config.hidden, config.attention),
        "relevance": sample_weights(config.attention),
        "output": np.zeros(config.hidden),
        "output_bias": np.zeros(1),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
