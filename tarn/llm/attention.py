"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018).

A bag is a contiguous range of feature matrix rows, delimited by consecutive ``offsets``. Labels
are per bag, and bags must not be empty.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tarn.llm.batches import sizes_to_offsets, offsets_to_segment_ids
from tarn.llm.fitting import Adam, sigmoid

ENCODED_WIDTH = 32
ATTENTION_WIDTH = 16
BAGS_PER_BATCH = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4
# Near-constant features are not scaled to unit variance, which would amplify their noise.
MIN_FEATURE_SCALE = 0.1


class Weights(NamedTuple):
    """The network parameters, or their gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, n_features: int, rng: np.random.Generator) -> "Weights":
        """Initialize hidden layers randomly and the output layer to zero, so all scores are 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.standard_normal(shape, np.float32) / np.float32(
                np.sqrt(shape[0])
            )

        return cls(
            encoder=init_weights(n_features, ENCODED_WIDTH),
            encoder_bias=np.zeros(ENCODED_WIDTH, np.float32),
            content=init_weights(ENCODED_WIDTH, ATTENTION_WIDTH),
            gate=init_weights(ENCODED_WIDTH, ATTENTION_WIDTH),
            attention=init_weights(ATTENTION_WIDTH),
            output=np.zeros(ENCODED_WIDTH, np.float32),
            output_bias=np.zeros(1, np.float32),
        )


class ForwardPass:
    """A forward pass that computes per-instance ``attention`` and per-bag ``scores``."""

    def __init__(
        self, weights: Weights, features: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._weights, self._features = weights, features
        starts = offsets[:-1]
        self._bags = offsets_to_segment_ids(offsets)
        self._encoded = np.tanh(features @ weights.encoder + weights.encoder_bias)
        self._content = np.tanh(self._encoded @ weights.content)
        self._gate = sigmoid(self._encoded @ weights.gate)
        logits = (self._content * self._gate) @ weights.attention
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, starts)[self._bags])
        self.attention = exp_logits / np.add.reduceat(exp_logits, starts)[self._bags]
        self._pooled = np.add.reduceat(self.attention[:, None] * self._encoded, starts)
        self.scores = sigmoid(
            (self._pooled @ weights.output + weights.output_bias).astype(float)
        )

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradients of the mean cross-entropy loss over the bags."""
        weights = self._weights
        encoded = self._encoded
        content = self._content
        gate = self._gate
        errors = ((self.scores - labels) / len(labels)).astype(encoded.dtype)
        weighted_errors = errors[self._bags] * self.attention
        grad_logits = weighted_errors * (
            (encoded - self._pooled[self._bags]) @ weights.output
        )
        grad_product = grad_logits[:, None] * weights.attention
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = weighted_errors[:, None] * weights.output
        grad_encoded += grad_content @ weights.content.T + grad_gate @ weights.gate.T
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return Weights(
            encoder=self._features.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            attention=grad_logits @ (content * gate),
            output=errors @ self._pooled,
            output_bias=errors.sum(keepdims=True),
        )


@dataclass(frozen=True)
class AttentionNetwork:
    """Fitted weights, plus the mean (``centre``) and scale (``spread``) to standardize features."""

    centre: np.ndarray
    spread: np.ndarray
    weights: Weights

    def run(self, features: np.ndarray, offsets: np.ndarray) -> ForwardPass:
        """Encode the instances, apply attention pooling and score each bag."""
        return ForwardPass(
            self.weights, (features - self.centre) / self.spread, offsets
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        n_steps: int,
        seed: int,
    ) -> "AttentionNetwork":
        """Jointly train the encoder, attention and output layers on 0/1 labels."""
        rng = np.random.default_rng(seed)
        count = max(len(features), 1)
        mean = features.sum(axis=0, dtype=float) / count
        variance = (
            np.einsum("ij,ij->j", features, features, dtype=float) / count - mean**2
        )
        scale = np.sqrt(np.maximum(variance, MIN_FEATURE_SCALE**2))
        weights = Weights.initial(features.shape[1], rng)
        network = cls(mean.astype(np.float32), scale.astype(np.float32), weights)

        optimizer = Adam(weights, LEARNING_RATE, n_steps)
        sizes = np.diff(offsets)
        for _ in range(n_steps if len(labels) else 0):
            bags = rng.integers(len(labels), size=BAGS_PER_BATCH)
            batch_offsets = sizes_to_offsets(sizes[bags])
            rows = np.arange(batch_offsets[-1]) + np.repeat(
                offsets[bags] - batch_offsets[:-1], sizes[bags]
            )
            gradients = network.run(features[rows], batch_offsets).gradients(
                labels[bags]
            )
            optimizer.step(
                [grad + WEIGHT_DECAY * w for grad, w in zip(gradients, weights)]
            )
        return network
