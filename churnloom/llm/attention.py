"""Multiple-instance classifier with gated attention pooling.

Implements the model from Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018).
Instances from multiple bags are stacked as rows of one matrix, and ``bag_sizes`` gives the row count of each bag.
"""

from typing import NamedTuple

import numpy as np

from churnloom.llm.texts import segment_positions, sizes_to_offsets


class TrainingConfig(NamedTuple):
    """Layer widths and hyperparameters for AdamW (Adam with decoupled weight decay)."""

    encoding_width: int = 32
    attention_width: int = 16
    steps: int = 1500
    bags_per_step: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 0.1
    seed: int = 0


class GatedAttention(NamedTuple):
    """Gated attention model. Each layer is a weight matrix with the bias in its last row."""

    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    head: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, training: TrainingConfig) -> "GatedAttention":
        """Initialize a model that predicts 0.5 for every bag."""
        rng = np.random.default_rng(training.seed)
        enc_dim = training.encoding_width
        attn_dim = training.attention_width
        shapes = (
            (num_features, enc_dim),
            (enc_dim, attn_dim),
            (enc_dim, attn_dim),
            (attn_dim, 1),
        )
        layers = (
            rng.normal(0, fan_in**-0.5, (fan_in + 1, fan_out))
            for fan_in, fan_out in shapes
        )
        return cls(*layers, head=np.zeros((enc_dim + 1, 1)))

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        training: TrainingConfig,
    ) -> "GatedAttention":
        """Train a model by minimizing the log loss on the bag labels. Bags must be non-empty."""
        model = cls.untrained(instances.shape[1], training)
        rng = np.random.default_rng(training.seed)
        offsets = sizes_to_offsets(bag_sizes)
        first_moments, second_moments = (
            [np.zeros_like(layer) for layer in model] for _ in range(2)
        )
        for step in range(1, training.steps + 1) if len(bag_sizes) else ():
            bag_ids = rng.integers(len(bag_sizes), size=training.bags_per_step)
            row_ids = np.repeat(
                offsets[bag_ids], bag_sizes[bag_ids]
            ) + segment_positions(bag_sizes[bag_ids])
            gradients = model.gradients(
                instances[row_ids].astype(float), bag_sizes[bag_ids], labels[bag_ids]
            )
            learning_rate = training.learning_rate * (1 - step / (training.steps + 1))
            for layer, gradient, first_moment, second_moment in zip(
                model, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
                )
                layer -= learning_rate * (update + training.weight_decay * layer)
        return model

    def encode(self, instances: np.ndarray) -> np.ndarray:
        return np.tanh(_linear_forward(self.encoder, instances))

    def attend(self, encoded: np.ndarray, bag_sizes: np.ndarray) -> np.ndarray:
        """Return the per-instance attention weights as a column vector. Weights sum to 1 within each bag."""
        content, gate = self._gated(encoded)
        logits = _linear_forward(self.relevance, content * gate)
        exp_logits = np.exp(
            logits - _reduce_per_bag(np.maximum, logits, bag_sizes).repeat(bag_sizes, 0)
        )
        return exp_logits / _reduce_per_bag(np.add, exp_logits, bag_sizes).repeat(
            bag_sizes, 0
        )

    def predict(self, encoded: np.ndarray, bag_sizes: np.ndarray) -> np.ndarray:
        """Predict each bag's probability of label 1 from the attention-weighted mean of its encoded instances."""
        pooled = _reduce_per_bag(
            np.add, self.attend(encoded, bag_sizes) * encoded, bag_sizes
        )
        return _sigmoid(_linear_forward(self.head, pooled))[:, 0]

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradient of the mean log loss with respect to each layer."""
        encoded = self.encode(instances)
        (content, gate), weights = self._gated(encoded), self.attend(encoded, bag_sizes)
        pooled = _reduce_per_bag(np.add, weights * encoded, bag_sizes)

        d_head = (_sigmoid(_linear_forward(self.head, pooled)) - labels[:, None]) / len(
            labels
        )
        d_pooled = _linear_backward(self.head, d_head).repeat(bag_sizes, 0)
        d_relevance = weights * (
            d_pooled * (encoded - pooled.repeat(bag_sizes, 0))
        ).sum(1, keepdims=True)
        d_product = _linear_backward(self.relevance, d_relevance)
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded = (
            weights * d_pooled
            + _linear_backward(self.content, d_content)
            + _linear_backward(self.gate, d_gate)
        )

        layer_inputs = (instances, encoded, encoded, content * gate, pooled)
        output_grads = (
            d_encoded * (1 - encoded**2),
            d_content,
            d_gate,
            d_relevance,
            d_head,
        )
        return [
            np.vstack([inputs.T @ grad, grad.sum(0)])
            for inputs, grad in zip(layer_inputs, output_grads)
        ]

    def _gated(self, encoded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.tanh(_linear_forward(self.content, encoded)), _sigmoid(
            _linear_forward(self.gate, encoded)
        )


def _linear_forward(layer: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return inputs @ layer[:-1] + layer[-1]


def _linear_backward(layer: np.ndarray, output_grad: np.ndarray) -> np.ndarray:
    return output_grad @ layer[:-1].T


def _reduce_per_bag(
    ufunc: np.ufunc, values: np.ndarray, bag_sizes: np.ndarray
) -> np.ndarray:
    return ufunc.reduceat(values, sizes_to_offsets(bag_sizes)[:-1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
