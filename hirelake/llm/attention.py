"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018).

Labels are per bag. Each instance is encoded as h and assigned the attention weight
softmax(w^T (tanh(V h) * sigmoid(U h))), and the bag is scored on the attention-weighted sum of h.
Bags are passed as one matrix with a row per instance, plus the bag sizes, which must be at least 1.
"""

from typing import NamedTuple

import numpy as np

from hirelake.llm.arrays import segment_offsets, segment_ids, segment_positions

_HIDDEN, _ATTENTION = 32, 16
_STEPS, _BAGS_PER_STEP = 800, 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-4


class GatedAttention(NamedTuple):
    """Weights of the gated attention model. The last row of each matrix is its bias."""

    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls, instances: np.ndarray, sizes: np.ndarray, labels: np.ndarray, seed: int = 0
    ) -> "GatedAttention":
        """Minimize log loss on 0/1 labels with Adam. With no training bags, every score is 0.5."""
        rng = np.random.default_rng(seed)
        attn_shape = (_HIDDEN, _ATTENTION)
        n_features = instances.shape[1]
        shapes = [
            (n_features, _HIDDEN),
            attn_shape,
            attn_shape,
            (_ATTENTION, 1),
            (_HIDDEN, 1),
        ]
        model = cls(
            *[rng.normal(0, n_in**-0.5, (n_in + 1, n_out)) for n_in, n_out in shapes]
        )
        model.output[:] = 0
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in model] for _ in range(2)
        )
        offsets = segment_offsets(sizes)
        for step in range(1, _STEPS + 1 if len(sizes) else 0):
            bag_ids = rng.integers(len(sizes), size=_BAGS_PER_STEP)
            batch = instances[segment_positions(sizes[bag_ids], offsets[bag_ids])]
            lr = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            grads = model.gradient(batch, sizes[bag_ids], labels[bag_ids])
            for weights, grad, m, v in zip(model, grads, first_moments, second_moments):
                grad[:-1] += _WEIGHT_DECAY * weights[:-1]
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                weights -= lr * m / (np.sqrt(v) + 1e-8)
        return model

    @property
    def is_fitted(self) -> bool:
        """Whether the model has been trained on at least one bag."""
        return bool(self.output.any())

    def predict(
        self, instances: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each instance's attention within its bag."""
        *_, attention, _, probs = self._forward(instances, sizes)
        return probs.ravel(), attention.ravel()

    def gradient(
        self, instances: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> "GatedAttention":
        """Compute the gradient of the mean log loss with respect to each weight."""
        encoded, content, gate, attention, pooled, probs = self._forward(
            instances, sizes
        )
        bag_ids = segment_ids(sizes)
        d_logits = (probs - labels[:, None]) / len(labels)
        d_pooled = (d_logits @ self.output[:-1].T)[bag_ids]
        d_scores = attention * (d_pooled * (encoded - pooled[bag_ids])).sum(
            axis=1, keepdims=True
        )
        d_gated = d_scores @ self.focus[:-1].T
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = attention * d_pooled
        d_encoded += d_content @ self.content[:-1].T + d_gate @ self.gate[:-1].T
        return GatedAttention(
            encoder=_linear_gradient(instances, d_encoded * (1 - encoded**2)),
            content=_linear_gradient(encoded, d_content),
            gate=_linear_gradient(encoded, d_gate),
            focus=_linear_gradient(content * gate, d_scores),
            output=_linear_gradient(pooled, d_logits),
        )

    def _forward(
        self, instances: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        starts = segment_offsets(sizes)[:-1]
        bag_ids = segment_ids(sizes)
        encoded = np.tanh(_linear(instances, self.encoder))
        content = np.tanh(_linear(encoded, self.content))
        gate = _sigmoid(_linear(encoded, self.gate))
        scores = _linear(content * gate, self.focus)
        attention = np.exp(scores - np.maximum.reduceat(scores, starts)[bag_ids])
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(attention * encoded, starts)
        return (
            encoded,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(_linear(pooled, self.output)),
        )


def _linear(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return inputs @ weights[:-1] + weights[-1]


def _linear_gradient(inputs: np.ndarray, d_output: np.ndarray) -> np.ndarray:
    return np.vstack([inputs.T @ d_output, d_output.sum(axis=0)])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
