"""A gated-attention network for multiple instance learning (Ilse et al., 2018).

Labels exist only at the bag level. The network encodes each instance and classifies the
attention-weighted mean of the encodings, so it learns which instances determine the label.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from returnscope.llm.arrays import offsets_of, parent_indices, concat_ranges

# Floor the scale so features that are near-constant in training do not blow up at inference.
MIN_SCALE = 0.05


class Bags(NamedTuple):
    """Non-empty bags of instances, stored as one ``features`` row per instance and bag offsets."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        """Return the bags at the given indices."""
        sizes = np.diff(self.offsets)[indices]
        return Bags(
            self.features[concat_ranges(self.offsets[indices], sizes)],
            offsets_of(sizes),
        )


@dataclass(frozen=True)
class Training:
    """Training hyperparameters: layer sizes and AdamW settings."""

    n_hidden: int = 32
    n_attention: int = 16
    n_steps: int = 600
    batch_bags: int = 64
    learning_rate: float = 0.005
    weight_decay: float = 0.3
    seed: int = 42


@dataclass(frozen=True)
class GatedAttention:
    """A gated-attention model with its feature scaling parameters and named weights."""

    center: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def predict(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's positive-class probability and each instance's attention weight."""
        activations = self._layers(bags)
        return activations["chance"], activations["attention"]

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each weight array."""
        weights = self.weights
        activations = self._layers(bags)
        bag_indices = parent_indices(np.diff(bags.offsets))
        hidden, value, gate, attention = map(
            activations.get, ("hidden", "value", "gate", "attention")
        )
        grad_logit = (activations["chance"] - labels) / len(labels)
        grad_hidden = np.outer(grad_logit[bag_indices] * attention, weights["output"])
        grad_energy = (grad_hidden * (hidden - activations["pooled"][bag_indices])).sum(
            axis=1
        )
        grad_product = np.outer(grad_energy, weights["energy"])
        grad_value = grad_product * gate * (1 - value**2)
        grad_gate = grad_product * value * gate * (1 - gate)
        grad_hidden += grad_value @ weights["value"].T + grad_gate @ weights["gate"].T
        grad_hidden *= 1 - hidden**2
        return {
            "encoder": activations["inputs"].T @ grad_hidden,
            "encoder_bias": grad_hidden.sum(axis=0),
            "value": hidden.T @ grad_value,
            "gate": hidden.T @ grad_gate,
            "energy": grad_energy @ (value * gate),
            "output": grad_logit @ activations["pooled"],
            "output_bias": grad_logit.sum(keepdims=True),
        }

    def _layers(self, bags: Bags) -> dict[str, np.ndarray]:
        weights = self.weights
        starts = bags.offsets[:-1]
        bag_indices = parent_indices(np.diff(bags.offsets))
        inputs = (bags.features - self.center) / self.scale
        hidden = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        value = np.tanh(hidden @ weights["value"])
        gate = _sigmoid(hidden @ weights["gate"])
        energy = (value * gate) @ weights["energy"]
        attention = np.exp(energy - np.maximum.reduceat(energy, starts)[bag_indices])
        attention /= np.add.reduceat(attention, starts)[bag_indices]
        pooled = np.add.reduceat(attention[:, np.newaxis] * hidden, starts)
        return {
            "inputs": inputs,
            "hidden": hidden,
            "value": value,
            "gate": gate,
            "attention": attention,
            "pooled": pooled,
            "chance": _sigmoid(pooled @ weights["output"] + weights["output_bias"]),
        }


def fit(
    bags: Bags, labels: np.ndarray, config: Training = Training()
) -> GatedAttention:
    """Fit a network. If a class is missing, it predicts the smoothed label mean (0.5 if empty)."""
    rng = np.random.default_rng(config.seed)
    n_features = bags.features.shape[1]

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3 / np.sqrt(shape[0]), shape)

    weights = {
        "encoder": init_weights(n_features, config.n_hidden),
        "encoder_bias": np.zeros(config.n_hidden),
        "value": init_weights(config.n_hidden, config.n_attention),
        "gate": init_weights(config.n_hidden, config.n_attention),
        "energy": init_weights(config.n_attention),
        "output": np.zeros(config.n_hidden),
        "output_bias": np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
    }
    if not 0 < labels.sum() < len(labels):
        return GatedAttention(np.zeros(n_features), np.ones(n_features), weights)

    center = bags.features.mean(axis=0, dtype=float)
    network = GatedAttention(
        center, np.maximum(bags.features.std(axis=0), MIN_SCALE), weights
    )
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, config.n_steps + 1):
        batch_indices = rng.integers(len(labels), size=config.batch_bags)
        learning_rate = config.learning_rate * (1 - (step - 1) / config.n_steps)
        for name, gradient in network.gradients(
            bags.take(batch_indices), labels[batch_indices]
        ).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
            update = first_moments[name] / (1 - 0.9**step) / denominator
            weights[name] -= learning_rate * (
                update + config.weight_decay * weights[name]
            )
    return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
