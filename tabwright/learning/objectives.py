"""Loss functions and the evaluation metrics reported alongside them."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class MetricAccumulator(NamedTuple):
    """Metric sums over rows. These are additive across disjoint rows, so tasks only need to return the sums."""

    rows: float
    weight: float
    loss: float
    score: float
    error: float

    @property
    def mean_loss(self) -> float:
        return float(self.loss / self.weight)

    @classmethod
    def zeros(cls, *shape: int) -> np.ndarray:
        """Return an array of zero-initialised accumulators."""
        return np.zeros((*shape, len(cls._fields)))


class Objective:
    """Base class for per-row losses that are averaged with sample weights."""

    outputs = 1
    score_name = "rmse"

    def losses(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def slopes(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of each row's loss with respect to its outputs."""
        raise NotImplementedError

    def weights(self, labels: np.ndarray) -> np.ndarray:
        return np.ones(len(labels))

    def errors(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the signed errors, prediction minus label. Their mean measures prediction bias."""
        return outputs[:, 0] - labels

    def score_terms(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return (outputs[:, 0] - labels) ** 2

    def score(self, metrics: MetricAccumulator) -> float:
        return float(np.sqrt(metrics.score / metrics.rows))

    def tally(
        self, outputs: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None
    ) -> MetricAccumulator:
        weights = self.weights(labels) if weights is None else weights
        loss = weights @ self.losses(outputs, labels)
        score = self.score_terms(outputs, labels).sum()
        return MetricAccumulator(
            len(labels), weights.sum(), loss, score, self.errors(outputs, labels).sum()
        )


@dataclass(frozen=True)
class CrossEntropy(Objective):
    """Class-weighted softmax cross-entropy over the classes 0, 1, ...; scored by accuracy."""

    class_weights: tuple[float, ...] = (1.0, 1.0)
    score_name = "accuracy"

    @property
    def outputs(self) -> int:
        return len(self.class_weights)

    def losses(self, outputs, labels):
        shifted = outputs - outputs.max(axis=1, keepdims=True)
        return (
            np.log(np.exp(shifted).sum(axis=1))
            - shifted[np.arange(len(labels)), labels.astype(np.intp)]
        )

    def slopes(self, outputs, labels):
        probs = np.exp(outputs - np.maximum.reduce(outputs, axis=1, keepdims=True))
        probs /= np.add.reduce(probs, axis=1, keepdims=True)
        probs[np.arange(len(labels)), labels.astype(np.intp)] -= 1
        return probs

    def weights(self, labels):
        return np.asarray(self.class_weights)[labels.astype(np.intp)]

    def errors(self, outputs, labels):
        return outputs.argmax(axis=1) - labels

    def score_terms(self, outputs, labels):
        return outputs.argmax(axis=1) == labels

    def score(self, metrics):
        return float(metrics.score / metrics.rows)


@dataclass(frozen=True)
class SquaredError(Objective):
    """Squared error on positive labels, such as prices; scored by RMSE on the log scale."""

    score_name = "log_rmse"

    def losses(self, outputs, labels):
        return (outputs[:, 0] - labels) ** 2

    def slopes(self, outputs, labels):
        # Clip to this bound, or the optimiser's squared gradients would overflow and corrupt every weight.
        bound = 2.0 ** (10 * outputs.itemsize)
        return 2 * np.minimum(np.maximum(outputs - labels[:, None], -bound), bound)

    def score_terms(self, outputs, labels):
        return (np.log(np.maximum(outputs[:, 0], 1)) - np.log(labels)) ** 2


@dataclass(frozen=True)
class Huber(Objective):
    """Huber loss, quadratic up to ``delta`` and linear beyond it so outliers cannot dominate; scored by RMSE."""

    delta: float = 1.0

    def losses(self, outputs, labels):
        abs_error = np.abs(outputs[:, 0] - labels)
        clipped_error = np.minimum(abs_error, self.delta)
        return clipped_error * (abs_error - clipped_error / 2)

    def slopes(self, outputs, labels):
        return np.clip(outputs - labels[:, None], -self.delta, self.delta)
