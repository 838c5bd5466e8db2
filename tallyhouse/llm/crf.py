"""A linear-chain conditional random field with two labels, 0 and 1."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_STEPS = 200
GRADIENT_TOLERANCE = 1e-5


@dataclass(frozen=True)
class ChainCrf:
    """Scores labels ``y`` for features ``x`` as the sum of ``y[t] * weights @ x[t] + transitions[y[t - 1], y[t]]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Decode each sequence ``features[offsets[i]:offsets[i + 1]]`` to boolean labels. Ties resolve to label 1."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        # With two labels, only the score margin of the best path ending in 1 over the best ending in 0 is needed.
        margins = (features @ self.weights).tolist()
        labels = [False] * len(features)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            for t in range(start + 1, end):
                margins[t] += max(trans_01, margins[t - 1] + trans_11) - max(
                    trans_00, margins[t - 1] + trans_10
                )
            threshold = 0.0
            for t in reversed(range(start, end)):
                labels[t] = margins[t] >= threshold
                threshold = trans_01 - trans_11 if labels[t] else trans_00 - trans_10
        return np.array(labels, bool)

    def fitted(
        self, features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
    ) -> "ChainCrf":
        """Return the MAP estimate for equal-length sequences, using a Gaussian prior centered on this model.

        ``features`` has shape (sequence, position, feature) and ``labels`` has shape (sequence, position).
        Empty input returns this model unchanged.
        """
        if not labels.size:
            return self
        prior = np.append(self.weights, self.transitions)

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = _from_vector(parameters).negative_log_likelihood(
                features, labels
            )
            delta = parameters - prior
            return (loss + penalty * delta @ delta / 2) / labels.size, (
                gradient + penalty * delta
            ) / labels.size

        return _from_vector(_minimize(objective, prior))

    def negative_log_likelihood(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the loss and its gradient with respect to weights and transitions, using forward-backward."""
        scores = features @ self.weights
        emissions = np.stack([np.zeros_like(scores), scores], axis=-1)
        edge_scores = self.transitions + emissions[:, 1:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for t in range(edge_scores.shape[1]):
            incoming = forward[:, t, :, None] + edge_scores[:, t]
            outgoing = edge_scores[:, -1 - t] + backward[:, -1 - t, None, :]
            forward[:, t + 1] = np.logaddexp(incoming[:, 0], incoming[:, 1])
            backward[:, -2 - t] = np.logaddexp(outgoing[..., 0], outgoing[..., 1])
        log_partition = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])

        forward -= log_partition[:, None, None]
        marginals = np.exp(forward + backward)[..., 1]
        expected_trans = np.exp(
            forward[:, :-1, :, None] + edge_scores + backward[:, 1:, None, :]
        ).sum(axis=(0, 1))
        observed_trans = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        loss = (
            log_partition.sum()
            - (scores * labels).sum()
            - observed_trans @ self.transitions.ravel()
        )
        return loss, np.append(
            np.tensordot(marginals - labels, features),
            expected_trans.ravel() - observed_trans,
        )


def _from_vector(parameters: np.ndarray) -> ChainCrf:
    return ChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Run BFGS with backtracking line search on a strictly convex objective that returns its value and gradient."""
    identity = np.eye(len(x))
    inverse_hessian, (value, gradient) = identity, objective(x)
    for _ in range(MAX_STEPS):
        if np.abs(gradient).max() < GRADIENT_TOLERANCE:
            break
        step = -inverse_hessian @ gradient
        while (trial := objective(x + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        if (curvature := gradient_delta @ step) <= 0:
            break
        projection = identity - np.outer(step, gradient_delta) / curvature
        inverse_hessian = (
            projection @ inverse_hessian @ projection.T
            + np.outer(step, step) / curvature
        )
        x, (value, gradient) = x + step, trial
    return x
