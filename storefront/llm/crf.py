"""A linear-chain conditional random field with binary labels, 0 and 1.

Sequences are concatenated, and the transition into each sequence's first position is ignored.
Forward and backward messages are prefix products of 2-by-2 matrices, computed with a parallel scan,
so a text of a million lines needs twenty NumPy passes and no per-line loop.
"""

from typing import NamedTuple

import numpy as np

from storefront.llm.optimize import minimize

# A label is effectively certain beyond these log-odds; clip so the other's weight cannot underflow.
_MAX_EMISSION_SCORE = 200.0


class Posterior(NamedTuple):
    """The joint probabilities of the previous and current label at each position."""

    pairs: np.ndarray
    log_partition: float

    @property
    def marginals(self) -> np.ndarray:
        """The probability of label 1 at each position."""
        return np.minimum(self.pairs[:, 0, 1] + self.pairs[:, 1, 1], 1.0)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> Posterior:
    """Compute the label posterior from emission scores for label 1 and transition scores."""
    if not len(emissions):
        return Posterior(np.zeros((0, 2, 2)), 0.0)
    clipped = np.clip(emissions, -_MAX_EMISSION_SCORE, _MAX_EMISSION_SCORE)
    unary = np.exp(np.minimum(np.column_stack([-clipped, clipped]), 0))
    potentials = (
        np.where(is_start[:, None, None], 1.0, np.exp(transitions)) * unary[:, None, :]
    )

    # The first potential matrix has identical rows, so every prefix product does too.
    forward = np.vstack([[0.5, 0.5], _prefix_products(potentials)[:-1, 0] * 2])
    suffixes = _prefix_products(potentials[::-1].transpose(0, 2, 1))[:-1][::-1]
    backward = np.vstack([suffixes[:, 0] + suffixes[:, 1], [1.0, 1.0]])
    joint = forward[:, :, None] * potentials
    log_partition = (
        np.log(np.einsum("nij->n", joint)).sum() + np.maximum(emissions, 0).sum()
    )
    return Posterior(_normalize(joint * backward[:, None, :]), log_partition)


def _normalize(matrices: np.ndarray) -> np.ndarray:
    return matrices / np.einsum("nij->n", matrices)[:, None, None]


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Return the cumulative matrix products, each normalised to sum to 1."""
    products = _normalize(matrices)
    if len(matrices) > 1:
        products[1::2] = _prefix_products(products[:-1:2] @ products[1::2])
        products[2::2] = _normalize(products[1:-1:2] @ products[2::2])
    return products


def fit(
    features: np.ndarray, labels: np.ndarray, is_start: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transition scores by L2-regularised maximum likelihood."""
    has_previous = ~is_start
    label_pairs = (2 * np.roll(labels, 1) + labels)[has_previous]
    observed = np.concatenate(
        [labels @ features, np.bincount(label_pairs, minlength=4)]
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = features @ weights[:-4]
        transitions = weights[-4:].reshape(2, 2)
        posterior = forward_backward(emissions, transitions, is_start)
        transition_counts = has_previous @ posterior.pairs.reshape(-1, 4)
        expected = np.concatenate([posterior.marginals @ features, transition_counts])
        loss = (
            posterior.log_partition
            - weights @ observed
            + l2_penalty / 2 * weights @ weights
        )
        return loss, expected - observed + l2_penalty * weights

    weights = minimize(objective, len(observed))
    return weights[:-4], weights[-4:].reshape(2, 2)
