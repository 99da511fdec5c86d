"""A log-bilinear language model trained by noise-contrastive estimation (Mnih and Teh, 2012).

The predicted vector is the position-weighted sum of the context embeddings. A symbol's score is
the dot product of that vector with its target embedding, plus its log unigram probability. Training
only discriminates observed symbols from unigram noise, so it needs no normalisation.

Scoring normalises exactly with a two-level hierarchical softmax: over symbol classes, then within
the observed symbol's class. Symbol ids are ordered by descending frequency, and each class is a
contiguous id range. Classes have equal sums of square-root frequencies, which minimises the
expected cost of the second level.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from storefront.llm.batches import lengths_to_offsets, concat_ranges
from storefront.llm.optimize import sigmoid

_SCORING_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ModelConfig:
    """Model and training hyperparameters; ``class_size`` is the mean symbol count per class."""

    symbols: int = 8192
    class_size: int = 128
    context: int = 3
    dimensions: int = 16
    noise_samples: int = 16
    batch_size: int = 2048
    learning_rate: float = 0.15


class BilinearModel:
    """A log-bilinear model initialised from symbol counts, with all weights in a single matrix."""

    def __init__(self, counts: np.ndarray, config: ModelConfig):
        self.shape = config
        self._unigram = (counts + 0.5) / (counts + 0.5).sum()
        sqrt_probs = np.sqrt(self._unigram)
        cumulative_share = (sqrt_probs.cumsum() - sqrt_probs) / sqrt_probs.sum()
        bins = np.floor(cumulative_share * len(counts) / config.class_size)
        _, class_starts, self._class_of = np.unique(bins, return_index=True, return_inverse=True)
        self._members = [slice(*bounds) for bounds in pairwise([*class_starts, len(counts)])]
        self._class_unigram = np.add.reduceat(self._unigram, class_starts)

        # The first rows are the context embeddings, followed by the start-of-text padding.
        self._padding = len(counts)
        ends = np.cumsum([len(counts) + 1, config.context, len(counts), len(class_starts)]).tolist()
        self._positions, self._targets, self._classes = (slice(*rows) for rows in pairwise(ends))
        shape = ends[-1], config.dimensions
        self.weights = np.random.default_rng(0).normal(0, 0.1, shape).astype(np.float32)
        self.weights[self._positions] = 1 / np.sqrt(config.context)
        # Zero the target embeddings so that the model starts as the unigram model.
        self.weights[self._targets] = self.weights[self._classes] = 0

    def train(self, symbols: np.ndarray, lengths: np.ndarray, grad_sq_sums: np.ndarray) -> None:
        """Run one Adagrad epoch, accumulating squared gradients in ``grad_sq_sums`` in place."""
        rng = np.random.default_rng(len(symbols))
        contexts, order = self._contexts(symbols, lengths), rng.permutation(len(symbols))
        batches = np.array_split(order, -(-len(order) // self.shape.batch_size))
        noise_shape = len(batches), self.shape.noise_samples
        noise = rng.choice(len(self._unigram), noise_shape, p=self._unigram)
        for batch, batch_noise in zip(batches, noise):
            sparse_grad = self._gradient(contexts.take(batch, axis=1), symbols[batch], batch_noise)
            rows, gradient = _sum_by_row(*sparse_grad)
            grad_sq_sums[rows] = accumulated = grad_sq_sums.take(rows, axis=0) + gradient * gradient
            step = self.shape.learning_rate * gradient / np.sqrt(accumulated)
            self.weights[rows] = self.weights.take(rows, axis=0) + step

    def log_probabilities(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each symbol given its preceding context."""
        class_ids = self._class_of.astype(np.uint16).take(symbols)
        order = np.argsort(class_ids, kind="stable")
        contexts = self._contexts(symbols, lengths)
        bounds = pairwise(lengths_to_offsets(np.bincount(class_ids)))
        class_params = self.weights[self._classes], self._class_unigram
        log_probs = np.empty(len(symbols))
        for class_id, (id_range, (class_start, class_end)) in enumerate(zip(self._members, bounds)):
            symbol_params = self.weights[self._targets][id_range], self._unigram[id_range]
            for start in range(class_start, class_end, _SCORING_BATCH_SIZE):
                batch = order[start : min(start + _SCORING_BATCH_SIZE, class_end)]
                predicted = self._predict(self.weights.take(contexts.take(batch, axis=1), axis=0))
                in_class = _log_softmax(predicted, *symbol_params, symbols[batch] - id_range.start)
                log_probs[batch] = _log_softmax(predicted, *class_params, class_id) + in_class
        return log_probs

    def _contexts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the context symbols, one row per lag, padded at the start of each text."""
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        lags = range(1, self.shape.context + 1)
        return np.stack([np.where(positions < n, self._padding, np.roll(symbols, n)) for n in lags])

    def _predict(self, context_vectors: np.ndarray) -> np.ndarray:
        return np.einsum("cnd,cd->nd", context_vectors, self.weights[self._positions])

    def _gradient(
        self, contexts: np.ndarray, symbols: np.ndarray, noise: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the gradient of the NCE log likelihood for symbols and their classes.

        The result is sparse: weight row indices, which may repeat, and a gradient term for each.
        """
        context_vectors = self.weights.take(contexts, axis=0)
        predicted = self._predict(context_vectors)
        predicted_grad = np.zeros_like(predicted)
        log_noise_count = np.float32(np.log(len(noise)))
        rows, grads = [], []
        class_ids = self._class_of.take(symbols), self._class_of.take(noise)
        for table, sample_ids in ((self._targets, (symbols, noise)), (self._classes, class_ids)):
            rows += (table.start + ids for ids in sample_ids)
            positives, negatives = (self.weights.take(indices, axis=0) for indices in rows[-2:])
            pos_err = sigmoid(log_noise_count - np.einsum("nd,nd->n", predicted, positives))[:, None]
            neg_err = sigmoid(predicted @ negatives.T - log_noise_count)
            predicted_grad += pos_err * positives - neg_err @ negatives
            grads += pos_err * predicted, -(neg_err.T @ predicted)
        rows += np.r_[self._positions], *contexts
        grads.append(np.einsum("cnd,nd->cd", context_vectors, predicted_grad))
        grads += (predicted_grad * weight for weight in self.weights[self._positions])
        return np.concatenate(rows), np.concatenate(grads)


def _sum_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique row indices and the sum of ``values`` for each."""
    is_used = np.bincount(rows) > 0
    unique_rows, inverse = np.flatnonzero(is_used), is_used.cumsum()[rows] - 1
    sums = np.zeros((len(unique_rows), values.shape[1]), np.float32)
    flat_indices = np.arange(sums.size).reshape(sums.shape).take(inverse, axis=0)
    # The np.add.at fast path needs 1-D arrays and NumPy's built-in dtype, not an unpickled copy.
    np.add.at(sums.ravel(), flat_indices.ravel(), values.ravel().view(np.float32))
    return unique_rows, sums


def _log_softmax(
    predicted: np.ndarray, targets: np.ndarray, priors: np.ndarray, labels: np.ndarray | int
) -> np.ndarray:
    """Return the log probability of the target indexed by ``labels`` for each prediction."""
    scores = targets @ predicted.T
    scores -= scores.max(axis=0)
    label_scores = scores[labels, np.arange(len(predicted))] + np.log(priors[labels])
    return label_scores - np.log(priors.astype(np.float32) @ np.exp(scores, out=scores))
