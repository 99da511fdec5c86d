"""Inverted file index with product quantization (IVF-PQ; Jégou, Douze and Schmid, 2011).

Each unit vector is assigned to the inverted list of its nearest coarse center. Its residual from
that center is split into subvectors, each encoded as the index of its nearest codeword.

A dense region spans many lists, and matching pairs can fall in any two of them. The number of lists
to probe is therefore chosen per vector, based on how many centers are nearby.
"""

from typing import NamedTuple

import numpy as np

_SUBSPACE_DIMENSIONS = 4
_CODEWORDS = 256
_POINTS_PER_CENTER = 32
_ITERATIONS = 8
_POINT_BATCH_SIZE = 1024
_PROBE_TRIALS = 2000

# Squared distances in the unit ball differ by at most 4, so the largest slack probes every list.
_SLACK_CANDIDATES = np.r_[0, np.geomspace(1e-3, 4, 200)]


class Quantizer(NamedTuple):
    """Coarse ``centers``, one codebook per subspace, and the parameters that control probing.

    A vector probes its ``probes`` nearest lists, plus any list whose center's squared distance is
    at most ``reach``, or within ``slack`` of the squared distance to the nearest center.

    ``crowds`` holds the unit-length centers of dense clusters of near-identical vectors.
    """

    centers: np.ndarray
    codebooks: np.ndarray
    probes: int
    crowds: np.ndarray
    reach: float
    slack: float = 0.0

    def encode(
        self, vectors: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return each vector's probe lists (nearest first), PQ codes and reconstruction error."""
        sq_dists = _squared_distances(vectors, self.centers)
        order = np.argsort(sq_dists, axis=1).astype(np.int32)
        probe_counts = (self.slack_needed(sq_dists) <= self.slack).sum(axis=1)
        probe_lists = [nearest[:count] for nearest, count in zip(order, probe_counts)]
        subvectors = _split_subspaces(vectors - self.centers[order[:, 0]])
        codes = np.stack(
            [
                _find_nearest_centers(sub, codebook)
                for sub, codebook in zip(subvectors, self.codebooks)
            ]
        )
        pq_residuals = subvectors - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        errors = np.sqrt(np.square(pq_residuals).sum(axis=(0, 2)))
        return probe_lists, np.ascontiguousarray(codes.T, np.uint8), errors

    def slack_needed(self, sq_dists: np.ndarray) -> np.ndarray:
        """Return the minimum slack to probe each list, given squared distances to the centers."""
        cutoff = np.partition(sq_dists, self.probes - 1, axis=1)[:, [self.probes - 1]]
        is_probed = sq_dists <= np.maximum(cutoff, self.reach)
        return np.where(is_probed, 0, sq_dists - sq_dists.min(axis=1, keepdims=True))

    def distances(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Return the squared distance from each encoded list member to each unquantized query."""
        sq_dists = np.zeros((len(codes), len(queries)), np.float32)
        subvectors = _split_subspaces(queries - self.centers[list_id])
        for sub, codebook, subspace_codes in zip(subvectors, self.codebooks, codes.T):
            lookup_table = _squared_distances(codebook, sub)
            sq_dists += lookup_table.take(subspace_codes, axis=0)
        return sq_dists


def padded_size(dimensions: int) -> int:
    """Return the vector length after zero-padding to a whole number of subspaces."""
    return -(-dimensions // _SUBSPACE_DIMENSIONS) * _SUBSPACE_DIMENSIONS


def sample_size(n_vectors: int) -> int:
    """Return the training sample size needed for an index of ``n_vectors`` vectors."""
    return _POINTS_PER_CENTER * max(int(np.sqrt(n_vectors)), _CODEWORDS) + _PROBE_TRIALS


def assign_dense_clusters(
    vectors: np.ndarray, dense_centers: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return each unit vector's nearest dense cluster within half the threshold angle, or -1.

    By the triangle inequality, every pair of vectors in the same cluster satisfies ``min_cosine``.
    """
    thresholds = np.full(len(vectors), np.sqrt((1 + min_cosine) / 2) + 1e-9)
    return np.column_stack([thresholds, vectors @ dense_centers.T]).argmax(axis=1) - 1


def fit_quantizer(
    sample: np.ndarray, n_vectors: int, min_cosine: float, recall: float
) -> Quantizer:
    """Fit a quantizer on a shuffled sample from a dataset of ``n_vectors`` unit vectors."""
    n_lists = max(1, min(int(np.sqrt(n_vectors)), len(sample) // _POINTS_PER_CENTER))
    # Tune probing on held-out points, since most indexed vectors are not used to fit the centers.
    n_holdout = min(_PROBE_TRIALS, len(sample) // 4)
    centers = _fit_k_means(sample[n_holdout:], n_lists)
    subsample = sample[: _CODEWORDS * _POINTS_PER_CENTER]
    subvectors = _split_subspaces(
        subsample - centers[_find_nearest_centers(subsample, centers)]
    )
    codebooks = np.stack([_fit_k_means(sub, _CODEWORDS) for sub in subvectors])
    queries = sample[: max(n_holdout, 1)]
    n_probes = _tune_probe_count(queries, centers, min_cosine, recall)
    dense_centers = _find_dense_clusters(subsample, centers, min_cosine)
    quantizer = Quantizer(
        centers, codebooks, n_probes, dense_centers, reach=2 - 2 * min_cosine
    )
    return quantizer._replace(
        slack=_tune_slack(quantizer, sample, len(queries), min_cosine, recall)
    )


def _find_dense_clusters(
    points: np.ndarray, centers: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Greedily select the normalized centers that have enough nearby unassigned points."""
    dense_centers = np.zeros((0, points.shape[1]))
    for center in centers[centers.any(axis=1)].astype(float):
        direction = center[None] / np.linalg.norm(center)
        is_member = assign_dense_clusters(points, direction, min_cosine) == 0
        if is_member.sum() >= _POINTS_PER_CENTER:
            dense_centers = np.vstack([dense_centers, direction])
            points = points[~is_member]
    return dense_centers


def _tune_probe_count(
    points: np.ndarray, centers: np.ndarray, min_cosine: float, recall: float
) -> int:
    """Return the minimum probe count that achieves ``recall`` on worst-case pairs.

    Worst-case pairs lie exactly at the similarity threshold. One is generated around each point in
    a random direction. A pair is found if either vector probes the other's list.
    """
    offsets = np.random.default_rng(0).normal(size=points.shape)
    offsets -= (offsets * points).sum(axis=1, keepdims=True) * points
    offsets *= np.sqrt((1 - min_cosine) / 2) / np.linalg.norm(
        offsets, axis=1, keepdims=True
    )
    midpoints = np.sqrt((1 + min_cosine) / 2) * points
    dists_a = _squared_distances(midpoints + offsets, centers)
    dists_b = _squared_distances(midpoints - offsets, centers)

    def count_probes(query_dists: np.ndarray, member_dists: np.ndarray) -> np.ndarray:
        cutoff = np.take_along_axis(
            query_dists, member_dists.argmin(axis=1, keepdims=True), axis=1
        )
        return (query_dists <= cutoff).sum(axis=1)

    required_probes = np.minimum(
        count_probes(dists_a, dists_b), count_probes(dists_b, dists_a)
    )
    return int(np.quantile(required_probes, recall, method="higher"))


def _tune_slack(
    quantizer: Quantizer,
    sample: np.ndarray,
    n_queries: int,
    min_cosine: float,
    recall: float,
) -> float:
    """Return the minimum slack that achieves ``recall`` for the first ``n_queries`` sample points.

    Recall is measured on their true matches, both over all pairs (micro average) and per query with
    matches (macro average), so that one large group cannot mask misses elsewhere. Pairs within a
    dense cluster are always found and are excluded.
    """

    def assign_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sq_dists = _squared_distances(points, quantizer.centers)
        slack_bins = np.searchsorted(
            _SLACK_CANDIDATES[:-1], quantizer.slack_needed(sq_dists)
        )
        return (
            sq_dists.argmin(axis=1),
            slack_bins,
            assign_dense_clusters(points, quantizer.crowds, min_cosine),
        )

    query_lists, query_bins, query_clusters = assign_points(sample[:n_queries])
    pair_counts = np.zeros((n_queries, len(_SLACK_CANDIDATES)), np.int64)
    for start in range(0, len(sample), _POINT_BATCH_SIZE):
        batch = sample[start : start + _POINT_BATCH_SIZE]
        batch_lists, batch_bins, batch_clusters = assign_points(batch)
        i, j = np.nonzero(sample[:n_queries] @ batch.T >= min_cosine)
        needs_probing = (query_clusters[i] < 0) | (
            query_clusters[i] != batch_clusters[j]
        )
        is_eligible = needs_probing & (i != start + j)
        pair_bins = np.minimum(
            query_bins[i, batch_lists[j]], batch_bins[j, query_lists[i]]
        )
        np.add.at(pair_counts, (i[is_eligible], pair_bins[is_eligible]), 1)
    if not pair_counts.any():
        return 0.0
    hits = pair_counts[pair_counts.any(axis=1)].cumsum(axis=1)
    recalls = np.minimum(
        hits.sum(axis=0) / pair_counts.sum(), (hits / hits[:, -1:]).mean(axis=0)
    )
    return float(_SLACK_CANDIDATES[np.argmax(recalls >= recall)])


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    """Split vectors into one matrix of subvectors per subspace."""
    shape = len(vectors), vectors.shape[1] // _SUBSPACE_DIMENSIONS, _SUBSPACE_DIMENSIONS
    return np.ascontiguousarray(vectors.reshape(shape).transpose(1, 0, 2), np.float32)


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    sq_dists = points @ (-2 * others.T)
    sq_dists += np.square(points).sum(axis=1)[:, None]
    sq_dists += np.square(others).sum(axis=1)
    return sq_dists


def _find_nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_POINT_BATCH_SIZE, len(points), _POINT_BATCH_SIZE))
    return np.concatenate(
        [_squared_distances(batch, centers).argmin(axis=1) for batch in batches]
    )


def _fit_k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    points = points.astype(np.float32)
    centers = points[:n_clusters].copy()
    for _ in range(_ITERATIONS):
        labels = _find_nearest_centers(points, centers)
        sizes = np.bincount(labels, minlength=len(centers))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, column, len(centers)) for column in points.T]
        )
        centers = np.where(sizes > 0, sums / np.maximum(sizes, 1), centers).astype(
            np.float32
        )
    return centers
