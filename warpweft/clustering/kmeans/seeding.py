"""K-means initialization using parallel k-means++ (Bahmani et al., 2012).

Each of a few rounds samples a batch of candidate centroids, with probability proportional to each column's squared
distance from the existing candidates. A round is one pass over the matrix. The candidates, each weighted by the number
of columns nearest to it, then approximate the full set of columns and are clustered using their pairwise distances.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from warpweft.clustering.kmeans.geometry import ColumnSpace

CANDIDATES_PER_CLUSTER = 2

_MAX_ATTEMPTS = 4
_TRIALS_PER_CENTRE = 8


def initialize_clusters(space: ColumnSpace, k: int, n_rounds: int, seed: int) -> None:
    """Initialize ``space`` with ``k`` clusters, or one per distinct column if there are fewer than ``k``.

    Extra rounds are run while duplicate columns leave the sample with fewer than ``k`` distinct candidates.
    """
    space.forget()
    candidates, distances = [], np.zeros((0, 0))
    for round_idx in count():
        if sampled := space.draw(CANDIDATES_PER_CLUSTER * k, seed, round_idx):
            candidates += sampled
            new_distances = space.approach(candidates, len(sampled)).clip(min=0)
            distances = np.block(
                [[distances, new_distances[: -len(sampled)]], [new_distances.T]]
            )
        if not sampled or round_idx + 1 >= n_rounds:
            weights = space.followers(len(candidates))
            if not sampled or np.count_nonzero(weights) >= k:
                break

    candidate_labels = np.zeros(len(weights), np.int32)
    nonempty = np.flatnonzero(weights)
    if len(nonempty) <= k:
        candidate_labels[nonempty] = range(len(nonempty))
    else:
        pairwise = distances[np.ix_(nonempty, nonempty)]
        rng = np.random.default_rng(seed % 2**64)
        attempts = (
            cluster_by_distances(pairwise, weights[nonempty], k, rng)
            for _ in range(_MAX_ATTEMPTS)
        )
        _, candidate_labels[nonempty] = min(attempts, key=lambda attempt: attempt[0])
    space.start(candidate_labels)


def cluster_by_distances(
    distances: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means using only the pairwise squared ``distances``, and return the cost and labels."""
    labels = distances[:, _greedy_kmeans_plus_plus(distances, weights, k, rng)].argmin(
        axis=1
    )
    cost = np.inf
    while True:
        member_weights = weights[:, None] * (labels[:, None] == np.unique(labels))
        normalized_weights = member_weights / member_weights.sum(axis=0)
        # Squared distance to a centroid = mean squared distance to the cluster's points - the cluster's variance.
        mean_distances = distances @ normalized_weights
        centroid_distances = (
            mean_distances - (normalized_weights * mean_distances).sum(axis=0) / 2
        )
        if (new_cost := weights @ centroid_distances.min(axis=1)) >= cost:
            return cost, labels
        labels = centroid_distances.argmin(axis=1)
        cost = new_cost


def _greedy_kmeans_plus_plus(
    distances: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> list[int]:
    """Select centres with k-means++, keeping the lowest-cost of several trials at each step."""
    centres = [rng.choice(len(weights), p=weights / weights.sum())]
    min_distances = distances[centres[0]]
    while len(centres) < k and (cost := weights @ min_distances) > 0:
        trials = rng.choice(
            len(weights), _TRIALS_PER_CENTRE, p=weights * min_distances / cost
        )
        centres.append(
            trials[(np.minimum(distances[trials], min_distances) @ weights).argmin()]
        )
        min_distances = np.minimum(min_distances, distances[centres[-1]])
    return centres
