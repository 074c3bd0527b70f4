"""Find dense clusters of near-duplicate vectors, whose members match without pairwise comparison.

Two vectors within half the threshold angle of a centre are within the threshold angle of each other. Any cluster large
enough to slow down a similarity search will appear in a sample, so centres are chosen from one. The centres affect only
the number of comparisons, not which vectors are linked.
"""

import math

import numpy as np

NO_CLUSTER = -1

_MIN_CLUSTER_SAMPLES = 4
_BATCH_SIZE = 256


def find_cluster_centres(
    sample: np.ndarray, threshold: float, min_fraction: float
) -> np.ndarray:
    """Return the centres of clusters that contain more than ``min_fraction`` of a sample of unit vectors."""
    size_cutoff = max(_MIN_CLUSTER_SAMPLES, min_fraction * len(sample))
    centres = []
    # With this many candidates, each qualifying cluster is represented with high probability.
    candidates = sample[: math.ceil(10 * len(sample) / size_cutoff)]
    unassigned = sample
    for batch in (
        candidates[start : start + _BATCH_SIZE]
        for start in range(0, len(candidates), _BATCH_SIZE)
    ):
        for vector in batch[
            _is_close(batch, unassigned, threshold).sum(axis=1) > size_cutoff
        ]:
            close = _is_close(unassigned, vector, threshold)
            if close.sum() > size_cutoff:
                centres.append(
                    unassigned[close].sum(axis=0)
                    / np.linalg.norm(unassigned[close].sum(axis=0))
                )
                unassigned = unassigned[
                    ~close & ~_is_close(unassigned, centres[-1], threshold)
                ]
    return np.reshape(centres, (len(centres), sample.shape[1]))


def assign_clusters(
    vectors: np.ndarray, centres: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the index of the first cluster containing each unit vector, or ``NO_CLUSTER``."""
    cluster_ids = np.full(len(vectors), NO_CLUSTER)
    for start in reversed(range(0, len(centres), _BATCH_SIZE)):
        close = _is_close(vectors, centres[start : start + _BATCH_SIZE], threshold)
        cluster_ids = np.where(
            close.any(axis=1), start + close.argmax(axis=1), cluster_ids
        )
    return cluster_ids


def _is_close(vectors: np.ndarray, others: np.ndarray, threshold: float) -> np.ndarray:
    """Check which vector pairs are within half the cosine threshold's angle, with a safety margin for rounding."""
    return vectors @ others.T >= math.sqrt((1 + threshold) / 2) + 1e-9
