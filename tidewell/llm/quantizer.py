"""Product quantisation (Jégou, Douze and Schmid, 2011) for a two-level index of unit vectors.

The coarse level is an inverted multi-index (Babenko and Lempitsky, 2012): ``k`` centroids for each half of a vector
define ``k * k`` inverted lists. Lists can therefore stay short at any scale, with codebooks small enough to broadcast.
The fine level encodes the residual from the list's centroid, using one byte per subspace of a few dimensions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 8
_ROWS_PER_CENTROID = 32
_TRIAL_PAIRS = 2048


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class Quantizer:
    """Product quantiser with codebooks indexed by (subspace, code, dimension). Vectors are zero-padded to fit."""

    codebooks: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_subspaces: int,
        n_centroids: int,
        rng: np.random.Generator,
    ) -> "Quantizer":
        """Run k-means in each subspace."""
        n_centroids = min(n_centroids, len(sample))
        sample = rng.permutation(sample)[: max(n_centroids, 256) * _ROWS_PER_CENTROID]
        subspaces = _split_subspaces(
            sample, n_subspaces, math.ceil(sample.shape[1] / n_subspaces)
        )
        quantizer = cls(subspaces[:, :n_centroids].copy())
        for _ in range(_KMEANS_ITERATIONS):
            for codebook, subvectors, assignments in zip(
                quantizer.codebooks, subspaces, quantizer.encode(sample).T
            ):
                sizes = np.bincount(assignments, minlength=n_centroids)
                sums = np.stack(
                    [
                        np.bincount(assignments, values, n_centroids)
                        for values in subvectors.T
                    ],
                    axis=1,
                )
                codebook[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        return quantizer

    def tables(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each subspace's table of squared distances from centroids (rows) to vectors (columns)."""
        for codebook, subvectors in zip(
            self.codebooks,
            _split_subspaces(vectors, len(self.codebooks), self.codebooks.shape[2]),
        ):
            table = (-2 * codebook) @ subvectors.T
            table += np.square(codebook).sum(axis=1, keepdims=True)
            table += np.square(subvectors).sum(axis=1)
            yield table

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the nearest centroid for each vector (rows) in each subspace (columns)."""
        return np.stack(
            [table.argmin(axis=0) for table in self.tables(vectors)], axis=1
        )

    def decode(self, codes: np.ndarray, dimensions: int) -> np.ndarray:
        """Reconstruct approximate vectors from their codes."""
        return np.hstack(
            [codebook[subcodes] for codebook, subcodes in zip(self.codebooks, codes.T)]
        )[:, :dimensions]

    def distances(self, codes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Look up asymmetric squared distances from encoded vectors (rows) to exact queries (columns)."""
        total = np.zeros((len(codes), len(queries)), np.float32)
        for table, subcodes in zip(self.tables(queries), codes.T):
            total += table[subcodes]
        return total


@dataclass(frozen=True)
class Index:
    """Coarse and fine codebooks, and the number of inverted lists to probe per query."""

    coarse: np.ndarray
    fine: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        lists: int,
        code_width: int,
        threshold: float,
        recall: float,
    ) -> "Index":
        """Fit about ``lists`` inverted lists and tune the probe count to reach ``recall`` at the cosine ``threshold``.

        Recall is measured on synthetic pairs, made by rotating sample vectors towards others by the threshold angle.
        """
        rng = np.random.default_rng(0)
        coarse = Quantizer.fit(sample, 2, math.ceil(math.sqrt(lists)), rng).codebooks
        index = cls(coarse, coarse, 1)
        residuals = index.residuals(sample, index.nearest_lists(sample)[:, 0])
        fine = Quantizer.fit(
            residuals, math.ceil(sample.shape[1] / code_width), 256, rng
        ).codebooks

        vectors, targets = (
            sample[rng.integers(len(sample), size=_TRIAL_PAIRS)] for _ in range(2)
        )
        orthogonal = targets - vectors * (vectors * targets).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9
        )
        rotated = threshold * vectors + math.sqrt(1 - threshold**2) * orthogonal
        index = cls(coarse, fine, 1)
        while True:
            vector_lists = index.nearest_lists(vectors)
            rotated_lists = index.nearest_lists(rotated)
            if (
                (vector_lists == rotated_lists[:, :1])
                | (rotated_lists == vector_lists[:, :1])
            ).any(axis=1).mean() >= recall:
                return index
            index = cls(
                coarse, fine, min(math.ceil(1.25 * index.probes), coarse.shape[1] ** 2)
            )

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return the inverted lists to probe for each vector, nearest first. The vector is assigned to the first."""
        return np.vstack(
            [
                self._nearest_lists(vectors[start : start + 1024])
                for start in range(0, len(vectors), 1024)
            ]
        )

    def residuals(self, vectors: np.ndarray, lists: np.ndarray) -> np.ndarray:
        """Subtract the centroid of the given inverted list from each vector."""
        codes = np.stack(np.divmod(lists, self.coarse.shape[1]), axis=1)
        return vectors - Quantizer(self.coarse).decode(codes, vectors.shape[1])

    def _nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        tables = [table.T for table in Quantizer(self.coarse).tables(vectors)]
        ranked_codes = [
            np.argsort(table, axis=1, kind="stable")[:, : self.probes]
            for table in tables
        ]
        # The pair of the i-th and j-th nearest centroids has rank at least i * j, so skip pairs with i * j > probes.
        ranks = np.arange(1, ranked_codes[0].shape[1] + 1)
        candidates = np.nonzero(ranks[:, None] * ranks <= self.probes)
        first_codes, second_codes = (
            codes[:, idx] for codes, idx in zip(ranked_codes, candidates)
        )
        distances = np.take_along_axis(tables[0], first_codes, 1) + np.take_along_axis(
            tables[1], second_codes, 1
        )
        nearest = np.argsort(distances, axis=1, kind="stable")[:, : self.probes]
        return np.take_along_axis(
            first_codes * self.coarse.shape[1] + second_codes, nearest, 1
        )


def _split_subspaces(
    vectors: np.ndarray, n_subspaces: int, subspace_dim: int
) -> np.ndarray:
    padded = np.pad(
        vectors.astype(np.float32),
        ((0, 0), (0, n_subspaces * subspace_dim - vectors.shape[1])),
    )
    return np.ascontiguousarray(
        padded.reshape(len(vectors), n_subspaces, subspace_dim).swapaxes(0, 1)
    )
