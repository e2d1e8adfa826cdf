"""Inverted file index with product-quantized residuals (IVF-PQ).

Based on Jégou, Douze and Schmid, "Product quantization for nearest neighbor search" (2011).
"""

from dataclasses import dataclass

import numpy as np

CODES_PER_SUBSPACE = 256
SUBSPACE_WIDTH = 4

_LLOYD_ITERATIONS = 6
_POINTS_PER_CODE = 32
_POINTS_PER_BATCH = 1024
# Lists are assigned in single precision, so a point may lie just beyond a hyperplane that bounds its own list.
_HYPERPLANE_TOLERANCE = 1e-4


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_norms = (centroids**2).sum(axis=1) / 2
    batches = np.split(points, range(_POINTS_PER_BATCH, len(points), _POINTS_PER_BATCH))
    return np.concatenate(
        [(half_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit up to ``num_clusters`` distinct centroids. Assumes the points are in random order."""
    centroids = np.unique(points[:num_clusters], axis=0)
    for _ in range(_LLOYD_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(assignments)
        sums = np.stack(
            [np.bincount(assignments, column) for column in points.T], axis=1
        )
        centroids = (sums[sizes > 0] / sizes[sizes > 0, None]).astype(np.float32)
    return centroids


def _split_into_subspaces(points: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        points.reshape(len(points), -1, SUBSPACE_WIDTH).swapaxes(0, 1)
    )


@dataclass(frozen=True)
class Quantizer:
    """IVF-PQ quantizer with one centroid per inverted list (``centres``) and one residual codebook per subspace.

    Points are single-precision row vectors whose dimension is a multiple of ``SUBSPACE_WIDTH``.
    """

    centres: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> "Quantizer":
        centroids = _k_means(sample, lists)
        sample = sample[: _POINTS_PER_CODE * CODES_PER_SUBSPACE]
        residuals = sample - centroids[_find_nearest_centroids(sample, centroids)]
        return cls(
            centroids,
            [
                _k_means(subvectors[::-1], CODES_PER_SUBSPACE)
                for subvectors in _split_into_subspaces(residuals)
            ],
        )

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's list id, PQ codes and reconstruction error."""
        list_ids = _find_nearest_centroids(points, self.centres)
        residuals = points - self.centres[list_ids]
        codes = [
            _find_nearest_centroids(subvectors, codebook)
            for subvectors, codebook in zip(
                _split_into_subspaces(residuals), self.codebooks
            )
        ]
        decoded = np.hstack(
            [codebook[code] for code, codebook in zip(codes, self.codebooks)]
        )
        return (
            list_ids,
            np.stack(codes, axis=1).astype(np.uint8),
            np.linalg.norm(residuals - decoded, axis=1),
        )

    def probes(
        self, points: np.ndarray, list_ids: np.ndarray, radius: float
    ) -> np.ndarray:
        """For each point, flag the lists whose bisecting hyperplane with the point's own list is within ``radius``."""
        # Single precision would round the distance between two close centroids to zero.
        points = points.astype(float)
        centroids = self.centres.astype(float)
        distances = _squared_distances(points, centroids)
        excess = distances - distances[np.arange(len(points)), list_ids, None]
        unique_ids, inverse = np.unique(list_ids, return_inverse=True)
        centroid_distances = np.sqrt(
            np.maximum(_squared_distances(centroids[unique_ids], centroids), 0)
        )[inverse]
        return excess <= 2 * radius * centroid_distances + _HYPERPLANE_TOLERANCE

    def shortlist(
        self,
        points: np.ndarray,
        query_indices: np.ndarray,
        member_indices: np.ndarray,
        list_id: int,
        codes: np.ndarray,
        radius: float,
    ) -> np.ndarray:
        """Return the queries that may be within ``radius`` of an encoded list member. Indices are rows of ``points``.

        The distance over the first half of the subspaces, minus their quantization error, lower-bounds the true distance.
        """
        prefix_codebooks = self.codebooks[: (len(self.codebooks) + 1) // 2]
        prefix_dim = SUBSPACE_WIDTH * len(prefix_codebooks)
        decoded = (
            np.hstack(
                [codebook[code] for codebook, code in zip(prefix_codebooks, codes.T)]
            )
            + self.centres[list_id, :prefix_dim]
        )
        max_distances = radius + np.linalg.norm(
            points[member_indices, :prefix_dim] - decoded, axis=1
        )
        thresholds = ((decoded**2).sum(axis=1) - max_distances**2)[:, None] / 2

        def filter_candidates(batch: np.ndarray) -> np.ndarray:
            prefixes = points[batch, :prefix_dim]
            margins = decoded @ prefixes.T
            margins -= thresholds
            return batch[
                margins.max(axis=0) >= np.einsum("ij,ij->i", prefixes, prefixes) / 2
            ]

        batches = np.split(
            query_indices,
            range(_POINTS_PER_BATCH, len(query_indices), _POINTS_PER_BATCH),
        )
        return np.concatenate([filter_candidates(batch) for batch in batches])

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute the asymmetric distance from each raw query to each encoded point in a list, using lookup tables."""
        squared = np.zeros((len(codes), len(queries)), dtype=np.float32)
        for subvectors, codebook, code in zip(
            _split_into_subspaces(queries - self.centres[list_id]),
            self.codebooks,
            codes.T,
        ):
            unique_codes, inverse = np.unique(code, return_inverse=True)
            squared += _squared_distances(codebook[unique_codes], subvectors)[inverse]
        return np.sqrt(np.maximum(squared, 0)).T
