"""An inverted-file index with product-quantised residuals (IVF-PQ; Jégou, Douze and Schmid, 2011) for unit vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 4
CODEWORDS = 256
KMEANS_ITERATIONS = 6
CODEBOOK_ROWS = 4096
# Tolerance for rounding errors in single-precision lookup tables.
LOOKUP_TABLE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Quantiser:
    """Coarse ``centroids`` that define the inverted lists, and one residual codebook per subspace."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, seed: int = 0) -> Quantiser:
        rng = np.random.default_rng(seed)
        centroids = _kmeans(sample, lists, rng)
        rows = sample[:CODEBOOK_ROWS]
        residuals = _split_subspaces(
            rows - centroids[_centroid_scores(rows, centroids).argmax(axis=1)]
        )
        return cls(
            centroids,
            np.stack([_kmeans(part, CODEWORDS, rng) for part in residuals]).astype(
                np.float32
            ),
        )

    def nearest_lists(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the ``k`` nearest inverted lists for each vector, starting with the one it is assigned to."""
        return np.argsort(
            -_centroid_scores(vectors, self.centroids), axis=1, kind="stable"
        )[:, :k].astype(np.int32)

    def encode(
        self, vectors: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ code (one byte per subspace) and its reconstruction error."""
        residuals = _split_subspaces(vectors - self.centroids[lists])
        codes = np.stack(
            [
                _centroid_scores(part, book).argmax(axis=1)
                for part, book in zip(residuals, self.codebooks)
            ]
        )
        error_vectors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return codes.T.astype(np.uint8), np.sqrt((error_vectors**2).sum(axis=(0, 2)))

    def may_be_within(
        self,
        radius: float,
        queries: np.ndarray,
        list_id: int,
        codes: np.ndarray,
        errors: np.ndarray,
    ) -> np.ndarray:
        """Return whether each encoded vector in one inverted list may lie within ``radius`` of each query.

        The query-to-code distance is summed from one lookup table per subspace. It differs from the true distance by
        at most the code's reconstruction error, so there are no false negatives.
        """
        residuals = (queries - self.centroids[list_id]).astype(np.float32)
        squared_distances = np.tile((residuals**2).sum(axis=1), (len(codes), 1))
        for subvectors, codebook, subspace_codes in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            lookup_table = (-2 * codebook) @ subvectors.T
            lookup_table += (codebook**2).sum(axis=1, keepdims=True)
            squared_distances += lookup_table[subspace_codes]
        return (
            squared_distances
            <= (radius + errors[:, None]) ** 2 + LOOKUP_TABLE_TOLERANCE
        )

    def sufficient_probes(
        self, sample: np.ndarray, cosine: float, recall: float, seed: int = 0
    ) -> int:
        """Estimate how many lists a query must probe to reach ``recall`` for neighbours at similarity ``cosine``.

        Neighbours exactly at the threshold are the hardest to find. One is synthesised for each sample vector by
        rotating it in a direction in which the sample itself varies.
        """
        rng = np.random.default_rng(seed)
        tangents = (
            rng.permutation(sample)
            - rng.permutation(sample)
            + 1e-6 * rng.standard_normal(sample.shape)
        )
        tangents = normalize_rows(
            tangents - sample * (tangents * sample).sum(axis=1, keepdims=True)
        )
        list_ids = _centroid_scores(
            cosine * sample + np.sqrt(1 - cosine**2) * tangents, self.centroids
        ).argmax(axis=1)
        scores = _centroid_scores(sample, self.centroids)
        ranks = (scores >= np.take_along_axis(scores, list_ids[:, None], axis=1)).sum(
            axis=1
        )
        return int(np.quantile(ranks, recall, method="higher"))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Dividing by the largest component first keeps the squares from overflowing."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(vectors), -1, SUBSPACE_WIDTH).swapaxes(0, 1)


def _centroid_scores(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score each row against each centroid. A higher score means a smaller Euclidean distance."""
    scores = rows.astype(np.float32) @ centroids.astype(np.float32).T
    scores -= (centroids**2).sum(axis=1) / 2
    return scores


def _kmeans(
    rows: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ seeding, which places few centroids in dense clusters of near-duplicates."""
    squared_norms = (rows**2).sum(axis=1)
    squared_distances = np.full(len(rows), 16.0)
    centroids = np.empty((min(num_clusters, len(rows)), rows.shape[1]))
    for centroid in centroids:
        cumulative_weights = np.cumsum(squared_distances)
        centroid[:] = rows[
            np.searchsorted(cumulative_weights, rng.random() * cumulative_weights[-1])
        ]
        squared_distances = np.clip(
            squared_norms - 2 * (rows @ centroid) + centroid @ centroid,
            0,
            squared_distances,
        )
    for _ in range(KMEANS_ITERATIONS):
        assignments = _centroid_scores(rows, centroids).argmax(axis=1)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, rows)
        centroids = np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids
