"""Inverted file index with product-quantised residuals (IVF-PQ) for unit vectors.

See Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search" (2011).
"""

from __future__ import annotations

import numpy as np

_CODEWORDS = 256
_SUBSPACE_DIMENSIONS = 8
_CODEBOOK_SAMPLE_SIZE = 8192
_LLOYD_STEPS = 6
_TRIALS = 4096
_ROWS_PER_STEP = 512
# Allow for rounding error in float32 squared distances.
_TOLERANCE = 1e-4


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = left @ (-2 * right.T)
    distances += (left**2).sum(axis=1)[:, None]
    distances += (right**2).sum(axis=1)
    return distances


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centroids, with the closest in the first column."""
    nearest = np.empty((len(points), k), np.int32)
    for offset in range(0, len(points), _ROWS_PER_STEP):
        distances = _squared_distances(
            points[offset : offset + _ROWS_PER_STEP].astype("f4"), centroids
        )
        ranked = (
            distances.argmin(axis=1)[:, None]
            if k == 1
            else distances.argpartition([0, k - 1], axis=1)
        )
        nearest[offset : offset + _ROWS_PER_STEP] = ranked[:, :k]
    return nearest


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, initialised from the first ``k`` points. The input must be shuffled."""
    centroids = points[:k].astype("f4")
    for _ in range(_LLOYD_STEPS):
        assignments = _nearest_centroids(points, centroids)[:, 0]
        sizes = np.bincount(assignments, minlength=len(centroids))
        totals = np.column_stack(
            [np.bincount(assignments, values, len(centroids)) for values in points.T]
        )
        centroids[sizes > 0] = totals[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _rotated_pairs(
    vectors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sample vectors and pair each with a randomly rotated copy at cosine similarity ``threshold``."""
    rng = np.random.default_rng(0)
    sampled = vectors[rng.integers(len(vectors), size=_TRIALS)]
    directions = rng.normal(size=sampled.shape)
    directions = unit_vectors(
        directions - (directions * sampled).sum(axis=1, keepdims=True) * sampled
    )
    return sampled, threshold * sampled + np.sqrt(1 - threshold**2) * directions


def _farthest_linked_pairs(
    sample: np.ndarray, rows: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each vector in ``rows`` with its least similar match in the sample, dropping unmatched vectors."""
    neighbours = np.empty(len(rows), np.int64)
    for offset in range(0, len(rows), _ROWS_PER_STEP):
        batch_rows = rows[offset : offset + _ROWS_PER_STEP]
        cosines = sample[batch_rows] @ sample.T
        cosines[cosines < threshold] = np.inf
        cosines[np.arange(len(batch_rows)), batch_rows] = np.inf
        neighbours[offset : offset + _ROWS_PER_STEP] = np.where(
            cosines.min(axis=1) < np.inf, cosines.argmin(axis=1), -1
        )
    return sample[rows[neighbours >= 0]], sample[neighbours[neighbours >= 0]]


class Quantiser:
    """IVF-PQ quantiser, fitted on a shuffled sample, for finding pairs with cosine similarity >= ``threshold``.

    A dense cluster is split into many low-variance inverted lists with matches across all of them, so no fixed probe
    count is sufficient. These lists are marked ``exhaustive``: every matching pair with a vector in one is found. For
    the remaining pairs, ``probes`` is tuned to reach ``recall`` on the least similar matches. If ``recall`` is 1, all
    lists are exhaustive.
    """

    def __init__(
        self, sample: np.ndarray, num_lists: int, threshold: float, recall: float
    ) -> None:
        # Centroids are biased towards their training vectors, so tune the probe count on a holdout set.
        holdout_size = len(sample) // 4
        self.centres = _k_means(sample[holdout_size:], num_lists)
        codebook_sample = sample[-_CODEBOOK_SAMPLE_SIZE:]
        residuals = (
            codebook_sample
            - self.centres[_nearest_centroids(codebook_sample, self.centres)[:, 0]]
        )
        subspace_starts = range(0, sample.shape[1], _SUBSPACE_DIMENSIONS)
        self.subspaces = [
            slice(start, start + _SUBSPACE_DIMENSIONS) for start in subspace_starts
        ]
        self.codebooks = [
            _k_means(residuals[:, subspace], _CODEWORDS) for subspace in self.subspaces
        ]
        self.longest_link = np.sqrt(2 - 2 * threshold)
        # For unit vectors, the mean squared distance to their centroid is 1 - ||centroid||^2.
        is_low_variance = (
            1 - (self.centres**2).sum(axis=1) <= self.longest_link**2 + _TOLERANCE
        )
        self.exhaustive = is_low_variance | (recall == 1)
        self.probes = self._sufficient_probes(
            sample, holdout_size + 1, threshold, recall
        )

    def _sufficient_probes(
        self, sample: np.ndarray, holdout_size: int, threshold: float, recall: float
    ) -> int:
        """Return the probe count that reaches ``recall`` on both random rotations and real matches of the holdout."""
        if sample.shape[1] == 1:
            return len(self.centres)
        non_exhaustive = np.flatnonzero(
            ~self.exhaustive[
                _nearest_centroids(sample[:holdout_size], self.centres)[:, 0]
            ]
        )
        trials = _rotated_pairs(
            sample[:holdout_size], threshold
        ), _farthest_linked_pairs(sample, non_exhaustive, threshold)
        return max(
            self._probes_to_find(left, right, recall)
            for left, right in trials
            if len(left)
        )

    def _probes_to_find(
        self, left: np.ndarray, right: np.ndarray, recall: float
    ) -> int:
        """Return the probe count needed to reach ``recall``. A pair is found if either side probes the other's list."""
        probe_counts = []
        for offset in range(0, len(left), _ROWS_PER_STEP):
            batch = slice(offset, offset + _ROWS_PER_STEP)
            left_dists, right_dists = (
                _squared_distances(side[batch].astype("f4"), self.centres)
                for side in (left, right)
            )
            ranks = [
                (
                    query_dists
                    <= np.take_along_axis(
                        query_dists, target_dists.argmin(axis=1)[:, None], axis=1
                    )
                ).sum(axis=1)
                for query_dists, target_dists in (
                    (left_dists, right_dists),
                    (right_dists, left_dists),
                )
            ]
            probe_counts.append(np.minimum(*ranks))
        return int(np.quantile(np.concatenate(probe_counts), recall, method="higher"))

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's lists to probe (its assigned list first), PQ code and reconstruction error."""
        probes = _nearest_centroids(vectors, self.centres, self.probes)
        residuals = vectors - self.centres[probes[:, 0]]
        codes = np.empty((len(vectors), len(self.subspaces)), np.uint8)
        for code, subspace, codebook in zip(
            codes.T, self.subspaces, self.codebooks, strict=True
        ):
            code[:] = _nearest_centroids(residuals[:, subspace], codebook)[:, 0]
            residuals[:, subspace] -= codebook[code]
        return probes, codes, np.linalg.norm(residuals, axis=1)

    def further_probes(
        self, vectors: np.ndarray, nearest: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probes that exhaustive lists require beyond ``nearest``, as flat list ids and per-vector counts.

        A matching pair in two different lists straddles the hyperplane bisecting their centroids, so one of its vectors
        is within half the maximum match distance of it. That vector probes the other list, regardless of its spread.
        """
        extra_probes, counts = [], []
        for offset in range(0, len(vectors), _ROWS_PER_STEP):
            probed = nearest[offset : offset + _ROWS_PER_STEP]
            assignments = probed[:, :1]
            distances = _squared_distances(
                vectors[offset : offset + _ROWS_PER_STEP].astype("f4"), self.centres
            )
            centroid_dists = np.sqrt(
                _squared_distances(self.centres[assignments[:, 0]], self.centres)
                + _TOLERANCE
            )
            plane_dists = (
                distances
                - np.take_along_axis(distances, assignments, axis=1)
                - _TOLERANCE
            ) / (2 * centroid_dists)
            needs_probe = (plane_dists <= self.longest_link / 2) & (
                self.exhaustive | self.exhaustive[assignments]
            )
            np.put_along_axis(needs_probe, probed, False, axis=1)
            extra_probes.append(np.nonzero(needs_probe)[1].astype(np.int32))
            counts.append(needs_probe.sum(axis=1))
        return np.concatenate(extra_probes), np.concatenate(counts)

    def squared_distances(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric squared distances from a list's codes to the queries, summing one lookup per subspace."""
        residuals = (queries - self.centres[list_id]).astype("f4")
        distances = np.zeros((len(codes), len(queries)), "f4")
        for code, subspace, codebook in zip(
            codes.T, self.subspaces, self.codebooks, strict=True
        ):
            distances += _squared_distances(codebook, residuals[:, subspace])[code]
        return distances
