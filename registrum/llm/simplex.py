"""N-simplex projection for low-dimensional lower and upper bounds on distances.

The pivots span a base simplex. A point's distances to the pivots determine an apex above that base,
made up of its coordinates within the base and its altitude. The distance between two apexes is a
lower bound on the distance between the original points. Reflecting one apex across the base gives
an upper bound. Based on Connor, Vadicamo and Rabitti, "High-Dimensional Simplexes for Supermetric
Search" (2017).
"""

import numpy as np

from registrum.llm.vectors import squared_distances, squared_norms

# An altitude is the square root of a difference, so it has about half the precision of a double.
# Widen the bounds by this fraction of the squared distances from the first pivot so that rounding
# errors never prune a tie.
_MARGIN = 1e-6
# Edge length in grid steps per dimension, long enough to keep rounded edges nearly orthogonal.
_EDGE_PER_DIMENSION = 16
_BOUNDS_PER_BATCH = 1 << 18
_COMPONENTS_PER_BATCH = 1 << 16


class Simplex:
    """Base simplex spanned by integer `pivots`, which must be affinely independent."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots
        sq_dists = squared_distances(pivots, pivots)
        self._edges = sq_dists[0, 1:]
        vertices = np.linalg.cholesky(self._products(sq_dists[1:]))
        self._to_coordinates = np.linalg.inv(vertices).T

    @classmethod
    def through(cls, sample: np.ndarray, pivots: int) -> "Simplex":
        """Fit the base to the sample's mean and principal axes to keep altitudes low."""
        mean = sample.sum(axis=0) // max(len(sample), 1)
        axes = np.linalg.svd((sample - mean).astype(np.float64), full_matrices=False)[2]
        edges = np.rint(axes[: pivots - 1] * _EDGE_PER_DIMENSION * len(mean)).astype(
            np.int64
        )
        return cls(np.vstack([mean, mean + edges]))

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Compute each point's base coordinates and altitude from its distances to the pivots."""
        sq_dists = squared_distances(points, self.pivots)
        coordinates = self._products(sq_dists) @ self._to_coordinates
        altitudes = np.sqrt(np.maximum(sq_dists[:, 0] - squared_norms(coordinates), 0))
        return np.column_stack([coordinates, altitudes])

    def _products(self, sq_dists: np.ndarray) -> np.ndarray:
        """Compute dot products with the edges from the first pivot, using the law of cosines."""
        return (sq_dists[:, :1] - sq_dists[:, 1:] + self._edges) / 2


def distance_bounds(
    apexes: np.ndarray, other_apexes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the pairwise squared distances of the original points."""
    sq_norm_sums = squared_norms(apexes)[:, None] + squared_norms(other_apexes)
    lower = sq_norm_sums - 2 * apexes @ other_apexes.T
    upper = lower + 4 * apexes[:, -1:] * other_apexes[:, -1]
    return lower - _MARGIN * sq_norm_sums, upper + _MARGIN * sq_norm_sums


def nearest_candidate_mask(apexes: np.ndarray, other_apexes: np.ndarray) -> np.ndarray:
    """Return a mask of each point's nearest-neighbour candidates, including ties."""
    lower, upper = distance_bounds(apexes, other_apexes)
    return lower <= upper.min(axis=1, keepdims=True)


class Centroids:
    """Nearest-centroid index over integer `points`, using their `simplex` projections."""

    def __init__(self, points: np.ndarray, simplex: Simplex):
        self.points = points
        self.simplex = simplex
        self._apexes = simplex.apexes(points)

    def nearest(self, points: np.ndarray, apexes: np.ndarray) -> np.ndarray:
        """Return the index of each point's exact nearest centroid; ties go to the lowest index."""
        batch_size = max(_BOUNDS_PER_BATCH // len(self.points), 1)
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(points), batch_size)
        )
        return np.concatenate(
            [self._nearest(points[batch], apexes[batch]) for batch in batches]
        )

    def _nearest(self, points: np.ndarray, apexes: np.ndarray) -> np.ndarray:
        """Assign one batch, computing exact distances only where multiple candidates remain."""
        mask = nearest_candidate_mask(apexes, self._apexes)
        sq_dists = np.where(mask, 0, np.iinfo(np.int64).max)
        point_idx, centroid_idx = np.nonzero(
            mask & (mask.sum(axis=1, keepdims=True) > 1)
        )
        step = max(_COMPONENTS_PER_BATCH // points.shape[1], 1)
        for start in range(0, len(centroid_idx), step):
            rows = point_idx[start : start + step]
            columns = centroid_idx[start : start + step]
            sq_dists[rows, columns] = squared_norms(points[rows] - self.points[columns])
        return sq_dists.argmin(axis=1)
