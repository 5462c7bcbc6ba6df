"""Permutation-based indexing: rank each vector's nearest pivots and compare vectors by overlap.

Based on Amato and Savino, "Approximate Similarity Search in Metric Spaces Using Inverted Files"
(2008), and Tellez, Chávez and Navarro, "Succinct Nearest Neighbor Search" (2011).

Pivots are seeded random unit vectors rather than samples from the data. The probability of missing
a pair therefore depends only on its angle, and a large cluster of near duplicates cannot
contribute pivots that separate its own members.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from registrum.llm.vectors import squared_norms

# Minimum pivots a candidate pair must share in the indexed prefixes and in the full permutations.
SHARED_IN_HEAD, SHARED_IN_ALL = 3, 12
MAX_PIVOTS = 1 << 15

# Shorter vectors are zero-padded, which preserves their angles and keeps the pivots spread out.
_MIN_DIMENSIONS = 64
_SCORES_PER_BATCH = 1 << 18
# Number of simulated pairs that each of the two overlap conditions is allowed to miss.
_TRIAL_MISSES = 4


@dataclass(frozen=True)
class PivotScheme:
    """A scheme that ranks the nearest `length` of `pivots` pivots and indexes the first `head`."""

    pivots: int
    head: int
    length: int
    seed: int

    def permutations(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's nearest pivots, closest first. Vectors must be non-zero."""
        dimensions = vectors.shape[1]
        pivots = _random_unit_vectors(
            self.seed, self.pivots, max(dimensions, _MIN_DIMENSIONS)
        )
        results = []
        for batch in np.array_split(
            vectors, 1 + len(vectors) * self.pivots // _SCORES_PER_BATCH
        ):
            neg_cosines = (
                -_l2_normalise(batch).astype(np.float32) @ pivots[:, :dimensions].T
            )
            nearest = np.argpartition(neg_cosines, self.length - 1, axis=1)[
                :, : self.length
            ]
            order = np.take_along_axis(neg_cosines, nearest, axis=1).argsort(axis=1)
            results.append(np.take_along_axis(nearest, order, axis=1).astype(np.int16))
        return np.concatenate(results)

    def candidates(
        self,
        left: np.ndarray,
        right: np.ndarray,
        pair_mask: np.ndarray,
        last_pivots: np.ndarray,
        depth: int,
    ) -> np.ndarray:
        """Filter `pair_mask` to pairs that share enough pivots and belong to this posting list.

        A posting list is keyed by `depth` pivots; `last_pivots` holds the last one for each left
        row. A pair appears in the list for every combination of pivots it shares, so to avoid
        duplicates it is assigned only to the list keyed by the smallest shared pivots.
        """
        pair_mask = pair_mask & (count_shared_values(left, right) >= SHARED_IN_ALL)
        rows = pair_mask.any(axis=1)
        columns = pair_mask.any(axis=0)
        heads = left[rows, : self.head], right[columns, : self.head]
        up_to_last = np.where(heads[0] <= last_pivots[rows, None], heads[0], -1)
        is_assigned = count_shared_values(up_to_last, heads[1]) == depth
        pair_mask[np.ix_(rows, columns)] &= is_assigned & (
            count_shared_values(*heads) >= SHARED_IN_HEAD
        )
        return pair_mask


@lru_cache(maxsize=8)
def scheme_for(
    threshold: float, pivots: int, miss_rate: float, seed: int
) -> PivotScheme:
    """Find the shortest permutations that miss at most `miss_rate` of the pairs at `threshold`.

    The false negative rate is estimated on random pairs with exactly that cosine similarity, and
    is lower for more similar pairs.
    """
    if not (
        0 < threshold < 1
        and 0 < miss_rate < 1
        and SHARED_IN_ALL <= pivots <= MAX_PIVOTS
    ):
        raise ValueError(
            f"expected a threshold and a miss rate in (0, 1), and {SHARED_IN_ALL} to {MAX_PIVOTS}"
            " pivots"
        )
    trials = math.ceil(2 * _TRIAL_MISSES / miss_rate)
    rng = np.random.default_rng([seed, 1])
    full_scheme = PivotScheme(pivots, pivots, pivots, seed)
    required_lengths = []
    for batch in np.array_split(
        np.arange(trials), 1 + trials * pivots // _SCORES_PER_BATCH
    ):
        left, noise = (
            _l2_normalise(rng.standard_normal((len(batch), _MIN_DIMENSIONS)))
            for _ in "ab"
        )
        orthogonal = _l2_normalise(
            noise - left * (left * noise).sum(axis=1, keepdims=True)
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
        ranks = np.empty((2, len(batch), pivots), np.int32)
        for side_ranks, vectors in zip(ranks, (left, right)):
            np.put_along_axis(
                side_ranks,
                full_scheme.permutations(vectors),
                np.arange(pivots) + 1,
                axis=1,
            )
        # A pivot is shared once both permutations are long enough to include it.
        required_lengths.append(
            np.sort(ranks.max(axis=0))[:, [SHARED_IN_HEAD - 1, SHARED_IN_ALL - 1]]
        )
    head, length = np.sort(np.concatenate(required_lengths), axis=0)[
        -1 - _TRIAL_MISSES
    ].tolist()
    return PivotScheme(pivots, head, length, seed)


def count_shared_values(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes between the rows of `left` and `right`."""
    common = np.intersect1d(left, right)
    columns = np.full(MAX_PIVOTS + 1, len(common), np.int32)
    columns[common] = np.arange(len(common))

    def build_incidence_matrix(rows: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(rows), len(common) + 1), np.float32)
        np.put_along_axis(matrix, columns[rows], 1, axis=1)
        return matrix[:, :-1]

    return build_incidence_matrix(left) @ build_incidence_matrix(right).T


@lru_cache(maxsize=8)
def _random_unit_vectors(seed: int, count: int, dimensions: int) -> np.ndarray:
    samples = np.random.default_rng([seed, 2]).standard_normal((count, dimensions))
    return _l2_normalise(samples).astype(np.float32)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(squared_norms(vectors))[:, None]
