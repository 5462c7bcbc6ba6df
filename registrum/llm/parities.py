"""Parity bitmaps for filtering out dissimilar sets with no false negatives.

Each set element flips one bit. Shared elements cancel out, so the Hamming distance between two
bitmaps is a lower bound on the size of the sets' symmetric difference, and is nearly tight when
that difference is small. Based on Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set
Similarity Joins with Bitwise Operations" (2020).
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

_BITS_PER_MEMBER = 4
_WORD_BITS = 64
_PAIRS_PER_BATCH = 1 << 15


def bitmap(hashes: np.ndarray) -> bytes:
    """Build the parity bitmap of a set of hashes.

    The size is a power of two, so it can be XOR-folded to match any smaller bitmap.
    """
    num_bits = max(1 << (_BITS_PER_MEMBER * len(hashes)).bit_length(), _WORD_BITS)
    flip_counts = np.bincount(
        (hashes & np.uint64(num_bits - 1)).astype(np.intp), minlength=num_bits
    )
    return np.packbits(flip_counts & 1).tobytes()


def min_symmetric_difference(left: bytes, right: bytes) -> int:
    """Return a lower bound on the symmetric difference size of two sets, given their bitmaps."""
    size = min(len(left), len(right))
    return int(
        np.bitwise_count(_fold_bitmap(left, size) ^ _fold_bitmap(right, size)).sum()
    )


def max_symmetric_difference(
    combined_size: int | np.ndarray, bound: Fraction
) -> int | np.ndarray:
    """Return the largest symmetric difference size that allows a Jaccard similarity of `bound`."""
    p, q = bound.numerator, bound.denominator
    return combined_size * (q - p) // (q + p)


def find_candidate_pairs(
    bitmaps: Sequence[bytes],
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    pair_mask: np.ndarray,
    bound: Fraction,
) -> np.ndarray:
    """Find the (`left`, `right`) pairs in `pair_mask` whose similarity may reach `bound`.

    Returns the indices of both sets, sorted by left index and then by ascending Hamming distance.
    """
    max_diff = max_symmetric_difference(sizes[left, None] + sizes[right], bound)
    pair_mask = pair_mask & (abs(sizes[left, None] - sizes[right]) <= max_diff)
    lengths = np.array([len(bitmap) for bitmap in bitmaps], np.int32)
    min_lengths = np.minimum(lengths[left, None], lengths[right])
    candidates = [np.empty((3, 0), np.int64)]
    for size in np.unique(lengths):
        size_mask = pair_mask & (min_lengths == size)
        rows = np.flatnonzero(size_mask.any(axis=1))
        columns = np.flatnonzero(size_mask.any(axis=0))
        if len(rows):
            sides = left[rows], right[columns]
            folded = (
                np.array([_fold_bitmap(bitmaps[i], size) for i in side])
                for side in sides
            )
            distances = _hamming_distances(*folded)
            block_idx = np.ix_(rows, columns)
            i, j = np.nonzero(size_mask[block_idx] & (distances <= max_diff[block_idx]))
            candidates.append([sides[0][i], sides[1][j], distances[i, j]])
    left_idx, right_idx, distances = np.concatenate(candidates, axis=1)
    return np.stack([left_idx, right_idx])[:, np.lexsort([distances, left_idx])]


def _fold_bitmap(bitmap: bytes, size: int) -> np.ndarray:
    words = np.frombuffer(bitmap, np.uint64)
    return np.bitwise_xor.reduce(words.reshape(len(bitmap) // size, -1))


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Hamming distances between the rows of `left` and `right`."""
    distances = np.zeros((len(left), len(right)), np.int32)
    right_by_word = np.ascontiguousarray(right.T)
    step = max(_PAIRS_PER_BATCH // len(right), 1)
    for start in range(0, len(left), step):
        for left_words, right_words in zip(left[start : start + step].T, right_by_word):
            distances[start : start + step] += np.bitwise_count(
                left_words[:, None] ^ right_words
            )
    return distances
