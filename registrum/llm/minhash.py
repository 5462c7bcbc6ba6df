"""Word shingling and one-permutation MinHash signatures with optimal densification.

Based on Li, Owen and Zhang, "One Permutation Hashing" (2012), and Shrivastava, "Optimal
Densification for Fast and Accurate Minwise Hashing" (2017).
"""

import math
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from registrum.llm.arrays import GOLDEN_RATIO_64, changes, mix64

_EMPTY_BIN = np.iinfo(np.uint64).max


def words_of(content: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return content.lower().split()


def shingle_set(words: Sequence[bytes], width: int) -> set[tuple[bytes, ...]]:
    """Return the set of shingles of `width` consecutive words.

    Input shorter than `width` produces a single shingle, and empty input produces none.
    """
    return set(zip(*(words[i:] for i in range(min(width, len(words))))))


def shingle_hashes(words: Sequence[bytes], width: int) -> np.ndarray:
    """Return the 64-bit hashes of the distinct shingles, in ascending order."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = word_hashes
    for offset in range(1, min(width, len(words))):
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[offset:]
    hashes = np.sort(mix64(hashes))
    return hashes[changes(hashes)]


def bands_needed(
    threshold: float, rows_per_band: int, false_negative_rate: float
) -> int:
    """Return the LSH band count that keeps misses at `threshold` within `false_negative_rate`."""
    if threshold >= 1:
        return 1
    return math.ceil(
        math.log(false_negative_rate) / math.log1p(-(threshold**rows_per_band))
    )


def compute_signatures(hash_sets: Sequence[np.ndarray], num_bins: int) -> np.ndarray:
    """Compute one MinHash signature row of length `num_bins` for each set of hashes.

    Each hash is assigned to one bin, and each bin keeps its minimum. An empty bin is densified by
    copying the first non-empty bin in its own probe sequence, which is the same for all sets.
    """
    set_sizes = np.array([len(hashes) for hashes in hash_sets])
    hashes = np.concatenate(hash_sets)
    signatures = np.full(len(hash_sets) * num_bins, _EMPTY_BIN, np.uint64)
    flat_indices = np.repeat(
        np.arange(len(hash_sets)) * num_bins, set_sizes
    ) + _bin_indices(hashes, num_bins)
    np.minimum.at(signatures, flat_indices, hashes)
    is_filled = np.zeros(len(signatures), bool)
    is_filled[flat_indices] = True

    empty_bins = np.flatnonzero(~is_filled & np.repeat(set_sizes > 0, num_bins))
    num_attempts = 0
    while len(empty_bins):
        attempts = np.arange(num_attempts, num_attempts + min(num_attempts + 2, 32))
        probes = (np.arange(num_bins)[:, None] + num_bins * attempts + 1).astype(
            np.uint64
        )
        candidate_bins = _bin_indices(mix64(probes * GOLDEN_RATIO_64), num_bins)[
            empty_bins % num_bins
        ]
        candidate_bins += (empty_bins - empty_bins % num_bins)[:, None]
        source_bins = candidate_bins[
            np.arange(len(empty_bins)), is_filled[candidate_bins].argmax(axis=1)
        ]
        signatures[empty_bins] = np.where(
            is_filled[source_bins], signatures[source_bins], _EMPTY_BIN
        )
        empty_bins = empty_bins[~is_filled[source_bins]]
        num_attempts = num_attempts + len(attempts)
    return signatures.reshape(len(hash_sets), num_bins)


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return one LSH bucket key for each band of each signature."""
    keys = np.arange(bands, dtype=np.uint64)
    for row in np.split(signatures, signatures.shape[1] // bands, axis=1):
        keys = mix64(keys * GOLDEN_RATIO_64 + row)
    return keys.view(np.int64)


def _bin_indices(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(num_bins) >> np.uint64(32)).astype(
        np.intp
    )
