"""Shared NumPy helpers for ranges, hashing and character classes."""

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np

# The multipliers of the SplitMix64 finalizer, and the odd number nearest 2^64 / golden ratio.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

SPACE = ord(" ")


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for all i into one array."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous one. The first element is True."""
    is_changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_changed[1:])
    return is_changed


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * _MIX_SECOND
    return values ^ (values >> np.uint64(31))


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `width` symbols. The high bits mix best.

    Each pass combines two shorter windows, so the cost is logarithmic in `width`.
    """
    if len(symbols) < width:
        return np.empty(0, np.uint64)
    hashes = (symbols.astype(np.uint64) + np.uint64(1)) * GOLDEN_RATIO_64
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        combined = hashes[:-step] >> np.uint64(29)
        combined ^= hashes[:-step]
        combined *= _MIX_FIRST
        combined += hashes[step:]
        hashes, window_size = combined, window_size + step
    return hashes


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the length of each text."""
    encoded = "".join(texts).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(encoded, np.uint32), np.fromiter(
        map(len, texts), np.int64, len(texts)
    )


def all_unicode_chars() -> np.ndarray:
    """Return an array of all Unicode characters, indexed by code point."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def folding_table(keep_digits: bool) -> np.ndarray:
    """Build a table that lowercases letters, optionally keeps digits and maps the rest to space."""
    characters = all_unicode_chars()
    is_word_char = (
        np.char.isalnum(characters) if keep_digits else np.char.isalpha(characters)
    )
    table = np.where(is_word_char, characters.view(np.uint32), np.uint32(SPACE))
    uppercase = np.flatnonzero(is_word_char & np.char.istitle(characters))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table
