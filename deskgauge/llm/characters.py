"""Utilities for converting text to code point arrays and hashing substrings."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with evenly distributed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))

# Batch size in characters, chosen so that temporary arrays fit in the CPU cache.
CHARACTERS_AT_ONCE = 1 << 16


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as one code point array, along with the separator offsets.

    A newline separator precedes each text and follows the last. Lowercasing preserves offsets.
    """
    lowercased = pc.utf8_lower(pa.array(texts, pa.large_string())).to_pylist()
    joined = "\n".join(["", *lowercased, ""])
    offsets = np.cumsum([0, *(len(text) + 1 for text in lowercased)])
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), offsets


def letter_mask(code_points: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the code points that are letters in any script."""
    return np.strings.isalpha(code_points.view("<U1"))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


class RollingHash:
    """A polynomial rolling hash that hashes any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.full(len(values), HASH_MULTIPLIER).cumprod(), out=self._sums[1:]
        )
        self._shifts = np.full(len(values) + 1, _HASH_MULTIPLIER_INVERSE).cumprod()

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return the hash of each ``values[start:end]``. Only the high bits are well mixed."""
        return (
            (self._sums[ends] - self._sums[starts])
            * self._shifts[starts]
            * HASH_MULTIPLIER
        )
