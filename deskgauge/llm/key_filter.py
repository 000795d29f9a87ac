"""A bounded-size Bloom filter that drops rows with no matching join key before a shuffle.

It has no false negatives and is followed by an exact join. Exceeding its capacity raises the
false positive rate, which slows that join down but does not change the result.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, pmod, shiftright

from deskgauge.llm.batches import map_column
from deskgauge.scratch import stage

MAX_WORDS = 1 << 22  # 32 MiB
KEYS_PER_WORD = 2

# A key's low bits select four bits within a word, and its remaining bits select the word.
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes that may report false positives."""

    words: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a membership mask that is False for keys that are definitely not in the set."""
        keys = keys.view(np.int64)
        bitmask = reduce(
            np.bitwise_or, (1 << (keys >> shift & 63) for shift in _BIT_SHIFTS)
        )
        return self.words[(keys >> _WORD_SHIFT) % len(self.words)] & bitmask == bitmask


def build_bloom_filter(hashes: DataFrame) -> BloomFilter:
    """Build a Bloom filter from a single-column DataFrame of 64-bit hashes."""
    keys = stage(hashes.toDF("key"), "filter-keys")
    words = np.zeros(min(keys.count() // KEYS_PER_WORD + 1, MAX_WORDS), np.int64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    nonzero_words = (
        keys.groupBy(pmod(shiftright("key", _WORD_SHIFT), len(words)).alias("word"))
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(words)


def matches_bloom_filter(key: Column, hashes: DataFrame) -> Column:
    """Return a predicate matching every ``key`` in ``hashes``, plus a few false positives."""
    bloom_filter = build_bloom_filter(hashes)
    return map_column(
        key, lambda keys: bloom_filter.may_hold(keys.to_numpy()), "boolean"
    )
