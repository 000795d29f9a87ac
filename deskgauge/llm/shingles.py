"""Word shingling, Jaccard similarity, and prefix filtering for set similarity joins.

Under a global shingle ordering, two sets that meet the threshold share at least one shingle in
their prefixes (Chaudhuri et al., 2006). Any ordering yields the same matches. Sorting rare shingles
first keeps boilerplate out of the prefixes, which avoids candidate pairs of unrelated documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    get,
    least,
    lit,
    log2,
    sequence,
)
from xxhash import xxh3_64_intdigest

from deskgauge.llm.batches import batch_by_weight, map_batches
from deskgauge.llm.characters import HASH_MULTIPLIER, sorted_distinct

MIN_SIGNATURE_BITS = 512
SKETCH_SLOTS = 1 << 21
SHINGLES_PER_BATCH = 1 << 22

# A token packs a shingle's frequency bucket (1 to 31) above the top 58 bits of its hash.
_HASH_BITS = 58
_MAX_FREQUENCY_BUCKET = 31


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if their sets of ``words``-word shingles meet the Jaccard ``threshold``.

    Text is split on ASCII whitespace and only ASCII letters are lowercased. A text with fewer words
    yields a single shingle of all its words. A text with no words has no shingles and never matches.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and a threshold above 0 and at most 1."
            )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def is_reached(self, intersection_size: Column, size_sum: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, using exact integer arithmetic."""
        numerator, denominator = self._ratio.as_integer_ratio()
        return intersection_size * (numerator + denominator) >= size_sum * numerator

    def prefix_length(self, size: int) -> int:
        """Return the prefix length that guarantees a shared shingle with any similar set."""
        return size - ceil(self._ratio * size) + 1

    def shingles(self, body: bytes) -> set[tuple[bytes, ...]]:
        """Return the set of word shingles in a UTF-8 text."""
        words = body.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )

    def hashes(self, body: bytes) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes of a UTF-8 text."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, body.lower().split()), np.uint64
        )
        width = max(min(self.words, len(word_hashes)), 1)
        count = len(word_hashes) - width + 1
        shingle_hashes = word_hashes[:count]
        for offset in range(1, width):
            shingle_hashes = (
                shingle_hashes * HASH_MULTIPLIER + word_hashes[offset : offset + count]
            )
        return sorted_distinct(shingle_hashes)


def build_shingle_profiles(texts_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Replace ``body`` in ``(doc_id, text_id, body)`` with ``size``, ``prefix`` and ``signature``.

    Each shingle flips one signature bit, so the Hamming distance between two signatures is at most
    the size of the sets' symmetric difference. Signature length is a power of two that grows with
    the set size.
    """
    frequency_sketch = _build_frequency_sketch(texts_df, similarity)

    def profile_text(body: bytes) -> tuple:
        hashes = similarity.hashes(body)
        buckets = frequency_sketch[(hashes & (SKETCH_SLOTS - 1)).view(np.int64)].astype(
            np.uint64
        )
        tokens = np.sort(buckets << _HASH_BITS | hashes >> (64 - _HASH_BITS)).view(
            np.int64
        )
        num_bits = max(1 << len(hashes).bit_length(), MIN_SIGNATURE_BITS)
        flip_counts = np.bincount(
            (hashes & (num_bits - 1)).view(np.int64), minlength=num_bits
        )
        prefix = tokens[: similarity.prefix_length(len(tokens))]
        return len(tokens), prefix, np.packbits(flip_counts & 1).view(np.int64)

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            profile_columns = zip(*map(profile_text, batch["body"].to_pylist()))
            yield [batch["doc_id"], batch["text_id"], *profile_columns]

    schema = "doc_id long, text_id binary, size long, prefix array<long>, signature array<long>"
    return map_batches(texts_df, profile_batches, schema)


def min_symmetric_difference(left: Column, right: Column) -> Column:
    """Return a lower bound on the symmetric difference size of two sets, given their signatures."""
    # XOR-folding a signature to the shorter length gives the set's signature at that length.
    min_length = least(F.size(left), F.size(right))
    total_length = F.size(left) + F.size(right)

    def get_word(index: Column) -> Column:
        return coalesce(get(left, index), get(right, index - F.size(left)))

    def add_bit_count(total: Column, offset: Column) -> Column:
        indices = sequence(offset, total_length - 1, min_length)
        zero = lit(0).cast("long")
        folded = aggregate(
            indices, zero, lambda acc, index: acc.bitwiseXOR(get_word(index))
        )
        return total + bit_count(folded)

    return aggregate(sequence(lit(0), min_length - 1), lit(0), add_bit_count)


def _build_frequency_sketch(texts_df: DataFrame, similarity: Similarity) -> np.ndarray:
    """Build a fixed-size shingle frequency sketch over all texts, with a log-scale count per slot.

    Each task counts a few million shingles at a time and emits only the repeated ones, so the
    large number of unique shingles is never shuffled.
    """

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        sets = (
            similarity.hashes(body)
            for batch in batches
            for body in batch["body"].to_pylist()
        )
        for set_batch in batch_by_weight(
            sets, SHINGLES_PER_BATCH, lambda hashes: len(hashes) + 16
        ):
            hashes = np.concatenate(set_batch)
            hashes.sort()
            repeats = hashes[1:][hashes[1:] == hashes[:-1]]
            yield np.unique(
                (repeats % SKETCH_SLOTS).astype(np.int32), return_counts=True
            )

    slot_buckets = (
        map_batches(texts_df.select("body"), count_repeats, "slot int, repeats long")
        .groupBy("slot")
        .agg(
            least(log2(F.sum("repeats")) + 1, lit(_MAX_FREQUENCY_BUCKET))
            .cast("byte")
            .alias("class")
        )
        .filter("class > 1")
        .toArrow()
    )
    sketch = np.ones(SKETCH_SLOTS, np.uint8)
    sketch[slot_buckets["slot"].to_numpy()] = slot_buckets["class"].to_numpy()
    return sketch
