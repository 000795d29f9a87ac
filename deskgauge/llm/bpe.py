"""BPE encoding and decoding, with text shared between documents encoded only once.

Texts are split by content-defined chunking: a rolling hash picks boundaries from the nearby bytes
alone, so a passage yields the same chunks at any offset. Chunks found in several texts are encoded
once and joined back to those texts. A boundary may fall inside a word, so each one is re-encoded
in a window that expands until both of its ends match the chunks' own tokens.

Token ids are packed as little-endian unsigned 32-bit integers, the format training loaders read.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    sort_array,
    struct,
)
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from deskgauge.llm.batches import (
    document_id,
    fingerprint,
    map_batches,
    map_column,
    sanitize_text,
)
from deskgauge.llm.characters import CHARACTERS_AT_ONCE, RollingHash
from deskgauge.llm.key_filter import BloomFilter, build_bloom_filter
from deskgauge.llm.word_encoder import ID_TYPE, WordEncoder, find_word_boundaries
from deskgauge.operators.joins import lookup
from deskgauge.scratch import stage

WINDOW_BYTES = 32
MIN_CHUNK_BYTES = 128
CHUNK_BOUNDARY_BITS = 9  # On average, 1 in 512 positions is a candidate chunk boundary.

_WORD_END_PATTERN = re.compile(rb"\S[ \n]")


def find_chunk_spans(body: bytes) -> list[tuple[int, int]]:
    """Return content-defined chunk spans of UTF-8 text, split between characters near word ends."""
    boundaries = [0]
    for offset in range(MIN_CHUNK_BYTES - WINDOW_BYTES, len(body), CHARACTERS_AT_ONCE):
        block = body[offset : offset + CHARACTERS_AT_ONCE + WINDOW_BYTES]
        rolling_hash = RollingHash(np.frombuffer(block, np.uint8))
        hashes = rolling_hash.of(slice(0, -WINDOW_BYTES - 1), slice(WINDOW_BYTES, -1))
        for start in (
            offset + np.flatnonzero(hashes < 1 << (64 - CHUNK_BOUNDARY_BITS))
        ).tolist():
            end = start + WINDOW_BYTES
            is_long_enough = end - boundaries[-1] >= MIN_CHUNK_BYTES
            if (
                is_long_enough
                and body[end] & 0xC0 != 0x80
                and _WORD_END_PATTERN.search(body, start, end)
            ):
                boundaries.append(end)
    return list(pairwise([*boundaries, len(body)])) if body else []


def merge_chunk_tokens(
    body: bytes, chunks: Iterable[tuple[int, int, bytes]], encoder: WordEncoder
) -> bytes:
    """Merge ``(start, end, ids)`` chunks into the text's token ids, re-encoding the boundaries."""
    word_bounds = find_word_boundaries(body).tolist()

    def encode_words(start: int, end: int) -> list[bytes]:
        inner_bounds = word_bounds[
            bisect_right(word_bounds, start) : bisect_left(word_bounds, end)
        ]
        spans = pairwise([start, *inner_bounds, end]) if start < end else []
        return encoder.words(
            [body[word_start:word_end] for word_start, word_end in spans]
        )

    ids = bytearray()
    for start, end, chunk_ids in chunks:
        left_idx = bisect_left(word_bounds, start)
        right_idx = bisect_right(word_bounds, start)
        radius = 1
        while True:
            left = word_bounds[max(left_idx - radius, 0)]
            right = min(word_bounds[min(right_idx + radius, len(word_bounds)) - 1], end)
            tail = encode_words(left, start)
            head = encode_words(start, right)
            window = encode_words(left, right)
            if (left == 0 or window[0] == tail[0]) and (
                right == end or window[-1] == head[-1]
            ):
                break
            radius *= 2
        del ids[len(ids) - sum(map(len, tail)) :]
        ids += b"".join(window) + chunk_ids[sum(map(len, head)) :]
    return bytes(ids)


def encode_documents(
    documents: DataFrame, tokenizer_file: str, decode: bool = False
) -> DataFrame:
    """Return ``doc_id``, packed ``token_ids`` and, optionally, ``decoded`` text for each document.

    The ids match the ``tokenizers`` library without added special tokens, truncation or padding.
    A null or empty text yields no ids. ``tokenizer_file`` is read on the driver; a tokenizer whose
    tokens span word boundaries raises a ``ValueError``.

    Documents with no shared chunks are encoded without a shuffle. The rest are shuffled, which
    co-locates exact duplicates so that they are encoded once per batch.
    """
    tokenizer = _load(tokenizer_file)
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)
    decoder = _make_decoder(tokenizer) if decode else None
    texts = documents.select(
        document_id(), sanitize_text().cast("binary").alias("body")
    )
    duplicates = stage(_find_duplicate_chunks(texts), "bpe-repeats")
    chunk_filter = build_bloom_filter(
        duplicates.filter("first_text != last_text").select("chunk_hash")
    )
    occurrences = stage(_find_chunk_occurrences(texts, chunk_filter), "bpe-uses")
    text_filter = build_bloom_filter(
        occurrences.select("text_hash")
        .union(duplicates.select("first_text"))
        .distinct()
    )

    def build_output_columns(doc_ids: pa.Array, ids: list[bytes]) -> list:
        return [doc_ids, ids, list(map(decoder, ids))] if decoder else [doc_ids, ids]

    def encode_unshared(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = WordEncoder(tokenizer_bc.value)
        for batch in batches:
            unshared = batch.filter(
                ~text_filter.may_hold(_hash_contents(batch["body"].to_pylist()))
            )
            yield build_output_columns(
                unshared["doc_id"], encoder.texts(unshared["body"].to_pylist())
            )

    def filter_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield batch.filter(
                text_filter.may_hold(_hash_contents(batch["body"].to_pylist()))
            ).columns

    def encode_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = WordEncoder(tokenizer_bc.value)
        for batch in batches:
            bodies = batch["body"].to_pylist()
            ids_by_body = _encode_with_shared_chunks(
                dict(zip(bodies, batch["chunks"].to_pylist())), encoder
            )
            yield build_output_columns(
                batch["doc_id"], [ids_by_body[body] for body in bodies]
            )

    shared_texts = map_batches(texts, filter_shared, "doc_id long, body binary")
    shared_texts = shared_texts.withColumn("text_id", fingerprint(col("body"))).hint(
        "merge"
    )
    texts_with_chunks = lookup(
        shared_texts,
        _encode_shared_chunks(occurrences, tokenizer_bc),
        ["text_id"],
        "left",
    )
    schema = "doc_id long, token_ids binary" + (", decoded string" if decode else "")
    encoded_unshared = map_batches(texts, encode_unshared, schema)
    return encoded_unshared.union(map_batches(texts_with_chunks, encode_shared, schema))


def decode_token_ids(token_ids: Column, tokenizer_file: str) -> Column:
    """Decode packed ids to text as the ``tokenizers`` library does, including special tokens.

    Null is treated as an empty sequence, and out-of-vocabulary ids are skipped.
    """
    decoder = _make_decoder(Tokenizer.from_file(tokenizer_file))
    return map_column(
        token_ids, lambda batch: list(map(decoder, batch.to_pylist())), "string"
    )


def unpack_token_ids(token_ids: Column) -> Column:
    """Unpack token ids into an integer array. Null becomes an empty array."""
    return map_column(
        token_ids,
        lambda batch: [
            np.frombuffer(packed or b"", "<i4") for packed in batch.to_pylist()
        ],
        "array<int>",
    )


def _load(tokenizer_file: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    test_text = " ".join(
        ["One of the  lines.\n\n\tIt's 12 34\nlong", *added_tokens, "e.g., the end. "]
    )
    expected_ids = np.array(
        tokenizer.encode(test_text, add_special_tokens=False).ids, ID_TYPE
    )
    if WordEncoder(tokenizer).texts([test_text.encode()]) != [expected_ids.tobytes()]:
        raise ValueError(
            f"The tokens of {tokenizer_file} depend on text beyond their own word."
        )
    return tokenizer


def _make_decoder(tokenizer: Tokenizer) -> Callable[[bytes | None], str]:
    vocabulary = tokenizer.get_vocab()
    id_to_token = np.full(max(vocabulary.values()) + 2, None, object)
    id_to_token[list(vocabulary.values())] = np.array(list(vocabulary), object)
    token_decoder = tokenizer.decoder

    def decode(packed: bytes | None) -> str:
        tokens = id_to_token.take(
            np.frombuffer(packed or b"", ID_TYPE), mode="clip"
        ).tolist()
        known_tokens = list(filter(None, tokens))
        return (
            token_decoder.decode(known_tokens)
            if token_decoder
            else " ".join(known_tokens)
        )

    return decode


def _hash_contents(contents: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, contents), np.uint64).view(np.int64)


def _find_duplicate_chunks(texts: DataFrame) -> DataFrame:
    """Return each duplicate chunk's hash, with the min and max hash of the texts containing it."""

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            bodies = batch["body"].to_pylist()
            chunks_per_text = [
                [body[start:end] for start, end in find_chunk_spans(body)]
                for body in bodies
            ]
            text_hashes = np.repeat(
                _hash_contents(bodies), [len(chunks) for chunks in chunks_per_text]
            )
            yield [
                _hash_contents(chunk for chunks in chunks_per_text for chunk in chunks),
                text_hashes,
            ]

    return (
        map_batches(
            texts.select("body"), hash_chunks, "chunk_hash long, text_hash long"
        )
        .groupBy("chunk_hash")
        .agg(
            count("*").alias("uses"),
            F.min("text_hash").alias("first_text"),
            F.max("text_hash").alias("last_text"),
        )
        .filter("uses > 1")
    )


def _find_chunk_occurrences(texts: DataFrame, chunk_filter: BloomFilter) -> DataFrame:
    """Return every occurrence of a shared chunk in a text."""

    def find_shared_spans(body: bytes) -> list[tuple[int, int]]:
        spans = find_chunk_spans(body)
        is_shared = chunk_filter.may_hold(
            _hash_contents(body[start:end] for start, end in spans)
        )
        return [spans[index] for index in np.flatnonzero(is_shared)]

    def locate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            distinct_bodies = set(batch["body"].to_pylist())
            spans_by_body = {
                body: spans
                for body in distinct_bodies
                if (spans := find_shared_spans(body))
            }
            yield [
                list(spans_by_body),
                _hash_contents(spans_by_body),
                list(spans_by_body.values()),
            ]

    schema = "body binary, text_hash long, spans array<struct<start: int, end: int>>"
    return (
        map_batches(texts.select("body"), locate_chunks, schema)
        .withColumn("text_id", fingerprint(col("body")))
        .select("text_id", "text_hash", "body", inline("spans"))
        .withColumn("chunk", expr("substring(body, start + 1, end - start)"))
        .drop("body")
    )


def _encode_shared_chunks(occurrences: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    """Encode each shared chunk once and return the ordered ``chunks`` of each distinct text."""

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = WordEncoder(tokenizer_bc.value)
        for batch in batches:
            yield [batch["chunk_id"], encoder.texts(batch["chunk"].to_pylist())]

    chunk_id = fingerprint(col("chunk")).alias("chunk_id")
    distinct_chunks = occurrences.select("chunk").distinct().select(chunk_id, "chunk")
    encoded_chunks = map_batches(
        distinct_chunks, encode_chunks, "chunk_id binary, ids binary"
    )
    return (
        lookup(
            occurrences.select("text_id", "start", "end", chunk_id).distinct(),
            encoded_chunks,
            ["chunk_id"],
        )
        .groupBy("text_id")
        .agg(sort_array(collect_list(struct("start", "end", "ids"))).alias("chunks"))
    )


def _encode_with_shared_chunks(
    chunks_by_body: dict[bytes, list | None], encoder: WordEncoder
) -> dict[bytes, bytes]:
    """Return each text's token ids, reusing its shared chunks and encoding only the gaps."""
    segments_by_body = {
        body: [(chunk["start"], chunk["end"], chunk["ids"]) for chunk in chunks or []]
        for body, chunks in chunks_by_body.items()
    }
    gaps = [
        (body, prev_segment[1], next_segment[0])
        for body, segments in segments_by_body.items()
        for prev_segment, next_segment in pairwise(
            [(0, 0), *segments, (len(body), len(body))]
        )
        if prev_segment[1] < next_segment[0]
    ]
    encoded_gaps = encoder.texts([body[start:end] for body, start, end in gaps])
    for (body, start, end), ids in zip(gaps, encoded_gaps):
        segments_by_body[body].append((start, end, ids))
    return {
        body: (
            segments[0][2]
            if len(segments) == 1
            else merge_chunk_tokens(body, sorted(segments), encoder)
        )
        for body, segments in segments_by_body.items()
    }
