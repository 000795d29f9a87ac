"""Test that encoding with chunk reuse matches the reference tokenizer's ids and decoded text."""

import hashlib
import os
import random
from functools import cache
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from deskgauge.llm import bpe, queries
from deskgauge.llm.word_encoder import WordEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, load_shared_rows, table
from tests.support import assert_same_rows, get_data_dir

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *("the", "ing", "É", "é", "e\u0301", "Σ", "İ", "字", "\U0001f642"),
    *("'", "s", "ll", "7", "!", ".", "~"),
    *(
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\u00a0",
        "\x1c",
        "\x85",
        "\0",
        "<|endoftext|>",
        "<|end",
    ),
]


def tokenizer_file_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def load_tokenizer_and_encoder(name):
    tokenizer = Tokenizer.from_file(tokenizer_file_path(name))
    return tokenizer, WordEncoder(tokenizer)


def reference_ids(name, text):
    return (
        load_tokenizer_and_encoder(name)[0]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def reference_decoding(name, text):
    return load_tokenizer_and_encoder(name)[0].decode(
        reference_ids(name, text), skip_special_tokens=False
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30), st.sets(st.integers(1, 60)))
def test_merged_chunk_tokens_match_reference_for_any_boundaries(
    name, fragments, boundaries
):
    text = "".join(fragments)
    encoder = load_tokenizer_and_encoder(name)[1]
    text_bytes = text.encode()
    spans = list(
        pairwise(
            sorted({len(text[:offset].encode()) for offset in (0, *boundaries, None)})
        )
    )
    chunk_tokens = encoder.texts([text_bytes[start:end] for start, end in spans])
    merged = bpe.merge_chunk_tokens(
        text_bytes, [(*span, ids) for span, ids in zip(spans, chunk_tokens)], encoder
    )
    assert np.frombuffer(merged, bpe.ID_TYPE).tolist() == reference_ids(name, text)


def test_chunking_is_stable_when_passage_is_shifted():
    rng = random.Random(1)
    passage = prose(rng, 400, syllables="ké to mi 字")

    def split_chunks(text):
        text_bytes = text.encode()
        return [
            text_bytes[start:end].decode()
            for start, end in bpe.find_chunk_spans(text_bytes)
        ]

    chunks = split_chunks(passage)
    assert "".join(chunks) == passage and len(chunks) > 20
    assert (
        len(set(chunks) - set(split_chunks(prose(rng, 7) + passage + prose(rng, 3))))
        <= 3
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_on_duplicates_and_edge_cases(spark, name):
    rng = random.Random(2)
    passage = prose(rng, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, count) + passage + prose(rng, 5 - count) for count in range(6)),
        *(
            passage[:offset] + "<|endoftext|>" + passage[offset:]
            for offset in (10, 2000, 4001)
        ),
        *[prose(rng, 30)] * 3,
        passage * 40,
        "x" * 20_000,
    ]
    rows = [*enumerate(texts), (8, texts[8]), (8, "same id"), (None, passage)]
    ids = col("token_ids")
    assert_same_rows(
        bpe.encode_documents(table(spark, rows), tokenizer_file_path(name)).select(
            "doc_id",
            bpe.unpack_token_ids(ids),
            bpe.decode_token_ids(ids, tokenizer_file_path(name)),
        ),
        [
            (doc_id, reference_ids(name, text), reference_decoding(name, text))
            for doc_id, text in rows
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.encode_documents(
            table(spark, []), tokenizer_file_path(TOKENIZER_FILES[0])
        ).count()
        == 0
    )


def test_rejects_tokenizer_with_multiword_tokens(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file_path(TOKENIZER_FILES[1]))
    tokenizer.add_tokens(["New York"])
    tokenizer.save(str(tmp_path / "spanning.json"))
    with pytest.raises(ValueError, match="beyond their own word"):
        bpe.encode_documents(table(spark, []), str(tmp_path / "spanning.json"))


def test_token_digests_query_matches_reference_tokenizer(spark):
    def expected_digests(text):
        ids = reference_ids(TOKENIZER_FILES[0], text)
        contents = (
            np.array(ids, "<u4").tobytes(),
            reference_decoding(TOKENIZER_FILES[0], text).encode(),
        )
        return len(ids), *(hashlib.sha256(content).hexdigest() for content in contents)

    assert_same_rows(
        queries.token_digests(spark, get_data_dir("sf0.001")),
        [
            (row["doc_id"], *expected_digests(row["text"]))
            for row in load_shared_rows("documents", "sf0.001")
        ],
    )


def test_chunk_boundaries_are_independent_of_hash_batch_size(monkeypatch):
    text_bytes = prose(random.Random(7), 400, syllables="ké 字 to").encode()
    expected_spans = bpe.find_chunk_spans(text_bytes)
    monkeypatch.setattr(bpe, "CHARACTERS_AT_ONCE", 37)
    assert (
        len(expected_spans) > 10 and bpe.find_chunk_spans(text_bytes) == expected_spans
    )
