"""Test that each corpus pipeline stage transforms the previous stage's output."""

import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from deskgauge.llm import defaults
from deskgauge.scratch import stage
from tests.llm.corpus import prose, table
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"ka": "ka to mi re su na", "el": "λο γα μι ρε νυ"}
# The largest source gets the lowest weight, which forces the mix to downsample it.
SOURCES = [None] * 3 + ["a"] * 3 + ["b"] * 4


def test_each_stage_produces_expected_output(spark):
    rng = random.Random(1)
    clean = [
        (prose(rng, 20, syllables=SYLLABLES[lang]), lang) for lang in [*SYLLABLES] * 20
    ]
    # This is a fake credential used only for testing.
    clean[5] = (clean[5][0] + 'token = "m4deUp77m4deUp77"', None)
    invalid = [(None, "ka"), ("", None), ("1 2 3", "el"), ("没有空格的句子", None)]
    duplicates = [clean[0], (clean[1][0] + "Λο.", "el")]
    rows = [
        (doc_id, text, lang, SOURCES[doc_id % 10], text and len(text) or None)
        for doc_id, (text, lang) in enumerate([*clean, *duplicates, *invalid])
    ]
    docs = table(spark, [*rows, rows[2]], DOCUMENT_SCHEMA)
    columns, outputs = docs.columns, []
    for name, transform in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(transform(spark, docs, "unused"), name)
        outputs.append(sorted(docs.collect(), key=lambda row: row.doc_id))
    identified, deduplicated, masked, mixed, encoded = outputs

    assert [row.doc_id for row in identified] == sorted([*range(42), 2])
    assert [row[:5] for row in deduplicated] == rows[:40]
    assert [row.doc_id for row in masked if row not in deduplicated] == [5]
    assert masked[5].text.endswith('token = "[SECRET]"')
    assert masked[5].n_chars == len(masked[5].text)
    assert set(mixed) < set(masked) and set(Counter(mixed).values()) == {1, 2}
    tokenizer = Tokenizer.from_file(defaults.get_default_tokenizer_path())
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in encoded],
        [
            (row.doc_id, tokenizer.encode(row.text, add_special_tokens=False).ids)
            for row in mixed
        ],
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
