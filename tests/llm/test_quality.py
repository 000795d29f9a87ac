"""Test quality metrics against a brute-force reference and check the false rejection bound."""

import math
import random

import pytest

from deskgauge.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    prose,
    load_shared_rows,
    table,
    words,
)
from tests.support import assert_same_rows, get_data_dir

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
LABEL_SCHEMA = "doc_id long, quality int"
BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_counts(text):
    tokens = WORD_PATTERN.findall(text or "")
    lines = (text or "").split("\n")
    ngram_starts = {}
    for start in range(len(tokens) - 4):
        ngram_starts.setdefault(tuple(tokens[start : start + 5]), []).append(start)
    repeated_positions = {
        i + offset
        for starts in ngram_starts.values()
        if starts[1:]
        for i in starts
        for offset in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(
            bool(WORD_PATTERN.search(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_base_counts_and_verdicts_for_unlabeled_edge_cases(spark):
    rng = random.Random(1)
    threshold_text = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    texts = [
        *EDGE_CASE_TEXTS,
        *("a a a a a", "a a a a a a", "x\n\nx\r\nx\n \n \n<b>#</b>"),
        *(threshold_text, threshold_text.replace("39 ", "")),
        prose(rng, 3000),
    ]
    rows = [
        (doc_id, text, None)
        for doc_id, text in [*enumerate(texts), (3, "one"), (None, threshold_text)]
    ]
    result_df = quality.apply_quality_rules(
        table(spark, rows, DOCUMENT_SCHEMA), table(spark, [], LABEL_SCHEMA)
    )
    assert_same_rows(
        result_df.select("doc_id", *BASE_COLUMNS, "kept"),
        [
            (doc_id, *reference_base_counts(text), not reference_base_counts(text)[-1])
            for doc_id, text, _ in rows
        ],
    )


@pytest.mark.parametrize("failures, trials", [(0, 59), (3, 200), (40, 500), (9, 10)])
def test_binomial_tail_equals_alpha_at_clopper_pearson_bound(failures, trials):
    rate = quality.clopper_pearson_upper_bound(failures, trials, 0.05)
    counts = range(failures + 1)
    tail = (math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k) for k in counts)
    assert sum(tail) == pytest.approx(0.05)
    assert (
        quality.clopper_pearson_upper_bound(trials, trials, 0.05)
        == quality.clopper_pearson_upper_bound(0, 0, 0.05)
        == 1
    )


def test_cutoff_applies_only_to_strata_that_pass_holdout_validation(spark):
    rng = random.Random(2)
    # Document counts per stratum: (good plain, good symbol-heavy, bad symbol-heavy).
    strata = {
        "prose": (400, 0, 90),
        None: (400, 0, 90),
        "code": (340, 60, 30),
        "rare": (30, 0, 9),
    }
    documents, labels = [], []
    for stratum, counts in strata.items():
        for count, (separator, label) in zip(
            counts, [(" ", 1), (" | ", 1), (" | ", 0)]
        ):
            for _ in range(count):
                labels.append((len(documents), label))
                documents.append(
                    (len(documents), separator.join(words(rng, 30)), stratum)
                )
    labels += [(0, 0), (1, None), (None, 0)]
    result = quality.apply_quality_rules(
        table(spark, documents, DOCUMENT_SCHEMA),
        table(spark, labels, LABEL_SCHEMA),
        rules=quality.RULES[:1],
    ).collect()

    rejected = [row for row in result if not row.kept and not row.base_failed]
    assert {(row.stratum, row.failed_rule) for row in rejected} == {
        ("prose", "symbols"),
        (None, "symbols"),
    }
    assert len(rejected) >= 175 and all(labels[row.doc_id][1] == 0 for row in rejected)
    holdout_rows = [
        row for row in result if row.stratum == "prose" and row.in_holdout and row.kept
    ]
    # There are no false rejections, and the 5% significance level is split across four strata.
    assert holdout_rows[0].false_rejection_bound == pytest.approx(
        1 - (0.05 / 4) ** (1 / len(holdout_rows))
    )
    assert holdout_rows[0].cutoffs == {"symbols": 0.25}


def test_empty_input_returns_no_rows(spark):
    labels_df = table(spark, [(1, 1)], LABEL_SCHEMA)
    result_df = quality.apply_quality_rules(
        table(spark, [], DOCUMENT_SCHEMA), labels_df
    )
    assert result_df.count() == 0


def test_query_matches_reference_counts_and_keeps_good_documents(spark):
    result = queries.quality_verdicts(spark, get_data_dir("sf0.01")).collect()
    assert_same_rows(
        [row[:7] for row in result],
        [
            (row["doc_id"], *reference_base_counts(row["text"]))
            for row in load_shared_rows("documents")
        ],
    )
    labels = {row["doc_id"]: row["quality"] for row in load_shared_rows("labels")}
    rejected_labels = [labels.get(row.doc_id) for row in result if row.failed_rule]
    assert rejected_labels.count(0) >= 10 and rejected_labels.count(1) <= 2
