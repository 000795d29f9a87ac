"""Test mix targets against a Python reference, plus sample size, probabilities and determinism."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from deskgauge.llm import defaults, mixing, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, WORD_PATTERN, load_shared_rows, table
from tests.support import assert_same_rows, get_data_dir, override_spark_conf

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2.0 * sizes[source]
            del weights[source]


def assert_matches_default_mix(result, rows):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(WORD_PATTERN.findall(text or ""))
    targets = reference_targets(sizes)
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size, row.target) for row in result],
        [
            (
                doc_id,
                len(WORD_PATTERN.findall(text or "")),
                sizes[source],
                targets[source],
            )
            for doc_id, text, source in rows
        ],
    )
    for row in result:
        assert 0 <= row.copies <= 2
        sampled_sizes[row.source] += row.copies * row.size
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def test_edge_case_sources_and_duplicates_meet_targets_regardless_of_partitioning(
    spark,
):
    rng = random.Random(1)
    sources = ["hot"] * 9 + ["Z", "a", "\uffee", "\U0001f642", "", None]
    rows = [
        *(
            (doc_id, "w " * rng.randrange(60), rng.choice(sources))
            for doc_id in range(600)
        ),
        *((None, text, None) for text in EDGE_CASE_TEXTS),
        *[(7, "the same five words again", "copies")] * 4000,
        (8, None, "without words"),
    ]
    documents = table(spark, rows, DOCUMENT_SCHEMA)
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = mixing.allocate_copies_to_rows(
            defaults.sample_default_mix(documents)
        ).collect()
    assert_matches_default_mix(result, rows)
    assert len({row.copies for row in result if row.source == "copies"}) == 2

    mixed_df = mixing.take(
        documents,
        defaults.sample_default_mix(table(spark, rows[::-1], DOCUMENT_SCHEMA)),
    )
    assert mixed_df.columns == documents.columns
    assert_same_rows(
        mixed_df.select("doc_id", "source"),
        [(row.doc_id, row.source) for row in result for _ in range(row.copies)],
    )


def test_sample_has_fixed_size_and_follows_inclusion_probabilities(spark):
    documents = table(
        spark, [(doc_id, "text", "web") for doc_id in range(6000)], DOCUMENT_SCHEMA
    )
    inventory = mixing.build_document_inventory(
        documents, size=lit(1), preference=col("doc_id") % 2
    )
    targets = mixing.compute_source_targets(
        inventory, table(spark, [("web", 1.0)], WEIGHT_SCHEMA), 2.4, 3
    )
    result = mixing.draw(inventory, targets).collect()
    assert {row.certain for row in result} == {2}
    assert sum(row.sampled for row in result) == 2400
    for parity, probability in enumerate([0.2, 0.6]):
        group = [row for row in result if row.doc_id % 2 == parity]
        assert group[0].inclusion == pytest.approx(probability)
        assert sum(row.sampled for row in group) / len(group) == pytest.approx(
            probability, abs=0.025
        )


def test_excludes_unweighted_sources_and_caps_budget_at_max_copies(spark):
    documents = table(
        spark,
        [(1, "a b", "kept"), (2, "c", "zero"), (3, "d", "other")],
        DOCUMENT_SCHEMA,
    )
    weights = table(
        spark, [("kept", 1.0), ("zero", 0.0), ("absent", 5.0)], WEIGHT_SCHEMA
    )
    mixed_df = mixing.mix_sources(documents, weights, budget=10, max_copies=3)
    assert_same_rows(mixed_df.select("doc_id"), [(1,)] * 3)


def test_source_mix_query_matches_reference_on_shared_documents(spark):
    result = queries.source_mix(spark, get_data_dir("sf0.01")).collect()
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in load_shared_rows("documents")
    ]
    assert_matches_default_mix(result, rows)
    assert all(row.taken == row.size * row.copies for row in result)
