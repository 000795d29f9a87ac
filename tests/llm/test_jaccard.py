"""Test the grouped prefix join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from deskgauge.definitions import resolve_definition
from deskgauge.llm import jaccard, key_filter, queries
from deskgauge.llm.shingles import Similarity
from tests.llm.corpus import EDGE_CASE_TEXTS, WORD_PATTERN, table, words
from tests.support import assert_matches_sql, assert_same_rows, get_data_dir

ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def brute_force_jaccard(rows, shingle_size, threshold_pct):
    """Return each row's shingle count and the indices of its neighbours and cluster members."""
    shingle_sets = []
    for _, text in rows:
        tokens = WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    adjacency = [set() for _ in rows]
    clusters = [{i} for i in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            adjacency[i].add(j)
            adjacency[j].add(i)
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    return [len(shingles) for shingles in shingle_sets], adjacency, clusters


def expected_classes(rows, shingle_size, threshold_pct):
    sizes, _, clusters = brute_force_jaccard(rows, shingle_size, threshold_pct)
    return [
        (doc_id, size, min({rows[i][0] for i in members} - {None}, default=None))
        for (doc_id, _), size, members in zip(rows, sizes, clusters)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)

    def apply_edits(original, num_edits):
        tokens = list(original)
        for _ in range(num_edits):
            position = rng.randrange(len(tokens))
            tokens[position : position + rng.randrange(2)] = words(
                rng, rng.randrange(3)
            )
        return tokens

    base = words(rng, 120)
    boilerplate = words(rng, 40)
    long_doc = words(rng, 20_000)
    chain = [words(rng, 100)]
    for _ in range(25):
        chain.append(apply_edits(chain[-1], 1))
    numbers = list(map(str, range(30)))
    sequences = [
        *(apply_edits(base, rng.randint(1, 4)) for _ in range(120)),
        *(boilerplate + words(rng, rng.randrange(12)) for _ in range(40)),
        *(rng.choices("ab", k=rng.randint(1, 14)) for _ in range(60)),
        *chain,
        # Exactly at the thresholds: 17 of 20 four-word shingles, and 16 of 20 five-word ones.
        *(numbers[:count] for count in (20, 23)),
        *(numbers[::-1][:count] for count in (20, 24)),
        *(long_doc, apply_edits(long_doc, 200), long_doc[:15_000]),
        *[chain[0]] * 20,
    ]
    texts = [*map(" ".join, sequences), *EDGE_CASE_TEXTS * 2, "ONE\n", "É", "é"]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (0, texts[0]),
        (None, "lone row"),
        (None, "one"),
        (1, "same id"),
    ]


def test_clusters_match_brute_force(spark, rows):
    result = jaccard.cluster_similar_documents(table(spark, rows), Similarity(4, 0.85))
    assert_same_rows(result, expected_classes(rows, 4, 85))


def test_finds_all_similar_pairs_with_saturated_bloom_filters(spark, rows, monkeypatch):
    monkeypatch.setattr(key_filter, "MAX_WORDS", 1)
    _, adjacency, _ = brute_force_jaccard(rows, 2, 60)
    assert_same_rows(
        jaccard.count_similar_documents(table(spark, rows), Similarity(2, 0.6)),
        [(doc_id, len(neighbours)) for (doc_id, _), neighbours in zip(rows, adjacency)],
    )


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark, rows):
    documents = table(spark, rows)
    deduplicated = jaccard.drop_near_duplicates(documents)
    _, _, clusters = brute_force_jaccard(rows, 5, 80)
    representatives = {
        min(members, key=lambda i: (rows[i][0] is None, rows[i][0], i))
        for members in clusters
    }
    assert deduplicated.columns == documents.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"), [rows[i] for i in representatives]
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        Similarity(threshold=0)


def test_near_duplicate_query_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    result = queries.close_copy_classes(spark, data_dir)
    assert_matches_sql(result, data_dir, resolve_definition("close_copy_classes"))
