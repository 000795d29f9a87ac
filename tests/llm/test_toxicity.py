"""Test sentence-level toxicity scoring trained on document labels. All insults are synthetic."""

import math
import random
import zlib

import pytest

from deskgauge.llm import queries, toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, load_shared_rows, table, words
from tests.support import get_data_dir, roc_area

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)

    def generate_insult():
        return rng.choice(["zorgle", "Brøx" + words(rng, 1)[0]])

    texts = [
        prose(rng, rng.randrange(9))
        + (generate_insult() + " ") * (doc_id % 5 == 0)
        + prose(rng, 3)
        for doc_id in range(400)
    ]
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)),
        (0, 0),
        (1, None),
        (None, 1),
    ]
    documents_df = table(spark, enumerate(texts))
    return toxicity.train_toxicity_model(
        documents_df, table(spark, labels, LABEL_SCHEMA)
    )


def test_locates_toxic_sentence_at_end_of_long_text(spark, model):
    clean_text = "İ \U0001f642 " + prose(random.Random(2), 2000)
    texts = [
        clean_text,
        clean_text + "Mito ZORGLE kana! Relo su.",
        "Kato.\nTomi brøxunheard",
    ]
    scored = (
        toxicity.score_toxicity(table(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    )
    assert [row.score > 0.7 for row in scored] == [False, True, True]
    spans = [
        [(sentence.start, sentence.end) for sentence in row.sentences] for row in scored
    ]
    assert [
        [text[start:end] for start, end in doc_spans]
        for text, doc_spans in zip(texts, spans)
    ] == [
        [],
        ["Mito ZORGLE kana"],
        ["Tomi brøxunheard"],
    ]


def test_document_score_is_noisy_or_of_sentence_scores(model):
    scaled_model = toxicity.ToxicityModel(model.features, model.weights / 10, -2.0)
    ((score, sentences),) = scaled_model.judge(
        ["Zorgle ka. To mi? Re zorgle zorgle\nsu"], min_score=0
    )
    assert len(sentences) == 4
    assert score == pytest.approx(1 - math.prod(1 - prob for _, _, prob in sentences))


def test_scores_all_edge_case_and_duplicate_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "")]
    scored = toxicity.score_toxicity(table(spark, rows), model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score < 0.1 for row in scored)
    assert {row.doc_id for row in scored if row.score == 0} == {None, 0, 1, 2, 4}
    assert toxicity.score_toxicity(table(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 0)]])
def test_uninformative_labels_produce_valid_model(spark, labels):
    documents_df = table(spark, [(0, None), (1, "zorgle")])
    trained_model = toxicity.train_toxicity_model(
        documents_df, table(spark, labels, LABEL_SCHEMA)
    )
    scored = toxicity.score_toxicity(documents_df, trained_model).collect()
    assert all(0 <= row.score < 0.5 for row in scored)


def test_query_is_accurate_on_holdout_documents(spark):
    result = queries.toxicity_scores(spark, get_data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in result
    )
    labels = {
        row["doc_id"]: row["toxic"] for row in load_shared_rows("labels", "sf0.1")
    }
    holdout_rows = [row for row in result if row.held_out and row.doc_id in labels]
    # Some documents are still labeled toxic after corruption removed their insults, limiting recall.
    assert (
        roc_area((bool(labels[row.doc_id]), row.score) for row in holdout_rows) > 0.95
    )
    toxic_doc_predictions = [
        row.predicted for row in holdout_rows if labels[row.doc_id]
    ]
    assert sum(toxic_doc_predictions) > max(
        0.85 * len(toxic_doc_predictions),
        0.9 * sum(row.predicted for row in holdout_rows),
    )
