"""Test language identification on synthetic languages and held-out shared documents."""

import random
import zlib

import numpy as np
import pytest

from deskgauge.llm import language, queries
from deskgauge.llm.training import SampleLimits, collect_text_sample
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, load_shared_rows, table, words
from tests.support import assert_same_rows, get_data_dir

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {"ka": "ka to mi re su na", "ko": "ko ta mi re zu nö", "el": "λο γα μι ρε"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (0, prose(rng, 8, syllables=SYLLABLES[lang]), lang)
        for lang in [*SYLLABLES] * 60
    ]
    rows += [
        (1, None, "none"),
        (2, "123", "digits"),
        (None, "unlabelled", None),
        rows[0],
    ]
    return language.train_language_model(table(spark, rows, DOCUMENT_SCHEMA))


def test_prediction_uses_full_text_not_just_prefix(model):
    rng = random.Random(2)
    text = prose(rng, 300, syllables=SYLLABLES["ka"])
    text += prose(rng, 3000, syllables=SYLLABLES["ko"])
    ((lang, score, rejected),) = model.predict([text])
    assert (lang, rejected) == ("ko", False) and score > 0.9


def test_scores_are_calibrated_and_rejection_removes_most_errors(model):
    rng = random.Random(3)
    labels = [*SYLLABLES] * 700
    snippets = [
        " ".join(words(rng, rng.randint(1, 3), SYLLABLES[lang])) for lang in labels
    ]
    predictions, scores, rejected = map(np.array, zip(*model.predict(snippets)))
    correct = predictions == labels
    assert scores.mean() == pytest.approx(correct.mean(), abs=0.04)
    assert (
        0 < rejected.mean() < 0.2 and correct[~rejected].mean() > correct.mean() > 0.9
    )


def test_texts_without_letters_are_undetermined_and_unknown_scripts_rejected(
    spark, model
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "ΛΟΓΑ μιρε"), (None, "ΛΟΓΑ μιρε")]
    documents = table(spark, rows)
    predictions = {
        row.doc_id: row[1:]
        for row in language.identify_languages(documents, model).collect()
    }
    assert {predictions[doc_id] for doc_id in (0, 1, 2, 4)} == {("und", 0.0, True)}
    assert predictions[6][0] in SYLLABLES and predictions[6][2]
    accepted_df = language.drop_rejected(documents, model)
    assert (
        accepted_df.columns == documents.columns
        and accepted_df.filter("doc_id is null").count() == 2
    )
    assert sorted(model.languages) == sorted(SYLLABLES)


def test_label_noise_and_quotations_do_not_cause_false_rejections(spark):
    rng, languages = random.Random(4), [*SYLLABLES]

    def make_document(lang):
        quotation = prose(rng, 1, syllables=SYLLABLES[rng.choice(languages)])
        label = lang if rng.random() < 0.9 else rng.choice(languages)
        return 0, prose(rng, 9, syllables=SYLLABLES[lang]) + quotation, label

    documents = table(spark, map(make_document, languages * 100), DOCUMENT_SCHEMA)
    accepted_df = language.drop_rejected(
        documents, language.train_language_model(documents)
    )
    assert accepted_df.count() >= 297


def test_batch_predictions_match_single_row_predictions(model):
    texts = ["ka", "", "zu", "λ", "to"]
    assert list(model.predict(texts)) == [next(model.predict([text])) for text in texts]


@pytest.mark.parametrize("lang, expected", [(None, ("und", 0.0)), ("xx", ("xx", 1.0))])
def test_training_handles_zero_or_one_language(spark, lang, expected):
    documents = table(spark, [(1, "a", lang), (2, None, lang)], DOCUMENT_SCHEMA)
    result = language.identify_languages(
        documents, language.train_language_model(documents)
    )
    assert_same_rows(result, [(1, *expected, False), (2, "und", 0.0, True)])


def test_training_sample_respects_limits_and_retains_rare_labels(spark):
    rows = [(f"{i} " * 20, "rare" if i < 10 else "common") for i in range(3000)]
    examples = spark.createDataFrame(rows, "text string, label string")
    texts, labels = collect_text_sample(
        examples, SampleLimits(rows=100, text_bytes=5_000)
    )
    assert labels.count("rare") == 10 and labels.count("common") > 10
    assert len(texts) <= 100 and sum(map(len, texts)) <= 5_000


def test_language_query_is_accurate_on_held_out_documents(spark):
    result = queries.document_languages(spark, get_data_dir("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in result
    )
    labels = {row["doc_id"]: row["lang"] for row in load_shared_rows("documents")}
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.97
    )
    assert np.mean([row.rejected for row in result]) < 0.02
