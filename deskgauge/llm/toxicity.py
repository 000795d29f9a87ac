"""Sentence-level toxicity scoring from document labels, using multiple-instance learning.

A logistic model over words and stems gives each sentence's toxicity probability, and a document
is toxic if any of its sentences is (noisy-OR; Viola et al., "Multiple Instance Boosting for Object
Detection", 2005). Training attributes each document label to the sentences that explain it, so the
model also locates the toxic spans. There is no built-in word list.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from deskgauge.llm.batches import (
    batch_by_weight,
    document_id,
    map_column,
    sanitize_text,
)
from deskgauge.llm.characters import (
    CHARACTERS_AT_ONCE,
    RollingHash,
    letter_mask,
    to_code_points,
)
from deskgauge.llm.training import (
    SampleLimits,
    balanced_sample,
    binary_labels,
    collect_text_sample,
)
from deskgauge.scratch import stage

TRAINING_SAMPLE = SampleLimits(rows=20_000, text_bytes=16 << 20)

BUCKET_BITS = 22
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
SENTENCE_TERMINATORS = ".!?\n。！？"

# Evidence is normalised so that about one feature would reach 1 by chance alone.
MIN_EVIDENCE = 1.0
STRONG_EVIDENCE_THRESHOLD = 2.0
MIN_FEATURES = 10
MAX_OCCURRENCES_PER_DOCUMENT = 3
CONTEXT_BITS = 25
TRAINING_STEPS = 300
LEARNING_RATE = 0.3
MAX_REWARD = 0.2

_TOXICITY_RESULT_SCHEMA = (
    "score double, sentences array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class _SentenceFeatures:
    """Sentence spans and word-level feature occurrences for a batch of texts.

    A word's context is the hash of the trigram that starts at that word.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    feature: np.ndarray
    feature_word: np.ndarray
    word_sentence: np.ndarray
    word_context: np.ndarray


class _FeatureIndex:
    """Lookup table that matches features on their full hash and holds at most one per bucket."""

    def __init__(self, features: np.ndarray):
        self._features = features
        self._numbers = np.zeros(1 << BUCKET_BITS, np.int32)
        self._numbers[_feature_buckets(features)] = np.arange(1, len(features) + 1)

    def occurrences(
        self, sentences: _SentenceFeatures
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature index of each occurrence of an indexed feature."""
        feature_ids = self._numbers[_feature_buckets(sentences.feature)]
        matches = np.flatnonzero(feature_ids)
        matches = matches[
            self._features[feature_ids[matches] - 1] == sentences.feature[matches]
        ]
        return (
            sentences.word_sentence[sentences.feature_word[matches]],
            feature_ids[matches] - 1,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed features that indicate toxicity, their weights, and the bias term."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def judge(
        self, texts: Sequence[str], min_score: float
    ) -> Iterator[tuple[float, list[tuple]]]:
        """Yield each text's score and its scored sentence spans at or above ``min_score``."""
        feature_lookup = _FeatureIndex(self.features)
        for batch in batch_by_weight(texts, CHARACTERS_AT_ONCE):
            sentences = _extract_sentence_features(batch)
            sentence_idx, feature_idx = feature_lookup.occurrences(sentences)
            weight_sums = np.bincount(
                sentence_idx, self.weights[feature_idx], len(sentences.text)
            )
            hazard = np.logaddexp(0, self.bias + weight_sums)
            probabilities = -np.expm1(-hazard)
            spans = [[] for _ in batch]
            for index in np.flatnonzero(probabilities >= min_score):
                span = (
                    sentences.start[index],
                    sentences.end[index],
                    probabilities[index],
                )
                spans[sentences.text[index]].append(span)
            yield from zip(
                1 - np.exp(-np.bincount(sentences.text, hazard, len(batch))), spans
            )


def train_toxicity_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    limits: SampleLimits = TRAINING_SAMPLE,
) -> ToxicityModel:
    """Train on a sample, within ``limits``, of the documents in ``labels_df (doc_id, toxic)``.

    The sample is class-balanced if there are enough toxic and clean documents. Null labels are
    ignored, and conflicting labels resolve to toxic. With no toxic examples, all scores are 0.
    """
    sampled_labels_df = (
        balanced_sample(
            binary_labels(labels_df, "toxic"), "doc_id", lit(1), limits.rows
        )
        .orderBy(F.hash("doc_id"), "doc_id")
        .limit(limits.rows)
    )
    examples_df = documents_df.select(document_id(), sanitize_text().alias("text"))
    examples_df = examples_df.join(broadcast(sampled_labels_df), "doc_id").drop(
        "doc_id"
    )
    texts, labels = collect_text_sample(stage(examples_df, "toxicity-examples"), limits)
    is_toxic = np.array(labels, bool)
    if not is_toxic.any():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    return _fit_noisy_or(texts, is_toxic, *_select_toxic_features(texts, is_toxic))


def score_toxicity(
    documents_df: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return each document's ``doc_id``, toxicity ``score`` from 0 to 1, and toxic ``sentences``.

    ``sentences`` holds the ``start``, ``end`` and ``score`` of each sentence scoring at least
    ``sentence_threshold``. Spans are half-open code point ranges covering the first to the last
    letter. Only the text is scored, without truncation. Null text or text with no letters scores 0.
    """

    def score_batch(texts: pa.Array) -> list[tuple]:
        return list(model.judge(texts.to_pylist(), sentence_threshold))

    result = map_column(sanitize_text(), score_batch, _TOXICITY_RESULT_SCHEMA)
    return documents_df.select(document_id(), result.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _feature_buckets(features: np.ndarray) -> np.ndarray:
    return (features >> (64 - BUCKET_BITS)).view(np.int64)


def _extract_sentence_features(texts: Sequence[str]) -> _SentenceFeatures:
    code_points, text_offsets = to_code_points(texts)
    is_letter = letter_mask(code_points)
    word_boundaries = np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1
    starts = word_boundaries[0::2]
    ends = word_boundaries[1::2]

    sentence_ids = np.isin(
        code_points, [ord(char) for char in SENTENCE_TERMINATORS], kind="sort"
    ).cumsum()[starts]
    is_first_word = np.diff(sentence_ids, prepend=-1) != 0
    is_last_word = np.diff(sentence_ids, append=-1) != 0
    text_idx = np.searchsorted(text_offsets, starts[is_first_word]) - 1

    # Hash whole words with their trailing separator to distinguish them from identical stems.
    hasher = RollingHash(np.where(is_letter, code_points, np.uint32(1)))
    features = [hasher.of(starts, ends + 1)]
    feature_words = [np.arange(len(starts))]
    for length in STEM_LENGTHS:
        word_idx = np.flatnonzero(ends - starts >= length)
        features.append(hasher.of(starts[word_idx], starts[word_idx] + length))
        feature_words.append(word_idx)
    text_starts = text_offsets[text_idx] + 1
    contexts = hasher.of(starts, ends.take(feature_words[0] + 2, mode="clip"))
    return _SentenceFeatures(
        text=text_idx,
        start=starts[is_first_word] - text_starts,
        end=ends[is_last_word] - text_starts,
        feature=np.concatenate(features),
        feature_word=np.concatenate(feature_words),
        word_sentence=is_first_word.cumsum() - 1,
        word_context=contexts >> (64 - CONTEXT_BITS),
    )


def _select_toxic_features(
    texts: Sequence[str], is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select features that are overrepresented in toxic documents, adjusting for document length.

    Also return their evidence: the log-likelihood ratio divided by the log of the number of
    features tested. Only occurrences in unseen contexts count. Otherwise every rare word in a
    heavily duplicated text would look toxic.
    """
    clean_bucket_counts = np.zeros(1 << BUCKET_BITS, np.int32)
    toxic_occurrences = []
    seen_contexts = np.zeros(1 << CONTEXT_BITS, bool)
    for text, label in zip(texts, is_toxic):
        sentences = _extract_sentence_features([text])
        contexts, first_idx = np.unique(sentences.word_context, return_index=True)
        is_new = np.zeros(len(sentences.word_context), bool)
        is_new[first_idx] = ~seen_contexts[contexts]
        seen_contexts[contexts] = True
        features, counts = np.unique(
            sentences.feature[is_new[sentences.feature_word]], return_counts=True
        )
        counts = counts.clip(max=MAX_OCCURRENCES_PER_DOCUMENT)
        if label:
            toxic_occurrences.append(features.repeat(counts))
        else:
            clean_bucket_counts[_feature_buckets(features)] += counts

    candidates, n_toxic = np.unique(
        np.concatenate(toxic_occurrences), return_counts=True
    )
    n_clean = clean_bucket_counts[_feature_buckets(candidates)]
    base_rate = (n_toxic.sum() + 1) / (n_toxic.sum() + clean_bucket_counts.sum() + 2)
    rate = n_toxic / (n_toxic + n_clean)
    evidence = n_toxic * np.log(rate / base_rate) + n_clean * np.log(
        (1 - rate + 1e-12) / (1 - base_rate)
    )
    candidates, evidence = candidates[rate > base_rate], evidence[
        rate > base_rate
    ] / np.log(len(candidates) + 2)
    is_selected = evidence >= np.sort(evidence)[-MIN_FEATURES:].min(
        initial=MIN_EVIDENCE
    )
    return candidates[is_selected], evidence[is_selected]


def _find_feature_occurrences(
    texts: Sequence[str], features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text index per sentence, and the sentence and feature indices per occurrence."""
    feature_lookup = _FeatureIndex(features)
    results = []
    text_offset = 0
    sentence_offset = 0
    for batch in batch_by_weight(texts, CHARACTERS_AT_ONCE):
        sentences = _extract_sentence_features(batch)
        sentence_idx, feature_idx = feature_lookup.occurrences(sentences)
        results.append(
            (sentences.text + text_offset, sentence_idx + sentence_offset, feature_idx)
        )
        text_offset += len(batch)
        sentence_offset += len(sentences.text)
    return tuple(np.concatenate(column) for column in zip(*results))


def _fit_noisy_or(
    texts: Sequence[str],
    is_toxic: np.ndarray,
    features: np.ndarray,
    evidence: np.ndarray,
) -> ToxicityModel:
    """Maximise the noisy-OR likelihood with Adam. The last model parameter is the bias.

    Weights are kept non-negative so that padding with benign words cannot mask an insult. A prior
    penalises features with weak evidence and slightly rewards those with strong evidence. Without
    it, an insult that always co-occurs with others in the training data would get no weight.
    """
    sentence_texts, sentence_idx, feature_idx = _find_feature_occurrences(
        texts, features
    )
    # Sentences with no features score the same, so collapse them into one count per document.
    matched_sentences, sentence_idx = np.unique(sentence_idx, return_inverse=True)
    n_unmatched = np.bincount(
        np.delete(sentence_texts, matched_sentences), minlength=len(texts)
    )
    text_idx = np.append(sentence_texts[matched_sentences], np.arange(len(texts)))
    counts = np.append(np.ones(len(matched_sentences)), n_unmatched)

    penalty = (STRONG_EVIDENCE_THRESHOLD - evidence).clip(-MAX_REWARD)
    params = np.append(
        np.zeros(len(features)), -np.log(2 + len(sentence_texts) / is_toxic.sum())
    )
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, TRAINING_STEPS + 1):
        logits = params[-1] + np.bincount(
            sentence_idx, params[feature_idx], len(text_idx)
        )
        hazard = np.logaddexp(0, logits)
        total_hazard = np.bincount(text_idx, counts * hazard).clip(1e-12, 50)
        logit_grad = (
            np.where(is_toxic, -1 / np.expm1(total_hazard), 1.0)[text_idx]
            * counts
            * -np.expm1(-hazard)
        )
        prior_grad = penalty / (1 + params[:-1])
        weight_grad = (
            np.bincount(feature_idx, logit_grad[sentence_idx], len(features))
            + prior_grad
        )
        gradient = np.append(weight_grad, logit_grad.sum())

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - 0.95**step)) + 0.03
        params -= LEARNING_RATE * first_moment / (1 - 0.9**step) / denominator
        # Clamp the bias: any lower and it would only offset growing weights, changing no scores.
        params[-1] = max(params[-1], -np.log(10 * (len(sentence_texts) + 1)))
        params[:-1] = params[:-1].clip(0)
    nonzero_idx = np.flatnonzero(params[:-1])
    return ToxicityModel(features[nonzero_idx], params[nonzero_idx], float(params[-1]))
