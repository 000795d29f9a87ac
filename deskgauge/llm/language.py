"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
Each character n-gram of a word (n = 1 to 4, including word boundaries) is hashed to an embedding,
and a text is represented by the mean of its embeddings. Held-out documents are used to calibrate
the softmax temperature and the confidence threshold below which a prediction is rejected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from deskgauge.llm.batches import (
    batch_by_weight,
    document_id,
    map_column,
    sanitize_text,
)
from deskgauge.llm.characters import (
    CHARACTERS_AT_ONCE,
    HASH_MULTIPLIER,
    letter_mask,
    to_code_points,
)
from deskgauge.llm.training import SampleLimits, collect_text_sample

UNDETERMINED = "und"
TRAINING_SAMPLE = SampleLimits(rows=20_000, text_bytes=4 << 20)

BUCKET_BITS = 18
EMBEDDING_DIM = 16
TRAINING_STEPS = 1_500
BATCH_SIZE = 16
LEARNING_RATE = 0.5
CALIBRATION_PASSAGES = 4_000
# Train and calibrate on passages of these lengths, so that short texts are also classified well.
PASSAGE_LENGTH_RANGE = (8, 400)
# Bounds on the rejection threshold, on a scale from chance level (0) to certainty (1).
THRESHOLD_RANGE = (0.25, 0.5)

_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. The ``output`` weights are already temperature-scaled."""

    languages: Sequence[str]
    embeddings: np.ndarray
    output: np.ndarray
    min_confidence: float

    def predict(self, texts: Sequence[str]) -> Iterator[tuple[str, float, bool]]:
        """Yield each text's predicted language, its probability, and a low-confidence flag."""
        buckets, text_offsets = _hash_subwords(texts)
        counts = np.add.reduceat(np.count_nonzero(buckets, axis=0), text_offsets[:-1])
        vectors = sum(self.embeddings.take(row, axis=0) for row in buckets)
        means = (
            np.add.reduceat(vectors, text_offsets[:-1], dtype=float)
            / np.maximum(counts, 1)[:, None]
        )
        for count, probs in zip(counts, _softmax(means @ self.output)):
            confidence = float(probs.max())
            if count and self.languages:
                yield self.languages[
                    probs.argmax()
                ], confidence, confidence < self.min_confidence
            else:
                yield UNDETERMINED, 0.0, not count


def train_language_model(
    documents: DataFrame,
    sample: SampleLimits = TRAINING_SAMPLE,
    max_false_rejection: float = 0.01,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model to a bounded ``sample`` of documents with a ``lang`` and at least one letter.

    The rejection threshold is the ``max_false_rejection`` quantile of the scores of correctly
    classified calibration passages, clipped to ``THRESHOLD_RANGE``. Incorrect labels and
    mixed-language documents therefore cannot inflate it.
    """
    examples = documents.select(
        sanitize_text().alias("text"), col("lang").alias("label")
    )
    texts, labels = collect_text_sample(
        examples.filter(col("label").isNotNull() & col("text").rlike(r"\p{L}")), sample
    )
    if not texts:
        return LanguageModel(
            [], np.zeros((1 << BUCKET_BITS, 1), np.float32), np.ones((1, 1)), 0.0
        )

    languages, class_ids = np.unique(np.array(labels, object), return_inverse=True)
    is_holdout = np.zeros(len(texts), bool)
    for class_id in range(len(languages)):
        is_holdout[np.flatnonzero(class_ids == class_id)[4::5]] = True

    rng = np.random.default_rng(seed)
    sampler = _PassageSampler(texts, class_ids, rng)
    embeddings, output_weights = _fit_sgd(
        sampler, np.flatnonzero(~is_holdout), len(languages), rng
    )

    calibration_indices = np.flatnonzero(
        is_holdout if is_holdout.any() else ~is_holdout
    )
    bags, targets = sampler.draw(calibration_indices, CALIBRATION_PASSAGES)
    logits = (
        np.array([embeddings[bag].sum(axis=0) / max(len(bag), 1) for bag in bags])
        @ output_weights
    )
    temperature = _fit_temperature(logits, targets)
    threshold = _calibrate_threshold(
        _softmax(logits / temperature), targets, max_false_rejection
    )
    if len(languages) < EMBEDDING_DIM:
        # Averaging commutes with the linear output layer, and narrower rows are faster to sum.
        embeddings, output_weights = embeddings @ output_weights, np.eye(len(languages))
    return LanguageModel(
        list(languages), embeddings, output_weights / temperature, threshold
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its probability ``score`` and ``rejected`` per document.

    Predictions use only the text, untruncated. A null text or one without letters is rejected as
    ``und`` with score 0. Ties go to the first language in order. A model trained on an empty
    sample always predicts ``und`` and rejects only texts without letters.
    """
    predictions = documents.select(
        document_id(), _predict_language(model).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def drop_rejected(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop documents whose language prediction is rejected, preserving all columns."""
    return documents.filter(~_predict_language(model)["rejected"])


def _predict_language(model: LanguageModel) -> Column:
    def predict(texts: pa.Array) -> list[tuple]:
        batches = batch_by_weight(texts.to_pylist(), CHARACTERS_AT_ONCE)
        return [prediction for batch in batches for prediction in model.predict(batch)]

    return map_column(sanitize_text(), predict, _PREDICTION_SCHEMA)


def _hash_subwords(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets by n-gram length and position (0 if no subword), and the text offsets."""
    code_points, text_offsets = to_code_points(texts)
    size = len(code_points)
    is_letter = np.append(letter_mask(code_points), [False] * 3)
    symbols = np.append(code_points, np.zeros(3, np.uint32)) * is_letter + np.uint32(1)
    first, second, third = (is_letter[offset : offset + size] for offset in range(3))
    within_word = (first, first | second, second, second & third)

    buckets = np.empty((len(within_word), size), np.uint32)
    hashes = np.zeros(size, np.uint32)
    for offset, is_valid in enumerate(within_word):
        hashes = (hashes + symbols[offset : offset + size]) * np.uint32(
            HASH_MULTIPLIER >> 32
        )
        buckets[offset] = np.maximum(hashes >> (32 - BUCKET_BITS), 1) * is_valid
    return buckets, text_offsets


@dataclass(frozen=True)
class _PassageSampler:
    """Samples passages at random offsets in the texts."""

    texts: Sequence[str]
    classes: np.ndarray
    random: np.random.Generator

    def draw(
        self, text_indices: np.ndarray, count: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        sampled_indices = self.random.choice(text_indices, count)
        lengths = np.exp(
            self.random.uniform(*np.log(PASSAGE_LENGTH_RANGE), count)
        ).astype(int)
        passages = []
        for index, length, start_fraction in zip(
            sampled_indices, lengths, self.random.random(count)
        ):
            start = int(start_fraction * max(len(self.texts[index]) - length, 0))
            passages.append(self.texts[index][start : start + length])
        buckets, text_offsets = _hash_subwords(passages)
        bags = [ids[ids > 0] for ids in np.split(buckets, text_offsets[1:-1], axis=1)]
        return bags, self.classes[sampled_indices]


def _fit_sgd(
    sampler: _PassageSampler,
    train_indices: np.ndarray,
    n_classes: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy loss with SGD. Embeddings of unseen subwords remain zero."""
    embeddings = np.zeros((1 << BUCKET_BITS, EMBEDDING_DIM), np.float32)
    output_weights = rng.standard_normal((EMBEDDING_DIM, n_classes), np.float32)
    for learning_rate in np.linspace(LEARNING_RATE, 0, TRAINING_STEPS, endpoint=False):
        bags, targets = sampler.draw(train_indices, BATCH_SIZE)
        bag_sizes = np.array([len(bag) for bag in bags])
        bucket_ids, column_indices = np.unique(
            np.concatenate(bags), return_inverse=True
        )
        flat_indices = (
            np.repeat(np.arange(len(bags)), bag_sizes) * len(bucket_ids)
            + column_indices
        )
        counts = np.bincount(
            flat_indices, minlength=len(bags) * len(bucket_ids)
        ).reshape(len(bags), len(bucket_ids))
        frequencies = counts / np.maximum(bag_sizes, 1)[:, None]

        hidden = frequencies @ embeddings[bucket_ids]
        grad_logits = _softmax(hidden @ output_weights)
        grad_logits[np.arange(len(bags)), targets] -= 1
        embeddings[bucket_ids] -= frequencies.T @ (
            learning_rate * grad_logits @ output_weights.T
        )
        output_weights -= learning_rate * hidden.T @ grad_logits / len(bags)
    return embeddings, output_weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True), dtype=float)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    def compute_log_loss(temperature: float) -> float:
        target_probs = _softmax(logits / temperature)[np.arange(len(targets)), targets]
        return -np.log(target_probs + 1e-12).mean()

    return float(min(np.geomspace(0.5, 20, 60), key=compute_log_loss))


def _calibrate_threshold(
    probs: np.ndarray, targets: np.ndarray, max_false_rejection: float
) -> float:
    correct_scores = probs.max(axis=1)[probs.argmax(axis=1) == targets]
    threshold = np.quantile(
        np.append(correct_scores, 0), max_false_rejection, method="lower"
    )
    chance_level = 1 / probs.shape[1]
    return float(
        np.clip(
            threshold,
            *(chance_level + (1 - chance_level) * bound for bound in THRESHOLD_RANGE),
        )
    )
