"""Quality rules with cutoffs calibrated to bound the false rejection rate.

This follows Angelopoulos et al., "Learn then Test" (2021). A third of the labelled documents is
used to learn a path of increasingly strict cutoffs, and the rest form the holdout set. In each
stratum, the steps are tested in order on the holdout using an exact binomial bound on the false
rejection rate, and the last passing step is used. Fixed-sequence testing needs no correction for
the number of steps, and a Bonferroni correction accounts for the number of strata.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    create_map,
    expr,
    get,
    lit,
    when,
)

from deskgauge.llm.batches import document_id, map_column, sanitize_text
from deskgauge.llm.training import binary_labels, uniform
from deskgauge.operators.joins import lookup
from deskgauge.scratch import stage

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
WHITESPACE = b" \t\n\v\f\r"
HOLDOUT_FRACTION = 2 / 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


@dataclass(frozen=True)
class Rule:
    """Rejects a document if ``signal``, a SQL expression over its counts, exceeds a cutoff."""

    name: str
    signal: str
    cutoffs: tuple[float, ...]


RULES = (
    Rule("symbols", "n_symbols / n_words", (2, 1, 0.5, 0.25, 0.1, 0.05)),
    Rule("repeated_lines", "n_dup_lines / n_lines", (0.8, 0.6, 0.45, 0.3, 0.2)),
    Rule("repeated_phrases", "n_repeat_words / n_words", (0.15, 0.1, 0.05)),
    Rule("capitals", "n_capitals / word_chars", (0.6, 0.45, 0.3, 0.2)),
    Rule("long_words", "word_chars / n_words", (30, 20, 15, 12, 10)),
    Rule("short_words", "n_words / word_chars", (0.8, 0.5, 0.4, 0.33)),
)

# One step of the cutoff path: a rule and its new, stricter cutoff.
CutoffStep = tuple[Rule, float]


def measure(documents: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, ``in_holdout``, ``COUNT_COLUMNS`` and ``base_failed``.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words inside repeated 5-grams. A document fails the
    base rules if it has fewer than ten words (including null or empty text) or if over 20% of its
    words are repeated. Identical texts always fall on the same side of the holdout split.
    """

    def count_batch(texts: pa.Array) -> list[tuple]:
        return [_compute_text_counts(text) for text in texts.to_pylist()]

    counts_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        documents.select(
            document_id(),
            col(stratum_col).alias("stratum"),
            (uniform(sanitize_text()) < HOLDOUT_FRACTION).alias("in_holdout"),
            map_column(
                sanitize_text().cast("binary"), count_batch, counts_schema
            ).alias("counts"),
        )
        .select("doc_id", "stratum", "in_holdout", "counts.*")
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)
    )


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Evaluate each document against cutoffs certified on all of ``labels (doc_id, quality)``.

    With probability ``confidence``, simultaneously across all strata, the cutoffs reject at most
    ``max_false_rejection`` of the good documents that pass the base rules. This assumes the
    labelled documents are a random sample of their stratum.

    Returns the columns of ``measure`` plus ``kept``, ``failed_rule`` (if any), and the stratum's
    ``cutoffs`` and ``false_rejection_bound``. Null is its own stratum. Strata with too few labels
    to certify any cutoff use only the base rules. Null labels are ignored, a document with
    conflicting labels is treated as good, and a signal equal to its cutoff passes.
    """
    metrics = stage(measure(documents, stratum_col), "quality-counts")
    quality_labels = binary_labels(labels, "quality")
    labelled = lookup(metrics.filter("not base_failed"), quality_labels, ["doc_id"])
    path = _path(labelled.filter("not in_holdout"), rules)
    certified = _certify_cutoffs(
        labelled.filter("in_holdout and label = 1"),
        path,
        max_false_rejection,
        1 - confidence,
    )

    num_steps = coalesce("steps", lit(0))
    first_failure = when(~col("base_failed"), _count_steps_passed(path))
    rule_names = lit([rule.name for rule, _ in path]).cast("array<string>")
    failed_rule = when(first_failure < num_steps, get(rule_names, first_failure))
    cutoffs_by_step = array(
        *(_build_cutoff_map(path[:length]) for length in range(len(path) + 1))
    )
    return lookup(metrics, certified, ["stratum"], "left").select(
        *metrics.columns,
        (~col("base_failed") & failed_rule.isNull()).alias("kept"),
        failed_rule.alias("failed_rule"),
        get(cutoffs_by_step, num_steps).alias("cutoffs"),
        coalesce("bound", lit(0.0)).alias("false_rejection_bound"),
    )


def clopper_pearson_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound on the failure rate at confidence ``1 - alpha``."""
    if failures >= trials:
        return 1.0
    counts = np.arange(failures + 1)
    log_binomial_coeffs = np.append(
        0, np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))
    )
    low, high = failures / trials, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        log_pmf = (
            log_binomial_coeffs
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        )
        low, high = (rate, high) if np.exp(log_pmf).sum() > alpha else (low, rate)
    return high


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    continuation_bytes = byte_counts[0x80:0xC0].sum()
    return (
        len(words),
        len(text) - continuation_bytes - byte_counts[list(WHITESPACE)].sum(),
        byte_counts[list(SYMBOLS)].sum(),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        byte_counts[ord("A") : ord("Z") + 1].sum(),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


def _exceeds_cutoff(step: CutoffStep) -> Column:
    rule, cutoff = step
    return expr(rule.signal) > cutoff


def _count_steps_passed(path: Sequence[CutoffStep]) -> Column:
    """Count the cutoff steps a document passes before its first failure."""
    failures = (when(_exceeds_cutoff(step), index) for index, step in enumerate(path))
    return coalesce(*failures, lit(len(path)))


def _build_cutoff_map(path: Sequence[CutoffStep]) -> Column:
    latest_cutoffs = {rule.name: float(cutoff) for rule, cutoff in path}
    entries = (lit(value) for entry in latest_cutoffs.items() for value in entry)
    return create_map(*entries).cast("map<string, double>")


def _path(labelled: DataFrame, rules: Sequence[Rule]) -> list[CutoffStep]:
    """Greedily select steps that reject more bad than good documents, most discriminative first.

    Documents are grouped by the cutoffs they exceed, so the rules bound the collected row count.
    """
    steps = [
        (rule, cutoff)
        for rule in rules
        for cutoff in sorted(rule.cutoffs, reverse=True)
    ]
    patterns = (
        labelled.groupBy(array(*map(_exceeds_cutoff, steps)).alias("fails"))
        .agg(count_if(col("label") == 0), count_if(col("label") == 1))
        .collect()
    )
    path = []
    while patterns and steps:
        failure_matrix, bad_counts, good_counts = (
            np.array(column) for column in zip(*patterns)
        )
        true_rejections = bad_counts @ failure_matrix
        false_rejections = good_counts @ failure_matrix
        best_index = int(
            ((true_rejections - false_rejections) / (false_rejections + 1)).argmax()
        )
        if true_rejections[best_index] <= false_rejections[best_index]:
            break
        path.append(steps[best_index])
        patterns = [pattern for pattern in patterns if not pattern.fails[best_index]]
    return path


def _certify_cutoffs(
    good_documents: DataFrame,
    path: Sequence[CutoffStep],
    max_false_rejection: float,
    alpha: float,
) -> DataFrame:
    """Return the number of certified ``steps`` and the false rejection ``bound`` per stratum."""
    path_length = len(path)
    step_counts = (
        count_if(col("passed") == num_steps) for num_steps in range(path_length + 1)
    )
    strata = stage(
        good_documents.select("stratum", _count_steps_passed(path).alias("passed"))
        .groupBy("stratum")
        .agg(array(*step_counts).alias("tally")),
        "quality-strata",
    )
    alpha_per_stratum = alpha / max(strata.count(), 1)

    def run_fixed_sequence_test(histogram: list[int]) -> tuple[int, float]:
        certified = (0, 0.0)
        for num_steps in range(1, path_length + 1):
            bound = clopper_pearson_upper_bound(
                sum(histogram[:num_steps]), sum(histogram), alpha_per_stratum
            )
            if bound > max_false_rejection:
                break
            certified = (num_steps, bound)
        return certified

    outcome = map_column(
        col("tally"),
        lambda batch: [
            run_fixed_sequence_test(histogram) for histogram in batch.to_pylist()
        ],
        "steps int, bound double",
    )
    results = strata.select("stratum", outcome.alias("outcome")).select(
        "stratum", "outcome.*"
    )
    return stage(results, "quality-cutoffs")
