"""Detect and redact secrets using value patterns and variable names.

Regular expressions match values that look like secrets. Each assignment is also scored by name
sensitivity and value plausibility. Constants are propagated through variables, concatenation and
interpolation, so a literal with a non-sensitive name is still detected if a password uses it.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from deskgauge.llm.assignments import ASSIGNMENT_PREFILTER_PATTERN, parse_assignments
from deskgauge.llm.batches import document_id, map_column, sanitize_text

MIN_SCORE = 0.5
MASK = "[SECRET]"

# Maps each kind to a regex whose last group captures the value, and the minimum value length.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        8,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f][0-9a-f]{31,})"), 32),
}
LITERAL_KIND = "literal"
FINDING_KINDS = (*PATTERNS, LITERAL_KIND)

# Sensitivity scores, matched against a name's lowercased words. The first match is used.
NAME_SCORES = (
    (
        re.compile(
            r"\b(file|path|dir|url|uri|name|type|id|size|length|count|label|hint)$"
        ),
        0.0,
    ),
    (re.compile(r"\bpublic\b"), 0.0),
    (
        re.compile(r"(password|passwd|passphrase|\bpwd|secret|token|credential)s?\b"),
        1.0,
    ),
    (
        re.compile(
            r"(api|access|private|signing|encryption|auth|master|license) ?key\b"
        ),
        1.0,
    ),
    (re.compile(r"\b(authorization|bearer|pass)$"), 0.8),
    (re.compile(r"\b(key|auth|salt|signature|dsn)$"), 0.55),
)
PLACEHOLDER_PATTERN = re.compile(
    r"change_?me|example|dummy|sample|todo|none|null|true|false|redacted|your[ _-].*"
    r"|<.*>|\[.*\]|\{.*\}|%\w*%?",
    re.IGNORECASE,
)
DISTINCT_CHARS_THRESHOLD = 12

_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, value_start: long, name: string,"
    " score: double>>"
)


class Finding(NamedTuple):
    """The span of a detected secret, as code point offsets with an exclusive end.

    For pattern findings, the span covers the full match, which may begin with a name. The secret
    value runs from ``value_start`` to ``end``.
    """

    kind: str
    start: int
    end: int
    value_start: int
    name: str | None = None
    score: float = 1.0


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    """Return all findings in a text, sorted by start offset and then ``FINDING_KINDS`` order."""
    findings = [
        Finding(kind, *match.span(), match.start(pattern.groups))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    literals_by_span = {
        (finding.start, finding.end): finding
        for finding in _find_sensitive_literals(text, min_score)
    }
    findings.extend(literals_by_span.values())
    return sorted(
        findings,
        key=lambda finding: (
            finding.start,
            FINDING_KINDS.index(finding.kind),
            finding.end,
        ),
    )


def scan_secrets(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return each document's ``doc_id`` and ``secrets``, an array of ``Finding`` structs.

    Findings of different kinds may overlap. Null or empty text has no findings.
    """

    def scan_batch(texts: pa.Array) -> list[list[Finding]]:
        return [find_secrets(text, min_score) for text in _prefilter_texts(texts)]

    secrets = map_column(sanitize_text(), scan_batch, _FINDINGS_SCHEMA)
    return documents.select(document_id(), secrets.alias("secrets"))


def redact_secrets(
    documents: DataFrame, mask: str = MASK, min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, preserving all other columns.

    Only values are masked, and overlapping values share a single mask. Null text and text without
    secrets are left unchanged.
    """

    def redact(text: str) -> str | None:
        spans = sorted(
            (finding.value_start, finding.end)
            for finding in find_secrets(text, min_score)
        )
        segments, offset = [], 0
        for start, end in spans:
            if start > offset or not segments:
                segments.append(text[offset:start])
            offset = max(offset, end)
        return mask.join([*segments, text[offset:]]) if segments else None

    redacted = map_column(
        sanitize_text(),
        lambda texts: list(map(redact, _prefilter_texts(texts))),
        "string",
    )
    return documents.withColumn("text", coalesce(redacted, "text"))


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a variable or setting with this name is to hold a secret."""
    words = " ".join(_NAME_WORD_PATTERN.findall(name)).lower()
    return next((score for pattern, score in NAME_SCORES if pattern.search(words)), 0.0)


def _prefilter_texts(texts: pa.Array) -> list[str]:
    """Replace texts that cannot contain a finding with empty strings, in one fast regex pass."""
    is_candidate = pc.match_substring_regex(
        texts, ASSIGNMENT_PREFILTER_PATTERN + "|AKIA|[0-9a-f]{32}"
    )
    return pc.if_else(is_candidate, texts, "").to_pylist()


def _score_value_plausibility(characters: set[str], is_quoted: bool) -> float:
    """Score a value's plausibility. Unquoted values, mostly prose or variables, need a digit."""
    if len(characters) < 4:
        return 0.0
    diversity = min(len(characters) / DISTINCT_CHARS_THRESHOLD, 1)
    has_digit = any(character.isdigit() for character in characters)
    return (0.5 if is_quoted else 0.15) + 0.3 * diversity + 0.2 * has_digit


def _find_sensitive_literals(text: str, min_score: float) -> Iterator[Finding]:
    """Find sensitive literals by propagating assigned values forward and their scores backward."""
    assignments = parse_assignments(text)
    value_features: list[tuple[set[str], bool]] = []
    scored_names: list[tuple[float, str]] = []
    for assignment in assignments:
        assignment.literals = [
            (start, end)
            for start, end in assignment.literals
            if start < end and not PLACEHOLDER_PATTERN.fullmatch(text, start, end)
        ]
        literal_texts = (text[start:end] for start, end in assignment.literals)
        characters = set().union(
            *literal_texts,
            *(value_features[source][0] for source in assignment.sources)
        )
        value_features.append(
            (
                characters,
                assignment.is_quoted
                or any(value_features[source][1] for source in assignment.sources),
            )
        )
        scored_names.append(
            (
                score_name_sensitivity(assignment.name)
                * _score_value_plausibility(*value_features[-1]),
                assignment.name,
            )
        )

    for index, assignment in reversed(list(enumerate(assignments))):
        score, name = scored_names[index]
        if score >= min_score:
            for source in assignment.sources:
                scored_names[source] = max(scored_names[source], scored_names[index])
            for start, end in assignment.literals:
                yield Finding(LITERAL_KIND, start, end, start, name, score)
