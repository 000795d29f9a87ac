"""Test secret detection and redaction. All credentials are synthetic."""

import hashlib
import random
import re
import time

import pytest

from deskgauge.llm import queries, secret_scan
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support import assert_same_rows

SECRET_ASSIGNMENT_PATTERN = (
    r"(?ai)(password|passwd|secret|token|api_?key)"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
PLAIN = [
    ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def literals(text):
    findings = secret_scan.find_secrets(text)
    return [text[span.start : span.end] for span in findings if span.kind == "literal"]


@pytest.mark.parametrize(
    "text",
    [
        'db_password: str = "m4de-up v@lue"',
        "const clientSecret = 'm4de-up v@lue';",
        "apiKey := `m4de-up v@lue`",
        '{"auth": {"access_token": "m4de-up v@lue"}}',
        "$config['smtp.pwd'] => 'm4de-up v@lue',",
        '#define SIGNING_KEY "m4de-up v@lue"',
        "define('DB_PASSWORD', 'm4de-up v@lue');",
        'client.setPassphrase("m4de-up v@lue")',
        '<add key="ApiKey" value="m4de-up v@lue"/>',
        '- name: DB_PASSWORD\n  value: "m4de-up v@lue"',
        'connect(user="ann", password=(\n    """m4de-up v@lue"""))',
        "It's in prose that doesn't close its quotes: secret = 'm4de-up v@lue' and so on.",
    ],
)
def test_detects_quoted_values_across_syntaxes(text):
    assert literals(text) == ["m4de-up v@lue"]


@pytest.mark.parametrize(
    "text",
    [
        "export DB_PASS=m4deUp!valu3",
        "database:\n  password: m4deUp!valu3\n",
        "<Password>m4deUp!valu3</Password>",
        "run --api-key=m4deUp!valu3 --quiet",
        'dsn_name = "Server=db;Pwd=m4deUp!valu3;Port=1"',
    ],
)
def test_detects_unquoted_values(text):
    assert literals(text) == ["m4deUp!valu3"]


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            'a = "m4de"\nb = a\nc = "unused 1"\npassword = b + "Up" + "77"',
            ["m4de", "Up", "77"],
        ),
        ('a = "first 1"\na = "second 2"\ntoken = a\na = "third 3"', ["second 2"]),
        ('PART=m4deUp77\nSECRET="x-${PART}"', ["m4deUp77", "x-"]),
        ('$part = "m4deUp"; $secret = $part . "77";', ["m4deUp", "77"]),
        ('part = "m4deUp77"; self.token = f"{part}"', ["m4deUp77"]),
    ],
)
def test_resolves_constants_to_literals(text, expected):
    assert literals(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        'password = os.environ["DB_PASSWORD"]',
        "password = user_input",
        'password = "changeme"',
        'token = "${TOKEN}"',
        'password_file = "/run/vault/db1"',
        'tokenizer = "word-bpe-49k"',
        'if password == "m4deUp77": pass',
        "The secret: nobody knows.",
    ],
)
def test_ignores_non_secret_assignments(text):
    assert literals(text) == []


@pytest.mark.parametrize(
    "unit", ["a=", 'a="', "a = a + a\n", 'token = token + "x1"\n', "(", "a-"]
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    secret_scan.find_secrets('a = "m4deUp"\n' + unit * 20_000)
    assert time.process_time() - start_time < 10


def test_pattern_finding_spans_full_match_and_records_value_offset():
    text = "é Token: 'm4deUp77' and token=short"
    (finding,) = (
        span for span in secret_scan.find_secrets(text) if span.kind == "assign"
    )
    assert text[finding.start : finding.end] == "Token: 'm4deUp77"
    assert text[finding.value_start : finding.end] == "m4deUp77"


def test_query_returns_all_pattern_matches_for_edge_case_and_duplicate_rows(
    spark, tmp_path
):
    rng = random.Random(1)
    fragments = [
        *(
            "Token",
            "api_key",
            "paſſwd",
            "SECRET",
            "=",
            ":",
            '"',
            " ",
            " ",
            "\n",
            "\U0001f642",
        ),
        *("AKIA", "MADEUP000000", "0123456789abcdef", "a", "m4de/Up."),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=150)) for _ in range(200)),
    ]
    rows = [*enumerate(texts), (9, texts[9]), (None, "é " * 200_000 + texts[10])]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.secret_spans(spark, str(tmp_path)).collect()

    def run_reference_scan(text):
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_length) in enumerate(PLAIN)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        serialized_spans = ",".join(span[2] for span in spans)
        counts = (
            sum(span[1] == pattern_index for span in spans)
            for pattern_index in range(3)
        )
        return (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    assert_same_rows(
        [
            (*row[:5], re.sub(r"literal:\d+:\d+,?", "", row.spans).strip(","))
            for row in result
        ],
        [(doc_id, *run_reference_scan(text)) for doc_id, text in rows],
    )
    assert all(any(row[column] for row in result) for column in (1, 2, 3))


def test_redaction_is_idempotent_and_masks_only_secret_values(spark):
    secret_text = f'é token = "{"ab12" * 10}", x = "m4de up"; pwd = x'
    documents_df = table(spark, enumerate([*EDGE_CASE_TEXTS, secret_text]))
    redacted_df = secret_scan.redact_secrets(secret_scan.redact_secrets(documents_df))
    assert redacted_df.columns == documents_df.columns
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        enumerate([*EDGE_CASE_TEXTS, 'é token = "[SECRET]", x = "[SECRET]"; pwd = x']),
    )
    assert secret_scan.scan_secrets(table(spark, [])).count() == 0
