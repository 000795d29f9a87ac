"""Tests for CSV and JSON message handling, using the standard library as a reference."""

import csv
import io
import json
import random

import pytest
from pyspark.sql.functions import col, current_timestamp, floor, lit

from deskgauge.feeds import SENTIMENTS
from deskgauge.plans.exports import publish_exports
from deskgauge.sources import csv_files
from deskgauge.sources.csv_exports import parse_feed_records, parse_records_as_maps
from deskgauge.sources.messages import decode
from deskgauge.sources.topics import FolderTopics, from_kafka_records
from deskgauge.streaming.feed_jobs import clean_messages
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    override_spark_conf,
    collect_rows,
)

EDGE_CASE_CHARS = [
    "a",
    " ",
    ",",
    '"',
    "\n",
    "\r\n",
    "\\",
    "é",
    "\U0001f642",
    "\u2028",
    "'",
    "\0",
    "\t",
]

# Synthetic payloads that are intentionally malformed.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"17",
    b"[]",
    b'[{"comment": "x"}]',
    b'{"comment": "x"',
    b'{"comment": "x"} trailing',
    b'{"comment": "x"}{"comment": "y"}',
    b'{"comment": "x"},{"comment": "y"}',
    b'{"comment": "x"},null]',
    b'{"comment": "x"},null]}',
    b'{"comment": "x",}',
    b"{'comment': 'x'}",
    b'{"comment": "\xff"}',
    b'{"comment": "x", "other": [1,}',
]


def files(spark, *contents):
    rows = [
        (file_id, "sentiments", content) for file_id, content in enumerate(contents)
    ]
    return spark.createDataFrame(rows, "file_id bigint, feed string, content string")


def make_payload_df(spark, payloads):
    return spark.createDataFrame(
        list(enumerate(payloads)), "msg_offset bigint, payload binary"
    )


def generate_edge_case_text(rng):
    return "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(5)))


@pytest.fixture(scope="module")
def awkward_files():
    """Return CSV contents with random headers and dialects, and their expected records."""
    rng = random.Random(3)
    contents, records = [], []
    for file_id in range(30):
        header = rng.sample(
            [*SENTIMENTS.fields, "year", 'odd, "name"'], rng.randrange(1, 12)
        )
        rows = [
            [generate_edge_case_text(rng) for _ in header]
            for _ in range(rng.randrange(20))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_ending = rng.choice(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
            [header, *rows]
        )
        contents.append(buffer.getvalue().removesuffix(rng.choice(["", line_ending])))
        records += [(file_id, dict(zip(header, row))) for row in rows]
    return contents, records


def test_csv_columns_are_resolved_by_header_name(spark, awkward_files):
    contents, records = awkward_files
    expected = [
        (file_id, *(record.get(field) or None for field in SENTIMENTS.fields))
        for file_id, record in records
    ]
    assert_same_rows(parse_feed_records(files(spark, *contents), SENTIMENTS), expected)


def test_published_messages_preserve_source_records(spark, awkward_files, output):
    contents, records = awkward_files
    topics = FolderTopics(spark, output)
    for _ in range(2):
        publish_exports(files(spark, *contents), topics, [SENTIMENTS])
    messages = topics.read(SENTIMENTS).collect()
    assert len({message.msg_offset for message in messages}) == len(messages)
    assert sorted(
        sorted(json.loads(message.payload).items()) for message in messages
    ) == sorted(sorted(record.items()) for _, record in records * 2)


def test_parses_ragged_csv_files(spark):
    contents = [
        '\n\r\nuser_id,comment\n\nshort\nlong,b,surplus\r\n\r\n,\n" ",15" screen\n',
        "\ufeffcomment,user_id\nlone\rreturn,marked",
        "user_id,comment",
        "",
    ]
    assert_same_rows(
        parse_feed_records(files(spark, *contents), SENTIMENTS).select(
            "user_id", "comment"
        ),
        [
            ("short", None),
            ("long", "b"),
            (None, None),
            (" ", '15" screen'),
            ("marked", "lone\rreturn"),
        ],
    )


@pytest.mark.parametrize(
    "lines_per_chunk, least_pieces", [(1, 700), (7, 100), (20_000, 5)]
)
def test_parsed_records_are_independent_of_chunk_size(
    spark, tmp_path, monkeypatch, lines_per_chunk, least_pieces
):
    rng = random.Random(9)
    valid_csv = io.StringIO()
    rows = [
        (f"u{i}", "", generate_edge_case_text(rng) + "\n\n" * (i % 4))
        for i in range(400)
    ]
    csv.writer(valid_csv).writerows(
        [[], [], ["user_id", "two\nlines", "comment"], *rows]
    )
    unquoted_lines = "".join(f"p{i},fine\n" for i in range(200))
    # Quoting is intentionally malformed in all but the first file.
    contents = [
        valid_csv.getvalue(),
        f'\ufeffuser_id,comment\nbare,27" screen\n{unquoted_lines}quoted,"a\nb"\n',
        f'user_id,comment\nunclosed,"never\n{unquoted_lines}',
        *(
            "user_id,comment\n" + "".join(rng.choices('a",\n', k=400)) + "\n"
            for _ in range(4)
        ),
        "",
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content.encode())
    monkeypatch.setattr(csv_files, "LINES_PER_CHUNK", lines_per_chunk)
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        chunks_df = csv_files.read_csv_files(spark, {SENTIMENTS: f"{tmp_path}/*.csv"})
    assert chunks_df.count() >= least_pieces
    chunked_rows, whole_file_rows = (
        collect_rows(
            parse_feed_records(source_df, SENTIMENTS).select("user_id", "comment")
        )
        for source_df in (chunks_df, files(spark, *contents))
    )
    assert_same_rows(chunked_rows, whole_file_rows)
    assert {(user_id, comment or None) for user_id, _, comment in rows} < set(
        chunked_rows
    )


def test_duplicate_header_uses_first_column(spark):
    (record,) = parse_records_as_maps(
        files(spark, "a,b,a,c\n1,2,3"), SENTIMENTS
    ).collect()
    assert record.members == {"a": "1", "b": "2", "c": ""}


def test_large_csv_field_is_not_truncated(spark):
    comment = 'say "so",\n' * 200_000
    content = 'comment\n"' + comment.replace('"', '""') + '"\n'
    assert collect_rows(
        parse_feed_records(files(spark, content), SENTIMENTS).select("comment")
    ) == [(comment,)]


def test_payload_is_malformed_unless_single_json_object(spark):
    expected = [
        (offset, True, *[None] * 9) for offset in range(len(MALFORMED_PAYLOADS))
    ]
    assert_same_rows(
        decode(make_payload_df(spark, MALFORMED_PAYLOADS), SENTIMENTS), expected
    )


def test_json_fields_are_decoded_as_strings(spark):
    rng = random.Random(4)
    texts = [generate_edge_case_text(rng) for _ in range(100)]
    cases = {
        "{}": None,
        '{"comment": null}': None,
        '{"Comment": "x", "agent": {"comment": "nested"}}': None,
        ' {\n"comment":\t12345678901234567890 }\n': "12345678901234567890",
        '{"comment": true}': "true",
        **{
            json.dumps({"comment": text}, ensure_ascii=len(text) < 3): text
            for text in texts
        },
    }
    decoded_df = decode(
        make_payload_df(spark, [case.encode() for case in cases]), SENTIMENTS
    )
    assert_same_rows(
        decoded_df.select("msg_offset", "malformed", "comment"),
        [(offset, False, comment) for offset, comment in enumerate(cases.values())],
    )


def test_downstream_filters_do_not_reparse_payload(spark):
    cleaned_df = clean_messages(make_payload_df(spark, [b"{}"]), SENTIMENTS).filter(
        "score_sentiment < 3"
    )
    assert get_physical_plan(cleaned_df).count("from_json") == 1


def test_message_offsets_are_unique_across_kafka_partitions(spark):
    kafka_df = spark.range(6).select(
        (col("id") % 2).cast("int").alias("partition"),
        floor(col("id") / 2).alias("offset"),
        current_timestamp().alias("timestamp"),
        lit(b"{}").alias("value"),
    )
    messages_df = from_kafka_records(kafka_df)
    assert messages_df.columns == ["msg_offset", "arrived_at", "payload"]
    assert messages_df.select("msg_offset").distinct().count() == 6
