"""Test WARC round trips, verifying archives with the standard library's gzip and hashlib."""

import base64
import gzip
import hashlib
import random
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from deskgauge.definitions import resolve_definition
from deskgauge.llm import queries, warc
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table
from tests.support import assert_matches_sql, assert_same_rows, get_data_dir

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic payload that mimics the boundary between two WARC records.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_reference_records(archive_dir):
    for path in Path(archive_dir).glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header_block, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = header_block.decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            size = int(headers["Content-Length"])
            assert version == "WARC/1.1" and remaining[size : size + 4] == b"\r\n\r\n"
            yield headers, remaining[:size].split(b"\r\n\r\n", 1)[1]
            remaining = remaining[size + 4 :]


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        FAKE_WARC_HEADER,
        "é" * 1_200_000,
        *["hot"] * 50,
        FAKE_WARC_HEADER,
    ]
    rows = [
        (page_id, f"http://a.test/{page_id}\r\nInjected: 1", text)
        for page_id, text in enumerate(texts)
    ]
    rows += [rows[3], (None, None, "one"), (None, "", "only a null id")]
    table(spark, rows[::-1], PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    archive_dir = str(tmp_path / "with space")

    first_id_by_payload, expected = {}, []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        expected.append((page_id, len(payload), digest(payload), *type_and_ref))
        first_id_by_payload.setdefault(payload, page_id)
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path), archive_dir), expected
    )

    records = list(read_reference_records(archive_dir))
    assert len({headers["WARC-Record-ID"] for headers, _ in records}) == len(rows)
    assert not any("Injected" in headers for headers, _ in records)
    assert sorted(
        (payload, headers["WARC-Payload-Digest"])
        for headers, payload in records
        if headers["WARC-Type"] == "response" or payload
    ) == sorted((payload, f"sha1:{digest(payload)}") for payload in first_id_by_payload)
    with pytest.raises(FileExistsError):
        warc.write_archives(warc.read_archives(spark, archive_dir), archive_dir)


def test_streams_payload_as_numbered_chunks_with_running_digests(spark, tmp_path):
    payload = prose(random.Random(1), 200, syllables="ké 字").encode()
    pages_df = table(
        spark, [(1, "u", payload.decode()), (2, "u", "ab"), (3, "u", "ab")], PAGE_SCHEMA
    )
    records_df = warc.build_page_records(pages_df, min_revisit_bytes=3)
    warc.write_archives(warc.to_chunks(records_df, 700), f"{tmp_path}/first")
    shuffled_df = warc.read_archives(spark, f"{tmp_path}/first", 333).repartition(5)
    warc.write_archives(warc.repartition_by_record(shuffled_df), f"{tmp_path}/second")

    chunks_df = warc.read_archives(spark, f"{tmp_path}/second", 1000)
    end_offsets = [*range(1000, len(payload), 1000), len(payload)]
    assert_same_rows(
        chunks_df.select(
            "chunk_number", "data", "bytes_so_far", "digest_so_far", "is_last"
        ),
        [
            *(
                (
                    i,
                    payload[i * 1000 : end],
                    end,
                    digest(payload[:end]),
                    end == end_offsets[-1],
                )
                for i, end in enumerate(end_offsets)
            ),
            *[(0, b"ab", 2, digest(b"ab"), True)] * 2,
        ],
    )
    with pytest.raises(PythonException, match="out of order"):
        warc.write_archives(chunks_df.filter("chunk_number != 2"), f"{tmp_path}/third")


def test_reads_uncompressed_third_party_archive_and_raises_if_truncated(
    spark, tmp_path
):
    header_block = (
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: a\r\n b\r\nCONTENT-LENGTH: 5\r\n\r\n"
    )
    record = header_block + b"hello\r\n\r\n"
    (tmp_path / "other.warc").write_bytes(record * 2)
    chunks_df = warc.read_archives(spark, str(tmp_path))
    assert_same_rows(chunks_df.select("headers.note", "data"), [("a b", b"hello")] * 2)
    # Deliberately truncate the record mid-payload.
    (tmp_path / "other.warc").write_bytes(re.sub(b"lo.*", b"", record, flags=re.DOTALL))
    with pytest.raises(PythonException, match="cut short"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_reports_corrupt_archives_and_keeps_records_before_corruption(spark, tmp_path):
    def build_gzip_member(record_id, payload=b"hello", content_length="5"):
        header_block = (
            f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {record_id}\r\n"
            f"WARC-Payload-Digest: sha1:{digest(b'hello')}\r\nContent-Length: {content_length}\r\n\r\n"
        )
        return gzip.compress(header_block.encode() + payload + b"\r\n\r\n")

    # All but the first are deliberately corrupted.
    trailing_members = {
        "sound": build_gzip_member("sound-2"),
        "altered": build_gzip_member("altered-2", payload=b"jello"),
        "cut": build_gzip_member("cut-2")[:40],
        "garbled": b"no gzip member",
        "negative": build_gzip_member("negative-2", content_length="-1"),
    }
    for name, trailing_member in trailing_members.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(
            build_gzip_member(name) + trailing_member
        )

    chunks_df = warc.read_archives(spark, str(tmp_path), strict=False)
    complete_record_ids = {
        row.record_id for row in chunks_df.filter("is_last").collect()
    }
    assert complete_record_ids == {*trailing_members, "sound-2", "altered-2"}
    report = warc.build_corruption_report(chunks_df).collect()
    assert_same_rows(
        [(Path(row.archive).name.split(".")[0], row.record_id) for row in report],
        [
            ("altered", "altered-2"),
            ("cut", None),
            ("garbled", None),
            ("negative", None),
        ],
    )


def test_empty_input_archives_no_records(spark, tmp_path):
    table(spark, [], PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).count() == 0


def test_query_matches_sql_definition_on_shared_pages(spark):
    data_dir = get_data_dir("sf0.01")
    records_df = queries.archived_pages(spark, data_dir)
    assert_matches_sql(records_df, data_dir, resolve_definition("archived_pages"))
