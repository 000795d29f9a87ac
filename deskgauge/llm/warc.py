"""Read and write WARC 1.1 archives as a table of payload chunks.

A record is one or more rows sharing a ``record_id``, numbered by ``chunk_number`` from 0. Each row
has the record's ``headers``, its optional ``http_head``, a payload chunk in ``data``, and an
``is_last`` flag. Archives are compressed and parsed chunk by chunk, so a record can be far larger
than a task's memory.
"""

import base64
import gzip
import hashlib
import io
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    create_map,
    first,
    greatest,
    length,
    lit,
    lpad,
    md5,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    sha1,
    struct,
    substring,
    translate,
    upper,
    when,
)

from deskgauge.llm.batches import (
    BATCH_BYTES,
    batch_by_weight,
    fingerprint,
    map_batches,
    iter_batch_rows,
)
from deskgauge.operators.joins import lookup
from deskgauge.operators.reshape import repeat_rows, union_all
from deskgauge.scratch import stage
from deskgauge.sources import filesystem

CHUNK_BYTES = 1 << 20
MAX_HEAD_BYTES = 16 << 20
COMPRESSION_LEVEL = 3
PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CHUNK_COLUMNS = (
    "record_id",
    "chunk_number",
    "headers",
    "http_head",
    "data",
    "is_last",
)
_READ_SCHEMA = (
    "record_id string, chunk_number long, headers map<string, string>, http_head binary,"
    " data binary, is_last boolean, bytes_so_far long, digest_so_far string, archive string,"
    " damage string"
)
_NULL_CHUNK = (None,) * (len(_CHUNK_COLUMNS) + 2)
_CORRUPTION_ERRORS = (ValueError, EOFError, gzip.BadGzipFile, zlib.error)
_BASE32_DIGITS = string.ascii_uppercase + "234567"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})


def build_page_records(
    pages_df: DataFrame, min_revisit_bytes: int = 0, captured_at: datetime | None = None
) -> DataFrame:
    """Convert each ``(page_id, url, html)`` row to ``record_id, headers, http_head, payload``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ``page_id`` becomes the response and the rest become revisit records with no payload. Null IDs
    sort last, and only one of a set of duplicate rows can be the response. Null HTML is treated as
    empty, and a null URL becomes ``about:blank``.
    """
    html = coalesce(col("html").cast("binary"), lit(b""))
    captures_df = pages_df.select(
        col("page_id").cast("long"),
        "url",
        html.alias("payload"),
        fingerprint(html).alias("content"),
    )
    metadata = {"size": length("payload"), "digest": sha1("payload")}
    large_df = captures_df.filter(metadata["size"] >= min_revisit_bytes)
    page_key = struct(col("page_id").isNull().alias("no_id"), "page_id", "url")
    response_id = regexp_replace(
        md5(concat(lit(uuid.uuid4().bytes), "content")),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "$1-$2-4$3-8$4-$5",
    )

    responses_df = (
        large_df.groupBy("content")
        .agg(F.min(page_key).alias("first"), first("payload").alias("payload"))
        .select("first.page_id", "first.url", "payload", response_id.alias("id"))
    )
    if min_revisit_bytes > 0:
        small_df = captures_df.filter(metadata["size"] < min_revisit_bytes)
        responses_df = responses_df.union(
            small_df.select("page_id", "url", "payload", F.uuid())
        )

    visits_df = (
        large_df.withColumns(metadata)
        .groupBy("content", "page_id", "url", *metadata)
        .count()
    )
    visits_df = stage(visits_df, "warc-visits")
    originals_df = visits_df.groupBy("content").agg(
        F.min(page_key).alias("first"), F.sum("count").alias("all")
    )
    duplicates_df = (
        lookup(visits_df, originals_df.filter(col("all") > 1), ["content"])
        .withColumn("count", col("count") - (page_key == col("first")).cast("long"))
        .select(*visits_df.columns)
    )
    revisits_df = repeat_rows(duplicates_df.filter("count > 0"), "count").withColumns(
        {"id": F.uuid(), "refers_to": response_id, "payload": lit(b"")}
    )
    warc_date = (captured_at or datetime.now()).astimezone(timezone.utc)
    return _with_headers(
        union_all([responses_df.withColumns(metadata), revisits_df]), warc_date
    )


def to_chunks(records_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split each record's ``payload`` into chunk rows. An empty payload yields one empty chunk."""
    size = length("payload")
    offsets = sequence(lit(0), greatest(size - 1, lit(0)), lit(chunk_bytes))
    return records_df.select(
        "*", posexplode(offsets).alias("chunk_number", "start")
    ).select(
        *_CHUNK_COLUMNS[:4],
        substring("payload", col("start") + 1, chunk_bytes).alias("data"),
        (size - col("start") <= chunk_bytes).alias("is_last"),
    )


def repartition_by_record(chunks_df: DataFrame) -> DataFrame:
    """Repartition and sort so each record's chunks are contiguous and in order after a shuffle."""
    return chunks_df.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_number"
    )


def write_archives(chunks_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one archive per partition and return each ``archive`` path and its ``records`` count.

    A record's chunks must be contiguous and in order, as returned by ``to_chunks``,
    ``read_archives`` and ``repartition_by_record``. Each record is a separate gzip member. An
    archive is moved to its final path only when complete, and a retried task overwrites its own
    output. ``output_dir`` must be new or empty, and accessible to pyarrow on the executors.
    """
    spark = chunks_df.sparkSession
    if filesystem.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty.")
    filesystem.make_folder(spark, output_dir)
    output_uri = filesystem.qualify_path(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = chain.from_iterable(map(iter_batch_rows, batches))
        if first_row := next(rows, None):
            task = TaskContext.get()
            fs, path = _resolve_filesystem(output_uri)
            filename = f"part-{task.partitionId():05d}.warc.gz"
            temp_path = f"{path}/.{filename}.{task.taskAttemptId()}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=CHUNK_BYTES
            ) as out:
                record_count = _write_records(chain([first_row], rows), out)
            fs.move(temp_path, f"{path}/{filename}")
            yield [[f"{output_uri}/{filename}"], [record_count]]

    manifest_df = map_batches(
        chunks_df.select(*_CHUNK_COLUMNS),
        write_partition,
        "archive string, records long",
    )
    return stage(manifest_df, "warc-archives")


def read_archives(
    spark: SparkSession,
    input_dir: str,
    chunk_bytes: int = CHUNK_BYTES,
    with_data: bool = True,
    strict: bool = True,
) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` files into a chunk table with lowercased header names.

    Each row also has its ``archive``, the cumulative payload size ``bytes_so_far``, and the running
    base32 SHA-1 ``digest_so_far``. If ``with_data`` is false, payloads are hashed but not returned.

    A malformed or truncated archive fails the job if ``strict``. Otherwise it is read up to the
    error, followed by a row with only ``archive`` and the error message in ``damage``. Filesystem
    errors always fail the task so that Spark retries it.
    """

    def iter_chunks(uri: str) -> Iterator[tuple]:
        try:
            for row in _read_archive(uri, chunk_bytes, with_data):
                yield *row, uri, None
        except _CORRUPTION_ERRORS as error:
            if strict:
                raise ValueError(f"{uri} is damaged: {error}") from error
            yield *_NULL_CHUNK, uri, str(error)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator]:
        rows = (
            row
            for batch in batches
            for (uri,) in iter_batch_rows(batch)
            for row in iter_chunks(uri)
        )
        for row_batch in batch_by_weight(
            rows, BATCH_BYTES, lambda row: 1024 + len(row[4] or b"")
        ):
            yield zip(*row_batch)

    files_df = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    return map_batches(
        files_df.select("_metadata.file_path"), read_partition, _READ_SCHEMA
    )


def build_corruption_report(chunks_df: DataFrame) -> DataFrame:
    """Report corruption in a chunk table as ``archive``, ``record_id`` and ``damage``.

    Includes each malformed or truncated archive, and each response whose payload does not match
    the base32 SHA-1 declared in its header. Other digest formats are not validated.
    """
    headers = col("headers")
    declared = regexp_extract(
        upper(headers["warc-payload-digest"]), r"^SHA1:(\w{32})$", 1
    )
    is_verifiable = (
        col("is_last") & (headers["warc-type"] == "response") & (declared != "")
    )
    is_mismatch = is_verifiable & (declared != col("digest_so_far"))
    error = when(is_mismatch, "The payload differs from its digest.").otherwise(
        col("damage")
    )
    return chunks_df.select("archive", "record_id", error.alias("damage")).dropna(
        subset="damage"
    )


def build_page_index(chunks_df: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to, url`` per record.

    A revisit gets the size and digest computed from the original response, and that response's
    page ID as ``refers_to``.
    """
    headers = col("headers")
    records_df = stage(
        chunks_df.filter("is_last").select(
            "record_id",
            headers[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
            headers["warc-type"].alias("record_type"),
            headers["warc-target-uri"].alias("url"),
            coalesce(headers["warc-refers-to"], "record_id").alias("holder"),
            "bytes_so_far",
            "digest_so_far",
        ),
        "warc-records",
    )
    payloads_df = records_df.selectExpr(
        "record_id as holder",
        "page_id as holder_page",
        "bytes_so_far as payload_bytes",
        "digest_so_far as payload_digest",
    )
    refers_to = when(col("record_type") == "revisit", col("holder_page"))
    return records_df.join(payloads_df, "holder", "left").select(
        *("page_id", "payload_bytes", "payload_digest", "record_type"),
        refers_to.alias("refers_to"),
        "url",
    )


def _with_headers(captures_df: DataFrame, warc_date: datetime) -> DataFrame:
    def to_urn(id_col: str) -> Column:
        return concat(lit("<urn:uuid:"), id_col, lit(">"))

    is_revisit = col("refers_to").isNotNull()
    http_head = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        col("size").cast("string"),
        lit("\r\n\r\n"),
    ).cast("binary")
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": to_urn("id"),
        "WARC-Date": lit(warc_date.strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": coalesce("url", lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("digest"))),
        "WARC-Refers-To": to_urn("refers_to"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        PAGE_ID_HEADER: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_head).cast("long") + length("payload"),
    }
    entries = (lit(part).cast("string") for entry in headers.items() for part in entry)
    return captures_df.select(
        to_urn("id").alias("record_id"),
        create_map(*entries).alias("headers"),
        http_head.alias("http_head"),
        "payload",
    )


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping every ten hex digits to eight base32 digits."""
    parts = (conv(substring(sha1_hex, start, 10), 16, 32) for start in range(1, 40, 10))
    digits = concat(*(lpad(part, 8, "0") for part in parts))
    return translate(
        digits, (string.digits + string.ascii_uppercase)[:32], _BASE32_DIGITS
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_records(chunks: Iterable[tuple], out: BinaryIO) -> int:
    record_count, expected_chunk = 0, None
    for record_id, chunk_number, headers, http_head, data, is_last in chunks:
        if (record_id, chunk_number) != (expected_chunk or (record_id, 0)):
            raise ValueError(
                f"Chunk {chunk_number} of record {record_id} is out of order."
            )
        if chunk_number == 0:
            compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
            fields = (
                f"{name}: {value}" for name, value in headers if value is not None
            )
            lines = [
                "WARC/1.1",
                *(field.translate(_LINE_BREAK_ESCAPES) for field in fields),
            ]
            header_block = "\r\n".join([*lines, "", ""])
            out.write(compressor.compress(header_block.encode() + (http_head or b"")))
        out.write(compressor.compress(data))
        if is_last:
            out.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            record_count += 1
        expected_chunk = None if is_last else (record_id, chunk_number + 1)
    if expected_chunk:
        raise ValueError(f"Record {expected_chunk[0]} lacks its last chunk.")
    return record_count


def _read_archive(uri: str, chunk_bytes: int, with_data: bool) -> Iterator[tuple]:
    fs, path = _resolve_filesystem(uri)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), CHUNK_BYTES
    ) as file:
        # Decompress one gzip member at a time so records before any corruption are still readable.
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb") if path.endswith(".gz") else file
        )
        while header_block := _read_head(stream, MAX_HEAD_BYTES):
            if header_block.strip():
                yield from _read_record(
                    stream, _parse_headers(header_block), chunk_bytes, with_data
                )


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read a header block through the first blank line, stopping early at ``max_bytes``."""
    header_block = bytearray()
    while line := stream.readline(max_bytes - len(header_block)):
        header_block += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header_block)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    if not header_block.startswith(b"WARC/") or not header_block.endswith(
        (b"\n\r\n", b"\n\n")
    ):
        raise ValueError(f"Not the head of a WARC record: {header_block[:60]!r}")
    unfolded = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n")[1:-2])
    return {name.lower(): value.strip() for name, _, value in fields}


def _read_record(
    stream: BinaryIO, headers: dict[str, str], chunk_bytes: int, with_data: bool
) -> Iterator[tuple]:
    record_id = headers.get("warc-record-id")
    content_length = headers.get("content-length", "")
    if not content_length.isdecimal():
        raise ValueError(f"Record {record_id} does not state its length.")
    size, http_head = int(content_length), None
    if headers.get("content-type", "").startswith("application/http"):
        http_head = _read_head(stream, min(size, MAX_HEAD_BYTES))
        size -= len(http_head)
    hasher = hashlib.sha1()
    for chunk_number, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ValueError(f"Record {record_id} is cut short.")
        hasher.update(data)
        digest = base64.b32encode(hasher.digest()).decode()
        output_data = data if with_data else None
        yield record_id, chunk_number, headers, http_head, output_data, end == size, end, digest
