"""Read and write Zstandard-compressed WARC archives (``.warc.zst``).

An archive may begin with a skippable frame containing its compression dictionary, which may itself
be compressed. Each record is one Zstandard frame. Other skippable frames are ignored. The writer
deduplicates payloads: each is stored once, and duplicate pages are written as revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardflow.llm import arrays
from wardflow.llm.frames import (
    ARROW_BATCH_SETTING,
    ARROW_BATCH_SIZE,
    split_by_ids,
    stored,
)
from wardflow.operators.joins import join_lookup
from wardflow.session import work_folder
from wardflow.sources.files import Location

SUFFIX = ".warc.zst"

# Zstandard frame magic numbers, including the one WARC reserves for the dictionary frame.
RECORD_MAGIC = struct.pack("<I", 0xFD2FB528)
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
SKIPPABLE_MAGICS = [struct.pack("<I", 0x184D2A50 + variant) for variant in range(16)]

# Record requirements from ISO 28500.
VERSIONS = (b"WARC/1.0", b"WARC/1.1")
MANDATORY_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)

RECORD_SCHEMA = """path string, offset long, record_type string, record_id string, target_uri string,
    date string, refers_to string, headers map<string, string>, http_headers string,
    payload binary, payload_digest string, error string"""

_READ_BYTES = 1 << 14
_BATCH_BYTES = 4 << 20
_BLANK_LINE = b"\r\n\r\n"

# The file size limit of Spark's reader, and Hadoop's aliases for Arrow's ``s3:`` scheme.
_MAX_SPARK_FILE_BYTES = 2**31 - 2**16
_S3_ALIASES = re.compile(r"^s3[an]:")

# The ISO 28500 profile for a revisit whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_HEADER = "WARC-Page-ID"

DICTIONARY_BYTES = 1 << 16
# Dictionary training sample: maximum number of pages, and maximum bytes per page.
SAMPLE_PAGES = 512
SAMPLE_BYTES = 1 << 13

_EMPTY_FRAME = SKIPPABLE_MAGICS[0] + bytes(4)


class CorruptRecordError(ValueError):
    """Raised when a frame or record is malformed."""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages in ``data_dir``, read them back and resolve revisits to their responses."""
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)
    )
    archive_dir = work_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), archive_dir)
    page_id = F.col("headers")[PAGE_ID_HEADER.lower()].cast("long")
    error_expr = F.raise_error(F.concat_ws(": ", "path", "error"))
    records = stored(
        read_archives(spark, archive_dir).select(
            F.when(F.col("error").isNull(), page_id)
            .otherwise(error_expr)
            .alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            "payload_digest",
            "record_type",
            F.coalesce("refers_to", "record_id").alias("content"),
        )
    )
    responses = records.where(F.col("record_type") == "response").select(
        "content",
        F.col("page_id").alias("response_page"),
        "payload_bytes",
        "payload_digest",
    )
    pages = records.drop("payload_bytes", "payload_digest")
    return join_lookup(pages, responses.distinct(), ["content"]).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("response_page")).alias(
            "refers_to"
        ),
    )


def read_archives(
    spark: SparkSession, location: str, streaming_threshold_bytes: int = 64 << 20
) -> DataFrame:
    """Read the ``.warc.zst`` files under ``location``, returning one row per record.

    ``offset`` is the byte offset of the record's frame. Names in ``headers`` are lowercased, and
    repeated headers are joined with commas. ``payload`` is the block after any HTTP headers, of any
    length, and ``payload_digest`` is its base32 SHA-1. The version, mandatory headers, date,
    length, terminator and declared digests are validated. An invalid record produces a row with
    only ``path``, ``offset`` and ``error``, and reading resumes at the next frame. Empty files and
    directories produce no rows.

    Files are loaded in full by Spark's reader, using its storage connectors and credentials, and a
    task needs about four times the file size in memory. Files on a mounted disk are streamed
    instead if they exceed ``streaming_threshold_bytes``. Files over Spark's 2 GB limit are always
    streamed and must be on a file system Arrow can open. Both modes produce the same rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def decode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                with _open_archive(path, content) as stream:
                    for row in iter_archive_records(stream):
                        rows.append({"path": path, **row})
                        buffered_bytes += 1024 + len(row.get("payload", b""))
                        if buffered_bytes > _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.load(
        location, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    is_mounted = all(path.startswith("file:") for path in files.inputFiles()[:1])
    limit = (
        min(streaming_threshold_bytes, _MAX_SPARK_FILE_BYTES)
        if is_mounted
        else _MAX_SPARK_FILE_BYTES
    )
    in_memory = files.where(F.col("length") <= limit).select("path", "content")
    streamed = files.where(F.col("length") > limit).select("path")
    return in_memory.unionByName(streamed, allowMissingColumns=True).mapInArrow(
        decode_archives, RECORD_SCHEMA
    )


def _open_archive(path: str, content: pa.BinaryScalar) -> BinaryIO:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    uri = _S3_ALIASES.sub("s3:", path.removeprefix("file:"))
    file_system, file_path = pyarrow.fs.FileSystem.from_uri(uri)
    return io.BufferedReader(file_system.open_input_file(file_path), _BATCH_BYTES)


def iter_archive_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield a row for each record in an archive, or an error row where the data is corrupt."""
    file_size = stream.seek(0, io.SEEK_END)
    stream.seek(0)
    try:
        decompressor = zstandard.ZstdDecompressor(
            dict_data=_read_dictionary(stream, file_size)
        )
    except (CorruptRecordError, zstandard.ZstdError) as exc:
        yield {"offset": 0, "error": f"unreadable dictionary: {exc}"}
        return
    while header := stream.read(8):
        offset = stream.tell() - len(header)
        stream.seek(offset)
        try:
            if header[:4] in SKIPPABLE_MAGICS:
                _skip_frame(
                    stream, offset + 8 + int.from_bytes(header[4:], "little"), file_size
                )
                continue
            record = _read_next_frame(stream, decompressor)
        except (CorruptRecordError, zstandard.ZstdError) as exc:
            yield {"offset": offset, "error": f"unreadable frame: {exc}"}
            _seek_frame(stream, offset + 1)
            continue
        try:
            yield {"offset": offset, **_parse_record(record)}
        except CorruptRecordError as exc:
            yield {"offset": offset, "error": str(exc)}


def _skip_frame(stream: BinaryIO, end: int, file_size: int) -> None:
    """Seek past a skippable frame, checking that it ends at EOF or at a frame boundary."""
    stream.seek(min(end, file_size))
    if end > file_size or stream.read(4) not in (b"", RECORD_MAGIC, *SKIPPABLE_MAGICS):
        raise CorruptRecordError("a skippable frame has a wrong length")
    stream.seek(end)


def _read_dictionary(
    stream: BinaryIO, file_size: int
) -> zstandard.ZstdCompressionDict | None:
    header = stream.read(8)
    if header[:4] != DICTIONARY_MAGIC:
        stream.seek(0)
        return None
    size = int.from_bytes(header[4:], "little")
    if 8 + size > file_size:
        raise CorruptRecordError("its frame is longer than the file")
    content = stream.read(size)
    if content.startswith(RECORD_MAGIC):
        content = _read_next_frame(io.BytesIO(content), zstandard.ZstdDecompressor())
    return zstandard.ZstdCompressionDict(content)


def _read_next_frame(
    stream: BinaryIO, decompressor: zstandard.ZstdDecompressor
) -> bytes:
    decoder, chunks = decompressor.decompressobj(), []
    while not decoder.eof:
        if not (compressed := stream.read(_READ_BYTES)):
            raise CorruptRecordError("the file ends inside it")
        chunks.append(decoder.decompress(compressed))
    stream.seek(-len(decoder.unused_data), io.SEEK_CUR)
    return b"".join(chunks)


def _seek_frame(stream: BinaryIO, start: int) -> None:
    """Seek to the first record frame at or after ``start``, or to EOF if there is none."""
    while True:
        stream.seek(start)
        chunk = stream.read(_READ_BYTES)
        if RECORD_MAGIC in chunk:
            stream.seek(start + chunk.index(RECORD_MAGIC))
            return
        if len(chunk) < _READ_BYTES:
            return
        start += _READ_BYTES - len(RECORD_MAGIC)


def _parse_record(record: bytes) -> dict:
    raw_headers, _, body = record.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    if not body.endswith(_BLANK_LINE):
        raise CorruptRecordError("the record does not end with a blank line")
    block = body[: -len(_BLANK_LINE)]
    if not re.fullmatch(f"0*{len(block)}", headers["content-length"]):
        raise CorruptRecordError(
            f"content-length is {headers['content-length']}, not {len(block)}"
        )
    http_headers, payload = None, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
        http_headers = raw_http_headers.decode("latin-1")
    _check_digest(headers, "warc-block-digest", block)
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if headers["warc-type"] != "revisit" and not is_partial:
        _check_digest(headers, "warc-payload-digest", payload)
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "target_uri": headers.get("warc-target-uri"),
        "date": headers["warc-date"],
        "refers_to": headers.get("warc-refers-to"),
        "headers": list(headers.items()),
        "http_headers": http_headers,
        "payload": payload,
        "payload_digest": payload_digest(payload),
    }


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = re.sub(rb"\r\n[ \t]+", b" ", raw_headers).split(b"\r\n")
    if version not in VERSIONS:
        raise CorruptRecordError("the record has no WARC version line")
    headers = {}
    for line in lines:
        name, colon, value = line.decode(errors="replace").partition(":")
        if not (colon and name):
            raise CorruptRecordError("a header line has no name")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    record_type = headers.get("warc-type")
    required = [*MANDATORY_HEADERS]
    required += ["warc-target-uri"] if record_type in TYPES_WITH_TARGET else []
    required += ["warc-profile"] if record_type == "revisit" else []
    if missing := [name for name in required if not headers.get(name)]:
        raise CorruptRecordError(f"missing {', '.join(missing)}")
    if not re.fullmatch(
        r"\d{4}(-\d\d(-\d\d(T[\d:.]+(Z|[+-][\d:]+))?)?)?", headers["warc-date"]
    ):
        raise CorruptRecordError("warc-date is no date")
    return headers


def _check_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(header_name, "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.upper().rstrip("=") not in (_base32(digest), digest.hex().upper()):
            raise CorruptRecordError(f"{header_name} does not match")


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 in uppercase base32, the format used in WARC headers."""
    return _base32(hashlib.sha1(payload).digest())


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=")


def write_archives(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 16 << 20,
    fetched_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    The payload is the full HTML in UTF-8, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the highest ID becomes the response and
    the others become revisits. Duplicate rows are all written. A page with a null ID is always a
    response, a missing URL defaults to ``about:blank``, and other columns are ignored. An empty
    DataFrame produces no records.

    The target file size is ``archive_bytes``. Files go through Spark's text writer, whose commit
    protocol discards the output of failed tasks. The line separator is an empty skippable frame.
    """
    spark = pages.sparkSession
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload"),
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    dictionary = _train_dictionary(pages, date)

    def encode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        dictionary_frame = (
            DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary
        )
        frames = bytearray()
        for batch in arrays.slice_batches(batches, "payload"):
            for page in batch.to_pylist():
                frames += compressor.compress(_serialize_record(date, **page))
                if len(frames) >= archive_bytes:
                    yield pa.record_batch({"value": [dictionary_frame + frames]})
                    frames.clear()
        if frames:
            yield pa.record_batch({"value": [dictionary_frame + frames]})

    files = _with_original_ids(pages, min_revisit_bytes).mapInArrow(
        encode_archives, "value binary"
    )
    writer = files.select(F.col("value").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(location, compression="none", lineSep=_EMPTY_FRAME.decode())
    for name in Location(spark, location).names():
        if name.endswith(".txt"):
            Location(spark, f"{location}/{name}").rename(
                name.removesuffix(".txt") + SUFFIX
            )


def _with_original_ids(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``: the highest page ID with the same payload, or null for that page itself.

    The aggregation runs on digests only, and only revisit pages have their payloads shuffled.
    """
    hashed_pages = pages.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    eligible = hashed_pages.where(F.octet_length("payload") >= min_bytes)
    digests = stored(eligible.select("page_id", "digest"))
    original_ids = digests.groupBy("digest").agg(F.max("page_id").alias("original"))
    joined = join_lookup(digests, original_ids, ["digest"], "inner")
    revisits = stored(joined.where(F.col("page_id") < F.col("original")).distinct())
    duplicates, non_duplicates = split_by_ids(hashed_pages, revisits.select("page_id"))
    duplicates = duplicates.join(revisits, ["page_id", "digest"], "left")
    return duplicates.unionByName(non_duplicates, allowMissingColumns=True).drop(
        "digest"
    )


def _train_dictionary(pages: DataFrame, date: str) -> bytes:
    """Train a compression dictionary, falling back to an empty record given too few pages."""
    fraction = min(1.0, SAMPLE_PAGES / max(pages.count(), 1))
    truncated = pages.withColumn("payload", F.substring("payload", 1, SAMPLE_BYTES))
    sample = (
        truncated.sample(fraction=fraction, seed=0)
        .orderBy("page_id")
        .take(SAMPLE_PAGES)
    )
    records = [
        _serialize_record(date, page_id, url, bytes(payload))
        for page_id, url, payload in sample
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return _serialize_record(date, 0, None, b"")


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None = None,
) -> bytes:
    digest = payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if original is None else b""
    )
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _make_record_id(url if page_id is None else page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;="),
        PAGE_ID_HEADER: page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
        }
    return _serialize_headers("WARC/1.1", headers) + block + b"\r\n\r\n"


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"{start_line}\r\n{lines}\r\n".encode()


def _make_record_id(page_key: int | str | None, digest: str) -> str:
    """Build a deterministic ID, so revisits can reference it and task retries reproduce it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_key!r}:{digest}').urn}>"
