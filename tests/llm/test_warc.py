"""Tests for WARC write/read round trips and per-record error reporting."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from tests.comparing import settings
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns
from wardflow.llm.warc import iter_archive_records, read_archives, write_archives

PAGE_SCHEMA = "page_id long, url string, html string"

# All pages and deliberately corrupted records are synthetic test data.
VALID_RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:1>\r\n"
    b"WARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Target-URI: http://site.test/\r\n"
    b"X-Note: folded\r\n  line\r\nx-note: twice\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def skippable(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def parse_records(content):
    return list(iter_archive_records(io.BytesIO(content)))


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 26])
def test_round_trip_preserves_pages(spark, tmp_path, whole_file_bytes):
    bodies = [
        *EDGE_CASE_TEXTS,
        "a\r\n\r\nWARC/1.1\r\n\r\n",
        *(generate_text(n % 70, 300) for n in range(100)),
    ]
    urls = [None, "http://site.test/é x\r\nWARC-Type: forged", "http://site.test/a?b=c"]
    pages = [(page_id, urls[page_id % 3], body) for page_id, body in enumerate(bodies)]
    archive_dir = str(tmp_path / "archives")
    write_archives(
        add_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA)),
        archive_dir,
        archive_bytes=9_000,
    )

    records = read_archives(spark, archive_dir, whole_file_bytes).collect()
    records_by_id = {record.record_id: record for record in records}
    assert (
        len(records_by_id) == len(pages)
        and len({record.path for record in records}) > 3
    )
    for record in records:
        page_id = int(record.headers["warc-page-id"])
        payload = (bodies[page_id] or "").encode()
        latest_page_id = max(
            n for n, body in enumerate(bodies) if (body or "").encode() == payload
        )
        response = records_by_id[record.refers_to or record.record_id]
        assert record.record_type == (
            "response" if page_id == latest_page_id else "revisit"
        )
        assert (response.headers["warc-page-id"], response.payload) == (
            str(latest_page_id),
            payload,
        )
        assert (
            response.payload_digest
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
    for file in (tmp_path / "archives").glob("*.warc.zst"):
        assert file.read_bytes().startswith(bytes.fromhex("5d2a4d18"))


def test_writes_small_payloads_duplicate_rows_and_null_ids(spark, tmp_path):
    pages = [
        (1, None, "tiny"),
        (2, None, "tiny"),
        *[(3, None, "longer")] * 2,
        (4, None, "longer"),
    ]
    pages_df = spark.createDataFrame([*pages, (None, None, "longer")], PAGE_SCHEMA)
    write_archives(pages_df, str(tmp_path / "a"), min_revisit_bytes=5)
    type_counts_df = (
        read_archives(spark, str(tmp_path / "a")).groupBy("record_type").count()
    )
    assert dict(type_counts_df.collect()) == {"response": 4, "revisit": 2}


def test_empty_table_produces_no_records(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "a"))
    assert read_archives(spark, str(tmp_path / "a")).collect() == []


@pytest.mark.parametrize("store", [bytes, zstandard.compress])
def test_reads_raw_and_compressed_dictionaries(store):
    frame = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(VALID_RECORD)
    ).compress(VALID_RECORD)
    content = (
        skippable(0x184D2A5D, store(VALID_RECORD))
        + frame
        + skippable(0x184D2A51, b"other")
        + frame
    )
    assert [record["payload"] for record in parse_records(content)] == [b"hello"] * 2
    assert dict(parse_records(content)[0]["headers"])["x-note"] == "folded line, twice"
    assert "error" in parse_records(frame)[0]


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.0", b"HTTP/1.0", "version"),
        (b"Length: 5", b"Length: 4", "content-length"),
        (b"Length: 5", b"Length: five", "content-length"),
        (b"WARC-Record-ID", b"Other", "missing warc-record-id"),
        (b"WARC-Target-URI", b"Other", "missing warc-target-uri"),
        (b"2024-01-01T00:00:00Z", b"yesterday", "no date"),
        (b"x-note: twice", b"no colon", "no name"),
        (b"x-note: twice", b"WARC-Block-Digest: sha1:AAAA", "does not match"),
        (b"hello\r\n\r\n", b"hello", "blank line"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + VALID_RECORD, "content-length"),
    ],
)
def test_reports_invalid_record_and_continues_reading(old, new, complaint):
    invalid, valid = parse_records(
        zstandard.compress(VALID_RECORD.replace(old, new))
        + zstandard.compress(VALID_RECORD)
    )
    assert complaint in invalid["error"] and valid["payload"] == b"hello"


def test_reading_resumes_after_corrupt_frames():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(VALID_RECORD)
    corrupt_frame = frame[:-1] + bytes([frame[-1] ^ 1])
    records = parse_records(
        corrupt_frame + frame + b"noise" * 9_000 + frame + frame[:30]
    )
    assert ["error" in record for record in records] == [True, False, True, False, True]
    assert (
        "dictionary"
        in parse_records(skippable(0x184D2A5D, VALID_RECORD)[:20])[0]["error"]
    )
    assert parse_records(b"") == []


@pytest.mark.parametrize("excess", [40, 10**6])
def test_invalid_skippable_frame_length_does_not_drop_records(excess):
    frame = zstandard.compress(VALID_RECORD)
    records = parse_records(
        frame + struct.pack("<II", 0x184D2A50, excess) + frame + frame
    )
    assert [record.get("payload") for record in records] == [
        b"hello",
        None,
        b"hello",
        b"hello",
    ]
    assert "skippable" in records[1]["error"] and records[1]["offset"] == len(frame)


def test_reads_large_archive_with_large_dictionary_from_hadoop_filesystem(
    spark, tmp_path
):
    dictionary = bytes(17 << 20) + VALID_RECORD
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
    parts = [
        skippable(0x184D2A5D, dictionary),
        skippable(0x184D2A50, bytes(50 << 20)),
        b"",
    ]
    (tmp_path / "large.warc.zst").write_bytes(
        compressor.compress(VALID_RECORD).join(parts)
    )
    with settings(
        spark, {"fs.viewfs.mounttable.crawl.link./archives": tmp_path.as_uri()}
    ):
        records = read_archives(
            spark, "viewfs://crawl/archives/large.warc.zst"
        ).collect()
    assert [record.payload for record in records] == [b"hello"] * 2
