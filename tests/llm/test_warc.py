"""Tests for lossless, chunked WARC round trips. All pages and corrupt archives are synthetic."""

import gzip
import hashlib
import io
import tracemalloc
from collections import Counter
from datetime import UTC, datetime

import pytest

from faultcast.llm import warc
from faultcast.llm.warc_records import WarcError, read_records, write_records
from faultcast.session import create_local_df
from tests.llm.samples import add_conflicting_columns, prose, records

PAGES_SCHEMA = "page_id long, url string, html string"
WHEN = datetime(2024, 3, 30, tzinfo=UTC)
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nNote: folded\r\n line\r\n"
    b"content-length: 10\r\n\r\n0123456789\r\n\r\n"
)


def sha1(data: bytes) -> str:
    return hashlib.sha1(data).hexdigest()


def round_trip_archive(
    spark, rows: list[tuple], archive_dir, chunk_bytes: int = warc.CHUNK_BYTES
):
    pages = add_conflicting_columns(
        create_local_df(spark, rows, PAGES_SCHEMA),
        "payload",
        "body",
        "response",
        "chunk_no",
        "n_rows",
    )
    chunks = warc.split_payloads(warc.build_page_records(pages, WHEN), chunk_bytes)
    warc.write_archives(chunks, str(archive_dir), segment_bytes=900)
    return warc.read_archives(spark, str(archive_dir), chunk_bytes)


def chunk(chunk_no: int, data: bytes, is_last: bool, **overrides) -> dict:
    record = {
        "record_id": "<urn:x:1>",
        "record_type": "resource",
        "fields": None,
        "http_head": None,
    }
    return (
        record
        | dict(
            payload_bytes=4,
            payload_sha1=None,
            chunk_no=chunk_no,
            data=data,
            is_last=is_last,
        )
        | overrides
    )


def test_duplicate_large_payloads_become_revisits_of_max_page_id(tight, tmp_path):
    large, small = "é" * 500, "x" * 999
    rows = [
        (1, "a", large),
        (7, None, large),
        (7, None, large),
        (None, "b", large),
        (2, "c\r\nWARC-Type: x", small),
    ]
    rows += [
        (3, "d", small),
        (4, "e", None),
        (5, "f", ""),
        *[(n, "g", prose(n // 2, 300)) for n in range(10, 30)],
    ]
    refers_to = {1: 7, None: 7} | {n: n + 1 for n in range(10, 30, 2)}
    expected = [
        (
            page,
            len(body),
            sha1(body),
            "revisit" if page in refers_to else "response",
            refers_to.get(page),
            1,
            True,
        )
        for page, body in ((page, (html or "").encode()) for page, _, html in rows)
    ]
    chunks = round_trip_archive(tight, rows, tmp_path / "with space")
    assert Counter(map(tuple, warc.extract_page_captures(chunks).collect())) == Counter(
        expected
    )
    chunk_rows = records(chunks)
    revisits = [row for row in chunk_rows if row["record_type"] == "revisit"]
    digest_by_id = {
        row["record_id"]: row["running_sha1"]
        for row in chunk_rows
        if row["record_type"] == "response"
    }
    assert all(
        digest_by_id[dict(row["fields"])["WARC-Refers-To"]] == row["payload_sha1"]
        for row in revisits
    )
    assert {row["data"] for row in revisits} == {b""}


def test_shuffled_chunks_round_trip_with_running_digests(spark, tmp_path):
    html = "WARC/1.1\r\n\r\n\U0001f600" * 200_000
    chunks = round_trip_archive(
        spark, [(1, "a", html), (2, "b", "ab" * 50_000)], tmp_path / "first", 100_000
    )
    warc.write_archives(
        warc.regroup_record_chunks(chunks.union(chunks).repartition(5)),
        f"{tmp_path}/second",
    )
    chunk_rows = records(
        warc.read_archives(spark, f"{tmp_path}/second", 700_001).filter(
            "fields['Page-ID'] = '1'"
        )
    )
    body = html.encode()
    assert b"".join(row["data"] for row in chunk_rows) == body
    assert [row["running_sha1"] for row in chunk_rows] == [
        sha1(body[: 700_001 * n]) for n in range(1, 6)
    ]
    assert [row["is_last"] for row in chunk_rows] == [False] * 4 + [True]


def test_writes_standard_gzipped_warc_and_ignores_unindexed_files(spark, tmp_path):
    chunks = round_trip_archive(
        spark, [(1, "http://example.org/", "<p>hi</p>")], tmp_path
    )
    (archive_path,) = tmp_path.glob("*.warc.gz")
    header, _, block = gzip.decompress(archive_path.read_bytes()).partition(b"\r\n\r\n")
    assert (
        header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and b"WARC-Date: 2024-03-30T00:00:00Z" in header
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4)) and block.endswith(
        b"\r\n\r\n<p>hi</p>\r\n\r\n"
    )
    (tmp_path / "crawl-of-a-lost-executor.warc.gz").write_bytes(
        archive_path.read_bytes()[:50]
    )
    assert chunks.count() == warc.read_archives(spark, str(tmp_path)).count() == 1


def test_reads_third_party_archives_without_index(spark, tmp_path):
    (tmp_path / "a b.warc").write_bytes(THIRD_PARTY_WARC)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC) * 2)
    chunk_rows = records(warc.read_archives(spark, str(tmp_path), 6))
    assert Counter(row["data"] for row in chunk_rows) == {b"012345": 3, b"6789": 3}
    assert (chunk_rows[0]["record_type"], chunk_rows[0]["fields"]) == (
        "resource",
        [("Note", "folded line")],
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        warc.extract_page_captures(round_trip_archive(spark, [], tmp_path)).collect()
        == []
    )


def test_streams_large_record_with_bounded_memory():
    size = 1 << 16
    n_chunks = 600
    buffer = io.BytesIO()
    chunks = (
        chunk(n, bytes(size), n == n_chunks - 1, payload_bytes=size * n_chunks)
        for n in range(n_chunks)
    )
    tracemalloc.start()
    assert list(write_records(chunks, buffer, 1)) == [buffer.tell()]
    buffer.seek(0)
    bytes_read = sum(len(row["data"]) for row in read_records(gzip.open(buffer), size))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == size * n_chunks and peak_bytes < bytes_read / 10


@pytest.mark.parametrize(
    "damaged",
    [
        THIRD_PARTY_WARC[:30],
        THIRD_PARTY_WARC[:-9],
        b"junk" + THIRD_PARTY_WARC,
        THIRD_PARTY_WARC.replace(b": 10", b": ?"),
    ],
)
def test_read_rejects_corrupt_archive(damaged):
    with pytest.raises(WarcError):
        list(read_records(io.BytesIO(damaged), 4))


@pytest.mark.parametrize(
    "chunks",
    [
        [chunk(1, b"abcd", True)],
        [chunk(0, b"ab", False)],
        [chunk(0, b"ab", False), chunk(2, b"cd", True)],
        [chunk(0, b"abc", True)],
        [chunk(0, b"abcd", True, payload_sha1=sha1(b"dcba"))],
    ],
)
def test_write_rejects_missing_or_corrupt_chunks(chunks):
    with pytest.raises(WarcError):
        list(write_records(chunks, io.BytesIO(), 1))
