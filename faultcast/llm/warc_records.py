"""Read and write WARC 1.1 records (ISO 28500) in chunks, without loading a whole record into memory.

A chunk is a row of :data:`CHUNK_SCHEMA`. ``fields`` holds the record's other WARC headers, and ``http_head`` the
status line and headers of an HTTP message, whose body is then the payload. ``running_sha1`` is the digest
of the payload up to the end of the chunk, so on the last chunk it covers the whole payload.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

RECORD_SCHEMA = (
    "record_id string, record_type string, fields map<string, string>, http_head binary, "
    "payload_bytes long, payload_sha1 string"
)
CHUNK_SCHEMA = (
    f"{RECORD_SCHEMA}, chunk_no long, is_last boolean, data binary, running_sha1 string"
)

_MAX_HEAD_BYTES = 1 << 24
_BLANK_LINES = (b"\r\n", b"\n")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")


class WarcError(ValueError):
    """Raised when an archive or chunk table is truncated, out of order or otherwise malformed."""


def _serialize_header(chunk: dict) -> bytes:
    fields = {
        "WARC-Type": chunk["record_type"],
        "WARC-Record-ID": chunk["record_id"],
        **dict(chunk["fields"] or ()),
    }
    if chunk["payload_sha1"]:
        fields["WARC-Payload-Digest"] = (
            "sha1:" + base64.b32encode(bytes.fromhex(chunk["payload_sha1"])).decode()
        )
    fields["Content-Length"] = len(chunk["http_head"] or b"") + chunk["payload_bytes"]
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    escaped_lines = (
        _CONTROL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    )
    return "\r\n".join(["WARC/1.1", *escaped_lines, "", ""]).encode() + (
        chunk["http_head"] or b""
    )


def write_records(
    chunks: Iterable[dict], archive: BinaryIO, level: int
) -> Iterator[int]:
    """Write each record as a separate gzip member, and yield the archive size after each one.

    The payload length and digest are computed incrementally and validated on the last chunk.
    """
    expected_key = None
    for chunk in chunks:
        if (chunk["record_id"], chunk["chunk_no"]) != (
            expected_key or (chunk["record_id"], 0)
        ):
            raise WarcError(
                f"chunk {chunk['chunk_no']} of record {chunk['record_id']} is out of order"
            )
        if expected_key is None:
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            digest = hashlib.sha1()
            n_bytes = 0
            archive.write(compressor.compress(_serialize_header(chunk)))
        archive.write(compressor.compress(chunk["data"]))
        digest.update(chunk["data"])
        n_bytes += len(chunk["data"])
        expected_key = (
            None if chunk["is_last"] else (chunk["record_id"], chunk["chunk_no"] + 1)
        )
        if chunk["is_last"]:
            skip_checksum = (
                chunk["record_type"] == "revisit" or not chunk["payload_sha1"]
            )
            if n_bytes != chunk["payload_bytes"] or not (
                skip_checksum or digest.hexdigest() == chunk["payload_sha1"]
            ):
                raise WarcError(
                    f"the chunks of record {chunk['record_id']} do not add up to its payload"
                )
            archive.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            yield archive.tell()
    if expected_key:
        raise WarcError(f"record {expected_key[0]} lacks its last chunk")


def _read_head(stream: BinaryIO, limit: int) -> list[bytes]:
    """Read lines up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while limit and (line := stream.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if line in _BLANK_LINES:
            break
    return lines


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    lines = _read_head(stream, _MAX_HEAD_BYTES)
    if not lines or lines[-1] not in _BLANK_LINES:
        raise WarcError("a record's header does not end")
    unfolded = re.sub(rb"\r?\n[ \t]+", b" ", b"".join(lines[:-1]))
    pairs = (line.partition(b":") for line in unfolded.splitlines())
    return {
        name.decode(errors="replace"): value.strip().decode(errors="replace")
        for name, _, value in pairs
    }


def _digest_to_hex(digest: str) -> str | None:
    """Convert a ``sha1:``-prefixed base32 or hex digest to bare lowercase hex. Return None for other formats."""
    if re.fullmatch("sha1:[a-z2-7]{32}", digest, re.IGNORECASE):
        return base64.b32decode(digest[5:], casefold=True).hex()
    return (
        digest[5:].lower()
        if re.fullmatch("sha1:[0-9a-f]{40}", digest, re.IGNORECASE)
        else None
    )


def _read_record(stream: BinaryIO) -> dict:
    fields = _read_fields(stream)
    original_names = {name.lower(): name for name in fields}
    content_length = fields.pop(original_names.get("content-length"), "")
    if not content_length.isdecimal():
        raise WarcError("a record has no Content-Length")
    is_http = (
        fields.get(original_names.get("content-type"), "")
        .lower()
        .startswith("application/http")
    )
    http_head = (
        b"".join(_read_head(stream, min(int(content_length), _MAX_HEAD_BYTES)))
        if is_http
        else None
    )
    if sha1 := _digest_to_hex(
        fields.get(original_names.get("warc-payload-digest"), "")
    ):
        del fields[original_names["warc-payload-digest"]]
    return {
        "record_id": fields.pop(original_names.get("warc-record-id"), None),
        "record_type": fields.pop(original_names.get("warc-type"), None),
        "fields": list(fields.items()),
        "http_head": http_head,
        "payload_bytes": int(content_length) - len(http_head or b""),
        "payload_sha1": sha1,
    }


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of every record in an uncompressed stream. An empty payload yields one empty chunk."""
    while line := stream.readline(_MAX_HEAD_BYTES):
        if line in _BLANK_LINES:
            continue
        if not line.startswith(b"WARC/"):
            raise WarcError(f"expected a record, found {line[:40]!r}")
        record = _read_record(stream)
        digest = hashlib.sha1()
        for chunk_no, start in enumerate(
            range(0, max(record["payload_bytes"], 1), chunk_bytes)
        ):
            remaining = record["payload_bytes"] - start
            data = stream.read(min(remaining, chunk_bytes))
            if len(data) < min(remaining, chunk_bytes):
                raise WarcError(f"record {record['record_id']} is cut short")
            digest.update(data)
            yield record | {
                "chunk_no": chunk_no,
                "is_last": remaining <= chunk_bytes,
                "data": data,
                "running_sha1": digest.hexdigest(),
            }
