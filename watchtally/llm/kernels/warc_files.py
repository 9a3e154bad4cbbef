"""Read and write WARC 1.1 files (ISO 28500) of HTTP response and revisit records, one gzip member per record."""

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, count
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa

from watchtally.llm.kernels.files import new_file, open_file

RECORD_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("captured_at", pa.string()),
        ("content_type", pa.string()),
        ("http_head", pa.binary()),
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("refers_to_record", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)
PLACEHOLDER_URL = "about:invalid"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_ROWS = 256
_BATCH_BYTES = 8 << 20
_HEADER_BYTES = 512


def write_archives(
    folder: str, archive_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a task's captures to files of about ``archive_bytes``, yielding each file's ``name`` and ``n_records``."""
    captures = (
        capture
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
        for capture in batch.slice(start, _BATCH_ROWS).to_pylist()
    )
    for file_index, first_capture in zip(count(), captures):
        name = f"pages-{first_capture['task']:06d}-{file_index:04d}.warc.gz"
        n_records = 0
        with new_file(folder, name) as file:
            file.write(_encode_info_record(name, first_capture))
            for capture in chain([first_capture], captures):
                file.write(_encode_capture_record(capture))
                n_records += 1
                if file.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"name": [name], "n_records": [n_records]})


def read_archives(
    with_payloads: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream the response and revisit records from each ``path`` as batches with ``RECORD_SCHEMA``."""
    records, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for record in _read_file(path):
            if not with_payloads:
                record["payload"] = None
            records.append(record)
            buffered_bytes += (
                _HEADER_BYTES
                + len(record["http_head"] or b"")
                + len(record["payload"] or b"")
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _parse_digest_header(header_value: str) -> str | None:
    """Return the header's digest in upper case. Hex SHA-1, which some crawlers write, is converted to base32."""
    digest = header_value.rpartition(":")[2].upper()
    return (
        base64.b32encode(bytes.fromhex(digest)).decode()
        if re.fullmatch("[0-9A-F]{40}", digest)
        else digest or None
    )


def _record_id(identity: bytes) -> str:
    return f"<{uuid.UUID(bytes=identity[:16], version=5).urn}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode whitespace and control characters to prevent header injection."""
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else PLACEHOLDER_URL
    )


def _encode_headers(first_line: str, fields: Mapping[str, Any]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(
        [*(line.replace("\r", " ").replace("\n", " ") for line in lines), "", ""]
    ).encode()


def _encode_record(fields: Mapping[str, Any], block: bytes) -> bytes:
    header = _encode_headers(
        "WARC/1.1",
        {
            **fields,
            "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
            "Content-Length": len(block),
        },
    )
    return gzip.compress(header + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def _encode_info_record(name: str, first_capture: Mapping[str, Any]) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(
            hashlib.sha1(name.encode() + first_capture["identity"]).digest()
        ),
        "WARC-Date": first_capture["captured_at"],
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        fields, b"software: watchtally\r\nformat: WARC File Format 1.1\r\n"
    )


def _encode_capture_record(capture: Mapping[str, Any]) -> bytes:
    """Encode a capture as a response record, or as a revisit record (HTTP headers only) if it has an ``original``."""
    original = capture["original"]
    http_fields = {
        "Content-Type": capture["content_type"],
        "Content-Length": capture["size"],
    }
    http_head = capture["http_head"] or _encode_headers("HTTP/1.1 200 OK", http_fields)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture["identity"]),
        "WARC-Date": capture["captured_at"],
        "WARC-Target-URI": _escape_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(capture['digest']).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _encode_record(fields, http_head + capture["payload"])
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["identity"]),
        "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
        "WARC-Refers-To-Date": original["captured_at"],
    }
    return _encode_record(fields | revisit_fields, http_head)


def _read_file(path: str) -> Iterator[dict[str, Any]]:
    with open_file(path) as file:
        stream = io.BufferedReader(
            gzip.GzipFile(fileobj=file, mode="rb") if path.endswith(".gz") else file,
            1 << 16,
        )
        while line := stream.readline():
            if not line.strip():
                continue
            fields = _read_header_fields(stream)
            if (
                not line.startswith(b"WARC/")
                or not fields.get("content-length", "").isdecimal()
            ):
                raise ValueError(f"{path} holds something that is not a WARC record")
            block = stream.read(int(fields["content-length"]))
            digest_match = re.fullmatch(
                "sha1:([A-Z2-7]{32})", fields.get("warc-block-digest", "")
            )
            if len(block) != int(fields["content-length"]) or (
                digest_match and digest_match[1] != _sha1_base32(block)
            ):
                raise ValueError(
                    f"Record {fields.get('warc-record-id')} of {path} is damaged"
                )
            if fields.get("warc-type") in ("response", "revisit"):
                yield _parse_record(fields, io.BytesIO(block))


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the next empty line, keyed by lower-case name. Indented continuation lines are unfolded."""
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n"):
        if line[:1] in b" \t" and name:
            fields[name] += f" {line.strip().decode(errors='replace')}"
        else:
            raw_name, _, value = line.partition(b":")
            name = raw_name.decode(errors="replace").lower()
            fields[name] = value.strip().decode(errors="replace")
    return fields


def _read_http_headers(block: io.BytesIO) -> tuple[bytes | None, dict[str, str]]:
    """Return the raw status line and headers, plus the parsed fields. Adds the terminating empty line if missing."""
    block.readline()
    fields = _read_header_fields(block)
    raw_headers = block.getvalue()[: block.tell()].rstrip(b"\r\n")
    return (raw_headers + b"\r\n\r\n" if raw_headers else None), fields


def _parse_record(fields: Mapping[str, str], block: io.BytesIO) -> dict[str, Any]:
    is_http = fields.get("content-type", "").startswith("application/http")
    http_head, http_fields = _read_http_headers(block) if is_http else (None, {})
    payload = block.read() if fields["warc-type"] == "response" else None
    header_digest = _parse_digest_header(fields.get("warc-payload-digest", ""))
    return {
        "page_id": (
            int(page_id)
            if re.fullmatch(r"-?\d+", page_id := fields.get("warc-page-id", ""))
            else None
        ),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "content_type": http_fields.get("content-type"),
        "http_head": http_head,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": header_digest if payload is None else _sha1_base32(payload),
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }
