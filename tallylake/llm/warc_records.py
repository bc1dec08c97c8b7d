"""Serialize and parse WARC 1.1 (ISO 28500) records. Headers and digests are derived deterministically from the page."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

VERSION = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

# WARC extension fields that store page ids.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_INVALID_URI_CHARS = re.compile(r"[\s\x00-\x1f\x7f]")


def _compute_digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _make_record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts)))}>"


def _encode_target_uri(url: str | None) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url or NO_URL)


def _record(fields: Mapping[str, object], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join((VERSION, header.encode(), BLANK_LINE, block, BLANK_LINE))


def build_info_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _record(fields, b"software: tallylake\r\nformat: WARC File Format 1.1\r\n")


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record, or a revisit record (HTTP header only) if the page references an ``original``."""
    payload = page["payload"]
    digest = page["digest"].hex()
    original = page["original"]
    http_header = HTTP_HEADER % len(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(date, page["page_id"], digest, page["copy"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        PAGE_ID: page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(date, original["page_id"], digest, 1),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: original["page_id"],
    }
    return _record(fields | revisit_fields, http_header)


def _parse_header_fields(lines: Iterator[bytes]) -> dict[str, str]:
    return {
        name: value
        for name, _, value in (
            line.decode().rstrip("\r\n").partition(": ") for line in lines
        )
    }


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each record in an uncompressed stream. Raise ``ValueError`` on a corrupt record."""
    while first_line := stream.readline():
        if first_line != VERSION:
            raise ValueError(f"Expected a WARC record, found {first_line[:40]!r}")
        fields = _parse_header_fields(
            iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        )
        block = stream.read(int(fields.get("Content-Length", 0)))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE or _compute_digest(
            block
        ) != fields.get("WARC-Block-Digest"):
            raise ValueError(
                f"Record {fields.get('WARC-Record-ID')} is cut off or does not match its digest"
            )
        yield fields, block


def parse_page_record(fields: Mapping[str, str], block: bytes) -> dict:
    """Parse a response or revisit record into a dict of page attributes."""
    http_header, _, payload = block.partition(BLANK_LINE)
    return {
        "page_id": int(fields[PAGE_ID]) if PAGE_ID in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "refers_to": (
            int(fields[REFERS_TO_PAGE_ID]) if REFERS_TO_PAGE_ID in fields else None
        ),
        "payload_bytes": int(
            _parse_header_fields(http_header.split(b"\r\n")[1:])["Content-Length"]
        ),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }
