"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from urllib.parse import quote

# Standard profile URI for a revisit record whose payload is identical to that of an earlier response.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 3


def encode_base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def new_record_id() -> str:
    """Generate a record id. WARC requires a unique id for every record, even for duplicate pages."""
    return f"<{uuid.uuid4().urn}>"


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a revisit record if it has an ``original``, otherwise as a response with its ``payload``.

    A revisit omits the payload but keeps the HTTP headers, including the payload's ``Content-Length``.
    """
    digest = encode_base32(page["sha1"])
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _escape_target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _format_headers("WARC/1.1", headers) + block + _BLANK_LINE, _GZIP_LEVEL, mtime=0
    )


def parse_record(member: bytes) -> dict:
    """Parse a record written by ``format_record``, raising ``ValueError`` on a length or digest mismatch."""
    headers, body = _parse_headers(gzip.decompress(member))
    block_bytes = int(headers["content-length"])
    http_headers, payload = _parse_headers(body[:block_bytes])
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    is_response = headers["warc-type"] == "response"
    if (
        body[block_bytes:] != _BLANK_LINE
        or is_response
        and encode_base32(hashlib.sha1(payload).digest()) != digest
    ):
        raise ValueError(f"record {headers['warc-record-id']} is damaged")
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "url": headers["warc-target-uri"],
        "record_type": headers["warc-type"],
        "refers_to": refers_to,
        "payload_bytes": int(http_headers["content-length"]),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _escape_target_uri(page: dict) -> str:
    """Return the page URL with whitespace and control characters percent-encoded to prevent header injection."""
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    fields = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body
