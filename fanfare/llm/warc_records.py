"""Serialise and parse WARC 1.1 response and revisit records."""

from __future__ import annotations

import base64
import hashlib
import re
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:invalid"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def format_record(page: dict[str, Any], date: str) -> tuple[str, bytes]:
    """Return a page's record id and serialised record. Pages with an `original` become revisits."""
    payload = page["payload"]
    original = page["original"]
    record_id = _record_id(page, page["content_hash"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Page-ID": page["page_id"],
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers)
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["content_hash"]),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return record_id, _format_header(_VERSION, fields) + block + _BLANK_LINE


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse a record into a `RECORD_SCHEMA` row, raising on a length or payload digest mismatch."""
    version, fields, body = _parse_header(record)
    length = int(fields.get("Content-Length", -1))
    if version != _VERSION or length < 0 or body[length:] != _BLANK_LINE:
        raise ValueError("this is not one whole WARC record")
    _, http_headers, payload = _parse_header(body[:length])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and _digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "url": (
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        "date": fields["WARC-Date"],
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": payload if is_response else None,
    }


def _record_id(page: dict[str, Any], content_hash: str) -> str:
    """Return a deterministic id, so that a revisit can reference a record written by another task."""
    name = f"{page['page_id']} {_format_target_uri(page['url'])} {content_hash}"
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, name)}>"


def _format_target_uri(url: str | None) -> str:
    return (
        _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else _PLACEHOLDER_URL
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _format_header(start_line: str, fields: dict[str, Any]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_header(data: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    start_line, *lines = header.decode().split("\r\n")
    return start_line, dict(line.split(": ", 1) for line in lines), body
