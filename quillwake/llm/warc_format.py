"""Encode and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        fields, b"software: quillwake\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Mapping, duplicate_index: int, original: Mapping | None, date: str
) -> bytes:
    """Build a response record, or a headers-only revisit record if `original` is given."""
    payload = page["payload"]
    http_headers = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["key"], date, duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _encode_record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["key"], date),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
        "WARC-Truncated": "length",
    }
    return _encode_record(fields | revisit_fields, http_headers)


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield responses and revisits from a decompressed stream. Raises ValueError if corrupt."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record can't start with {version[:20]!r}")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        fields = _parse_headers(lines)
        block = stream.read(int(fields["content-length"]))
        if (
            _digest(block) != fields["warc-block-digest"]
            or stream.read(4) != _BLANK_LINE
        ):
            raise ValueError(f"the WARC record {fields['warc-record-id']} is damaged")
        if fields["warc-type"] in ("response", "revisit"):
            yield _parse_page(fields, block)


def _parse_page(fields: Mapping[str, str], block: bytes) -> dict:
    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    http_headers, _, payload = block.partition(_BLANK_LINE)
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": get_int_field("warc-page-id"),
        "url": fields["warc-target-uri"],
        "payload": payload if fields["warc-type"] == "response" else None,
        "payload_bytes": int(
            _parse_headers(http_headers.splitlines()[1:])["content-length"]
        ),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
        "refers_to": get_int_field("warc-refers-to-page-id"),
    }


def _encode_record(fields: dict, block: bytes) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    return zlib.compress(
        _encode_headers("WARC/1.1", fields) + block + _BLANK_LINE,
        wbits=16 + zlib.MAX_WBITS,
    )


def _encode_headers(first_line: str, fields: Mapping) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    parts = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in parts}


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(key: str, date: str, duplicate_index: int = 0) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{key} {date} {duplicate_index}').urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"
