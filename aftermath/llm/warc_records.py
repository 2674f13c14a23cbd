"""Serialize and parse WARC 1.1 (ISO 28500) response and revisit records."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAYLOAD_TYPE = "text/html; charset=utf-8"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_END_OF_RECORD = b"\r\n\r\n"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS


def build_info_record(filename: str, date: str) -> bytes:
    """Build the warcinfo record that starts a WARC file."""
    fields = {
        "WARC-Record-ID": _record_id(filename, date),
        "Content-Type": "application/warc-fields",
    }
    block = b"software: aftermath\r\nformat: WARC File Format 1.1\r\n"
    return _build_gzip_member("warcinfo", date, fields, block)


def build_page_record(page: Mapping, original: Mapping | None, date: str) -> bytes:
    """Build a response record, or a revisit record with no payload if `original` is given."""
    payload_digest = _digest(page["payload"])
    fields = {
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], payload_digest, date
        ),
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": payload_digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": _PAYLOAD_TYPE,
        "Content-Length": len(page["payload"]),
    }
    http_header = _encode_header("HTTP/1.1 200 OK", http_fields)
    if original is None:
        return _build_gzip_member(
            "response", date, fields, http_header + page["payload"]
        )
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], payload_digest, date
        ),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _build_gzip_member("revisit", date, fields, http_header)


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield responses and revisits from a decompressed stream. Raise ValueError if corrupt."""
    while first_line := stream.readline():
        if not first_line.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        fields = _fields(b"".join(iter(lambda: stream.readline() or b"\r\n", b"\r\n")))
        block = stream.read(int(fields.get("content-length", "")))
        if stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
            raise ValueError("a record is cut off or has the wrong length")
        _verify_digest(block, fields.get("warc-block-digest", ""))
        if fields.get("warc-type") in ("response", "revisit"):
            yield _parse_page(fields, block)


def _parse_page(fields: Mapping[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(b"\r\n\r\n")
    is_response = fields["warc-type"] == "response"
    digest = fields.get("warc-payload-digest") or (
        _digest(payload) if is_response else None
    )
    size = (
        len(payload)
        if is_response
        else _parse_int(_fields(http_header).get("content-length"))
    )
    return {
        "page_id": _parse_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest and digest.removeprefix("sha1:"),
        "payload_bytes": size,
        "payload": payload if is_response else None,
    }


def _build_gzip_member(
    record_type: str, date: str, fields: Mapping, block: bytes
) -> bytes:
    """Compress a record as its own gzip member, with no mtime or filename in the gzip header."""
    integrity_fields = {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header = _encode_header(
        "WARC/1.1",
        {"WARC-Type": record_type, "WARC-Date": date, **fields, **integrity_fields},
    )
    return zlib.compress(header + block + _END_OF_RECORD, wbits=_GZIP_FRAMING)


def _encode_header(first_line: str, fields: Mapping) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\r\n")
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _verify_digest(block: bytes, expected: str) -> None:
    actual = _digest(block)
    if (
        expected.startswith("sha1:")
        and len(expected) == len(actual)
        and expected != actual
    ):
        raise ValueError("a record does not match its digest")


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URI_PUNCTUATION)


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
