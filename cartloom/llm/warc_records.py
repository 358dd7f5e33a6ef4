"""Serialize and parse WARC 1.1 records (ISO 28500) for HTML pages, one gzip member per record for random access."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


class DamagedRecord(ValueError):
    """Raised when a record is corrupt or does not match its header."""


class Record(NamedTuple):
    """A record's WARC header fields and HTTP payload. The payload is empty for revisit records."""

    fields: dict[str, str]
    payload: bytes


class Capture(NamedTuple):
    """A record's unique key: page id, URL, payload SHA-256, and zero-based index among duplicate rows."""

    page_id: int | None
    url: str | None
    digest: str
    repeat: int = 0

    @property
    def record_id(self) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(tuple(self)))}>"

    @property
    def target(self) -> str:
        return (
            quote(self.url, safe=string.punctuation) if self.url else _PLACEHOLDER_URL
        )


def warcinfo(first_capture: Capture, captured_at: dt.datetime) -> bytes:
    """Build the leading warcinfo record for the file that starts with ``first_capture``."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": first_capture._replace(
            repeat=-1 - first_capture.repeat
        ).record_id,
        "WARC-Date": _format_date(captured_at),
        "Content-Type": "application/warc-fields",
    }
    return _pack_record(
        fields, b"software: cartloom\r\nformat: WARC File Format 1.1\r\n"
    )


def response(capture: Capture, captured_at: dt.datetime, payload: bytes) -> bytes:
    """Build a response record containing the page's payload."""
    return _pack_record(
        _capture_fields("response", capture, captured_at),
        _http_header(len(payload)) + payload,
    )


def revisit(
    capture: Capture, captured_at: dt.datetime, content_length: int, original: Capture
) -> bytes:
    """Build a revisit record that refers to the payload stored with ``original``."""
    fields = _capture_fields("revisit", capture, captured_at) | {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": _format_date(captured_at),
        "Refers-To-Page-ID": original.page_id,
    }
    return _pack_record(fields, _http_header(content_length))


def parse(gzip_member: bytes) -> Record:
    """Parse the record in one gzip member and validate its content length and payload digest."""
    try:
        header, _, rest = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    except (gzip.BadGzipFile, EOFError, zlib.error) as error:
        raise DamagedRecord(f"A record cannot be decompressed: {error}") from error
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = rest.removesuffix(_BLANK_LINE)
    if not version.startswith("WARC/") or len(block) != int(fields["Content-Length"]):
        raise DamagedRecord(
            f"{fields.get('WARC-Record-ID')} is not a whole WARC record."
        )
    payload = block.partition(_BLANK_LINE)[2]
    if (
        fields["WARC-Type"] == "response"
        and get_payload_digest(fields) != hashlib.sha256(payload).hexdigest()
    ):
        raise DamagedRecord(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest."
        )
    return Record(fields, payload)


def get_payload_digest(fields: dict[str, str]) -> str:
    """Return the payload's SHA-256 hex digest as declared in the record header."""
    return fields["WARC-Payload-Digest"].removeprefix("sha256:")


def _capture_fields(
    record_type: str, capture: Capture, captured_at: dt.datetime
) -> dict:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": _format_date(captured_at),
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http;msgtype=response",
    }


def _http_header(content_length: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % content_length
    )


def _format_date(timestamp: dt.datetime) -> str:
    """Format ``timestamp`` as ISO 8601 in UTC. Naive datetimes are assumed to be UTC."""
    return f"{timestamp.astimezone(dt.timezone.utc) if timestamp.tzinfo else timestamp:%Y-%m-%dT%H:%M:%SZ}"


def _pack_record(fields: dict, block: bytes) -> bytes:
    header_lines = [
        f"{name}: {value}" for name, value in fields.items() if value is not None
    ]
    header = "\r\n".join(
        ["WARC/1.1", *header_lines, f"Content-Length: {len(block)}"]
    ).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, compresslevel=6, mtime=0
    )
