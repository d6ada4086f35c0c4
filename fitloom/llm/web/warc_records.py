"""Encode and parse WARC 1.1 records, each compressed as a separate gzip member."""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Constants defined by the WARC specification.
_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http;msgtype=response"


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is malformed or does not match its headers."""


class Page(NamedTuple):
    """Identifiers of a page record. ``identity`` is unique within an archive and is used to derive the record id."""

    identity: str
    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The URL, percent-encoded for safe use in a header."""
        return quote(self.url, punctuation) if self.url else "about:blank"


def _record_id(identity: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, identity).urn}>"


def _digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _encode_member(
    record_type: str,
    identity: str,
    date: str,
    fields: Mapping[str, object],
    block: bytes,
) -> bytes:
    all_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(f"{date} {identity}"),
        "WARC-Date": date,
        **fields,
    }
    all_fields |= {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    header = "\r\n".join(
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    )
    return gzip.compress(
        b"".join([_VERSION, header.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        4,
        mtime=0,
    )


def encode_info_member(identity: str, date: str) -> bytes:
    """Encode the warcinfo record that starts each file."""
    block = b"software: fitloom\r\nformat: WARC File Format 1.1\r\n"
    return _encode_member(
        "warcinfo",
        f"warcinfo {identity}",
        date,
        {"Content-Type": "application/warc-fields"},
        block,
    )


def encode_page_member(
    page: Page, date: str, payload: bytes, original: Page | None = None
) -> bytes:
    """Encode a response record, or a header-only revisit record if ``original`` already stores the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Target-URI": page.target,
        "Page-ID": page.page_id,
        "Content-Type": _HTTP_RESPONSE,
        "WARC-Payload-Digest": _digest(payload),
    }
    if original is None:
        return _encode_member(
            "response", page.identity, date, fields, http.encode() + payload
        )
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(f"{date} {original.identity}"),
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
        "WARC-Truncated": "length",
    }
    return _encode_member("revisit", page.identity, date, fields, http.encode())


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and verified content block of each record in a gzipped WARC file."""
    with gzip.open(file) as stream:
        while version := stream.readline():
            if version != _VERSION:
                raise CorruptArchiveError(f"A record begins with {version[:20]!r}.")
            fields = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(":")
                fields[name] = value.strip()
            block = stream.read(int(fields["Content-Length"]))
            if (
                stream.read(len(_BLANK_LINE)) != _BLANK_LINE
                or _digest(block) != fields["WARC-Block-Digest"]
            ):
                raise CorruptArchiveError(
                    f"Record {fields['WARC-Record-ID']} does not match its length and digest."
                )
            yield fields, block


def split_response(block: bytes) -> tuple[int, bytes]:
    """Return the declared Content-Length and the payload of an HTTP response."""
    headers, _, payload = block.partition(_BLANK_LINE)
    return int(headers.partition(b"Content-Length:")[2].split()[0]), payload
