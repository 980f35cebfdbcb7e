"""Serialisation and parsing of individual WARC 1.1 records."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Mapping
from dataclasses import dataclass

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_FIELD_PATTERN = re.compile(r"([!-9;-~]+):(.*)")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")


class CorruptArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


@dataclass(frozen=True)
class Record:
    """A record's header fields, keyed by lowercase name, and its payload (the block without any HTTP header)."""

    fields: dict[str, str]
    payload: bytes


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_http_header(content_length: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % content_length
    )


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting fields set to None and adding the block's length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        _VERSIONS[-1],
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(("\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE))


def parse_record(data: bytes) -> Record:
    """Parse exactly one record from `data`, validating its version, fields, length and digests."""
    header, separator, rest = data.partition(_BLANK_LINE)
    if not separator:
        raise CorruptArchiveError("the header does not end")
    fields = _parse_header_fields(header)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptArchiveError("Content-Length is not a number")
    length = int(fields["content-length"])
    if rest[length:] != _BLANK_LINE:
        raise CorruptArchiveError(
            f"Content-Length is {length}, but the frame's record does not end there"
        )
    block = rest[:length]
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(fields, "warc-block-digest", block)
    # The payload digest covers the full, decoded payload, so skip it for partial or transfer-encoded records.
    is_partial = (
        fields["warc-type"] == "revisit"
        or "warc-truncated" in fields
        or "warc-segment-number" in fields
    )
    if (
        not is_partial
        and b"\r\ntransfer-encoding:" not in block[: length - len(payload)].lower()
    ):
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, payload)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    try:
        version, *lines = _LINE_FOLD_PATTERN.sub(" ", header.decode()).split("\r\n")
    except UnicodeDecodeError as error:
        raise CorruptArchiveError("the header is not UTF-8") from error
    if version not in _VERSIONS:
        raise CorruptArchiveError(f"unknown version {version[:20]!r}")
    fields = {}
    for line in lines:
        if not (field_match := _FIELD_PATTERN.fullmatch(line)):
            raise CorruptArchiveError(f"malformed header line {line[:40]!r}")
        name = field_match[1].lower()
        value = field_match[2].strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    for name in (
        *_REQUIRED_FIELDS,
        *_REQUIRED_BY_TYPE.get(fields.get("warc-type"), ()),
    ):
        if not fields.get(name):
            raise CorruptArchiveError(f"the field {name} is missing")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise CorruptArchiveError("WARC-Date is not a UTC time")
    return fields


def _check_digest(fields: Mapping[str, str], field_name: str, data: bytes) -> None:
    """Verify a base32 or hex digest against `data`. Missing digests and unknown algorithms are ignored."""
    algorithm, _, expected = fields.get(field_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, data).digest()
        if expected != actual.hex() and expected.rstrip("=") != base64.b32encode(
            actual
        ).decode().lower().rstrip("="):
            raise CorruptArchiveError(f"{field_name} does not match the content")
