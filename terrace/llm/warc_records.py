"""Serialise and parse Web ARChive records (ISO 28500, WARC 1.1), one gzip member per record."""

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from terrace.errors import TerraceError

_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URI = "about:blank"
_PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))
_GZIP_FRAMING = 31


class DamagedArchive(TerraceError):
    """Raised when an archive does not match its digests or its manifest."""


class CaptureMetadata(NamedTuple):
    """Fields that identify a page's WARC record."""

    page_id: int | None
    url: str | None
    payload_digest: str

    @property
    def target(self) -> str:
        return quote(self.url, safe=_PRINTABLE) if self.url else _NO_URI

    def record_id(self, date: str) -> str:
        return _record_id(f"{self.page_id} {self.target} {date} {self.payload_digest}")


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    block_fields = {
        "WARC-Block-Digest": f"sha256:{sha256(block)}",
        "Content-Length": len(block),
    }
    non_null_fields = (
        (name, value)
        for name, value in {**fields, **block_fields}.items()
        if value is not None
    )
    header = "\r\n".join(f"{name}: {value}" for name, value in non_null_fields).encode()
    record = b"".join((_VERSION_LINE, header, _BLANK_LINE, block, _BLANK_LINE))
    return zlib.compress(record, wbits=_GZIP_FRAMING)


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the warcinfo record that starts each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{name} {date}"),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: terrace\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: CaptureMetadata, payload: bytes, date: str, original: CaptureMetadata | None
) -> bytes:
    """Build a response record, or a revisit record (HTTP header only) if ``original`` is given."""
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(date),
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha256:{page.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    ) % len(payload)
    if not original:
        return _build_gzip_member(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(date),
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original.page_id,
    }
    return _build_gzip_member(fields | revisit_fields, http_header)


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _records(compressed: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    stream = gzip.GzipFile(fileobj=compressed, mode="rb")
    while version_line := stream.readline():
        if version_line != _VERSION_LINE:
            raise DamagedArchive(f"a record opens with {version_line[:40]!r}")
        fields = _fields(iter(lambda: stream.readline().rstrip(), b""))
        block = stream.read(int(fields["content-length"]))
        terminator = stream.read(len(_BLANK_LINE))
        if (
            terminator != _BLANK_LINE
            or fields["warc-block-digest"] != f"sha256:{sha256(block)}"
        ):
            raise DamagedArchive(f"the block of {fields['warc-record-id']} has changed")
        yield fields, block


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def read_pages(compressed: BinaryIO) -> Iterator[dict]:
    """Yield a file's response and revisit records in order, verifying their digests."""
    for fields, block in _records(compressed):
        if fields["warc-type"] not in ("response", "revisit"):
            continue
        http_header, _, payload = block.partition(_BLANK_LINE)
        is_response = fields["warc-type"] == "response"
        target_uri = fields["warc-target-uri"]
        digest = fields["warc-payload-digest"].removeprefix("sha256:")
        if is_response and digest != sha256(payload):
            raise DamagedArchive(
                f"the payload of {fields['warc-record-id']} has changed"
            )
        yield {
            "page_id": _parse_optional_int(fields.get("warc-page-id")),
            "url": None if target_uri == _NO_URI else target_uri,
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "payload": payload if is_response else None,
            "payload_bytes": int(
                _fields(iter(http_header.splitlines()))["content-length"]
            ),
            "payload_digest": digest,
            "refers_to": _parse_optional_int(fields.get("warc-refers-to-page-id")),
        }
