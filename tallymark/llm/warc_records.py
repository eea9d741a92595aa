"""Serialize and parse WARC 1.1 (ISO 28500) records, stored one per gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 2**14
_BLANK_LINE = b"\r\n\r\n"
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")


class WarcRecord(NamedTuple):
    """A record parsed from the gzip member at ``offset``. Header names are lowercased."""

    offset: int
    headers: Mapping[str, str]
    http_headers: Mapping[str, str]
    payload: bytes | None
    error: str | None = None


def sha1_label(data: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def gzip_member(data: bytes, level: int) -> bytes:
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(data) + compressor.flush()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length to the given headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([head.encode(), _BLANK_LINE, block, _BLANK_LINE])


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield an archive's records in order, holding only one in memory at a time.

    Corrupt data yields a record with ``error`` set, and reading resumes at the next valid member.
    """
    offset, buffer, is_resyncing = 0, b"", False
    while buffer := buffer or stream.read(_READ_BYTES):
        try:
            member, buffer = _inflate(buffer, stream)
        except zlib.error as error:
            if not is_resyncing:
                yield WarcRecord(
                    offset, {}, {}, None, f"unreadable gzip member: {error}"
                )
            buffer, is_resyncing = _seek_next_member(stream, offset + 1), True
        else:
            is_resyncing = False
            if member:
                yield _parse_record(offset, member)
        offset = stream.tell() - len(buffer)


def _inflate(buffer: bytes, stream: BinaryIO) -> tuple[bytes, bytes]:
    """Decompress the member starting in ``buffer`` and return its content and any unused bytes."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = [decompressor.decompress(buffer)]
    while not decompressor.eof:
        if not (chunk := stream.read(_READ_BYTES)):
            raise zlib.error("the file ends inside it")
        parts.append(decompressor.decompress(chunk))
    return b"".join(parts), decompressor.unused_data


def _seek_next_member(stream: BinaryIO, offset: int) -> bytes:
    """Find the next gzip magic number and return the buffered bytes from there; empty at EOF."""
    stream.seek(offset)
    buffer = b""
    while chunk := stream.read(_READ_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (start := buffer.find(_GZIP_MAGIC)) >= 0:
            return buffer[start:]
    return b""


def _parse_record(offset: int, member: bytes) -> WarcRecord:
    head, _, rest = member.partition(_BLANK_LINE)
    if not head.startswith(b"WARC/"):
        return WarcRecord(offset, {}, {}, None, "not a WARC record")
    headers = _parse_headers(head)
    block = rest.removesuffix(_BLANK_LINE)
    length = headers.get("content-length", "")
    if (
        len(block) == len(rest)
        or not length
        or length.lstrip("0") != str(len(block)).lstrip("0")
    ):
        return WarcRecord(
            offset, headers, {}, None, "Content-Length doesn't frame the record"
        )

    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, *body = _END_OF_HTTP_HEAD.split(block, maxsplit=1)
        http_headers = _parse_headers(http_head)
        payload = b"".join(body)

    # Revisit and segmented records lack the full payload, so its digest can't be verified.
    is_partial = (
        headers.get("warc-type") == "revisit" or "warc-segment-number" in headers
    )
    error = None
    if not _digest_matches(headers.get("warc-block-digest"), block):
        error = "the block digest doesn't match"
    elif not is_partial and not _digest_matches(
        headers.get("warc-payload-digest"), payload
    ):
        error = "the payload digest doesn't match"
    return WarcRecord(offset, headers, http_headers, payload, error)


def _parse_headers(head: bytes) -> dict[str, str]:
    """Parse the header fields after the first line into a dict with lowercase keys."""
    lines = _HEADER_FOLD_PATTERN.sub(" ", head.decode(errors="replace")).split("\n")[1:]
    fields = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _digest_matches(digest_header: str | None, data: bytes) -> bool:
    """Check the data against a base32 or base16 digest. A missing digest counts as a match."""
    if digest_header is None:
        return True
    algorithm, _, expected = digest_header.partition(":")
    try:
        digest = hashlib.new(algorithm.lower().replace("-", ""), data).digest()
    except (TypeError, ValueError):
        return False
    encode = base64.b16encode if len(expected) == 2 * len(digest) else base64.b32encode
    return encode(digest).decode().rstrip("=") == expected.upper().rstrip("=")
