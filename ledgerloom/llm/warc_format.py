"""Streaming support for the WARC format (ISO 28500), using a fixed-size buffer for records of any size."""

import base64
import hashlib
import math
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MAX_HEAD_BYTES = 1 << 24
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


class MalformedArchive(ValueError):
    """Raised for a truncated or non-WARC archive, a header over 16 MiB, or a payload digest mismatch."""


def encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL so that it is safe in a header line."""
    return quote(url, safe=_URI_PUNCTUATION) if url else "about:blank"


def build_record_header(headers: dict[str, str], content_length: int) -> bytes:
    """Serialize the version line and header fields that precede a record's content block."""
    lines = [
        f"{name}: {value}"
        for name, value in (headers | {"Content-Length": content_length}).items()
    ]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError("a WARC header holds a line break")
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


def read_chunks_with_digest(
    stream: BinaryIO, size: int, chunk_bytes: int
) -> Iterator[tuple[bytes, int, str]]:
    """Yield the next ``size`` bytes as one or more chunks, each with the cumulative byte count and SHA-256."""
    hasher, bytes_read = hashlib.sha256(), 0
    while True:
        read_size = min(chunk_bytes, size - bytes_read)
        data = stream.read(read_size)
        if len(data) < read_size:
            raise MalformedArchive("a record is cut off")
        hasher.update(data)
        bytes_read += read_size
        yield data, bytes_read, hasher.hexdigest()
        if bytes_read == size:
            return


class IncomingRecord:
    """A record whose headers have been read. Exhaust :meth:`chunks` before reading the next record.

    ``headers`` holds every field except ``Content-Length``, which is implied. ``http_head`` holds the bytes
    preceding the payload in an HTTP message, and is empty for other content blocks.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.headers = _parse_header_fields(_read_header(stream))
        length = self.headers.pop("Content-Length", "")
        if not length.isdecimal() or "WARC-Record-ID" not in self.headers:
            raise MalformedArchive("a record lacks its length or id")
        is_http = self.headers.get("Content-Type", "").startswith("application/http")
        self.http_head = _read_header(stream, int(length)) if is_http else b""
        self.payload_bytes = int(length) - len(self.http_head)

    def chunks(self, chunk_bytes: int) -> Iterator[tuple[bytes, int, str]]:
        """Yield chunks like :func:`read_chunks_with_digest`, verifying the declared digest of a complete payload."""
        algorithm, _, declared_digest = (
            self.headers.get("WARC-Payload-Digest", "").lower().partition(":")
        )
        partial_markers = self.headers.keys() & {
            "WARC-Truncated",
            "WARC-Segment-Number",
        }
        is_complete = self.headers.get("WARC-Type") != "revisit" and not partial_markers
        hasher = (
            hashlib.new(algorithm)
            if is_complete and algorithm in ("md5", "sha1", "sha256")
            else None
        )
        for chunk in read_chunks_with_digest(
            self._stream, self.payload_bytes, chunk_bytes
        ):
            if hasher:
                hasher.update(chunk[0])
            yield chunk
        if self._stream.read(len(RECORD_END)) != RECORD_END:
            raise MalformedArchive("a record does not end where its length says")
        if hasher:
            encoded_digests = hasher.hexdigest(), base64.b32encode(
                hasher.digest()
            ).decode().lower().rstrip("=")
            if declared_digest.rstrip("=") not in encoded_digests:
                raise MalformedArchive("a payload does not have its stated digest")


def records(stream: BinaryIO) -> Iterator[IncomingRecord]:
    """Yield the records of an uncompressed WARC stream."""
    while line := stream.readline(_MAX_HEAD_BYTES):
        if line.startswith(b"WARC/"):
            yield IncomingRecord(stream)
        elif line.strip():
            raise MalformedArchive("a record does not start with a WARC version")


def _read_header(stream: BinaryIO, content_length: float = math.inf) -> bytes:
    """Read up to and including the first blank line, or the entire block if there is none."""
    head = bytearray()
    while line := stream.readline(min(content_length, _MAX_HEAD_BYTES + 1) - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    if len(head) > _MAX_HEAD_BYTES:
        raise MalformedArchive(f"a head is longer than {_MAX_HEAD_BYTES} bytes")
    return bytes(head)


def _parse_header_fields(head: bytes) -> dict[str, str]:
    """Parse header fields, normalizing name casing, joining folded lines and merging repeated fields."""
    fields: dict[str, str] = {}
    name = ""
    for line in head.decode(errors="replace").rstrip("\r\n").split("\n"):
        if line.startswith((" ", "\t")) and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            words = name.strip().upper().split("-")
            name = "-".join(
                word if word in ("WARC", "ID", "URI", "IP") else word.capitalize()
                for word in words
            )
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields
