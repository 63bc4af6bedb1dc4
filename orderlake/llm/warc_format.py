"""Serialization and parsing of WARC records (ISO 28500) and the HTTP responses they contain."""

import gzip
import hashlib
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
# Cap each read so a corrupt Content-Length cannot trigger an oversized memory allocation.
_READ_BYTES = 1 << 24


class WarcFormatError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is a short, fixed reason string."""


def sha1_base32(payload: bytes) -> str:
    """Return the base32 SHA-1 digest that archives use to identify a payload."""
    return b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting fields whose value is ``None``."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record of a plain or gzipped file, lowercasing field names."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise WarcFormatError("not a record")
            fields = _read_fields(stream)
            remaining, parts = parse_int64(fields.get("content-length")), []
            if remaining is None or remaining < 0:
                raise WarcFormatError("no content length")
            while remaining and (part := stream.read(min(remaining, _READ_BYTES))):
                remaining -= len(part)
                parts.append(part)
            if remaining:
                raise WarcFormatError("archive cut off")
            yield fields, b"".join(parts)
    except EOFError as error:
        raise WarcFormatError("archive cut off") from error
    except (gzip.BadGzipFile, zlib.error) as error:
        raise WarcFormatError("bad compression") from error


def parse_int64(text: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning ``None`` if missing, invalid or out of range."""
    is_number = text and re.fullmatch(r"-?[0-9]{1,19}", text)
    return int(text) if is_number and -(1 << 63) <= int(text) < 1 << 63 else None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode ``payload`` with HTTP chunked transfer encoding."""
    chunks = [
        payload[pos : pos + chunk_bytes] for pos in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(response: bytes) -> bytes:
    """Return the body of an HTTP response, without any chunked framing or trailers."""
    header_end = _HEADER_END.search(response)
    if not header_end:
        raise WarcFormatError("bad HTTP head")
    pos, chunks = header_end.end(), []
    if not _IS_CHUNKED.search(response, 0, header_end.start()):
        return response[pos:]
    while size_line := _CHUNK_SIZE.match(response, pos):
        start = size_line.end()
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        if size > len(response) or not (
            line_end := _LINE_END.match(response, start + size)
        ):
            break
        chunks.append(response[start : start + size])
        pos = line_end.end()
    raise WarcFormatError("bad chunk")


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields
