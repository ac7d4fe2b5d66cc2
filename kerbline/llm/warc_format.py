"""Streaming writer and parser for WARC records (ISO 28500), one payload chunk at a time."""

import base64
import hashlib
import itertools
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

LINE_END = b"\r\n"
MAX_LINE_BYTES = 16 << 20
COMPRESSION_LEVEL = 3
GZIP_WBITS = 31


class Chunk(NamedTuple):
    """A chunk of a record's payload, with the cumulative length and SHA-1 up to the chunk's end."""

    fields: Mapping[str, str]
    number: int
    data: bytes
    end: int
    digest: str
    is_last: bool


def encode_base32(digest: bytes) -> str:
    """Encode a digest in Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def write_record(
    file: BinaryIO, fields: Mapping[str, object], block: Iterable[bytes]
) -> None:
    """Append a record as a separate gzip member, omitting fields whose value is ``None``."""
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    header = LINE_END.join([b"WARC/1.1", *lines, LINE_END])
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=GZIP_WBITS)
    for data in itertools.chain([header], block, [2 * LINE_END]):
        file.write(compressor.compress(data))
    file.write(compressor.flush())


def parse_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the payload chunks of every record in an uncompressed stream.

    An empty payload yields one empty chunk. The payload of an HTTP message is the body after its
    headers. Field names are lowercased.

    Raises:
        ValueError: if the stream is not valid WARC or a record is truncated.
    """
    while line := stream.readline(MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A record starts with {line[:40]!r}")
        fields = _read_fields(stream)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("A record does not state its length")
        length = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            length -= _skip_http_headers(stream, length)
        yield from _read_payload(stream, fields, length, chunk_bytes)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (
        line := stream.readline(MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _skip_http_headers(stream: BinaryIO, block_bytes: int) -> int:
    skipped_bytes = 0
    while line := stream.readline(min(MAX_LINE_BYTES, block_bytes - skipped_bytes)):
        skipped_bytes += len(line)
        if line in (LINE_END, b"\n"):
            break
    return skipped_bytes


def _read_payload(
    stream: BinaryIO, fields: Mapping[str, str], length: int, chunk_bytes: int
) -> Iterator[Chunk]:
    hasher = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        end = min(start + chunk_bytes, length)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ValueError(f"Record {fields.get('warc-record-id')} is cut short")
        hasher.update(data)
        yield Chunk(
            fields, chunk_no, data, end, encode_base32(hasher.digest()), end == length
        )
