"""Serialize and parse individual WARC 1.1 records."""

import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

Fields = list[tuple[str, str]]

LINE_END = b"\r\n"

_LINE_FOLD_PATTERN = re.compile(r"\n[ \t]+")


class MalformedRecordError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


def format_fields(fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialize fields as ``name: value`` lines, skipping ``None`` values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    ).encode()


def parse_fields(content: bytes) -> Fields:
    """Parse header fields and lowercase their names. A line starting with whitespace continues the previous value."""
    lines = _LINE_FOLD_PATTERN.sub(
        " ", content.decode(errors="replace").replace("\r\n", "\n")
    ).split("\n")
    return [
        (name.lower(), value.strip())
        for name, colon, value in [line.partition(":") for line in lines]
        if colon
    ]


def format_record(fields: Iterable[tuple[str, object]], block: bytes) -> bytes:
    """Serialize a complete WARC record, adding its ``Content-Length`` header."""
    header = format_fields([*fields, ("Content-Length", len(block))])
    return b"".join(
        [b"WARC/1.1", LINE_END, header, LINE_END, block, LINE_END, LINE_END]
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[Fields, bytes]]:
    """Yield each record's header fields and content block, holding one record in memory at a time."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise MalformedRecordError(f"a record starts with {version[:20]!r}")
        lines = []
        while (line := stream.readline()).strip(LINE_END):
            lines.append(line)
        fields = parse_fields(b"".join(lines))
        length = dict(fields).get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise MalformedRecordError(
                "a record has no length or is shorter than its length"
            )
        yield fields, block
