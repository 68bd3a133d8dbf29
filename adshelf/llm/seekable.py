"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

The seek table is a skippable frame, so any Zstandard tool can decompress the whole file.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from adshelf.llm.tasks import lengths_to_offsets

# Magic numbers, layouts and the checksum flag from the format specification.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


class CorruptFileError(ValueError):
    """Raised when a file is truncated, cannot be decompressed or fails checksum verification."""


class SeekableWriter:
    """Appends frames to a stream. The file is complete only after ``finish``."""

    def __init__(self, stream: BinaryIO, level: int = 3) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[tuple[int, int, int]] = []

    def add_frame(self, content: bytes) -> None:
        """Compress ``content`` and append it as an independent frame."""
        self._append(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write ``metadata`` as a skippable frame, followed by the seek table."""
        self._append(
            _build_skippable_frame(
                _METADATA_MAGIC, self._compressor.compress(metadata)
            ),
            b"",
        )
        footer = _FOOTER.pack(len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(
                _SEEK_TABLE_MAGIC, np.array(self._entries, _ENTRY).tobytes() + footer
            )
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class SeekableReader:
    """Reads byte ranges of the decompressed content, fetching and verifying only the frames they overlap."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.seek(0, 2) - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(self._fetch(table_end, _FOOTER.size))
        if magic != _FOOTER_MAGIC or not flags & _HAS_CHECKSUMS:
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        table_size = n_frames * _ENTRY.itemsize
        self._entries = np.frombuffer(
            self._fetch(table_end - table_size, table_size), _ENTRY
        )
        self._positions = lengths_to_offsets(self._entries["stored"])
        self._starts = lengths_to_offsets(self._entries["size"])
        self._latest = -1, b""

    def metadata(self) -> bytes:
        """Return the metadata passed to ``SeekableWriter.finish``."""
        return self._decompress(
            self._stored(len(self._entries) - 1)[_SKIPPABLE_HEADER.size :]
        )

    def read(self, start: int, end: int) -> bytes:
        """Return the decompressed bytes in the range ``[start, end)``."""
        first_frame, last_frame = (
            np.searchsorted(self._starts, [start, end - 1], side="right") - 1
        )
        content = b"".join(map(self._frame, range(first_frame, last_frame + 1)))
        return content[
            start - self._starts[first_frame] : end - self._starts[first_frame]
        ]

    def _frame(self, frame_index: int) -> bytes:
        if self._latest[0] != frame_index:
            content = self._decompress(self._stored(frame_index))
            if _checksum(content) != self._entries["checksum"][frame_index]:
                raise CorruptFileError(
                    f"frame {frame_index} does not match its checksum"
                )
            self._latest = frame_index, content
        return self._latest[1]

    def _stored(self, frame_index: int) -> bytes:
        return self._fetch(
            int(self._positions[frame_index]), int(self._entries["stored"][frame_index])
        )

    def _fetch(self, position: int, size: int) -> bytes:
        if position < 0:
            raise CorruptFileError("the file is cut short")
        self._file.seek(position)
        return self._file.read(size)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(str(error)) from error


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
