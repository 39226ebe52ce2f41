"""Zstandard's seekable format: independent frames, followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard

from fanfare.llm.shared_files import read_range

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER = "<II"
_TABLE_ENTRY = "<II"
_TABLE_FOOTER = "<IBI"


class FrameWriter:
    """Appends frames to a file; `finish` adds the seek table."""

    def __init__(self, file: pa.NativeFile, level: int) -> None:
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def write(self, content: bytes) -> int:
        """Write one frame and return its index."""
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries.append(struct.pack(_TABLE_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        footer = struct.pack(_TABLE_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        table = b"".join([*self._entries, footer])
        self._file.write(
            struct.pack(_TABLE_HEADER, _SKIPPABLE_MAGIC, len(table)) + table
        )


class FrameReader:
    """Provides random access to a file's frames by index."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_bytes = struct.calcsize(_TABLE_FOOTER)
        table_end = file.size() - footer_bytes
        footer = read_range(file, table_end, footer_bytes)
        num_frames, flags, magic = struct.unpack(_TABLE_FOOTER, footer)
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end in a seek table")
        table_bytes = num_frames * struct.calcsize(_TABLE_ENTRY)
        table = np.frombuffer(
            read_range(file, table_end - table_bytes, table_bytes), "<u4"
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._sizes = table[::2].astype(np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes

    def read(self, frame_index: int) -> bytes:
        frame = read_range(
            self._file, self._starts[frame_index], self._sizes[frame_index]
        )
        return self._decompressor.decompress(frame)
