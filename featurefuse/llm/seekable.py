"""Reader and writer for the Zstandard seekable format.

A file consists of independent data frames, one skippable frame with the caller's metadata, and a
seek table of frame sizes and checksums. Any Zstandard tool can decompress it to the original data.
"""

from __future__ import annotations

import io
import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from featurefuse.errors import DataError

# Magic numbers and struct layouts from the format specification.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Compresses a byte stream into frames of ``frame_bytes`` uncompressed bytes each."""

    def __init__(self, sink: BinaryIO, frame_bytes: int) -> None:
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor()
        self._pending, self._entries = bytearray(), []

    def write(self, data: bytes) -> None:
        """Buffer data and flush any complete frames."""
        self._pending += data
        while len(self._pending) >= self._frame_bytes:
            self._flush()

    def finish(self, metadata: bytes) -> None:
        """Write the last frame, the metadata and the seek table."""
        if self._pending:
            self._flush()
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(metadata)
        self._add_frame(_pack_skippable_frame(_METADATA_MAGIC, compressed), b"")
        footer = _FOOTER.pack(len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        self._sink.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, b"".join(self._entries) + footer)
        )

    def _flush(self) -> None:
        data = self._pending[: self._frame_bytes]
        del self._pending[: self._frame_bytes]
        self._add_frame(self._compressor.compress(data), data)

    def _add_frame(self, frame: bytes, data: bytes) -> None:
        self._sink.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(data), _checksum(data)))


class SeekableReader:
    """Reads byte ranges from a file, fetching and verifying only the frames that contain them."""

    def __init__(self, source: BinaryIO, name: str) -> None:
        self._source, self._name = source, name
        size = source.seek(0, io.SEEK_END)
        footer = self._fetch(max(0, size - _FOOTER.size), size).rjust(_FOOTER.size)
        n_frames, flags, magic = _FOOTER.unpack(footer)
        table_start = size - _FOOTER.size - n_frames * _ENTRY.size
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC) or table_start < 0:
            raise DataError(f"{name} does not end in a seek table")
        table = np.frombuffer(
            self._fetch(table_start, size - _FOOTER.size), "<u4"
        ).reshape(-1, 3)
        self._file_offsets = np.append(0, table[:, 0].cumsum(dtype=np.int64))
        self._data_offsets = np.append(0, table[:, 1].cumsum(dtype=np.int64))
        self._checksums = table[:, 2]
        self._decompressor = zstandard.ZstdDecompressor()
        self._held_number, self._held = -1, b""

    def metadata(self) -> bytes:
        """Return the metadata that was passed to ``SeekableWriter.finish``."""
        start, end = self._file_offsets[-2:]
        return self._decompress(start + _SKIPPABLE_HEADER.size, end)

    def read(self, start: int, end: int) -> bytes:
        """Return the decompressed bytes in the range ``[start, end)``."""
        offsets = self._data_offsets
        frame_indices = range(
            offsets.searchsorted(start, "right") - 1, offsets.searchsorted(end)
        )
        return b"".join(
            self._frame(index)[max(0, start - offsets[index]) : end - offsets[index]]
            for index in frame_indices
        )

    def _frame(self, index: int) -> bytes:
        if index != self._held_number:
            data = self._decompress(*self._file_offsets[index : index + 2])
            if _checksum(data) != self._checksums[index]:
                raise DataError(
                    f"{self._name} is damaged: frame {index} fails its checksum"
                )
            self._held_number, self._held = index, data
        return self._held

    def _decompress(self, start: int, end: int) -> bytes:
        try:
            return self._decompressor.decompress(self._fetch(start, end))
        except zstandard.ZstdError as error:
            raise DataError(
                f"{self._name} is damaged at byte {start}: {error}"
            ) from error

    def _fetch(self, start: int, end: int) -> bytes:
        self._source.seek(start)
        return self._source.read(end - start)


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF
