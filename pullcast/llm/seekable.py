"""Read and write the Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard tool can decompress the whole file. The seek table holds the frame sizes, which allows random access.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from pullcast.llm.arrays import sizes_to_offsets

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_PAIR, _FOOTER = "<II", "<IBI"
_CHECKSUM_FLAG = 0x80


class FrameWriter:
    """Buffers records into frames of about ``frame_bytes``. A record is never split across frames."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._frame)
        self._frame += record
        return location

    def finish(self) -> None:
        self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(
            struct.pack(_PAIR, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._frame:
            compressed_size = self._file.write(self._compressor.compress(self._frame))
            self._entries.append(struct.pack(_PAIR, compressed_size, len(self._frame)))
            self._frame.clear()


class FrameReader:
    def __init__(self, file: pa.NativeFile):
        table_end = file.size() - struct.calcsize(_FOOTER)
        num_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(struct.calcsize(_FOOTER), table_end)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("The file does not end in a seek table.")
        num_fields = 3 if flags & _CHECKSUM_FLAG else 2
        seek_table = np.frombuffer(
            file.read_at(
                4 * num_fields * num_frames, table_end - 4 * num_fields * num_frames
            ),
            "<u4",
        )
        self._file = file
        self._offsets = sizes_to_offsets(
            seek_table[::num_fields].astype(np.int64)
        ).tolist()

    def frame(self, index: int) -> bytes:
        start, stop = self._offsets[index : index + 2]
        return zstandard.decompress(self._file.read_at(stop - start, start))
