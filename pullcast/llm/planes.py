"""A token id file format that splits fixed-size chunks into byte or bit planes and compresses each separately.

A plane holds the same byte, or the same bit, of every id in a chunk. Frequent tokens have small ids, so the high
planes compress far better when separated from the low ones, and all-zero planes are omitted. Values are little-endian.

    planes       one zstandard frame per plane per chunk
    documents    per document: id (int64), id validity flag (uint8), token count (int64)
    chunk index  per chunk and plane: compressed size in bytes (uint32), 0 for an all-zero plane
    footer       document count (uint64), token count (uint64), tokens per chunk (uint32), bits per plane (uint8), MAGIC
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from pullcast.llm.arrays import sizes_to_offsets

MAGIC = b"IDPLANE1"
TOKEN_ID_DTYPE = np.dtype("<u4")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])

_FOOTER_FORMAT = "<QQIB8s"


class PlaneWriter:
    def __init__(self, file: pa.NativeFile, chunk_tokens: int, plane_bits: int):
        self._file = file
        self._chunk_tokens = chunk_tokens
        self._plane_bits = plane_bits
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._pending = np.zeros(0, TOKEN_ID_DTYPE)
        self._documents = bytearray()
        self._plane_sizes = []
        self.n_documents = self.n_tokens = 0

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, given their concatenated ``token_ids`` and the token count of each in ``lengths``."""
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_valid().to_numpy(zero_copy_only=False),
            lengths,
        ]
        self._documents += np.rec.fromarrays(columns, dtype=DOCUMENT_DTYPE).tobytes()
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        pending = np.concatenate([self._pending, token_ids])
        while len(pending) >= self._chunk_tokens:
            self._write_chunk(pending[: self._chunk_tokens])
            pending = pending[self._chunk_tokens :]
        self._pending = pending.copy()

    def finish(self) -> None:
        if len(self._pending):
            self._write_chunk(self._pending)
        footer = struct.pack(
            _FOOTER_FORMAT,
            self.n_documents,
            self.n_tokens,
            self._chunk_tokens,
            self._plane_bits,
            MAGIC,
        )
        self._file.write(
            self._documents + np.array(self._plane_sizes, "<u4").tobytes() + footer
        )

    def _write_chunk(self, token_ids: np.ndarray) -> None:
        planes = np.ascontiguousarray(
            token_ids.view(np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize).T
        )
        if self._plane_bits == 1:
            planes = [
                np.packbits(plane & (1 << bit)) for plane in planes for bit in range(8)
            ]
        for plane in planes:
            self._plane_sizes.append(
                self._file.write(self._compressor.compress(plane)) if plane.any() else 0
            )


class PlaneReader:
    """Random-access reader for a token file. It does not need Spark, so training data loaders can use it too."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = struct.unpack(
            _FOOTER_FORMAT, file.read_at(struct.calcsize(_FOOTER_FORMAT), footer_offset)
        )
        n_documents, self.n_tokens, self._chunk_tokens, self._plane_bits, magic = footer
        if magic != MAGIC:
            raise ValueError("The file does not end in the footer of a token file.")
        self._file, self._planes = file, 8 * TOKEN_ID_DTYPE.itemsize // self._plane_bits
        index_bytes = 4 * self._planes * -(-self.n_tokens // self._chunk_tokens)
        plane_sizes = np.frombuffer(
            file.read_at(index_bytes, footer_offset - index_bytes), "<u4"
        )
        self._offsets = sizes_to_offsets(plane_sizes.astype(np.int64)).tolist()
        self.documents = np.frombuffer(
            file.read_at(n_documents * DOCUMENT_DTYPE.itemsize, self._offsets[-1]),
            DOCUMENT_DTYPE,
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the chunks that contain them."""
        first_chunk, chunk_offset = divmod(start, self._chunk_tokens)
        chunks = map(
            self._chunk,
            range(first_chunk, -(-min(stop, self.n_tokens) // self._chunk_tokens)),
        )
        return np.concatenate([np.zeros(0, TOKEN_ID_DTYPE), *chunks])[
            chunk_offset : chunk_offset + stop - start
        ]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        n_tokens = min(
            self._chunk_tokens, self.n_tokens - chunk_index * self._chunk_tokens
        )
        offsets = self._offsets[
            chunk_index * self._planes : (chunk_index + 1) * self._planes + 1
        ]
        data = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        token_ids = np.zeros(n_tokens, TOKEN_ID_DTYPE)
        for plane_index in np.flatnonzero(np.diff(offsets)).tolist():
            frame = data[
                offsets[plane_index]
                - offsets[0] : offsets[plane_index + 1]
                - offsets[0]
            ]
            plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
            if self._plane_bits == 1:
                plane = np.unpackbits(plane, count=n_tokens)
            token_ids |= plane.astype(TOKEN_ID_DTYPE) << plane_index * self._plane_bits
        return token_ids
