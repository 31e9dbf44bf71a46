"""Vectorized word splitting and hashing for a block of texts, without creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pullcast.llm.arrays import (
    to_utf8_buffer,
    mix64,
    sizes_to_offsets,
    ranges,
    segment_sums,
)

SHINGLE_WORDS = 5

_LOW_BYTE_MASKS = np.array(
    [256**num_bytes - 1 for num_bytes in range(9)], np.uint64
).view(np.int64)
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


class Words:
    """The words in a block of texts, split on ASCII whitespace. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``j`` spans words ``offsets[j]`` to ``offsets[j + 1]``.
    """

    def __init__(self, texts: pa.Array):
        # Pad each text with spaces to separate it from the next and to keep eight-byte reads in bounds.
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" " * 8
        )
        self.data, self.byte_offsets = to_utf8_buffer(padded)
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def prefixes(self, num_bytes: int) -> np.ndarray:
        """Return the first ``num_bytes`` bytes (at most eight) of each word, packed into an integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, num_bytes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.prefixes(8)) + lengths
        long_word_indices = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        chunk_offsets = 8 * ranges(np.ones_like(long_word_indices), extra_chunk_counts)
        chunks = self._read(
            self.starts[word_indices] + chunk_offsets,
            np.minimum(lengths[word_indices] - chunk_offsets, 8),
        )
        hashes[long_word_indices] += segment_sums(
            mix64(chunks ^ mix64(chunk_offsets)), sizes_to_offsets(extra_chunk_counts)
        )
        return mix64(hashes)

    def shingles(self, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all shingles of ``width`` words in text order, with their per-text offsets.

        A text with fewer than ``width`` words yields one shingle of all its words. A text with no words yields none.
        """
        padded_offsets = sizes_to_offsets(self.counts + width)
        hashes = np.zeros(padded_offsets[-1], np.int64)
        hashes[ranges(padded_offsets[:-1], self.counts)] = self.hashes()
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return window_hashes(hashes, width)[
            ranges(padded_offsets[:-1], shingle_counts)
        ], sizes_to_offsets(shingle_counts)

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        int64_view = np.ndarray(max(len(self.data) - 7, 0), "<i8", self.data, strides=1)
        return int64_view[starts] & _LOW_BYTE_MASKS[sizes]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one combined hash for each sliding window of ``width`` consecutive ``hashes``."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.int64)
    for offset in range(width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)
