"""Compute the CRC-32 of any substring from prefix CRCs built in a single scan.

A CRC is linear over GF(2): ``crc(a + b)`` is ``crc(b)`` XOR ``crc(a)`` shifted through ``len(b)`` zero bytes. Shifting
the prefix CRC at the start of a substring by its length and XORing it with the prefix CRC at its end therefore cancels
out all preceding bytes. This takes only a few table lookups, even for long substrings.
"""

import zlib
from itertools import accumulate

import numpy as np

# The CRC-32 generator polynomial in reflected form (lowest power first).
_POLYNOMIAL = np.uint32(0xEDB88320)
_LANE_BYTES = 256
# Lengths are split into digits of this many bits, and one shift is applied per digit.
_DIGIT_BITS = 6


class PrefixCrcs:
    """The CRC-32 of every prefix of ``data``.

    The bytes are split into lanes, each seeded with the CRC of all earlier lanes, so the scan vectorizes across lanes.
    """

    def __init__(self, data: np.ndarray):
        lanes = np.zeros((len(data) // _LANE_BYTES + 1, _LANE_BYTES), np.uint8)
        lanes.ravel()[: len(data)] = data
        lane_seeds = accumulate(
            lanes[:-1], lambda crc, lane: zlib.crc32(lane, crc), initial=0
        )
        registers = ~np.fromiter(lane_seeds, np.uint32, len(lanes))
        crc_table = _shift_by_zero_byte(np.arange(256))
        self._running = np.empty((_LANE_BYTES, len(lanes)), np.uint32)
        for prefix_crcs, column in zip(self._running, lanes.T.copy()):
            np.invert(registers, out=prefix_crcs)
            registers = (
                crc_table.take(registers.astype(np.uint8) ^ column) ^ registers >> 8
            )

    def up_to(self, ends: np.ndarray) -> np.ndarray:
        """Return the CRC of ``data[:end]`` for each value in ``ends``."""
        return self._running[ends % _LANE_BYTES, ends // _LANE_BYTES]

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the CRC of ``data[start:end]`` for each pair of ``starts`` and ``ends``."""
        return self.up_to(ends) ^ shift_crcs(self.up_to(starts), ends - starts)


def shift_crcs(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Shift each CRC through the corresponding number of zero bytes in ``lengths``.

    A shift is a linear map, stored as a 256-entry lookup table for each of a CRC's four bytes.
    """
    identity = (np.arange(256) << 8 * np.arange(4)[:, None]).astype(np.uint32).ravel()
    shift_table = _shift_by_zero_byte(identity)
    crcs = crcs.copy()
    pending = np.flatnonzero(lengths)
    lengths = lengths[pending]
    while len(pending):
        powers = [identity]
        for _ in range(2**_DIGIT_BITS):
            powers.append(_apply_linear_map(shift_table, 0, powers[-1]))
        crcs[pending] = _apply_linear_map(
            np.concatenate(powers),
            lengths % 2**_DIGIT_BITS * len(identity),
            crcs[pending],
        )
        shift_table = powers[-1]
        lengths = lengths >> _DIGIT_BITS
        pending = pending[lengths > 0]
        lengths = lengths[lengths > 0]
    return crcs


def _apply_linear_map(
    tables: np.ndarray, table_offset: np.ndarray | int, crcs: np.ndarray
) -> np.ndarray:
    result = np.zeros_like(crcs)
    for byte_index in range(4):
        result ^= tables[256 * byte_index :].take(
            table_offset + (crcs >> 8 * byte_index & 0xFF)
        )
    return result


def _shift_by_zero_byte(crcs: np.ndarray) -> np.ndarray:
    crcs = crcs.astype(np.uint32)
    for _ in range(8):
        crcs = crcs >> 1 ^ (crcs & 1) * _POLYNOMIAL
    return crcs
