"""Find substrings shared by many token sequences, using a suffix array."""

import numpy as np

from pullcast.llm.arrays import factorize, offsets_to_segment_ids


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of non-negative ``symbols``, sorted by at least the first ``depth`` symbols.

    Uses prefix doubling (Manber and Myers 1993). Stopping at ``depth`` avoids extra rounds on heavily duplicated input.
    """
    ranks, sorted_depth = symbols.astype(np.int64), 1
    while True:
        keys = ranks * (ranks.max(initial=0) + 2)
        keys[:-sorted_depth] += ranks[sorted_depth:] + 1
        order = np.argsort(keys)
        sorted_depth *= 2
        if sorted_depth >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)


def find_shared_substrings(
    tokens: np.ndarray, offsets: np.ndarray, length: int, min_sequences: int
) -> np.ndarray:
    """Return one start index per substring of ``length`` tokens that occurs in at least ``min_sequences`` sequences."""
    starts, sequence_counts = count_substrings(tokens, offsets, length)
    return starts[sequence_counts >= min_sequences]


def count_substrings(
    tokens: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start index per distinct substring of ``length`` tokens, and the number of sequences containing it.

    Suffixes with a common prefix are adjacent in the suffix array, so each substring corresponds to one interval.
    A longer repeat is reported as multiple overlapping substrings.
    """
    symbols = factorize(tokens)[1]
    sequence_ids = offsets_to_segment_ids(offsets)
    suffixes = build_suffix_array(symbols, length)
    suffixes = suffixes[suffixes + length <= offsets[sequence_ids[suffixes] + 1]]
    is_interval_start = np.zeros(len(suffixes), bool)
    for i in range(length):
        is_interval_start |= np.diff(symbols[suffixes + i], prepend=-1) != 0
    occurrence_keys = np.sort(
        (np.cumsum(is_interval_start) - 1) * len(offsets) + sequence_ids[suffixes]
    )
    sequence_counts = np.bincount(
        occurrence_keys[np.diff(occurrence_keys, prepend=-1) != 0] // len(offsets)
    )
    return suffixes[is_interval_start], sequence_counts
