"""Encode n-gram counts as a few compressed runs, partitioned by the last two words of each n-gram.

Rarer words have higher ids. The rarer of the two words determines the partition. Its id modulo the partition count can
be recovered from the partition id, so only the quotient is shuffled. Runs are sorted and delta-encoded. If even the
rarer word is frequent, the other word salts the partition key to avoid skew.

Counts are stored as a list of columns: the language, the word id at each position, and the n-gram's frequency.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np

from pullcast.llm.arrays import factorize, mix64, sizes_to_offsets
from pullcast.llm.count_runs import compress_matrix, decompress_matrix

# The word of rank r has a frequency of at most 1/r, so from this quotient on it is only a small part of a partition.
_RARE_QUOTIENT = 16


def encode_ngram_runs(
    languages: np.ndarray,
    ngrams_per_text: np.ndarray,
    ids: Sequence[np.ndarray],
    num_partitions: int,
) -> tuple[np.ndarray, list[bytes]]:
    """Count n-grams and return the ids of the non-empty partitions, with one compressed run for each."""
    partition_ids, *columns = sum_by_key(
        _partition_ngrams(languages.repeat(ngrams_per_text), ids, num_partitions)
    )
    is_delta_reset = _is_group_start([partition_ids])
    run_starts = np.flatnonzero(is_delta_reset)
    for column in columns[:-1]:
        column[1:] -= column[:-1] * ~is_delta_reset[1:]
        is_delta_reset |= column != 0
    spans = pairwise([*run_starts, len(partition_ids)])
    return partition_ids[run_starts], [
        compress_matrix(np.column_stack([column[start:stop] for column in columns]))
        for start, stop in spans
    ]


def merge_ngram_runs(
    runs: Iterable[bytes],
    partition_id: int,
    num_partitions: int,
    order: int,
    buffer_bytes: int,
) -> list[np.ndarray]:
    """Merge the runs of one partition into counts. N-grams that share a suffix of two or more words are adjacent.

    Buffered runs are aggregated whenever they exceed both ``buffer_bytes`` and the size of the counts merged so far.
    """
    num_columns = max(order, 2) + 2
    counts = list(np.zeros((num_columns, 0), np.int64))
    pending_runs = []
    pending_bytes = 0
    for run in runs:
        if pending_bytes > max(num_columns * counts[0].nbytes, buffer_bytes):
            counts = _merged(counts, pending_runs)
            pending_bytes = 0
        pending_runs.append(decompress_matrix(run, num_columns))
        pending_bytes += pending_runs[-1].nbytes
    languages, quotients, partner_codes, *earlier_ids, frequencies = _merged(
        counts, pending_runs
    )
    rarer_ids = quotients * num_partitions + _fast_mod(
        partition_id - _compute_partition_shifts(languages, quotients, partner_codes),
        num_partitions,
    )
    previous_ids = np.where(partner_codes & 1, rarer_ids, partner_codes >> 1)
    return [
        languages,
        *[
            *earlier_ids[::-1],
            previous_ids,
            rarer_ids + (partner_codes >> 1) - previous_ids,
        ][-order:],
        frequencies,
    ]


def sum_by_key(
    keys: list[np.ndarray], weights: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the distinct rows of ``keys``, grouped column by column, and the sum of their ``weights`` (default 1).

    Sorting values is several times faster than an argsort. The columns are therefore popped from ``keys``, bit-packed
    into as few integer digits as possible while leaving room for a row index, and sorted least significant digit first.
    """
    num_rows = len(keys[0])
    digits, fields = _bit_pack_keys(keys, 63 - num_rows.bit_length())
    low_bits = max(shift + bits for digit, shift, bits, _ in fields if digit == 0)
    if (
        weights is None
        and len(digits) <= 2
        and sum(bits for _, _, bits, _ in fields) <= 63
    ):
        # There is no payload to reorder along with the keys, so no row index is needed.
        fields = [
            (0, shift + digit * low_bits, bits, dictionary)
            for digit, shift, bits, dictionary in fields
        ]
        digits = [
            sum(digit << position * low_bits for position, digit in enumerate(digits))
        ]
        digits[0].sort()
    else:
        for position in range(len(digits)):
            order = digits[position] << num_rows.bit_length() | np.arange(num_rows)
            order.sort()
            order &= 2 ** num_rows.bit_length() - 1
            digits, weights = [digit.take(order) for digit in digits], (
                weights if weights is None else weights.take(order)
            )
    group_starts = np.flatnonzero(_is_group_start(digits))
    totals = (
        np.diff(group_starts, append=num_rows)
        if weights is None
        else np.add.reduceat(weights, group_starts)
    )
    digits, columns = [digit.take(group_starts) for digit in digits], []
    for digit, shift, bits, dictionary in fields:
        column = digits[digit] >> shift & 2**bits - 1
        columns.append(column if dictionary is None else dictionary.take(column))
    return [*columns, totals]


def sum_by_adjacent_key(
    keys: Sequence[np.ndarray], weights: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the distinct keys, their group sizes and their summed ``weights``. Equal keys must be adjacent."""
    group_starts = np.flatnonzero(_is_group_start(keys))
    return (
        [column.take(group_starts) for column in keys],
        np.diff(group_starts, append=len(weights)),
        np.add.reduceat(weights, group_starts),
    )


def _partition_ngrams(
    languages: np.ndarray, ids: Sequence[np.ndarray], num_partitions: int
) -> list[np.ndarray]:
    """Return each n-gram's partition id, followed by the key columns that identify it within that partition."""
    previous_ids = ids[-2] if len(ids) > 1 else np.zeros_like(ids[-1])
    last_ids = ids[-1]
    rarer_ids = np.maximum(previous_ids, last_ids)
    partner_codes = 2 * np.minimum(previous_ids, last_ids) + (previous_ids > last_ids)
    quotients = rarer_ids // num_partitions
    rarer_ids += _compute_partition_shifts(languages, quotients, partner_codes)
    return [
        _fast_mod(rarer_ids, num_partitions),
        languages,
        quotients,
        partner_codes,
        *ids[-3::-1],
    ]


def _compute_partition_shifts(
    languages: np.ndarray, quotients: np.ndarray, partner_codes: np.ndarray
) -> np.ndarray:
    return mix64(languages + partner_codes * (quotients < _RARE_QUOTIENT)) >> 2


def _fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` using floor division, which is several times faster in NumPy for a scalar."""
    return values - values // divisor * divisor


def _merged(
    counts: list[np.ndarray], pending_runs: list[np.ndarray]
) -> list[np.ndarray]:
    """Decode ``pending_runs`` and aggregate them with ``counts``. Both lists are emptied in place to free memory."""
    offsets = sizes_to_offsets(list(map(len, pending_runs)))
    is_delta_reset = np.zeros(offsets[-1], bool)
    columns = []
    is_delta_reset[offsets[:-1]] = True
    while counts:
        column = np.concatenate([run[:, len(columns)] for run in pending_runs])
        if len(counts) > 1:
            group_starts = np.flatnonzero(is_delta_reset)
            is_delta_reset |= column != 0
            column[group_starts[1:]] -= np.add.reduceat(column, group_starts)[:-1]
            np.cumsum(column, out=column)
        columns.append(np.concatenate([counts.pop(0), column]))
    pending_runs.clear()
    return sum_by_key(columns, columns.pop())


def _bit_pack_keys(
    keys: list[np.ndarray], max_bits: int
) -> tuple[list[np.ndarray], list[tuple]]:
    """Pack the key columns into integer digits of at most ``max_bits`` bits.

    Return the digits and each column's digit index, shift, bit width and dictionary (if it is dictionary-encoded).
    """
    digits = [np.zeros_like(keys[0])]
    fields = []
    used_bits = 0
    while keys:
        column, dictionary = keys.pop(), None
        if (bits := int(column.view(np.uint64).max(initial=0)).bit_length()) > max_bits:
            dictionary, codes = factorize(column)
            column = codes.astype(np.int64)
            bits = (len(dictionary) - 1).bit_length()
        if used_bits + bits > max_bits:
            digits = [*digits, np.zeros_like(column)]
            used_bits = 0
        digits[-1] |= column << used_bits
        fields.insert(0, (len(digits) - 1, used_bits, bits, dictionary))
        used_bits += bits
    return digits, fields


def _is_group_start(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start
