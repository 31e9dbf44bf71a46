"""Pack counts for many integer keys into a few compressed rows, to avoid shuffling one row per key.

A block's keys are hash-partitioned, with the partition id in the ``range`` column. The keys of each partition are
shuffled as one sorted, delta-encoded run and merged with the other blocks' runs for that partition. A key appears only
once in a block's runs, however hot it is.

A key's partition is derived from its quotient and remainder modulo the partition count, such that the remainder can be
recovered from the partition id. Only quotients are shuffled, so adding partitions does not increase the deltas.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from pullcast.llm.arrays import factorize, mix64, sizes_to_offsets

RUN_SCHEMA = "range bigint, ranges bigint, run binary"

_OWN_BLOCK_BYTES = 256


def compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress an int64 matrix one byte plane at a time, since most of its bytes are zero."""
    byte_planes = np.ascontiguousarray(matrix, "<i8").view(np.uint8).T.copy()
    compressor = zstandard.ZstdCompressor(level=1).compressobj(byte_planes.size)
    parts = []
    for plane in byte_planes:
        # Each zstd block has its own Huffman code lengths, so a large enough plane is worth a separate block.
        parts.append(compressor.compress(plane))
        if len(plane) >= _OWN_BLOCK_BYTES:
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def decompress_matrix(compressed: bytes, num_columns: int) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(8 * num_columns, -1)
        .T.copy()
        .view("<i8")
    )


def get_partition_order(
    keys: np.ndarray, num_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort ``keys`` by partition, and the partition ids in that order."""
    partition_ids = (
        (keys % num_partitions + mix64(keys // num_partitions) % num_partitions)
        % num_partitions
    ).astype(np.min_scalar_type(num_partitions))
    order = np.argsort(partition_ids, kind="stable")
    return order, partition_ids[order]


def encode_count_runs(
    keys: np.ndarray, counts: np.ndarray, num_partitions: int
) -> pa.Table:
    """Encode sorted, distinct ``keys`` and their rows of ``counts`` as one ``run`` per non-empty partition."""
    order, partition_ids = get_partition_order(keys, num_partitions)
    (run_partition_ids, run_starts), quotients = (
        np.unique(partition_ids, return_index=True),
        keys[order] // num_partitions,
    )
    entries = np.column_stack([np.diff(quotients, prepend=0), counts[order]])
    entries[run_starts, 0] = quotients[run_starts]
    runs = pa.array(
        [
            compress_matrix(entries[start:stop])
            for start, stop in pairwise([*run_starts, len(keys)])
        ],
        pa.binary(),
    )
    return pa.table(
        {
            "range": run_partition_ids.astype(np.int64),
            "ranges": np.full(len(runs), num_partitions),
            "run": runs,
        }
    )


def merge_count_runs(
    runs: pa.Table, num_counts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated keys of one partition's runs, each key's totals across all runs, and the run offsets."""
    decoded_runs = [
        decompress_matrix(run, 1 + num_counts) for run in runs["run"].to_pylist()
    ]
    partition_id = runs["range"][0].as_py()
    num_partitions = runs["ranges"][0].as_py()
    quotients = np.concatenate([np.cumsum(entries[:, 0]) for entries in decoded_runs])
    keys = (
        quotients * num_partitions
        + (partition_id - mix64(quotients) % num_partitions) % num_partitions
    )
    distinct_keys, key_indices = factorize(keys)
    totals = np.zeros((num_counts, len(distinct_keys)), np.int64)
    for column, total in enumerate(totals, 1):
        np.add.at(
            total,
            key_indices,
            np.concatenate([entries[:, column] for entries in decoded_runs]),
        )
    return keys, totals.T[key_indices], sizes_to_offsets(list(map(len, decoded_runs)))
