"""Many short sequences held as one flat array plus offsets, which is how Arrow stores texts and lists."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pullcast.llm.memory import MAX_BATCH_BYTES, limit_arrow_batch_size, release_memory

BLOCK_SIZE = 2 * 2**20


def blockwise_udf(
    kernel: Callable[..., pa.Array], returns: str, block_size: int = BLOCK_SIZE
) -> Callable[..., Column]:
    """A column function that runs ``kernel`` on blocks of whole rows.

    The first argument, texts or lists, has at most ``block_size`` bytes or elements in a block, unless a single
    row is longer than that. Small blocks arrive in small batches, and the kernel's memory is released after a batch.
    """
    if block_size <= MAX_BATCH_BYTES:
        limit_arrow_batch_size(SparkSession.active())
    kind = DataType.fromDDL(returns)
    arrow_kind = to_arrow_type(kind)

    def by_blocks(*columns: pa.Array) -> pa.Array:
        parts = iter_block_slices(sizes_of(columns[0]), block_size)
        results = [
            kernel(*(column[part] for column in columns)).cast(arrow_kind)
            for part in parts
        ]
        release_memory()
        return pa.chunked_array(results, arrow_kind).combine_chunks()

    return arrow_udf(by_blocks, kind)


def iter_block_slices(sizes: np.ndarray, limit: int = BLOCK_SIZE) -> Iterator[slice]:
    """Consecutive runs of rows whose ``sizes`` add up to at most ``limit``. A larger row is a run of its own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch], limit: int = BLOCK_SIZE
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in blocks of about ``limit`` bytes of their column ``text``."""
    for batch in _coalesce_batches(batches, limit):
        for part in iter_block_slices(sizes_of(batch["text"]), limit):
            yield batch[part]


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Consecutive ``batches`` as one for as long as they fit in ``limit`` bytes."""
    waiting, size = [], 0
    for batch in batches:
        if waiting and size + batch.nbytes > limit:
            whole = pa.Table.from_batches(waiting).combine_chunks()
            waiting = []
            size = 0
            yield from whole.to_batches()
        waiting.append(batch)
        size += batch.nbytes
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def sizes_of(values: pa.Array) -> np.ndarray:
    """The bytes in each text or the elements in each list, 0 for null."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return measure(values).fill_null(0).to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive sequences starts, followed by where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For every element, the number of the sequence that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for every pair, concatenated."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each sequence, 0 for an empty one."""
    totals = np.zeros(len(offsets) - 1, dtype)
    filled = np.diff(offsets) > 0
    totals[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return totals


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` and their offsets. Null counts as empty."""
    _, offsets, data = (
        filled := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each sequence of ``values``, without copying them."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finalizer of SplitMix64 (Steele et al. 2014)."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys`` in order of appearance, and the place of every key among them."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def unique_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ``hashes`` in ascending order, a place where each occurs, and the place of every hash among them."""
    # Sorting numbers is several times faster than sorting places by them, so places stand in for the lowest bits.
    low = 2 ** len(hashes).bit_length() - 1
    order = np.sort(hashes & ~low | np.arange(len(hashes))) & low
    ordered = hashes.take(order)
    if (ordered[1:] < ordered[:-1]).any():
        order = order.take(np.argsort(ordered, kind="stable"))
        ordered = hashes.take(order)
    is_first = np.ones(len(hashes), bool)
    places = np.empty_like(order)
    np.not_equal(ordered[1:], ordered[:-1], out=is_first[1:])
    places[order] = np.cumsum(is_first) - 1
    firsts = np.flatnonzero(is_first)
    return ordered.take(firsts), order.take(firsts), places


def look_up(
    sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray, default: float
) -> np.ndarray:
    """The entry of ``values`` for each of ``keys`` by binary search, or ``default`` if it has none."""
    if not len(sorted_keys):
        return np.full((len(keys), *values.shape[1:]), default, values.dtype)
    places = np.searchsorted(sorted_keys, keys)
    found = values.take(places, axis=0, mode="clip")
    found[np.flatnonzero(sorted_keys.take(places, mode="clip") != keys)] = default
    return found


def concat_segments(
    parts: pa.Array, picks: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """For each sequence of ``picks``, the binary ``parts`` with those numbers joined together."""
    data, part_offsets = to_utf8_buffer(parts.take(picks))
    return binary_array(data, part_offsets[offsets])


def unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values of each sequence in ascending order, their offsets, and how often each occurred."""
    values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    firsts = np.flatnonzero(is_first)
    return values[firsts[:-1]], np.searchsorted(firsts, offsets), np.diff(firsts)
