"""Limit the off-heap memory used by text processing, which Spark can neither track nor spill.

A batch sent to Python is held three times: as Arrow vectors, as an IPC message and in the worker. Workers are reused
across tasks and their allocators retain freed memory, so it must be released or later stages would carry the overhead.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch includes the row that exceeds the limit. This value leaves headroom for that row in 2 or 4 MiB blocks.
MAX_BATCH_BYTES = 4_000_000

Batches = Iterator[pa.RecordBatch]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``MAX_BATCH_BYTES``, unless the session already sets a limit.

    The setting is not restored, because Spark only reads it at execution time. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def release_memory() -> None:
    """Return memory freed by Arrow to the OS, as well as memory freed by NumPy if ``malloc_trim`` is available."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_texts(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` with small batches, releasing unused memory at the end of each task."""

    def map_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_and_release, schema)
