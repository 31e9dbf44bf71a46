"""Tests for off-heap memory usage during text processing. All texts are synthetic."""

import platform
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rpad

from pullcast.llm.arrays import blockwise_udf, iter_text_blocks
from pullcast.llm.memory import (
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
    map_texts,
)


@pytest.fixture
def long_texts(spark):
    """Yield a single-partition DataFrame with 30 MB of text, with the session's Arrow batch size limit unset."""
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    yield spark.range(0, 1000, 1, 1).select(
        rpad(col("id").cast("string"), 30_000, " word").alias("text")
    )
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)


def test_blockwise_udf_limits_batch_size(long_texts):
    buffer_size = blockwise_udf(
        lambda texts: pa.repeat(texts.get_total_buffer_size(), len(texts)), "bigint"
    )("text")
    row_count, max_bytes = (
        long_texts.select(buffer_size.alias("held"))
        .agg(count("held"), F.max("held"))
        .first()
    )
    assert row_count == 1000 and max_bytes < 2**22


def test_map_texts_limits_batch_size(long_texts):
    def measure_batches(batches):
        return (
            pa.record_batch({"texts": [len(batch)], "held": [batch.nbytes]})
            for batch in batches
        )

    row_count, max_bytes = (
        map_texts(long_texts, measure_batches, "texts bigint, held bigint")
        .agg(F.sum("texts"), F.max("held"))
        .first()
    )
    assert row_count == 1000 and max_bytes < 2**22


def test_preserves_existing_session_batch_limit(spark, long_texts):
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, "12345")
    configured_limit = spark.conf.get(BATCH_BYTES_CONFIG_KEY)
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == configured_limit


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="Only glibc can be asked to release memory.",
)
def test_worker_releases_memory_freed_by_kernel(spark):
    def get_rss_mb() -> int:
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            // 1024
        )

    retained_buffers, peak_rss_mb = [], []

    def kernel(texts: pa.Array) -> pa.Array:
        buffers = [bytearray(b"x") * 50_000 for _ in range(4000)]
        retained_buffers.extend(buffers[::-100])
        peak_rss_mb.append(get_rss_mb())
        return texts

    blockwise_udf(kernel, "string").func(pa.array(["word"]))
    assert get_rss_mb() < peak_rss_mb[0] - 150


def test_coalesces_small_batches_into_blocks_preserving_rows_and_order():
    texts = [None, "", *(f"{i:0100}" for i in range(500)), "x" * 30_000, "last"]
    batches = pa.table({"text": texts}).to_batches(10)
    blocks = [
        block["text"].to_pylist()
        for block in iter_text_blocks(iter([batches[0][:0], *batches]), 10_000)
    ]
    assert sum(blocks, []) == texts and len(blocks) <= 10
    assert all(
        len(block) == 1 or sum(len(text or "") for text in block) <= 10_000
        for block in blocks
    )
    assert not list(iter_text_blocks(iter([batches[0][:0]])))
