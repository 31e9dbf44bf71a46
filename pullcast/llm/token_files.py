"""A corpus as one stream of token ids, cut into ``shards/*.ids`` files that ``manifest.parquet`` lists."""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from pullcast.errors import OptionError
from pullcast.llm import task_files
from pullcast.llm.arrays import (
    binary_array,
    iter_block_slices,
    to_utf8_buffer,
    concat_segments,
    sizes_to_offsets,
    sizes_of,
    iter_text_blocks,
)
from pullcast.llm.bpe import read_byte_level_config, build_token_bytes
from pullcast.llm.chunks import TOKENIZING_BLOCK_SIZE, split_into_chunks
from pullcast.llm.planes import TOKEN_ID_DTYPE, PlaneReader, PlaneWriter
from pullcast.session import get_shuffle_partitions
from pullcast.sources import files

PlaneLayout = Literal["byte", "bit"]

CHUNK_TOKENS = 2**16

_PLANE_BITS = {"byte": 8, "bit": 1}
_MANIFEST_SCHEMA = "file string, n_documents bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    planes: PlaneLayout = "byte",
    chunk_tokens: int = CHUNK_TOKENS,
) -> None:
    """Tokenize each full text with the tokenizers library, append ``end_id``, and write the ids in ``doc_id`` order.

    Each shuffle partition becomes one file in the new ``folder``. A null or empty text produces only ``end_id``. Null
    ids sort last, rows with the same id are written consecutively in a deterministic order, and duplicate rows are
    kept. Other columns are ignored, and empty input produces an empty manifest.
    """
    if planes not in _PLANE_BITS or chunk_tokens < 1:
        raise OptionError(
            f"Planes are {' or '.join(_PLANE_BITS)}, and a chunk holds at least one token."
        )
    spark = docs.sparkSession
    config = read_byte_level_config(tokenizer_path)
    folder = files.qualify_path(spark, folder)
    tokenizer = Tokenizer.from_str(
        json.dumps(config | {"truncation": None, "padding": None})
    )
    shared = spark.sparkContext.broadcast(
        (tokenizer, sizes_of(build_token_bytes(config)))
    )

    # The input partition id is the last sort key, so that even heavily duplicated rows are spread across files.
    sort_keys = [asc_nulls_last("doc_id"), "tie", "origin"]
    df = docs.select(col("doc_id").cast("bigint"), "text")
    df = df.withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
    df = df.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    write_fn = partial(
        _write_shard,
        f"{folder}/shards",
        shared,
        end_id,
        chunk_tokens,
        _PLANE_BITS[planes],
    )
    df.select("doc_id", "text").mapInArrow(write_fn, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest.parquet"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` (packed 32-bit integers)."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest.parquet")
    # An unpartitioned window is fine here because the manifest has only one row per file.
    shards = manifest.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    )
    read_fn = partial(_read_shards, f"{files.qualify_path(spark, folder)}/shards")
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return shards.repartition(get_shuffle_partitions(spark)).mapInArrow(read_fn, schema)


def _encode(
    tokenizer: Tokenizer, token_sizes: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and per-text offsets. Each distinct chunk is tokenized only once, which gives the same ids."""
    chunks = split_into_chunks(texts)
    id_arrays = [np.zeros(0, TOKEN_ID_DTYPE)]
    for batch in batched(chunks.distinct, 256):
        (encoding,) = tokenizer.encode_batch_fast(
            [batch], is_pretokenized=True, add_special_tokens=False
        )
        id_arrays.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
    ids = np.concatenate(id_arrays)
    # Tokens decode to exactly the bytes of their chunk, so byte lengths determine where each chunk's ids end.
    chunk_sizes = sizes_of(pa.array(chunks.distinct, pa.large_string()))
    chunk_ids = binary_array(
        ids,
        np.searchsorted(
            sizes_to_offsets(token_sizes[ids]), sizes_to_offsets(chunk_sizes)
        ),
    )
    data, offsets = to_utf8_buffer(
        concat_segments(chunk_ids, chunks.picks, chunks.offsets)
    )
    return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize


def _write_shard(
    folder: str,
    shared: Broadcast,
    end_id: int,
    chunk_tokens: int,
    plane_bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Each task has one core, but tokenizers would otherwise start a thread per core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    blocks = iter_text_blocks(batches, TOKENIZING_BLOCK_SIZE)
    if (first_block := next(blocks, None)) is None:
        return
    file_name = task_files.new_file_name("ids")
    with task_files.create(folder, file_name) as file:
        writer = PlaneWriter(file, chunk_tokens, plane_bits)
        for block in chain([first_block], blocks):
            ids, offsets = _encode(*shared.value, block["text"])
            writer.append(
                block["doc_id"],
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
            )
        writer.finish()
    yield pa.record_batch(
        {
            "file": [file_name],
            "n_documents": [writer.n_documents],
            "n_tokens": [writer.n_tokens],
        }
    )


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with task_files.open_seekable(folder, shard["file"]) as file:
            reader = PlaneReader(file)
            starts = sizes_to_offsets(reader.documents["n_tokens"])
            for block_slice in iter_block_slices(reader.documents["n_tokens"]):
                documents, offsets = (
                    reader.documents[block_slice],
                    starts[block_slice.start : block_slice.stop + 1],
                )
                ids = binary_array(
                    reader.ids(int(offsets[0]), int(offsets[-1])), offsets - offsets[0]
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=~documents["has_id"]
                        ),
                        "start": shard["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": ids.cast(pa.binary()),
                    }
                )
