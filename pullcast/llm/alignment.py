"""Align two tokenizers over a corpus, for model distillation or vocabulary transfer.

When a token from A and a token from B end at the same byte offset, they form a link and end an alignment group.
Documents are grouped by full text, so each distinct text is aligned once and its links are weighted by its row count.

When two tokens end at the same offset, one is a suffix of the other. The number of distinct links is therefore bounded
by the byte size of the two vocabularies, regardless of corpus size, so the link counts are small enough to broadcast.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_validate_utf8

from pullcast.llm.arrays import (
    iter_block_slices,
    blockwise_udf,
    to_utf8_buffer,
    factorize,
    sizes_of,
    struct_array,
    segment_sums,
    iter_text_blocks,
)
from pullcast.llm.tables import digest, salted_join, materialize
from pullcast.llm.token_pairs import Aligner, TokenizerPair

# A block's serialized groups are about four times the size of its input text.
_BLOCK_SIZE = 6 * 2**20
_ALIGNMENT_SCHEMA = "digest binary, copies bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, links binary"


def align_distinct_texts(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return one row per distinct text: its ``digest``, its ``copies`` and the alignment of the space-prefixed text.

    ``n_a`` and ``n_b`` are token counts. ``groups`` serializes the token ids of the ``n_groups`` groups as
    ``a1,a2|b1;a3|b2,b3``, and ``links`` packs the last A and B id of each group as a ``pair.link_type``. Texts are
    never truncated. A text has no tokens if it is null, empty or invalid UTF-8, or if either tokenizer does not
    reproduce it byte for byte.
    """
    distinct_df = docs.groupBy(_valid_utf8_text()).agg(count("*").alias("copies"))
    # Broadcast a plain dict: broadcasts pickle classes by reference, and executors may not have this package.
    align_fn = partial(
        _align_batches, docs.sparkSession.sparkContext.broadcast(vars(pair))
    )
    return distinct_df.select(digest(), "copies", "text").mapInArrow(
        align_fn, _ALIGNMENT_SCHEMA
    )


def count_links(aligned_df: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return the ``count`` of links across all documents for each linked (``a_id``, ``b_id``) pair."""
    count_fn = partial(_count_partition_links, pair.link_type)
    partial_counts_df = aligned_df.select("links", "copies").mapInArrow(
        count_fn, "link bigint, count bigint"
    )
    b_vocab_size = len(pair.b_spellings)
    totals_df = partial_counts_df.groupBy("link").agg(F.sum("count").alias("count"))
    return totals_df.selectExpr(
        f"link div {b_vocab_size} AS a_id", f"link % {b_vocab_size} AS b_id", "count"
    )


def compute_alignment_metrics(
    docs: DataFrame, aligned_df: DataFrame, pair: TokenizerPair
) -> DataFrame:
    """Return each document's ``doc_id`` and ``aligned_df`` columns, with three metrics in place of ``links``.

    The metrics are ``n_links``; ``n_best``, the number of links with the highest count for their B id, including ties;
    and ``count_sum``, the sum of the counts of all its links. They are zero for a text without tokens. Null ids are
    passed through, duplicate rows are each counted and returned, other columns are ignored, and empty input produces
    empty output. The ``groups`` column of ``aligned_df`` is large, so drop or hash it first if it is not needed.
    """
    aligned_df = materialize(aligned_df)
    link_counts = (
        count_links(aligned_df, pair)
        .toArrow()
        .sort_by([("a_id", "ascending"), ("b_id", "ascending")])
    )
    a_ids, b_ids, counts = (column.to_numpy() for column in link_counts.columns)
    max_counts = np.zeros(len(pair.b_spellings), np.int64)
    np.maximum.at(max_counts, b_ids, counts)
    links = (a_ids * len(max_counts) + b_ids).astype(pair.link_type)
    link_stats = docs.sparkSession.sparkContext.broadcast(
        (links, counts, counts == max_counts[b_ids])
    )

    udf = blockwise_udf(
        partial(_compute_link_metrics, link_stats),
        "n_links bigint, n_best bigint, count_sum bigint",
    )
    metrics_df = (
        aligned_df.withColumn("links", udf("links"))
        .select("*", "links.*")
        .drop("links")
    )
    return salted_join(
        docs.select("doc_id", digest(_valid_utf8_text())),
        metrics_df,
        "digest",
        "copies",
    ).drop("digest")


def _valid_utf8_text() -> Column:
    return coalesce(try_validate_utf8("text"), lit("")).alias("text")


def _align_batches(
    pair: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    aligner = None
    for block in iter_text_blocks(batches, _BLOCK_SIZE):
        aligner = aligner or Aligner(TokenizerPair(**pair.value))
        yield pa.record_batch(
            {
                "digest": block["digest"],
                "copies": block["copies"],
                **aligner.align(block["text"]),
            }
        )


def _unpack_links(
    links: pa.Array, link_type: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's unique links, the inverse indices into them, and the offsets of each text's links."""
    data, offsets = to_utf8_buffer(links)
    return *factorize(data.view(link_type)), offsets // link_type.itemsize


def _count_partition_links(
    link_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate link counts within a partition, so that each task emits each distinct link only once."""
    seen_links = np.zeros(0, link_type)
    counts = np.zeros(0, np.int64)
    for block in (
        batch[rows]
        for batch in batches
        for rows in iter_block_slices(sizes_of(batch["links"]), _BLOCK_SIZE)
    ):
        unique_links, inverse, offsets = _unpack_links(block["links"], link_type)
        num_seen = len(seen_links)
        seen_links, indices = factorize(np.concatenate([seen_links, unique_links]))
        counts = np.pad(counts, (0, len(seen_links) - num_seen))
        np.add.at(
            counts,
            indices[num_seen:][inverse],
            block["copies"].to_numpy().repeat(np.diff(offsets)),
        )
    yield pa.record_batch({"link": seen_links.astype(np.int64), "count": counts})


def _compute_link_metrics(shared: Broadcast, links: pa.Array) -> pa.StructArray:
    sorted_links, counts, is_best = shared.value
    unique_links, inverse, offsets = _unpack_links(links, sorted_links.dtype)
    indices = np.searchsorted(sorted_links, unique_links)[inverse]
    n_best = segment_sums(is_best[indices], offsets)
    count_sum = segment_sums(counts[indices], offsets)
    return struct_array(n_links=np.diff(offsets), n_best=n_best, count_sum=count_sum)
