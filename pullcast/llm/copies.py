"""Approximate deduplication of a training corpus, to stop a model from memorizing heavily duplicated texts.

This is much cheaper than full near-duplicate detection. One scan sketches every text, and a text is grouped with the
representative of one of its LSH buckets if their signatures are similar enough. No shingle sets are stored and no
connected components are computed, so a large cluster may split into a few groups, and a pair near the threshold into two.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    isnull,
    nvl,
    octet_length,
    struct,
    xxhash64,
)

from pullcast.llm.arrays import blockwise_udf, list_array, struct_array
from pullcast.llm.near_duplicates import SimilarityConfig
from pullcast.llm.sketches import compute_band_keys, compute_sketches
from pullcast.llm.tables import materialize
from pullcast.operators.joins import null_safe_join
from pullcast.operators.positions import (
    POSITION_COLUMN,
    filter_by_position,
    with_position,
)

_SIGNATURE_SIZE = 128
# Bits kept per sketch coordinate in a signature, so different coordinates collide with probability 1/16.
_BITS_PER_COORDINATE = 4
_BANDS, _BAND_ROWS = 4, 2
_WORDS_PER_BIT_PLANE = _SIGNATURE_SIZE // 64


def deduplicate_texts(
    df: DataFrame, group_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Keep one row per duplicate group and value of ``group_cols``.

    Returns the retained rows and a second DataFrame with their ``text_hash``, ``text_bytes`` and ``group_cols``.
    Identical texts always share a group. The row with the smallest ``doc_id`` is kept, with nulls sorted last.
    """
    hashed = df.withColumn("text_hash", xxhash64("text"))
    positioned = with_position(
        hashed.withColumn("_identity", struct("doc_id", "text_hash", *group_cols)),
        "_identity",
    )
    sketch = blockwise_udf(
        _compute_sketches, "buckets array<bigint>, signature array<bigint>"
    )("text").alias("sketch")
    text_bytes = octet_length("text").alias("text_bytes")
    texts = materialize(
        positioned.select(
            POSITION_COLUMN, "doc_id", "text_hash", text_bytes, *group_cols, sketch
        )
    )

    bucket_members = texts.select(
        "text_hash", "sketch.signature", explode("sketch.buckets").alias("bucket")
    )
    representative = F.min(
        struct(xxhash64("text_hash", "bucket"), "text_hash", "signature")
    ).alias("centre")
    representatives = bucket_members.groupBy("bucket").agg(
        representative, expr("min(text_hash) != max(text_hash) AS is_mixed")
    )
    matches = null_safe_join(
        bucket_members, representatives.filter("is_mixed"), ["bucket"]
    ).filter(_build_similarity_predicate("signature", "centre.signature"))
    groups = matches.groupBy("text_hash").agg(F.min("centre.text_hash").alias("group"))
    grouped = null_safe_join(
        texts.drop("sketch"), groups, ["text_hash"], "left"
    ).groupBy(nvl("group", "text_hash"), *group_cols)
    first_row = F.min(
        struct(isnull("doc_id"), "doc_id", "text_hash", POSITION_COLUMN, "text_bytes")
    ).alias("first")
    retained = materialize(
        grouped.agg(first_row).select(
            "first.text_hash",
            "first.text_bytes",
            f"first.{POSITION_COLUMN}",
            *group_cols,
        )
    )
    return filter_by_position(positioned, retained).select(*df.columns), retained.drop(
        POSITION_COLUMN
    )


def _build_similarity_predicate(left_col: str, right_col: str) -> str:
    xor_exprs = [
        f"({left_col}[{i}] ^ {right_col}[{i}])"
        for i in range(_BITS_PER_COORDINATE * _WORDS_PER_BIT_PLANE)
    ]
    mismatch_masks = (
        " | ".join(xor_exprs[word::_WORDS_PER_BIT_PLANE])
        for word in range(_WORDS_PER_BIT_PLANE)
    )
    max_mismatches = (
        _SIGNATURE_SIZE
        * (1 - SimilarityConfig.percent / 100)
        * (1 - 2**-_BITS_PER_COORDINATE)
    )
    return f"{' + '.join(f'bit_count({mask})' for mask in mismatch_masks)} <= {max_mismatches}"


def _compute_sketches(texts: pa.Array) -> pa.StructArray:
    shingle_sets = SimilarityConfig().shingle_sets(texts)
    sketches = compute_sketches(
        shingle_sets.values.to_numpy(), shingle_sets.offsets.to_numpy(), _SIGNATURE_SIZE
    )
    row_offsets = np.arange(len(texts) + 1)
    buckets = compute_band_keys(sketches[:, : _BANDS * _BAND_ROWS], _BANDS).ravel()
    bit_planes = np.packbits(
        sketches[:, None, :] >> np.arange(_BITS_PER_COORDINATE)[:, None] & 1
    ).view(np.int64)
    signatures = list_array(
        bit_planes, row_offsets * _BITS_PER_COORDINATE * _WORDS_PER_BIT_PLANE
    )
    return struct_array(
        buckets=list_array(buckets, row_offsets * _BANDS), signature=signatures
    )
