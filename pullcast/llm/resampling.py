"""Sample documents to match a target corpus, using importance resampling on hashed n-grams (Xie et al. 2023).

The first scan counts the features of both corpora in a fixed number of hash buckets. The second weights each document
by the mean log ratio of its features. Adding Gumbel noise and taking the top k then samples without replacement.
Logarithms are stored as integer thousandths, so sums are exact and the sample does not depend on partitioning.
Document text is never shuffled.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    desc,
    expr,
    floor,
    lit,
    ln,
    sha2,
    substring,
)

from pullcast.errors import OptionError
from pullcast.llm.arrays import (
    blockwise_udf,
    to_utf8_buffer,
    sizes_to_offsets,
    ranges,
    struct_array,
    segment_sums,
    iter_text_blocks,
)
from pullcast.llm.prefix_crc import PrefixCrcs
from pullcast.llm.tables import DOCUMENT_KEY, digest, semi_join_documents, materialize
from pullcast.operators.ordering import GROUP_ROWS, with_rank

# Capped because every task receives an array with one gain per bucket.
MAX_BUCKETS = 2**22

# Words consist of digits, letters and non-ASCII bytes. A-Z are lowercased, and all non-word bytes map to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in string.ascii_letters + string.digits else 0x20
    for byte in range(256)
).lower()


@dataclass(frozen=True)
class Features:
    """Space-joined n-grams of 1 to ``max_words`` words, each hashed to a bucket by CRC-32 modulo ``buckets``."""

    max_words: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise OptionError(
                f"Features need at least one word, and 1 to {MAX_BUCKETS} buckets."
            )


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling ``percent`` of the documents with at least ``min_words`` words, rounded down."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise OptionError(
                f"Between 0 and 100 percent can be drawn, not {self.percent}."
            )


def compute_bucket_gains(
    docs: DataFrame, target_df: DataFrame, features: Features = Features()
) -> DataFrame:
    """Return ``raw_count``, ``target_count`` and ``gain`` for each ``bucket`` that occurs in either corpus.

    The gain is the log ratio of the bucket's target and raw frequencies with add-one smoothing, in floored thousandths.
    """
    count_fn = partial(_count_buckets, features.max_words, features.buckets)
    raw_counts, target_counts = (
        df.select("text").mapInArrow(count_fn, "bucket bigint, n bigint")
        for df in (docs, target_df)
    )
    combined = raw_counts.selectExpr("bucket", "n AS raw", "0 AS target").union(
        target_counts.selectExpr("bucket", "0", "n")
    )
    counts = materialize(
        combined.groupBy("bucket").agg(
            F.sum("raw").alias("raw_count"), F.sum("target").alias("target_count")
        )
    )
    totals = counts.agg(F.sum("raw_count"), F.sum("target_count")).first()
    raw_total, target_total = (
        float((total or 0) + features.buckets) for total in totals
    )
    ratio = (
        (col("target_count") + 1) * raw_total / ((col("raw_count") + 1) * target_total)
    )
    return counts.withColumn("gain", floor(1000 * ln(ratio)))


def compute_importance_weights(
    docs: DataFrame, gains: DataFrame, features: Features = Features()
) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``n_words``, ``n_features`` and ``weight`` (the floored mean gain) for each row.

    Null texts and texts without words have weight 0. Buckets missing from ``gains`` have gain 0.
    """
    gains_table = gains.select("bucket", "gain").toArrow()
    gain_of_bucket = np.zeros(features.buckets, np.int32)
    gain_of_bucket[gains_table["bucket"].to_numpy()] = gains_table["gain"].to_numpy()
    kernel = partial(_compute_weights, features.max_words, gain_of_bucket)
    weights_udf = blockwise_udf(
        kernel, "n_words bigint, n_features bigint, weight bigint"
    )
    return docs.select(
        "doc_id", digest(), weights_udf("text").alias("measures")
    ).select(*DOCUMENT_KEY, "measures.*")


def sample_by_importance(
    docs: DataFrame,
    target_df: DataFrame,
    features: Features = Features(),
    config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the output of ``compute_importance_weights`` with a noisy ``score`` and a ``rank``, null if not sampled.

    The noise is derived from the seed and the id, treating a null id as an empty string. Ties are broken by ascending
    id, nulls last. Duplicate rows are counted and ranked separately, and other columns are ignored. Texts are never
    truncated. An empty target favours rare words, and empty input returns no rows.
    """
    weights = compute_importance_weights(
        docs, compute_bucket_gains(docs, target_df, features), features
    )
    scores = materialize(
        weights.withColumn("score", col("weight") + _gumbel_noise(config.seed))
    )
    is_eligible = col("n_words") >= config.min_words
    ranked = with_rank(
        scores.filter(is_eligible),
        (),
        [desc("score"), asc_nulls_last("doc_id"), "digest"],
        "rank",
    )
    sampled = ranked.withColumn(
        "rank", expr(f"if(rank <= {GROUP_ROWS} * {config.percent} div 100, rank, NULL)")
    )
    return sampled.drop(GROUP_ROWS).unionByName(
        scores.filter(~is_eligible), allowMissingColumns=True
    )


def resample(
    docs: DataFrame,
    target_df: DataFrame,
    features: Features = Features(),
    config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the documents selected by ``sample_by_importance``, including their duplicates, with all columns."""
    sampled = sample_by_importance(docs, target_df, features, config).filter(
        "rank IS NOT NULL"
    )
    return semi_join_documents(docs, sampled.select(*DOCUMENT_KEY))


def _gumbel_noise(seed: int) -> Column:
    hex_digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(hex_digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-1000 * ln(-ln(uniform)))


def _iter_ngram_buckets(
    texts: pa.Array, max_words: int, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the bucket ids of all n-grams and the n-gram count per text, for each n from 1 to ``max_words``."""
    data, byte_offsets = to_utf8_buffer(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b" ")
    )
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    keep_mask = data != 0x20
    word_boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
    word_offsets = np.searchsorted(word_boundaries[0::2], byte_offsets)
    # Keep exactly one space after each word.
    keep_mask[word_boundaries[1::2]] = True
    crcs = PrefixCrcs(data[keep_mask])
    word_starts = sizes_to_offsets(word_boundaries[1::2] - word_boundaries[0::2] + 1)
    for n in range(1, max_words + 1):
        counts = np.maximum(np.diff(word_offsets) - n + 1, 0)
        first_words = ranges(word_offsets[:-1], counts)
        yield crcs.between(
            word_starts[first_words], word_starts[first_words + n] - 1
        ) % np.uint32(buckets), counts


def _count_buckets(
    max_words: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(buckets, np.int64)
    for block in iter_text_blocks(batches):
        for bucket_ids, _ in _iter_ngram_buckets(block["text"], max_words, buckets):
            totals += np.bincount(bucket_ids, minlength=buckets)
    yield pa.record_batch({"bucket": np.flatnonzero(totals), "n": totals[totals > 0]})


def _compute_weights(
    max_words: int, gain_of_bucket: np.ndarray, texts: pa.Array
) -> pa.StructArray:
    counts, gains = [], np.zeros(len(texts), np.int64)
    for bucket_ids, ngram_counts in _iter_ngram_buckets(
        texts, max_words, len(gain_of_bucket)
    ):
        counts.append(ngram_counts)
        gains += segment_sums(
            gain_of_bucket[bucket_ids], sizes_to_offsets(ngram_counts)
        )
    return struct_array(
        n_words=counts[0],
        n_features=sum(counts),
        weight=gains // np.maximum(sum(counts), 1),
    )
