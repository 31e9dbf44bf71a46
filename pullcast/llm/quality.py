"""Quality filtering: count-based heuristics first, then per-language bands of acceptable n-gram perplexity.

Each language has two models. The word model uses the full vocabulary, and texts with unlikely word sequences fall
above its band. That band has no lower bound, since a common topic or a frequently quoted passage is not a defect.

The structure model sees the same texts as function words and word shapes, so it measures whether a text follows the
structure of the language regardless of topic. Word salad and text in the wrong language fall above its band. Menus,
tables and decorated spam are too predictable and fall below it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    median,
    sqrt,
    when,
    xxhash64,
)

from pullcast.llm.arrays import (
    blockwise_udf,
    unique_hashes,
    mix64,
    offsets_to_segment_ids,
    ranges,
    struct_array,
    segment_sums,
)
from pullcast.llm.copies import deduplicate_texts
from pullcast.llm.kneser_ney import KneserNeyModel, fit_views, compute_log_perplexities
from pullcast.llm.tables import (
    digest,
    materialize_lookup,
    materialize,
    anti_join_documents,
)
from pullcast.llm.vocabulary import fit_vocabulary
from pullcast.llm.words import SHINGLE_WORDS, Words, window_hashes
from pullcast.operators.joins import null_safe_join
from pullcast.session import eager_shuffle_cleanup, run_concurrently

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_MEASURES = ", ".join(
    [*(f"{name} bigint" for name in COUNTS), "word_loss double", "loss double"]
)
_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
# Scale factor from the median absolute deviation (MAD) to the standard deviation of a normal distribution.
_DEVIATIONS_PER_SIGMA = 1.4826


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the language models and perplexity bands.

    Rare words would make the model of a low-resource language sensitive to topic, and rare n-grams would let it
    memorize nonsense, so both have a minimum count that is independent of corpus size. The word model uses every word
    that meets the minimum, unless ``words_per_language`` limits it to the most frequent. The structure model treats
    the ``function_words`` most frequent words of a language as its function words.

    A band extends ``lower_sigmas`` and ``upper_sigmas`` robust standard deviations from the language's median log
    perplexity, and at least ``min_half_width`` nats. Short texts have higher sampling variance, so their band is wider;
    the width levels off at about ``steady_words`` words. With fewer than ``min_documents`` distinct texts, a language's
    deviation cannot be estimated reliably, so it is floored at the pooled deviation of all languages and scaled by the
    square root of ``min_documents`` divided by its text count.
    """

    order: int = 3
    words_per_language: int | None = None
    min_word_count: int = 5
    min_ngram_count: int = 3
    lower_sigmas: float = 5.0
    upper_sigmas: float = 5.0
    min_half_width: float = 0.1
    steady_words: int = 400
    min_documents: int = 20
    function_words: int = 250


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality of each row of ``docs`` (``doc_id``, ``text``, ``lang``); other columns are ignored.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any 5-gram that occurs more than once in the text.
    - ``base_failed``: fewer than 10 words, or over 20% of them repeated. Null and empty texts count 0 and fail.
    - ``kept``: not failed, ``word_perplexity`` at most ``max_word_perplexity``, and the structure model's
      ``perplexity`` between ``min_perplexity`` and ``max_perplexity``, inclusive.

    Models and bands are fitted on all of ``docs`` after deduplicating texts, and duplicate rows get the same result.
    ``band_texts`` is the number of distinct texts used to fit a row's band; if a language has only one text, the band
    is centred on it. Any number of languages is supported, and null is treated as a separate language. Empty input
    produces empty output.
    """
    df = docs.select("doc_id", "text", "lang", xxhash64("lang").alias("language"))
    with eager_shuffle_cleanup(docs.sparkSession):
        training_df, distinct = deduplicate_texts(df, ["language"])
        text_bytes = distinct.agg(F.sum("text_bytes")).first()[0] or 0
        vocabulary = fit_vocabulary(
            training_df, rules.words_per_language, rules.min_word_count, text_bytes
        )
        # If the corpus contains only function words, the two models are identical and only one is fitted.
        views_by_size = {
            view.size: view
            for view in (vocabulary, vocabulary.most_frequent(rules.function_words))
        }
        models = fit_views(
            training_df,
            list(views_by_size.values()),
            rules.order,
            rules.min_ngram_count,
            text_bytes,
        )

    metrics_udf = blockwise_udf(partial(_compute_quality_metrics, models), _MEASURES)
    metric_columns = xxhash64("text").alias("text_hash"), metrics_udf(
        "text", "language"
    ).alias("measures")
    measured = df.select("*", digest(), *metric_columns)
    is_too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col(
        "n_words"
    )
    measured = materialize(measured.select("*", "measures.*").drop("text", "measures"))
    measured = measured.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_too_repetitive
    )

    noise = sqrt(1 / (col("n_words") + 1) + 1 / rules.steady_words)
    structure_bands, word_bands = run_concurrently(
        docs.sparkSession,
        [
            partial(_compute_perplexity_bands, measured, distinct, noise, rules, loss)
            for loss in ("loss", "word_loss")
        ],
    )
    word_bands = word_bands.selectExpr(
        "language", "centre AS word_centre", "sigma AS word_sigma"
    )

    def compute_half_width(num_sigmas: float, sigma_column: str) -> Column:
        return greatest(
            num_sigmas * col(sigma_column) * noise, lit(rules.min_half_width)
        )

    min_loss = col("centre") - compute_half_width(rules.lower_sigmas, "sigma")
    max_loss = col("centre") + compute_half_width(rules.upper_sigmas, "sigma")
    max_word_loss = col("word_centre") + compute_half_width(
        rules.upper_sigmas, "word_sigma"
    )
    is_in_bands = col("loss").between(min_loss, max_loss) & (
        col("word_loss") <= max_word_loss
    )
    return (
        measured.join(structure_bands, "language", "left")
        .join(word_bands, "language", "left")
        .select(
            "doc_id",
            *COUNTS,
            "base_failed",
            (~col("base_failed") & is_in_bands).alias("kept"),
            "lang",
            exp("loss").alias("perplexity"),
            exp(min_loss).alias("min_perplexity"),
            exp(max_loss).alias("max_perplexity"),
            coalesce("band_texts", lit(0)).alias("band_texts"),
            exp("word_loss").alias("word_perplexity"),
            exp(max_word_loss).alias("max_word_perplexity"),
            "digest",
        )
    )


def filter_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    return anti_join_documents(
        docs,
        evaluate_quality(docs, rules)
        .filter("NOT kept")
        .select("doc_id", "lang", "digest"),
    )


def _compute_perplexity_bands(
    measured: DataFrame,
    distinct: DataFrame,
    noise: Column,
    rules: QualityRules,
    loss: str,
) -> DataFrame:
    """Compute the ``centre`` and ``sigma`` of the ``loss`` column for each language.

    Rounding limits the number of distinct values that the median aggregation has to hold in memory.
    """
    passed_df = measured.filter("NOT base_failed").groupBy("language", "text_hash")
    passed_df = passed_df.agg(F.max(loss).alias("loss"), F.max(noise).alias("noise"))
    texts = materialize(passed_df.join(distinct, ["language", "text_hash"]))
    aggregations = median(F.round("loss", 3)).alias("centre"), count("*").alias(
        "band_texts"
    )
    texts_with_centre = null_safe_join(
        texts, texts.groupBy("language").agg(*aggregations), ["language"]
    )
    sigma = _DEVIATIONS_PER_SIGMA * median(
        F.round(F.abs(col("loss") - col("centre")) / col("noise"), 2)
    )
    pooled_sigma = texts_with_centre.filter("band_texts > 1").agg(sigma).first()[0]
    small_sample_factor = sqrt(rules.min_documents / col("band_texts"))
    adjusted_sigma = when(
        small_sample_factor > 1,
        small_sample_factor * greatest(sigma, lit(pooled_sigma)),
    ).otherwise(sigma)
    return materialize_lookup(
        texts_with_centre.groupBy("language", "centre", "band_texts").agg(
            adjusted_sigma.alias("sigma")
        )
    )


def _compute_quality_metrics(
    models: Sequence[KneserNeyModel], texts: pa.Array, languages: pa.Array
) -> pa.StructArray:
    words = Words(texts)
    losses = compute_log_perplexities(models, words, languages.to_numpy())
    is_char_start = (words.data & 0xC0) != 0x80
    return struct_array(
        n_words=words.counts,
        word_chars=segment_sums(words.in_word & is_char_start, words.byte_offsets),
        n_symbols=segment_sums(
            np.frombuffer(words.data.tobytes().translate(_IS_SYMBOL), np.uint8),
            words.byte_offsets,
        ),
        n_dup_lines=np.array(
            [
                _count_repeated_lines(text or b"")
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ),
        n_repeat_words=_count_repeated_words(words),
        word_loss=losses[0],
        loss=losses[-1],
    )


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = ranges(words.offsets[:-1], np.maximum(words.counts - SHINGLE_WORDS + 1, 0))
    # Salt each hash with the text's index so that identical shingles in different texts do not match.
    shingle_hashes = window_hashes(words.hashes(), SHINGLE_WORDS)[starts] ^ mix64(
        offsets_to_segment_ids(words.offsets)[starts]
    )
    shingle_ids = unique_hashes(shingle_hashes)[-1]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        starts[(np.bincount(shingle_ids) > 1).take(shingle_ids), None]
        + np.arange(SHINGLE_WORDS)
    ] = 1
    return segment_sums(is_repeated, words.offsets)
