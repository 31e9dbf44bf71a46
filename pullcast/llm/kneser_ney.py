"""Interpolated modified Kneser-Ney models (Chen and Goodman 1998), one per language.

Every n-gram is counted. Most occur only once, so they are shuffled as packed runs rather than rows, partitioned into
ranges by their last two words. Each task then has everything it needs to compute continuation counts, and emits the
frequent n-grams along with counts of counts and context totals that also cover the rare ones. The lookup tables for
scoring are stored in files of sorted n-gram hashes, which grow with the corpus and are never collected to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    element_at,
    least,
    lit,
    try_divide,
    when,
)

from pullcast.errors import OptionError
from pullcast.llm.array_files import ArrayFiles, write_array_files
from pullcast.llm.arrays import unique_hashes, mix64, segment_sums, iter_text_blocks
from pullcast.llm.memory import map_texts, release_memory
from pullcast.llm.ngram_runs import (
    merge_ngram_runs,
    encode_ngram_runs,
    sum_by_key,
    sum_by_adjacent_key,
)
from pullcast.llm.tables import materialize_lookup, materialize
from pullcast.llm.vocabulary import (
    COUNTING_BLOCK_SIZE,
    Vocabulary,
    get_total_text_bytes,
    iter_view_windows,
)
from pullcast.llm.words import Words
from pullcast.session import run_concurrently

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Bytes of input text per n-gram range, which bounds the memory used by each range's task.
RANGE_BYTES = 2**23

# Row kinds in a range's summary: an n-gram count, a context total, or a count of counts.
_NGRAM, _CONTEXT, _SEEN = range(3)
# Discount estimation puts all counts at or above this value in one bucket.
_OFTEN = 5
# Spark retains the off-heap memory allocated for a batch, so summaries are emitted in small batches.
_SUMMARY_ROWS = 2**15


@dataclass(frozen=True)
class NgramLevel:
    """The n-grams of one length: p(word | context) = (mass + backoff_mass * p(word | shorter context)) / total.

    ``ngrams`` stores the mass (the discounted count), and ``contexts`` stores the backoff mass and the total.
    """

    ngrams: ArrayFiles
    contexts: ArrayFiles


@dataclass(frozen=True)
class KneserNeyModel:
    """An n-gram model. ``levels`` start with unigrams, which back off to a uniform distribution over the language's ids."""

    vocabulary: Vocabulary
    levels: tuple[NgramLevel, ...]

    def probabilities(
        self, languages: np.ndarray, ids: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return the probability of each n-gram's last word given its context. ``ids`` has one array per position."""
        if not ids:
            return 1 / self.vocabulary.sizes_of(languages)
        ids = ids[-len(self.levels) :]
        level = self.levels[len(ids) - 1]
        contexts = _hash_ngrams(languages, *ids[:-1])
        ngrams, unique_indices, ngram_inverse = unique_hashes(mix64(contexts ^ ids[-1]))
        contexts, _, context_inverse = unique_hashes(contexts.take(unique_indices))
        backoff_mass, total = (
            level.contexts.look_up_sorted(contexts, 1).take(context_inverse, axis=0).T
        )
        # Skip the lookup where the backoff mass equals the total, since such contexts have no stored n-grams.
        mass = np.zeros(len(ngrams))
        lookup_indices = np.flatnonzero(backoff_mass < total)
        mass[lookup_indices] = level.ngrams.look_up_sorted(
            ngrams.take(lookup_indices), 0
        )[:, 0]
        backoff_probs = self.probabilities(
            languages.take(unique_indices),
            [column.take(unique_indices) for column in ids[1:]],
        )
        return ((mass + backoff_mass * backoff_probs) / total).take(ngram_inverse)

    def log_perplexities(self, words: Words, languages: np.ndarray) -> np.ndarray:
        """Return each text's mean negative log-likelihood in nats, over its words and the end-of-text token."""
        return compute_log_perplexities([self], words, languages)[0]


def compute_log_perplexities(
    models: Sequence[KneserNeyModel], words: Words, languages: np.ndarray
) -> list[np.ndarray]:
    """Compute ``log_perplexities`` for each model from a single ``fit_views`` call, sharing one vocabulary lookup."""
    windows = iter_view_windows(
        [model.vocabulary for model in models], words, languages, len(models[0].levels)
    )
    ngram_languages = np.repeat(languages, words.counts + 1)
    return [
        segment_sums(
            -np.log(model.probabilities(ngram_languages, ids)), offsets, np.float64
        )
        / np.diff(offsets)
        for model, (ids, offsets) in zip(models, windows)
    ]


def fit_kneser_ney(
    texts: DataFrame, vocabulary: Vocabulary, order: int, min_count: int
) -> KneserNeyModel:
    """Fit one model per language on all ``texts``, where ``language`` is any 64-bit integer.

    All n-grams that reach ``min_count`` are retained, with no size limit. The mass of pruned n-grams goes to their
    context's backoff, so probabilities still sum to one. Each language's model depends only on that language's texts.
    """
    return fit_views(texts, [vocabulary], order, min_count)[0]


def fit_views(
    texts: DataFrame,
    views: Sequence[Vocabulary],
    order: int,
    min_count: int,
    text_bytes: int | None = None,
) -> list[KneserNeyModel]:
    """Fit the ``fit_kneser_ney`` model for each of several ``views`` of one vocabulary in a single scan.

    ``text_bytes`` is the total size of all texts and is only used to size tasks. It is computed if omitted.
    """
    if order < 1:
        raise OptionError(f"The order must be at least 1, not {order}.")
    word_columns = [f"word_{position}" for position in range(order)]
    columns = ["view", "kind", "length", "language", *word_columns, "n"]
    num_ranges = get_total_text_bytes(texts, text_bytes) // RANGE_BYTES + 1
    buffer_bytes = 8 * RANGE_BYTES

    def summarize_range(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        (view, range_id), runs = (part.as_py() for part in key), (
            run.as_py() for batch in batches for run in batch["run"]
        )
        for kind, length, counts in _summarize_counts(
            merge_ngram_runs(runs, range_id, num_ranges, order, buffer_bytes), min_count
        ):
            for start in range(0, len(counts[0]), _SUMMARY_ROWS):
                *keys, n = (column[start : start + _SUMMARY_ROWS] for column in counts)
                constant_columns = (
                    np.full_like(n, value) for value in (view, kind, length)
                )
                padding = np.zeros_like(n)
                yield pa.record_batch(
                    [*constant_columns, *keys, *[padding] * (order + 1 - len(keys)), n],
                    columns,
                )
        release_memory()

    count_ngrams = partial(_count_ngrams, views, order, num_ranges)
    runs_df = map_texts(
        texts.select("text", "language"),
        count_ngrams,
        "view bigint, range bigint, run binary",
    )
    schema = ", ".join(f"{name} bigint" for name in columns)
    summary = materialize(
        runs_df.groupBy("view", "range").applyInArrow(summarize_range, schema)
    )
    view_dfs = [summary.filter(col("view") == view) for view in range(len(views))]
    builders = [
        partial(_build_level, df, word_columns[:length], min_count)
        for df in view_dfs
        for length in range(1, order + 1)
    ]
    return list(
        map(
            KneserNeyModel,
            views,
            batched(run_concurrently(texts.sparkSession, builders), order),
        )
    )


def _hash_ngrams(languages: np.ndarray, *ids: np.ndarray) -> np.ndarray:
    hashes = mix64(languages.astype(np.int64))
    for column in ids:
        hashes = mix64(hashes ^ column)
    return hashes


def _key(words: Sequence[str]) -> Column:
    def hash_columns(*columns: pa.Array) -> pa.Array:
        return pa.array(_hash_ngrams(*(column.to_numpy() for column in columns)))

    return arrow_udf(hash_columns, "bigint")("language", *words).alias("key")


def _count_ngrams(
    views: Sequence[Vocabulary],
    order: int,
    ranges: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_blocks(batches, COUNTING_BLOCK_SIZE):
        languages = batch["language"].to_numpy().astype(np.int64)
        for view, (ids, offsets) in enumerate(
            iter_view_windows(views, Words(batch["text"]), languages, order)
        ):
            range_ids, runs = encode_ngram_runs(
                languages, np.diff(offsets), ids, ranges
            )
            yield pa.record_batch(
                {"view": np.full_like(range_ids, view), "range": range_ids, "run": runs}
            )


def _summarize_counts(
    counts: list[np.ndarray], min_count: int
) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """Yield the kind, n-gram length and counts for each part of a summary. Counts are additive across ranges."""
    order = len(counts) - 2
    for length in range(order, 1, -1):
        languages, _, *suffixes, n = counts
        yield _NGRAM, length, _filter_columns(counts, n >= min_count)
        yield _SEEN, length, sum_by_key([languages, np.minimum(n, _OFTEN)])
        if length == order > 2:
            counts = _filter_columns(counts, counts[-3] == 0)
        yield _CONTEXT, length, sum_by_key(counts[:-2], counts[-1])
        # Lower-order n-grams use continuation counts: the number of distinct preceding words.
        if length == 2:
            counts = sum_by_key([languages, *suffixes])
        else:
            suffixes, continuation_counts, totals = sum_by_adjacent_key(
                [languages, *suffixes], n
            )
            counts = [*suffixes, continuation_counts]
        if length == order > 2:
            # The total for a context ending in a word is the count of n-grams with that suffix, all of which are in this range.
            yield _CONTEXT, length, _filter_columns(
                [*suffixes, totals], (suffixes[-1] > 0) & (totals >= min_count)
            )
    yield _NGRAM, 1, counts


def _filter_columns(
    columns: Sequence[np.ndarray], mask: np.ndarray
) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [column.take(indices) for column in columns]


def _build_level(
    summary: DataFrame, words: Sequence[str], min_count: int
) -> NgramLevel:
    n = col("n")
    context_columns = [*words[:-1], "language"]
    level_df = summary.filter(col("length") == len(words))
    counts, totals, counts_of_counts = (
        level_df.filter(col("kind") == kind) for kind in (_NGRAM, _CONTEXT, _SEEN)
    )
    counts_of_counts = counts_of_counts.withColumnRenamed("word_0", "times")
    if len(words) == 1:
        # Only unigram counts span multiple ranges and need to be aggregated.
        counts = totals = materialize(
            counts.groupBy(*words, "language").agg(F.sum(n).alias("n"))
        )
        counts_of_counts = counts.select(
            "language", least(n, lit(_OFTEN)).alias("times"), lit(1).alias("n")
        )
    counts = counts.filter(n >= min_count).join(
        materialize_lookup(_estimate_discounts(counts_of_counts)), "language"
    )
    counts = counts.withColumn(
        "mass", n - element_at("discounts", least(n, lit(3)).cast("int"))
    )
    combined = counts.select(*context_columns, "mass").unionByName(
        totals.select(*context_columns, "n"), allowMissingColumns=True
    )
    contexts = combined.groupBy(*context_columns).agg(
        F.sum("mass").alias("mass"), F.sum(n).alias("n")
    )
    contexts = contexts.filter("mass IS NOT NULL").select(
        _key(words[:-1]), (n - col("mass")).alias("spare"), "n"
    )
    return NgramLevel(
        write_array_files(counts.select(_key(words), "mass")),
        write_array_files(contexts),
    )


def _estimate_discounts(counts_of_counts: DataFrame) -> DataFrame:
    """Estimate per-language discounts for counts of 1, 2 and 3+ from the number ``n`` of n-grams seen 1 to 4 ``times``."""
    n_seen = {
        count: F.sum(when(col("times") == count, col("n")).otherwise(0))
        for count in range(1, _OFTEN)
    }
    scale = try_divide(n_seen[1], n_seen[1] + 2 * n_seen[2])
    estimates = {
        count: count
        - (count + 1) * scale * try_divide(n_seen[count + 1], n_seen[count])
        for count in (1, 2, 3)
    }
    is_valid = reduce(
        and_,
        ((estimate > 0) & (estimate < count) for count, estimate in estimates.items()),
    )
    discounts = when(is_valid, array(*estimates.values())).otherwise(
        lit(list(FALLBACK_DISCOUNTS))
    )
    return counts_of_counts.groupBy("language").agg(discounts.alias("discounts"))
