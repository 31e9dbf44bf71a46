"""Closed word vocabularies for n-gram models. Out-of-vocabulary words fall back to a word shape id."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length

from pullcast.llm.array_files import ArrayFiles, write_array_files
from pullcast.llm.arrays import (
    BLOCK_SIZE,
    factorize,
    sizes_to_offsets,
    ranges,
    iter_text_blocks,
)
from pullcast.llm.count_runs import compress_matrix, decompress_matrix
from pullcast.llm.memory import map_texts
from pullcast.llm.tables import materialize
from pullcast.llm.words import Words
from pullcast.operators.ordering import with_rank

# Counts are pre-aggregated per block before Spark sums them, so larger blocks shuffle fewer rows.
COUNTING_BLOCK_SIZE = 2 * BLOCK_SIZE
# Bytes of input text per hash bucket ("range") of words. This bounds the memory needed to aggregate one bucket.
RANGE_BYTES = 2**24

# A word shape encodes the character classes in a word and its length bucket (short, medium or long).
_PUNCTUATION = ".,;:!?'\"()-"
_CHAR_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _PUNCTUATION.encode(),
    bytes(ord(symbol) for symbol in string.punctuation if symbol not in _PUNCTUATION),
)
_CHAR_CLASS_BITS = bytes(
    sum(1 << bit for bit, char_class in enumerate(_CHAR_CLASSES) if byte in char_class)
    for byte in range(256)
)
_LENGTH_THRESHOLDS = (4, 20)
# Id 0 is the text boundary marker. Shape ids come next, followed by word ids.
_FIRST_WORD_ID = 1 + 2 ** len(_CHAR_CLASSES) * (len(_LENGTH_THRESHOLDS) + 1)


@dataclass(frozen=True)
class Vocabulary:
    """Word ids for any number of languages, keyed by the word hash plus the language id.

    ``size`` is the largest number of ids in any one language.
    """

    ids: ArrayFiles
    size: int

    def sizes_of(self, languages: np.ndarray) -> np.ndarray:
        """Return the number of ids in each language, counting the boundary marker, shapes and words."""
        return np.minimum(
            self.ids.look_up(languages.astype(np.int64), _FIRST_WORD_ID)[:, 0],
            self.size,
        ).astype(np.int64)

    def most_frequent(self, max_words: int) -> "Vocabulary":
        """Return a view limited to the top ``max_words`` words per language. Other words fall back to their shape."""
        return replace(self, size=min(self.size, _FIRST_WORD_ID + max_words))

    @property
    def bits(self) -> int:
        return (self.size - 1).bit_length()

    def windows(
        self, words: Words, languages: np.ndarray, order: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the n-grams ending at each word and at each end-of-text marker, with their per-text offsets.

        The n-grams are returned as one id array per position, with the most recent token last.
        """
        return next(iter_view_windows([self], words, languages, order))


def iter_view_windows(
    views: Sequence[Vocabulary], words: Words, languages: np.ndarray, order: int
) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Iterate over the ``windows`` of several ``views`` of one vocabulary, looking up the words only once."""
    padded_offsets = sizes_to_offsets(words.counts + order)
    offsets = sizes_to_offsets(words.counts + 1)
    word_ids, shape_ids = np.zeros((2, padded_offsets[-1] + order), np.int32)
    is_word, is_start = np.zeros((2, len(word_ids)), bool)
    is_word[ranges(padded_offsets[:-1] + order - 1, words.counts)] = is_start[
        ranges(padded_offsets[:-1], words.counts + 1)
    ] = True
    word_ids[is_word], shape_ids[is_word] = views[0].ids.look_up(
        _compute_word_keys(words, languages), 0
    )[:, 0], _compute_word_shapes(words)

    def build_windows(view: Vocabulary) -> tuple[list[np.ndarray], np.ndarray]:
        ids = np.where((word_ids > 0) & (word_ids < view.size), word_ids, shape_ids)
        return [
            ids[position : position - order][is_start[:-order]].astype(np.int64)
            for position in range(order)
        ], offsets

    return map(build_windows, views)


def get_total_text_bytes(texts_df: DataFrame, known_bytes: int | None = None) -> int:
    return (
        (texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0)
        if known_bytes is None
        else known_bytes
    )


def fit_vocabulary(
    texts_df: DataFrame, size: int | None, min_count: int, text_bytes: int | None = None
) -> Vocabulary:
    """Build a vocabulary of the words that occur at least ``min_count`` times within their ``language`` id.

    If ``size`` is set, only that many of the most frequent words are kept per language. Most words are rare, so
    counts are shuffled as compressed runs and only those that reach ``min_count`` are expanded into rows.
    ``text_bytes`` is the total text size. It is only used to size the tasks, and is computed if not provided.
    """
    count_fn = partial(
        _count_words, get_total_text_bytes(texts_df, text_bytes) // RANGE_BYTES + 1
    )
    runs_by_range = map_texts(
        texts_df.select("text", "language"), count_fn, "range bigint, run binary"
    ).groupBy("range")
    schema = "language bigint, key bigint, n bigint"
    counts_df = materialize(
        runs_by_range.applyInArrow(
            lambda runs: _filter_frequent_words(runs, min_count), schema
        )
    )
    ranked_df = with_rank(counts_df, ["language"], [desc("n"), "key"], "rank")
    ranked_df = materialize(
        ranked_df if size is None else ranked_df.filter(col("rank") <= size)
    )
    ids_df = ranked_df.select("key", (col("rank") + _FIRST_WORD_ID - 1).alias("id"))
    # Each language's vocabulary size is stored in the same lookup table, keyed by the language id.
    sizes_df = ranked_df.groupBy("language").agg(F.max("rank") + _FIRST_WORD_ID)
    return Vocabulary(
        write_array_files(ids_df.union(sizes_df)),
        (ranked_df.agg(F.max("rank")).first()[0] or 0) + _FIRST_WORD_ID,
    )


def _compute_word_keys(words: Words, languages: np.ndarray) -> np.ndarray:
    return words.hashes() + np.repeat(languages, words.counts)


def _compute_word_shapes(words: Words) -> np.ndarray:
    class_masks = np.bitwise_or.reduceat(
        np.frombuffer(words.data.tobytes().translate(_CHAR_CLASS_BITS), np.uint8),
        words.starts,
    )
    lengths = words.ends - words.starts
    return (
        1
        + class_masks
        + 2 ** len(_CHAR_CLASSES)
        * sum(lengths > threshold for threshold in _LENGTH_THRESHOLDS)
    )


def _count_words(
    range_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, COUNTING_BLOCK_SIZE):
        words = Words(block["text"])
        languages = block["language"].to_numpy()
        keys, key_indices = factorize(_compute_word_keys(words, languages))
        key_languages = np.zeros(len(keys), np.int64)
        key_languages[key_indices] = np.repeat(languages, words.counts)
        entries = np.column_stack([key_languages, keys, np.bincount(key_indices)])
        key_ranges = (keys % range_count).astype(np.min_scalar_type(range_count))
        sort_order = np.argsort(key_ranges, kind="stable")
        range_ids, range_starts = np.unique(key_ranges[sort_order], return_index=True)
        runs = pa.array(
            [
                compress_matrix(entries[run_indices])
                for run_indices in np.split(sort_order, range_starts)[1:]
            ],
            pa.binary(),
        )
        yield pa.record_batch({"range": range_ids.astype(np.int64), "run": runs})


def _filter_frequent_words(runs: pa.Table, min_count: int) -> pa.Table:
    languages, keys, counts = np.concatenate(
        [decompress_matrix(run, 3) for run in runs["run"].to_pylist()]
    ).T
    keys, key_indices = factorize(keys)
    key_languages = np.zeros(len(keys), np.int64)
    totals = np.bincount(key_indices, counts).astype(np.int64)
    key_languages[key_indices] = languages
    return pa.table({"language": key_languages, "key": keys, "n": totals}).filter(
        totals >= min_count
    )
