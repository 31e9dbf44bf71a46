"""Classify toxicity by compression distance: toxic text compresses better with a toxic dictionary than a non-toxic one.

Toxic text consists mostly of ordinary words, and zstandard finds a match in any shared syllable. Two steps emphasize
the few discriminative words. Words are encoded as eight-byte codes, so that only whole words and stems match. Each
dictionary is trained on the codes that distinguish its class from the other, rather than on the most frequent ones.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from pullcast.llm.arrays import (
    blockwise_udf,
    unique_per_segment,
    factorize,
    mix64,
    sizes_to_offsets,
    ranges,
    struct_array,
    segment_sums,
    iter_text_blocks,
)
from pullcast.llm.copies import deduplicate_texts
from pullcast.llm.memory import map_texts
from pullcast.llm.tables import materialize_lookup, materialize
from pullcast.llm.words import Words

WINDOW_WORDS = 8
# Prefixes of these byte lengths are encoded in addition to the whole word, so that unseen inflections still match.
STEM_BYTES = (4, 6)
NUM_FOLDS = 4
# Candidate thresholds, in bytes saved, for classifying a window as toxic. Calibration selects one.
THRESHOLDS = range(1, 17)
# A code is added to a class's dictionary only if it is over this many times as frequent there as in the other class.
MIN_LIFT = 10

_CODES_PER_WORD = len(STEM_BYTES) + 1
# zstandard stores a block uncompressed unless compression saves several bytes. This padding guarantees that it does.
_PADDING = bytes(32)


@dataclass(frozen=True)
class ZstdDictionaries:
    """The contents of the two zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved per window by the toxic dictionary over the ordinary one, and per-text offsets."""
        codes, offsets = _encode_words(texts)
        window_size = WINDOW_WORDS * _CODES_PER_WORD
        window_counts = -(-np.diff(offsets) // window_size)
        starts = np.repeat(offsets[:-1], window_counts) + window_size * ranges(
            np.zeros_like(window_counts), window_counts
        )
        data = codes.tobytes()
        windows = [
            data[start:stop] + _PADDING
            for start, stop in pairwise([*(8 * starts).tolist(), len(data)])
        ]
        return _compressed_sizes(windows, self.ordinary) - _compressed_sizes(
            windows, self.toxic
        ), sizes_to_offsets(window_counts)


@dataclass(frozen=True)
class ToxicityModel:
    """A window is toxic if it saves at least ``threshold`` bytes. ``weights`` map window counts to a probability."""

    dictionaries: ZstdDictionaries
    threshold: int
    weights: tuple[float, ...]

    def judge(self, texts: pa.Array) -> pa.StructArray:
        savings, offsets = self.dictionaries.savings(texts)
        toxic_counts = segment_sums(savings >= self.threshold, offsets)
        window_counts = np.diff(offsets)
        scores = _predict_probabilities(
            _build_features(np.log1p(toxic_counts), np.log1p(window_counts)),
            np.array(self.weights),
        )
        return struct_array(
            score=np.where(window_counts > 0, scores, 0.0),
            n_windows=window_counts,
            n_toxic_windows=toxic_counts,
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_codes: int = 8192
) -> ToxicityModel:
    """Train and calibrate a model on all documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Texts are deduplicated per label, and per ``lang`` if ``docs`` has that column.

    Null labels are ignored, and an id with both labels counts as toxic. Calibration uses out-of-fold dictionaries, so
    that the thresholds generalize to unseen text. Without toxic examples, all texts score below 0.5.
    If several thresholds fit equally well, the lowest is used. Each dictionary has at most ``max_codes`` eight-byte
    entries.
    """
    label = col("toxic").cast("int")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    lang_cols = ["lang"] if "lang" in docs.columns else []
    examples = materialize(
        docs.select("doc_id", "text", *lang_cols).join(
            materialize_lookup(valid_labels), "doc_id"
        )
    )
    examples, _ = deduplicate_texts(examples, ["label", *lang_cols])
    examples = examples.select(
        "text", "label", pmod(xxhash64("text"), lit(NUM_FOLDS)).alias("fold")
    )
    *by_fold, dictionaries = _train_dictionaries(examples, max_codes)
    return ToxicityModel(dictionaries, *_calibrate(examples, by_fold))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_windows`` and ``n_toxic_windows`` for each row of ``docs``.

    The score depends only on the text, which is never truncated. Null texts and texts without words score 0. Duplicate
    rows get the same score, and empty input returns no rows.
    """
    return docs.select("doc_id", _toxicity_score_column(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_toxic(
    docs: DataFrame, model: ToxicityModel, cutoff: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``cutoff``, with all their columns."""
    return docs.filter(_toxicity_score_column(model)["score"] < cutoff)


def _toxicity_score_column(model: ToxicityModel) -> Column:
    return blockwise_udf(
        model.judge, "score double, n_windows bigint, n_toxic_windows bigint"
    )("text")


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash codes of all words, ignoring case and punctuation, and their per-text offsets."""
    words = Words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )
    stems = [mix64(words.prefixes(size) + (size << 56)) for size in STEM_BYTES]
    return (
        np.column_stack([*stems, words.hashes()]).ravel(),
        words.offsets * _CODES_PER_WORD,
    )


def _compressed_sizes(windows: Sequence[bytes], dictionary_bytes: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=14,
        hash_log=17,
        chain_log=17,
        search_log=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_bytes + b"\xff" * 16, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _train_dictionaries(examples: DataFrame, max_codes: int) -> list[ZstdDictionaries]:
    """Return one dictionary pair per held-out fold, followed by a pair trained on all examples."""
    cells = [f"in_{label}_{fold}" for label in (0, 1) for fold in range(NUM_FOLDS)]
    schema = ", ".join(["code bigint", *(f"{cell} int" for cell in cells)])
    sum_exprs = [F.sum(cell).alias(cell) for cell in cells]
    counts = materialize(
        map_texts(examples, partial(_count_document_frequencies, cells), schema)
        .groupBy("code")
        .agg(*sum_exprs)
    )
    totals = counts.agg(*sum_exprs).fillna(0).first()
    # The minimum grows with the number of examples, because more rare words then correlate with a class by chance.
    min_score = math.log(examples.count() + 2)

    def score_codes(label: int, held_out_fold: int) -> Column:
        class_cols, other_cols = (
            [
                f"in_{class_label}_{fold}"
                for fold in range(NUM_FOLDS)
                if fold != held_out_fold
            ]
            for class_label in (label, 1 - label)
        )
        class_total, other_total = (
            sum(totals[cell] for cell in cols) + 1 for cols in (class_cols, other_cols)
        )
        return _log_likelihood_ratio(
            sum(map(col, class_cols)),
            sum(map(col, other_cols)),
            class_total / (class_total + other_total),
        )

    def build_class_dictionaries(label: int) -> list[bytes]:
        scores = array(
            *(
                score_codes(label, held_out_fold)
                for held_out_fold in range(NUM_FOLDS + 1)
            )
        )
        scored = counts.select("code", scores.alias("ratings"))
        top_codes = (
            scored.orderBy(array_max("ratings").desc(), "code")
            .limit(max_codes)
            .collect()
        )
        return [
            np.array(
                [
                    code
                    for code, scores in top_codes
                    if scores[held_out_fold] >= min_score
                ],
                np.int64,
            ).tobytes()
            for held_out_fold in range(NUM_FOLDS + 1)
        ]

    return list(
        map(ZstdDictionaries, build_class_dictionaries(0), build_class_dictionaries(1))
    )


def _count_document_frequencies(
    cells: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each code by label and fold, one batch per block."""
    for block in iter_text_blocks(batches):
        codes, offsets, _ = unique_per_segment(*_encode_words(block["text"]))
        distinct_codes, code_indices = factorize(codes)
        cell_indices = np.repeat(
            block["label"].to_numpy() * NUM_FOLDS + block["fold"].to_numpy(),
            np.diff(offsets),
        )
        counts = np.bincount(
            cell_indices * len(distinct_codes) + code_indices,
            minlength=len(cells) * len(distinct_codes),
        ).astype(np.int32)
        yield pa.record_batch(
            [distinct_codes, *counts.reshape(len(cells), len(distinct_codes))],
            ["code", *cells],
        )


def _log_likelihood_ratio(
    class_count: Column, other_count: Column, expected_share: float
) -> Column:
    """Return a code's log-likelihood ratio (Dunning 1993) if its lift for the class exceeds ``MIN_LIFT``, else 0."""
    share = class_count / (class_count + other_count)
    other_term = when(
        other_count > 0, other_count * log((1 - share) / (1 - expected_share))
    ).otherwise(0.0)
    exceeds_min_lift = (
        class_count * (1 - expected_share) > MIN_LIFT * other_count * expected_share
    )
    return when(
        exceeds_min_lift, class_count * log(share / expected_share) + other_term
    ).otherwise(0.0)


def _calibrate(
    examples: DataFrame, by_fold: Sequence[ZstdDictionaries]
) -> tuple[int, tuple[float, ...]]:
    """Return the threshold and weights that minimize log loss over all examples.

    Log counts are rounded to one decimal place, which bounds the size of the table collected for fitting.
    """
    window_counts = map_texts(
        examples,
        partial(_count_windows, by_fold),
        "label int, windows bigint, toxic array<bigint>",
    )
    trials = window_counts.select(
        "label", "windows", posexplode("toxic").alias("trial", "toxic")
    )
    log_cols = [F.round(log1p(name), 1).alias(name) for name in ("toxic", "windows")]
    histogram = trials.groupBy("trial", *log_cols, "label").count().toArrow()
    fits = []
    for trial, threshold in enumerate(THRESHOLDS):
        trial_rows = histogram.filter(pc.field("trial") == trial).sort_by(
            [(name, "ascending") for name in histogram.column_names]
        )
        _, log_toxic, log_windows, labels, sample_weights = (
            column.to_numpy() for column in trial_rows.columns
        )
        loss, weights = _fit_logistic_regression(
            _build_features(log_toxic, log_windows), labels, sample_weights
        )
        fits.append((loss, threshold, weights))
    return min(fits)[1:]


def _count_windows(
    by_fold: Sequence[ZstdDictionaries], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        for fold, dictionaries in enumerate(by_fold):
            held_out = block.filter(pc.equal(block["fold"], fold))
            savings, offsets = dictionaries.savings(held_out["text"])
            toxic_counts = np.column_stack(
                [
                    segment_sums(savings >= threshold, offsets)
                    for threshold in THRESHOLDS
                ]
            )
            columns = [
                held_out["label"],
                np.diff(offsets),
                pa.array(toxic_counts.tolist(), pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, ["label", "windows", "toxic"])


def _build_features(log_toxic: np.ndarray, log_windows: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(log_toxic)), log_toxic, log_windows])


def _predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -(features * weights).sum(axis=1)))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Return the log loss and weights of a damped Newton fit, weakly L2-regularized towards a non-toxic prior."""
    prior = np.array([-1.0, 0.0, 0.0])
    l2_penalty = 0.05
    weights = prior.copy()
    for _ in range(60):
        predicted = _predict_probabilities(features, weights)
        gradient = features.T @ (sample_weights * (labels - predicted)) - l2_penalty * (
            weights - prior
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features + l2_penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
    return float(
        sample_weights @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
    ), tuple(weights.tolist())
