"""Tests for n-gram counts encoded as packed runs, and for the resources used to fit models from them."""

import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from pullcast.llm import quality
from pullcast.llm.arrays import unique_hashes
from pullcast.llm.kneser_ney import _summarize_counts
from pullcast.llm.ngram_runs import merge_ngram_runs, encode_ngram_runs
from pullcast.session import SHUFFLE_CLEANUP_KEY, eager_shuffle_cleanup
from tests.llm.texts import documents, prose


def zipf_ids(
    seed: int, order: int, size: int, vocabulary_size: int = 200_000
) -> list[np.ndarray]:
    return list(
        (vocabulary_size ** np.random.default_rng(seed).random((order, size))).astype(
            np.int64
        )
        - 1
    )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
@pytest.mark.parametrize(
    "ranges, words, held_bytes", [(1, 9, 0), (7, 200_000, 2**20), (40, 2**30, 500)]
)
def test_merged_runs_match_reference_counts(order, ranges, words, held_bytes):
    languages = np.array([-(2**63), 5, 2**63 - 1, 5])
    sizes = np.array([300, 200, 1, 499])
    blocks = [zipf_ids(seed % 3, order, 1000, words) for seed in range(4)]
    runs_per_block = [
        dict(zip(*encode_ngram_runs(languages, sizes, ids, ranges))) for ids in blocks
    ]
    actual = []
    for range_id in set().union(*runs_per_block):
        actual += zip(
            *merge_ngram_runs(
                (runs[range_id] for runs in runs_per_block if range_id in runs),
                range_id,
                ranges,
                order,
                held_bytes,
            )
        )
    expected = Counter(
        ngram for ids in blocks for ngram in zip(languages.repeat(sizes), *ids)
    )
    assert sorted(actual) == sorted((*ngram, n) for ngram, n in expected.items())


def test_trigrams_encode_in_under_four_bytes_without_range_skew():
    _, runs = encode_ngram_runs(
        np.array([7]), np.array([600_000]), zipf_ids(1, 3, 600_000), 90
    )
    sizes = np.array(list(map(len, runs)))
    assert (
        len(sizes) == 90
        and sizes.sum() < 4 * 600_000
        and sizes.max() < 1.5 * sizes.mean()
    )


def test_range_summary_peak_memory_is_under_three_times_counts_size():
    runs = [
        encode_ngram_runs(
            np.array([7]), np.array([50_000]), zipf_ids(seed, 3, 50_000), 1
        )[1][0]
        for seed in range(10)
    ]
    tracemalloc.start()
    num_parts = sum(
        1 for _ in _summarize_counts(merge_ngram_runs(runs, 0, 1, 3, 2**26), 3)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert num_parts == 8 and peak_bytes < 3 * 500_000 * 5 * 8


@pytest.mark.parametrize(
    "hashes", [[], [3], [5, 4, -1, 5, 2**63 - 1, 1, -(2**63), 4, -2]]
)
def test_unique_hashes_distinguishes_values_differing_only_in_low_bits(hashes):
    distinct, indices, inverse = unique_hashes(np.array(hashes, np.int64))
    assert (
        distinct.tolist() == [hashes[index] for index in indices] == sorted(set(hashes))
    )
    assert distinct[inverse].tolist() == hashes


def test_quality_model_fitting_cleans_up_shuffle_files_between_steps(
    spark, monkeypatch
):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    original_fit, leaked_files = quality.fit_views, []

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def fit_and_record_leaks(*args):
        earlier_step_files = list_shuffle_files() - preexisting_files
        models = original_fit(*args)
        leaked_files.append(earlier_step_files & list_shuffle_files())
        return models

    monkeypatch.setattr(quality, "fit_views", fit_and_record_leaks)
    preexisting_files = list_shuffle_files()
    quality.evaluate_quality(
        documents(spark, [(seed, prose(seed)) for seed in range(30)])
    )
    assert leaked_files == [set()] and spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None


def test_config_is_restored_when_last_overlapping_context_exits(spark):
    first_context = eager_shuffle_cleanup(spark)
    first_context.__enter__()
    with eager_shuffle_cleanup(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
