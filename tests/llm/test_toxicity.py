import random
from dataclasses import replace
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from pullcast.llm import toxicity
from pullcast.llm.toxicity import (
    ZstdDictionaries,
    fit_toxicity,
    score_toxicity,
    filter_toxic,
)
from pullcast.sources.literals import create_small_df
from tests.llm.texts import documents, sorted_rows, make_edge_case_rows, prose

# Made-up words that stand in for insults.
INSULTS = ["zorblat", "quixnard", "drazzle", "yurk"]


def make_toxic_text(seed: int, insults: list[str] = INSULTS) -> str:
    rng = random.Random(seed)
    words = prose(seed).split()
    for index in rng.sample(range(len(words)), 4):
        words[index] = rng.choice(insults)
    return " ".join(words)


def fit_toxicity_on_examples(spark, examples: list[tuple[str | None, int | None]]):
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    labels = [
        (None, 1),
        *((doc_id, label) for doc_id, (_, label) in enumerate(examples)),
    ]
    return fit_toxicity(
        docs, create_small_df(spark, labels * 2, "doc_id bigint, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on training data in which a third of the examples are duplicates of one toxic text."""
    examples = [
        (make_toxic_text(seed), 1) if seed % 8 == 0 else (prose(seed), 0)
        for seed in range(100, 400)
    ]
    return fit_toxicity_on_examples(
        spark,
        [
            *examples,
            *[(make_toxic_text(7), 1)] * 150,
            (None, 0),
            ("", 1),
            (make_toxic_text(9), None),
        ],
    )


def test_classifies_unseen_texts_regardless_of_insult_case_and_suffix(spark, model):
    toxic_texts = [
        make_toxic_text(1),
        make_toxic_text(2).upper(),
        make_toxic_text(3, ["“Zorblat!”"]),
        make_toxic_text(4, ["quixnards"]),
    ]
    clean_texts = [prose(7), *map(prose, range(1000, 1040))]
    scores = score_toxicity(
        documents(spark, enumerate(toxic_texts + clean_texts)), model
    ).collect()
    assert {row.doc_id for row in scores if row.score >= 0.5} == {0, 1, 2, 3}


def test_scores_all_edge_case_rows_without_truncating_long_texts(spark, model):
    rows = [*make_edge_case_rows(), (99, prose(6, 400_000) + " zorblat")]
    actual = score_toxicity(documents(spark, rows), model).collect()
    assert sorted_rows(row[:1] for row in actual) == sorted_rows(
        row[:1] for row in rows
    )
    assert all(0 <= row.score < 0.5 for row in actual if row.doc_id != 99)
    assert [row.score for row in actual if row.doc_id in (0, 1, 2)] == [0, 0, 0]
    assert [row[2:] for row in actual if row.doc_id == 99] == [(50_001, 1)]


def test_filter_preserves_columns_and_handles_empty_input(spark, model):
    docs = documents(spark, [(1, make_toxic_text(1)), (1, prose(1)), (None, None)])
    assert sorted_rows(filter_toxic(docs, model)) == sorted_rows(docs.collect()[1:])
    assert filter_toxic(docs.limit(0), model).count() == 0


def test_learns_from_toxic_near_duplicates_of_clean_texts(spark):
    clean_texts = [prose(seed, 1500) for seed in range(40)]
    model = fit_toxicity_on_examples(
        spark,
        [
            *((text, 0) for text in clean_texts),
            *((f"{text} {' '.join(INSULTS)}", 1) for text in clean_texts),
        ],
    )
    docs = documents(
        spark, [(0, prose(50, 1500)), (1, f"{prose(51, 1500)} {' '.join(INSULTS)}")]
    )
    assert [row.doc_id for row in filter_toxic(docs, model).collect()] == [0]


@pytest.mark.parametrize(
    "examples",
    [[], [(prose(seed), 0) for seed in range(20)]],
    ids=["none", "one class"],
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, examples):
    assert (
        score_toxicity(
            documents(spark, [(1, make_toxic_text(1))]),
            fit_toxicity_on_examples(spark, examples),
        )
        .first()
        .score
        < 0.5
    )


def reference_compression_savings(
    dictionaries: ZstdDictionaries, text: str
) -> list[int]:
    """Return the bytes saved per window of a plain-word text, encoding each separately and using two fresh compressors."""
    compression_params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=14,
        hash_log=17,
        chain_log=17,
        search_log=4,
    )

    def compressed_size(window: tuple[str, ...], dictionary_bytes: bytes) -> int:
        dictionary = zstandard.ZstdCompressionDict(
            dictionary_bytes + b"\xff" * 16, zstandard.DICT_TYPE_RAWCONTENT
        )
        encoded = toxicity._encode_words(pa.array([" ".join(window)]))[
            0
        ].tobytes() + bytes(32)
        return len(
            zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=compression_params
            ).compress(encoded)
        )

    windows = batched(text.split(), toxicity.WINDOW_WORDS)
    return [
        compressed_size(window, dictionaries.ordinary)
        - compressed_size(window, dictionaries.toxic)
        for window in windows
    ]


def test_savings_and_calibration_match_reference(spark, model):
    examples = [
        (
            make_toxic_text(seed) if seed % 4 == 0 else prose(seed, seed),
            int(seed % 4 == 0),
        )
        for seed in range(20, 70)
    ]
    examples += [(make_toxic_text(1), 0), (prose(2), 1)]
    savings = [
        reference_compression_savings(model.dictionaries, text) for text, _ in examples
    ]
    assert model.dictionaries.savings(pa.array([text for text, _ in examples]))[
        0
    ].tolist() == sum(savings, [])

    examples_df = create_small_df(
        spark,
        [(*example, 0) for example in examples],
        "text string, label int, fold bigint",
    )
    threshold, weights = toxicity._calibrate(examples_df, [model.dictionaries])
    labels = np.array([label for _, label in examples])
    fits_by_threshold = {}
    for candidate in toxicity.THRESHOLDS:
        features = np.array(
            [
                [
                    1,
                    *np.log1p(
                        [
                            sum(saving >= candidate for saving in text_savings),
                            len(text_savings),
                        ]
                    ).round(1),
                ]
                for text_savings in savings
            ]
        )
        fitted_weights = np.array([-1.0, 0, 0])
        for _ in range(20_000):
            probabilities = 1 / (1 + np.exp(-features @ fitted_weights))
            fitted_weights -= 0.01 * (
                features.T @ (probabilities - labels)
                + 0.05 * (fitted_weights - [-1, 0, 0])
            )
        fits_by_threshold[candidate] = (
            round(-np.log(np.where(labels, probabilities, 1 - probabilities)).sum(), 4),
            fitted_weights,
        )
    assert threshold == min(
        fits_by_threshold, key=lambda candidate: fits_by_threshold[candidate][0]
    )
    assert weights == pytest.approx(fits_by_threshold[threshold][1], abs=1e-3)


def test_each_dictionary_learns_its_class_and_affects_scores(spark):
    polite_words = ["kindly", "gracious"]
    model = fit_toxicity_on_examples(
        spark,
        [
            (make_toxic_text(seed, [polite_words, INSULTS][seed % 2]), seed % 2)
            for seed in range(120)
        ],
    )
    texts = pa.array(
        ["zorblat " + prose(1, 7), "kindly zorblat " + prose(1, 6), prose(1, 8)]
    )

    def count_toxic_windows(**overrides: bytes) -> list[int]:
        ablated_model = replace(
            model, dictionaries=replace(model.dictionaries, **overrides)
        )
        return ablated_model.judge(texts).field("n_toxic_windows").to_pylist()

    assert (
        count_toxic_windows(),
        count_toxic_windows(ordinary=b""),
        count_toxic_windows(toxic=b""),
    ) == ([1, 0, 0], [1, 1, 0], [0, 0, 0])
