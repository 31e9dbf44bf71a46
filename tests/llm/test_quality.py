import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from pullcast.llm import array_files, kneser_ney
from pullcast.llm.kneser_ney import FALLBACK_DISCOUNTS, fit_kneser_ney
from pullcast.llm.quality import COUNTS, evaluate_quality, filter_low_quality
from pullcast.llm.vocabulary import fit_vocabulary
from pullcast.llm.words import Words
from pullcast.sources.literals import create_small_df
from tests.llm.texts import (
    FIXED_IDS,
    mask_unknown_words,
    documents,
    sorted_rows,
    make_edge_case_rows,
    prose,
    set_phrases,
)


def zipf_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(60)))


def make_word_salad(seed: int) -> str:
    return " ".join(
        random.Random(seed).choices(
            "of the in a and to it is that was with on".split(), k=150
        )
    )


def reference_kneser_ney_losses(
    texts: list[str], vocabulary_size: int, min_count: int = 1
) -> list[float]:
    """Return each text's log perplexity under a naive interpolated modified Kneser-Ney trigram model."""
    padded = [[None, None, *text.split(), None] for text in texts]
    trigrams = [list(zip(words, words[1:], words[2:])) for words in padded]
    counts = {3: Counter(sum(trigrams, []))}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    discounts = {}
    counts_by_context = defaultdict(list)
    for order, ngram_counts in counts.items():
        n = Counter(ngram_counts.values())
        estimates = [
            (
                c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
                if n[1] * n[c]
                else 0
            )
            for c in (1, 2, 3)
        ]
        is_valid = all(0 < estimate < c for c, estimate in enumerate(estimates, 1))
        discounts[order] = [0, *(estimates if is_valid else FALLBACK_DISCOUNTS)]
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    @cache
    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / vocabulary_size
        order_discounts = discounts[len(ngram)]
        context_counts = counts_by_context[ngram[:-1]]
        count = counts[len(ngram)][ngram]
        discounted_count, *discounted_context_counts = (
            n - order_discounts[min(n, 3)] if n >= min_count else 0
            for n in [count, *context_counts]
        )
        return (
            discounted_count
            + (sum(context_counts) - sum(discounted_context_counts))
            * probability(ngram[1:])
        ) / sum(context_counts)

    return [
        -np.mean(np.log([probability(ngram) for ngram in text_trigrams]))
        for text_trigrams in trigrams
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    texts_by_language = {
        0: [zipf_text(seed) for seed in range(150)],
        7: [zipf_text(seed) for seed in range(200, 300)],
    }
    df = create_small_df(
        spark,
        [
            (text, lang)
            for lang in texts_by_language
            for text in texts_by_language[lang]
        ],
        "text string, language int",
    )
    return texts_by_language, df, fit_vocabulary(df, None, min_count=1)


def test_model_matches_reference_for_each_language(corpus):
    texts_by_language, df, vocabulary = corpus
    model = fit_kneser_ney(df, vocabulary, order=3, min_count=1)
    for language, texts in texts_by_language.items():
        actual = model.log_perplexities(
            Words(pa.array(texts)), np.full(len(texts), language)
        )
        np.testing.assert_allclose(
            actual,
            reference_kneser_ney_losses(
                texts, FIXED_IDS + len(set(" ".join(texts).split()))
            ),
            rtol=1e-5,
        )


def test_model_matches_reference_when_ngrams_span_many_ranges(corpus, monkeypatch):
    texts_by_language, df, vocabulary = corpus
    monkeypatch.setattr(kneser_ney, "RANGE_BYTES", 500)
    model = fit_kneser_ney(df.repartition(3), vocabulary, order=3, min_count=3)
    for language, texts in texts_by_language.items():
        actual = model.log_perplexities(
            Words(pa.array(texts)), np.full(len(texts), language)
        )
        np.testing.assert_allclose(
            actual,
            reference_kneser_ney_losses(
                texts, FIXED_IDS + len(set(" ".join(texts).split())), 3
            ),
        )


def test_sharded_model_keeps_all_frequent_ngrams_and_probabilities_sum_to_one(
    corpus, monkeypatch
):
    texts_by_language, df, vocabulary = corpus
    monkeypatch.setattr(array_files, "FILE_ROWS", 100)
    model = fit_kneser_ney(df, vocabulary, order=3, min_count=2)
    padded = [
        (language, [None, None, *text.split(), None])
        for language in texts_by_language
        for text in texts_by_language[language]
    ]
    counts = Counter(
        (language, *ngram)
        for language, words in padded
        for ngram in zip(words, words[1:], words[2:])
    )
    trigrams = model.levels[-1].ngrams
    assert trigrams.size == sum(count >= 2 for count in counts.values()) > 100
    assert trigrams.size <= 100 * len(trigrams.names)
    (vocabulary_size,) = vocabulary.sizes_of(np.zeros(1))
    for *context, _ in zip(
        *vocabulary.windows(
            Words(pa.array(["w1 w1 w2 Unseen! w3"])), np.zeros(1, int), 3
        )[0]
    ):
        all_continuations = [
            *(np.full(vocabulary_size, word_id) for word_id in context),
            np.arange(vocabulary_size),
        ]
        assert model.probabilities(
            np.zeros(vocabulary_size, int), all_continuations
        ).sum() == pytest.approx(1, abs=1e-5)


def test_perplexity_is_unaffected_by_a_million_frequent_trigrams_in_another_language(
    spark,
):
    def compute_perplexities(rows: list[tuple]) -> dict:
        quality_df = evaluate_quality(documents(spark, rows)).where("lang = 'small'")
        return dict(quality_df.select("doc_id", "perplexity").collect())

    words = list(map(str, range(250)))
    small_rows = [(seed, prose(seed), "small") for seed in range(30)]
    large_rows = [
        (seed, " ".join(random.Random(seed).choices(words, k=10_000) * 3), "large")
        for seed in range(100, 210)
    ]
    assert compute_perplexities(small_rows + large_rows) == pytest.approx(
        compute_perplexities(small_rows)
    )


def test_texts_are_deduplicated_only_within_each_language(spark, tmp_path):
    shared_prefix_rows = [
        (seed, f"{prose(999)} {prose(seed)}", lang)
        for seed in range(20)
        for lang in ("one", "other")
    ]
    near_duplicate_rows = [
        (seed, f"{prose(998)} edit{seed}", "copies") for seed in range(20)
    ]
    documents(spark, (shared_prefix_rows + near_duplicate_rows) * 2).write.parquet(
        f"{tmp_path}/docs"
    )
    quality_df = evaluate_quality(spark.read.parquet(f"{tmp_path}/docs"))
    assert dict(quality_df.select("lang", "band_texts").collect()) == {
        "one": 20,
        "other": 20,
        "copies": 1,
    }


def test_filter_decisions_match_reference_regardless_of_language_count_and_size(spark):
    """Include 300 larger languages whose texts resemble the word salad that must be rejected."""
    texts_by_language = {
        "last": [*map(prose, range(30)), make_word_salad(1)],
        "tiny": [*map(prose, range(50, 59)), make_word_salad(2)],
    }
    rows = [
        (doc_id, text, lang)
        for lang, texts in texts_by_language.items()
        for doc_id, text in enumerate(texts)
    ]
    rows += [(0, make_word_salad(i), f"other{i}") for i in range(300)] * 32
    quality_pdf = (
        evaluate_quality(documents(spark, rows)).toPandas().sort_values("doc_id")
    )
    for lang, texts in texts_by_language.items():
        known_words = {
            word
            for word, count in Counter(" ".join(texts).split()).items()
            if count >= 5
        }
        losses = reference_kneser_ney_losses(
            [" ".join(mask_unknown_words(text, known_words)) for text in texts],
            FIXED_IDS + len(known_words),
            3,
        )
        noise_scale = np.sqrt([1 / (len(text.split()) + 1) + 1 / 400 for text in texts])
        median_loss = np.median(np.round(losses, 3))
        tolerance = np.maximum(
            5
            * 1.4826
            * np.median(np.round(abs(losses - median_loss) / noise_scale, 2))
            * noise_scale,
            0.1,
        )
        actual = quality_pdf[quality_pdf.lang == lang]
        np.testing.assert_allclose(actual.perplexity, np.exp(losses))
        assert (
            actual.kept.tolist()
            == (abs(losses - median_loss) <= tolerance).tolist()
            == [True] * (len(texts) - 1) + [False]
        )
        if len(texts) >= 20:
            np.testing.assert_allclose(
                actual.max_perplexity, np.exp(median_loss + tolerance)
            )


def test_rejects_low_and_high_perplexity_per_language_and_keeps_duplicates(spark):
    def make_menu_text(seed: int) -> str:
        return " | ".join(
            word
            for word in prose(seed, 200).split()
            if len(word) > 5 and word.isalpha()
        )

    rows = [(seed, prose(seed), "en") for seed in range(200)] + [
        (seed, prose(0), "en") for seed in range(200, 400)
    ]
    rows += [(seed, make_menu_text(seed), "menus") for seed in range(400, 440)]
    rows += [
        (900, make_menu_text(1), "en"),
        (901, make_word_salad(1), "en"),
        (902, make_word_salad(1), "with one text"),
    ]
    rejected = {
        row.doc_id: row
        for row in evaluate_quality(documents(spark, rows)).where("NOT kept").collect()
    }
    assert rejected.keys() == {900, 901}
    assert rejected[900].perplexity < rejected[900].min_perplexity
    assert rejected[901].perplexity > rejected[901].max_perplexity


def test_words_of_any_frequency_rank_are_modelled_and_affect_filtering(spark):
    texts = [*map(set_phrases, range(150)), set_phrases(150, jumbled=True)]
    actual = (
        evaluate_quality(documents(spark, list(enumerate(texts))))
        .toPandas()
        .sort_values("doc_id")
    )
    assert actual.kept.tolist() == [True] * 150 + [False]
    known_words = {
        word for word, count in Counter(" ".join(texts).split()).items() if count >= 5
    }
    losses = reference_kneser_ney_losses(
        [" ".join(mask_unknown_words(text, known_words)) for text in texts],
        FIXED_IDS + len(known_words),
        3,
    )
    assert len(known_words) > 1000
    np.testing.assert_allclose(actual.word_perplexity, np.exp(losses))


def test_counts_for_hand_computed_and_edge_case_texts(spark):
    filler = " ".join(map(str, range(10, 50)))
    cases = {
        60: ("é# a|b\n \n \nx\nx\nx \nx", (6, 9, 2, 2, 0, True)),
        61: ("a a a a a a b c d e", (10, 10, 0, 0, 6, True)),
        62: (f"a b c d e {filler} a b c d e", (50, 90, 0, 0, 10, False)),
        63: (f"a b c d e {filler[3:]} a b c d e", (49, 88, 0, 0, 10, True)),
        64: (None, (0, 0, 0, 0, 0, True)),
    }
    rows = make_edge_case_rows() + [
        (doc_id, text) for doc_id, (text, _) in cases.items()
    ]
    actual = (
        evaluate_quality(documents(spark, rows))
        .select("doc_id", *COUNTS, "base_failed", "kept")
        .collect()
    )
    assert sorted_rows(row[:1] for row in actual) == sorted_rows(
        row[:1] for row in rows
    )
    assert {row.doc_id: row[1:-1] for row in actual if row.doc_id in cases} == {
        doc_id: cases[doc_id][1] for doc_id in cases
    }
    assert not any(row.kept for row in actual if row.base_failed)
    assert all(row.kept for row in actual if row.doc_id in (12, 50, 51))


@pytest.mark.parametrize(
    "rows",
    [[], [(None, prose(1)), (2, prose(2)), (2, prose(2)), (2, "short"), (None, None)]],
)
def test_filter_applies_per_row_not_per_doc_id(spark, rows):
    docs = documents(spark, rows)
    assert sorted_rows(filter_low_quality(docs)) == sorted_rows(docs.collect()[:3])
