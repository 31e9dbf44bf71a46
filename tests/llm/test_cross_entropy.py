import math
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import expr, lit

from pullcast.llm import cross_entropy
from pullcast.llm.cross_entropy import cross_entropy_difference
from tests.llm.texts import (
    FIXED_IDS,
    mask_unknown_words,
    documents,
    sorted_rows,
    make_edge_case_rows,
    prose,
)

IS_TARGET = "lang = 'target'"


def leave_one_out_losses(
    doc_bigrams: list[list[tuple]],
    train_mask: list[bool],
    vocab_size: int,
    strength: float,
) -> list[float]:
    corpus_counts = Counter(
        bigram
        for bigrams, is_train in zip(doc_bigrams, train_mask)
        if is_train
        for bigram in bigrams
    )
    word_counts = Counter(word for _, word in corpus_counts.elements())
    total = word_counts.total() + vocab_size
    prior = {
        word: strength * (word_counts[word] + 1) / total
        for bigrams in doc_bigrams
        for _, word in bigrams
    }
    losses = []
    for bigrams, is_train in zip(doc_bigrams, train_mask):
        bigram_counts = corpus_counts - Counter(bigrams if is_train else ())
        context_counts = Counter(context for context, _ in bigram_counts.elements())
        probs = [
            (bigram_counts[bigram] + prior[bigram[1]])
            / (context_counts[bigram[0]] + strength)
            for bigram in bigrams
        ]
        losses.append(-sum(map(math.log, probs)) / len(bigrams))
    return losses


@pytest.mark.parametrize(
    "range_tokens, block_size", [(10**6, 2**22), (40, 2**22), (900, 2000)]
)
def test_losses_match_brute_force_regardless_of_partitioning(
    spark, monkeypatch, range_tokens, block_size
):
    monkeypatch.setattr(cross_entropy, "RANGE_TOKENS", range_tokens)
    monkeypatch.setattr(cross_entropy, "COUNTING_BLOCK_SIZE", block_size)
    rows = [
        (doc_id, text and text[:3000], None) for doc_id, text in make_edge_case_rows()
    ]
    rows += [
        (seed, prose(seed % 25), "target" if seed % 3 else "other")
        for seed in range(100, 140)
    ]
    docs = documents(spark, rows)
    word_counts = Counter(
        word for _, text, lang in rows if lang == "target" for word in text.split()
    )
    vocab = {word for word, count in word_counts.items() if count >= 2}
    doc_bigrams = [
        list(pairwise([None, *mask_unknown_words(text, vocab), None]))
        for _, text, _ in rows
    ]
    target = leave_one_out_losses(
        doc_bigrams, [row[2] == "target" for row in rows], FIXED_IDS + len(vocab), 20
    )
    background = leave_one_out_losses(
        doc_bigrams, [True] * len(rows), FIXED_IDS + len(vocab), 20
    )

    actual = cross_entropy_difference(docs, expr(IS_TARGET), min_count=2, strength=20.0)
    expected = [
        (row[0], len(bigrams), t, b, t - b)
        for row, bigrams, t, b in zip(rows, doc_bigrams, target, background)
    ]
    assert sorted_rows(actual) == [
        pytest.approx(row, abs=1e-9) for row in sorted_rows(expected)
    ]


def test_large_vocabulary_distinguishes_rare_words_from_unknown_words_of_same_shape(
    spark, without_broadcasts
):
    sizes = {"c": 31_000, "r": 50, "u": 50}
    common, rare, unknown = (
        " ".join(f"{letter}{10_000 + n}" for n in range(size))
        for letter, size in sizes.items()
    )
    rows = (
        [(0, common, "target")] * 6
        + [(0, rare, "target")] * 5
        + [(1, rare, None), (2, unknown, None)]
    )
    scores = cross_entropy_difference(documents(spark, rows), expr(IS_TARGET))
    losses = dict(scores.select("doc_id", "target_loss").collect())
    assert losses[1] + 3 < losses[2]


def test_unlabelled_text_similar_to_target_scores_lowest(spark, without_broadcasts):
    rows = [(seed, prose(seed), "target" if seed < 60 else None) for seed in range(80)]
    rows += [
        (seed, " ".join(reversed(prose(seed, 3000).split())))
        for seed in range(100, 120)
    ]
    scores = (
        cross_entropy_difference(documents(spark, rows), expr(IS_TARGET))
        .orderBy("score")
        .collect()
    )
    assert {row.doc_id for row in scores[:80]} == set(range(80))


def test_handles_empty_corpus_or_target_and_does_not_truncate_long_text(spark):
    assert cross_entropy_difference(documents(spark, []), lit(True)).count() == 0
    result = cross_entropy_difference(
        documents(spark, [(1, prose(1, 400_000))]), lit(False)
    ).first()
    assert result.n_tokens == 400_001 and math.isfinite(result.score)
