import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import count_if

from pullcast.llm import crowds, near_duplicates
from pullcast.llm.arrays import mix64, sizes_to_offsets
from pullcast.llm.components import connected_components
from pullcast.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicates,
    without_near_duplicates,
)
from pullcast.llm.sketches import compute_band_keys, compute_sketches
from pullcast.sources.literals import create_small_df
from tests.llm.texts import (
    documents,
    apply_random_edits,
    sorted_rows,
    make_edge_case_rows,
    prose,
)


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def are_near_duplicates(left: set, right: set) -> bool:
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if groups[i] != groups[j] and are_near_duplicates(
            shingle_sets[i], shingle_sets[j]
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    member_ids = [
        [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        for group in groups
    ]
    min_ids = [min(ids, default=None) for ids in member_ids]
    return [
        (doc_id, len(shingle_set), min_id, doc_id == min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    """Compare pairs of sets whose Jaccard similarity is exactly 0.75."""
    elements = mix64(np.arange(300 * size)).reshape(300, size)
    bands = SimilarityConfig().bands
    sketch_size = SimilarityConfig().bands * SimilarityConfig().band_rows
    full_sketches, subset_sketches = (
        compute_sketches(
            elements[:, :set_size].ravel(),
            sizes_to_offsets([set_size] * 300),
            sketch_size,
        )
        for set_size in (size, size * 3 // 4)
    )
    assert full_sketches.max() < np.iinfo(np.int64).max
    agreement = (full_sketches == subset_sketches).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.01)
    assert agreement.std() < 1.15 * (0.75 * 0.25 / sketch_size) ** 0.5
    assert (
        (
            compute_band_keys(full_sketches, bands)
            == compute_band_keys(subset_sketches, bands)
        )
        .any(axis=1)
        .all()
    )


def test_sketch_is_independent_of_other_sets_in_batch():
    elements = mix64(np.arange(503))
    batch_sketches = compute_sketches(elements, sizes_to_offsets([3, 0, 500]), 64)
    assert (
        batch_sketches[2]
        == compute_sketches(elements[3:][::-1].copy(), sizes_to_offsets([500]), 64)
    ).all()


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(1).sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 600)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    roots = dict(
        connected_components(
            create_small_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert roots == {
        **dict.fromkeys(range(101, 200), 100),
        **dict.fromkeys([*range(301, 600), 999], 300),
        9: 8,
    }


def test_prefix_filter_keeps_all_edges_between_components(spark):
    rng = random.Random(2)
    shingle_sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(120)]
    nodes_df = create_small_df(
        spark, [(node, node % 40) for node in range(120)], "node bigint, group bigint"
    )
    shingles_df = create_small_df(
        spark,
        enumerate(map(sorted, shingle_sets)),
        "node bigint, shingles array<bigint>",
    )
    candidates_df = near_duplicates._find_remaining_pairs(
        near_duplicates._build_prefixes(nodes_df, shingles_df, 75)
    )
    actual = near_duplicates._confirmed(candidates_df, shingles_df, 75).collect()
    expected = {
        (a, b)
        for a, b in combinations(range(120), 2)
        if (a - b) % 40 and are_near_duplicates(shingle_sets[a], shingle_sets[b])
    }
    assert expected and sorted(tuple(sorted(pair)) for pair in actual) == sorted(
        expected
    )


def test_groups_match_brute_force(spark, without_broadcasts):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [
        apply_random_edits(prose(10, 200), seed, rng.randrange(9))
        for seed in range(150)
    ]
    texts += [
        f"{prose(11, 80)} {prose(seed, rng.randrange(3, 40))}"
        for seed in range(1000, 1100)
    ]
    texts += [" ".join(words[start : start + 60]) for start in range(0, 100, 7)]
    texts += [" ".join(words[200 : 200 + size]) for size in (104, 79)] + [
        " ".join(words[226:304])
    ]
    texts += ["TWO words", "É words", "é words", *[prose(12)] * 100]
    rows = make_edge_case_rows() + list(
        zip(rng.sample(range(100, 1000), len(texts)), texts)
    )
    assert sorted_rows(find_near_duplicates(documents(spark, rows))) == sorted_rows(
        brute_force_near_duplicates(rows)
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record how many candidate pairs each search step joins to their full shingle sets."""
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_and_confirm(pairs_df, shingles_df, threshold_percent):
        pair_counts.append(pairs_df.select("node", "other").distinct().count())
        return original_confirmed(pairs_df, shingles_df, threshold_percent)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    return pair_counts


@pytest.mark.parametrize("size", [400, 800])
def test_templated_texts_match_brute_force_with_few_joined_pairs(
    spark, monkeypatch, compared, size
):
    monkeypatch.setattr(crowds, "TILE_TEXTS", 150)
    monkeypatch.setattr(crowds, "_SHINGLES_AT_ONCE", 256)
    rng = random.Random(size)
    template = prose(5, 300).split()
    variants = (
        (f"{word}{rng.randrange(4) * (n % 15 == 7)}" for n, word in enumerate(template))
        for _ in range(size)
    )
    rows = list(enumerate(map(" ".join, variants)))
    expected = brute_force_near_duplicates(rows)
    assert sorted_rows(find_near_duplicates(documents(spark, rows))) == sorted_rows(
        expected
    )
    assert 0.3 * size < sum(is_kept for *_, is_kept in expected) < 0.95 * size
    assert sum(compared) < 40 * size


def test_large_cluster_and_shared_boilerplate_need_few_comparisons(spark, compared):
    texts = [apply_random_edits(prose(1, 200), seed, 2) for seed in range(1500)]
    texts += [f"{prose(2, 60)} {prose(seed, 30)}" for seed in range(10, 1510)]
    assert (
        find_near_duplicates(documents(spark, enumerate(texts)))
        .agg(count_if("kept"))
        .first()[0]
        == 1501
    )
    # Comparing all pairs within the two groups would take 750 comparisons per text.
    assert sum(compared) < 8 * len(texts)


def test_keeps_exactly_one_row_per_group(spark):
    text, other_text = prose(1), prose(2)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (6, apply_random_edits(text, 1, 1)),
        (6, other_text),
        (7, None),
        (7, None),
        (8, ""),
    ]
    docs = documents(spark, rows)
    assert sorted_rows(without_near_duplicates(docs)) == sorted_rows(
        documents(spark, [rows[0], *rows[4:]])
    )
    assert without_near_duplicates(docs.limit(0)).count() == 0
