"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import random
import re
from collections import Counter, defaultdict
from functools import partial
from itertools import product

import pytest

from pullcast.llm.decontamination import (
    NUMBER_WORDS,
    OTHER_UNITS,
    UNIT_NAMES,
    MatchRules,
    find_benchmark_items,
    flag_contaminated,
    find_unsearchable_items,
    filter_contaminated,
)
from pullcast.sources.literals import create_small_df
from tests.llm.texts import (
    documents,
    sorted_rows,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)

QUESTION_TEMPLATE = "{} walks {} {} to school and {} walks {} {} more than that. How far do {} and {} walk together?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Mira", 3, "miles", "Joel", 2, "miles", "Mira", "Joel"
)
REPETITIVE_ITEM = "Ann has got 3 red apples. Bob has got 5 red apples. Cy has got 7 red apples. Di has got 9 red apples."
NUMERIC_ITEM = "12 7 19 44 3 81 5 62 30 18 27 9"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, REPETITIVE_ITEM),
    (3, NUMERIC_ITEM),
    (4, "what colour is the quiet moon"),
    (5, prose(77, 60)),
    (6, "of the"),
    (7, None),
    (8, "Who first climbed Torvane?"),
    (None, prose(78, 20)),
]
# Case name -> (passage, expected match). The match is (item_id, reparameterised), or None for a clean passage.
CASES = {
    "verbatim": (ORIGINAL_QUESTION, (1, False)),
    "lower case": (ORIGINAL_QUESTION.lower(), (1, False)),
    "decorated": (ORIGINAL_QUESTION.upper().replace(" ", "!!\n"), (1, False)),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Zoë", "1,200.5", "km", "Sam", "seven", "km", "Zoë", "Sam"
        ),
        (1, True),
    ),
    "inconsistent values": (
        QUESTION_TEMPLATE.format("Ida", 4, "km", "Sam", 9, "hours", "Lou", "Kit"),
        None,
    ),
    "collapsed values": (
        QUESTION_TEMPLATE.format("Ida", 4, "km", "Ida", 4, "km", "Ida", "Ida"),
        None,
    ),
    "twice": (
        ORIGINAL_QUESTION
        + " "
        + QUESTION_TEMPLATE.format("Al", 8, "feet", "Bo", 6, "feet", "Al", "Bo"),
        (1, True),
    ),
    "an inserted word": (
        ORIGINAL_QUESTION.replace("more than", "more, perhaps, than"),
        (1, False),
    ),
    "a repetitive item": (REPETITIVE_ITEM, (2, False)),
    "the same figures": (NUMERIC_ITEM, (3, False)),
    "other figures": (" ".join(map(str, range(100, 130))), None),
    "a short item": ("what colour is the quiet moon?", (4, False)),
    "a four-word item": ("who first climbed torvane", (8, False)),
    "a four-word item with another name": ("Who first climbed Belmark?", None),
    "a long excerpt": (" ".join(prose(77, 60).split()[10:35]), (5, False)),
    "a shared phrase": (" ".join(prose(77, 60).split()[10:20]), None),
    "an item without an id": (prose(78, 20), (None, False)),
    "at the end of a long text": (prose(5, 100_000) + " " + NUMERIC_ITEM, (3, False)),
}


@pytest.fixture
def items(spark):
    return with_clashing_columns(
        create_small_df(spark, BENCHMARK_ITEMS, "item_id bigint, text string")
    )


@pytest.mark.parametrize("plan", ["broadcast", "shuffled", "every window common"])
def test_flags_copies_only_when_substitutions_are_consistent(
    spark, items, request, plan
):
    if plan == "shuffled":
        request.getfixturevalue("without_broadcasts")
    docs = documents(
        spark,
        [(n, f"{prose(n)} zz {text} zz") for n, (text, _) in enumerate(CASES.values())],
    )
    rules = (
        MatchRules(rare_templates=0) if plan == "every window common" else MatchRules()
    )
    results = flag_contaminated(docs, items, rules).orderBy("doc_id").collect()
    outcomes = [
        (row.item_id, row.reparameterised) if row.contaminated else None
        for row in results
    ]
    assert dict(zip(CASES, outcomes)) == {
        name: outcome for name, (_, outcome) in CASES.items()
    }


def brute_force_coverage(text: str, item: str, has_names: bool) -> float:
    """Return the fraction of item tokens in consistent matches by comparing all 8-grams. Requires 8+ item tokens."""
    units = {*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *OTHER_UNITS}

    def get_placeholder(token: str, mask_names: bool) -> str | None:
        if token.isdigit() or token.lower() in NUMBER_WORDS:
            return "<number>"
        return (
            "<unit>"
            if token.lower() in units
            else "<name>" if mask_names and token.istitle() else None
        )

    def build_windows(words: list[str], mask_names: bool) -> list[list[str]]:
        ngrams = [words[start : start + 8] for start in range(len(words) - 7)]
        maskable = [
            sum(not get_placeholder(word, mask_names) for word in ngram) >= 3
            for ngram in ngrams
        ]
        return [
            [
                can_mask and get_placeholder(word, mask_names) or word.lower()
                for word in ngram
            ]
            for ngram, can_mask in zip(ngrams, maskable)
        ]

    doc_words = re.findall(r"\w+", text)
    item_words = re.findall(r"\w+", item)
    positions_by_offset = defaultdict(set)
    pairs = product(
        enumerate(build_windows(doc_words, True)),
        enumerate(build_windows(item_words, has_names)),
    )
    for (doc_start, doc_window), (item_start, item_window) in pairs:
        if doc_window == item_window:
            positions_by_offset[doc_start - item_start].update(
                range(item_start, item_start + 8)
            )
    covered = set()
    for offset, positions in positions_by_offset.items():
        substitutions = {
            (item_words[pos].lower(), doc_words[pos + offset].lower())
            for pos in positions
            if get_placeholder(item_words[pos], has_names)
        }
        if all(
            len(set(side)) >= 0.8 * len(substitutions) for side in zip(*substitutions)
        ):
            covered |= positions
    return (
        len(covered) / len(item_words)
        if len(covered) >= min(0.6 * len(item_words), 20)
        else 0
    )


def test_random_variants_match_brute_force_and_ties_pick_highest_item_id(spark):
    rng = random.Random(4)

    def make_question() -> str:
        name, number, unit = (
            partial(rng.choice, values)
            for values in (["Al", "Bo"], [2, "ten"], ["km", "feet"])
        )
        return QUESTION_TEMPLATE.format(
            name(), number(), unit(), name(), number(), unit(), name(), name()
        )

    items = [make_question() for _ in range(6)] * 2
    texts = [
        " ".join(word for word in make_question().split() if rng.random() > 0.04)
        for _ in range(120)
    ]
    docs = documents(spark, enumerate(texts))
    actual = flag_contaminated(
        docs, create_small_df(spark, enumerate(items), "item_id bigint, text string")
    )
    expected = []
    for doc_id, text in enumerate(texts):
        coverages = [
            max(
                brute_force_coverage(text, item, has_names)
                for has_names in (True, False)
            )
            for item in items
        ]
        matches = [
            (coverage, item_id)
            for item_id, coverage in enumerate(coverages)
            if coverage
        ]
        expected.append((doc_id, len(matches), *max(matches, default=(None, None))))
    assert (
        sorted(actual.select("doc_id", "n_items", "coverage", "item_id").collect())
        == expected
    )
    assert 10 < sum(row[1] > 0 for row in expected) < 110


def test_reports_items_too_short_to_search(items):
    assert sorted(find_unsearchable_items(items).collect()) == [
        (6, "of the", 2),
        (7, None, 0),
    ]


def test_ngrams_shared_by_many_items_do_not_change_matches_or_flags(spark):
    long_prefix = prose(80, 24)
    short_prefix = prose(81, 12)
    math_template = "a crate holds {} pears and a basket holds {} plums so how many pears are left if {} of them are eaten"
    texts = [
        *(f"{long_prefix} {prose(n, 30)}" for n in range(100, 140)),
        *(f"{short_prefix} {prose(n, 18)}" for n in range(140, 180)),
        *(math_template.format(n, n + 100, n + 200) for n in range(40)),
        math_template.format(5, 6, 5),
    ]
    benchmark = create_small_df(
        spark, [*enumerate(texts), (None, texts[3])], "item_id bigint, text string"
    )
    passages = [
        long_prefix,
        short_prefix,
        texts[3],
        " ".join(texts[45].split()[:19]),
        math_template.format(1, 2, 3),
        math_template.format(8, 9, 8),
        math_template.format(7, 7, 7),
        texts[84],
    ]
    docs = documents(
        spark,
        [(n or None, f"{prose(n)} zz {text} zz") for n, text in enumerate(passages)],
    )

    def collect_matches(rules: MatchRules) -> set[tuple]:
        return set(
            map(
                tuple,
                find_benchmark_items(docs, benchmark, rules).drop("digest").collect(),
            )
        )

    def max_coverage_by_doc(matches: set[tuple]) -> dict:
        return {
            doc_id: coverage
            for doc_id, _, coverage, *_ in sorted(matches, key=lambda match: match[2])
        }

    actual = collect_matches(MatchRules())
    all_pairs = collect_matches(MatchRules(rare_templates=1000))
    assert actual == all_pairs and len(all_pairs) > 120
    assert max_coverage_by_doc(actual) == {
        None: 24 / 54,
        2: 1,
        3: 19 / 30,
        4: 1,
        5: 1,
        7: 1,
    }
    assert {(2, 3), (2, None), (3, 45), (5, 120)} <= {match[:2] for match in actual}
    assert (7, 84, 1, 1, False) in actual
    counts = (
        flag_contaminated(docs, benchmark)
        .where("contaminated")
        .select("doc_id", "n_items")
    )
    assert dict(counts.collect()) == Counter(match[0] for match in all_pairs)
    assert {row.doc_id for row in filter_contaminated(docs, benchmark).collect()} == {
        1,
        6,
    }


def test_keeps_edge_case_rows_and_drops_only_contaminated_rows(spark, items):
    clean_rows = make_edge_case_rows()
    docs = documents(
        spark,
        [
            *clean_rows,
            (None, ORIGINAL_QUESTION),
            (51, ORIGINAL_QUESTION),
            (51, ORIGINAL_QUESTION),
        ],
    )
    assert sorted_rows(filter_contaminated(docs, items)) == sorted_rows(
        documents(spark, clean_rows)
    )
    counts = flag_contaminated(docs, items).groupBy("n_items").count()
    assert dict(counts.collect()) == {0: len(clean_rows), 1: 3}


def test_handles_empty_documents_or_benchmark(spark, items):
    docs = documents(spark, [(1, ORIGINAL_QUESTION)])
    assert flag_contaminated(docs.limit(0), items).count() == 0
    assert flag_contaminated(docs, items.limit(0)).select("contaminated").collect() == [
        (False,)
    ]


def test_plan_has_no_python_udfs_or_cross_joins_and_tokenizes_once(
    spark, items, small_folder
):
    matches = find_benchmark_items(
        spark.read.parquet(f"{small_folder}/documents.parquet"), items
    )
    plan = matches._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    assert plan.count("regexp_extract_all") == 1
