import random
from collections import defaultdict

import pytest

from pullcast.errors import OptionError
from pullcast.llm import jobs, jobs_sql
from pullcast.llm.line_dedup import LineDedupRule, remove_common_lines
from tests.comparing import assert_same_rows
from tests.llm.test_jobs import run_sql
from tests.llm.texts import documents, sorted_rows, make_edge_case_rows

FOOTER = "All rights are reserved."


def brute_force_line_dedup(
    rows: list[tuple], rule: LineDedupRule = LineDedupRule()
) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    max_doc_id_by_line = {
        key: max(ids - {None})
        for key, ids in doc_ids_by_line.items()
        if len(key) >= rule.min_chars and len(ids) >= rule.min_documents
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        dropped_indices = [
            i
            for i, line in enumerate(lines)
            if max_doc_id_by_line.get(normalize_line(line), doc_id) != doc_id
        ]
        deduped_text = "\n".join(
            line
            for line in lines
            if max_doc_id_by_line.get(normalize_line(line), doc_id) == doc_id
        )
        results.append(
            (doc_id, deduped_text, len(lines), len(dropped_indices), dropped_indices)
        )
    return sorted_rows(results)


def test_keeps_common_line_only_in_document_with_max_id(spark):
    rows = [
        (1, f"one\n{FOOTER}\n"),
        (2, f"\t {FOOTER.upper()}\r"),
        (3, f"{FOOTER}\nthree\n{FOOTER}"),
        (4, None),
    ]
    assert sorted_rows(remove_common_lines(documents(spark, rows))) == [
        (1, "one\n", 3, 1, [1]),
        (2, "", 1, 1, [0]),
        (3, rows[2][1], 3, 0, []),
        (4, "", 1, 0, []),
    ]


def test_measures_length_in_code_points_and_counts_lines_once_per_document(spark):
    texts = ["é" * 19 + "  ", "ü" * 20, FOOTER + "\xa0"]
    rows = [
        (1, "\n".join([*texts, FOOTER, FOOTER, "É" * 20])),
        (2, "\n".join([*texts[:2], FOOTER, "É" * 20])),
    ]
    rows += [rows[1], (3, "\n".join([*texts, "é" * 20]))]
    actual = remove_common_lines(documents(spark, rows)).select(
        "doc_id", "dropped_lines"
    )
    assert sorted_rows(actual) == [(1, [1]), (2, [1]), (2, [1]), (3, [])]


@pytest.mark.parametrize("rule", [LineDedupRule(), LineDedupRule(2, 0)])
@pytest.mark.parametrize("is_large", [False, True])
def test_edge_case_rows_match_brute_force(spark, request, rule, is_large):
    if is_large:
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(1)
    lines = [
        f"{rng.choice(['', ' ', chr(11)])}{rng.choice('LlÄä')}ine number {n % 90:8}"
        for n in range(400)
    ]
    ids = [None, None, 51, *range(100, 400)]
    rows = [
        *make_edge_case_rows(),
        *((doc_id, "\n".join([*rng.sample(lines, 3), FOOTER])) for doc_id in ids),
    ]
    rows.append((-1, f"{FOOTER}\nshort\n" * 50_000))
    assert sorted_rows(
        remove_common_lines(documents(spark, rows), rule)
    ) == brute_force_line_dedup(rows, rule)


def test_handles_empty_input_and_rejects_invalid_min_documents(spark):
    assert remove_common_lines(documents(spark, [])).collect() == []
    with pytest.raises(OptionError):
        LineDedupRule(min_documents=1)


def test_job_matches_reference_sql(spark, medium_folder):
    actual = jobs.line_dedup(spark, medium_folder).toArrow()
    assert_same_rows(actual, run_sql(medium_folder, jobs_sql.LINE_DEDUP))
    assert actual["n_dropped"].to_numpy().any()
