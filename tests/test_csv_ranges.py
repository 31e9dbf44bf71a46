"""Tests that reading a large CSV file in parallel byte ranges returns the same rows as a single-task read."""

import csv
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from pullcast.sources import csv_ranges
from pullcast.sources.csv_tables import read_csv
from tests.made_up import EDGE_CASE_TEXTS
from tests.test_csv import COLUMNS, write_csv_rows

HEADER = ["project", "body", "user/login", "number"]


@pytest.fixture(autouse=True)
def small_ranges(configure) -> None:
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )


def make_edge_case_rows(seed: int, num_rows: int = 1200) -> list[tuple]:
    rng = random.Random(seed)
    texts = (
        "".join(rng.choices('"",,\\\r\n\n \t#a\x00\U0001f600', k=rng.randint(1, 9)))
        for _ in range(num_rows)
    )
    return [("a/b", text, text[::-1], number) for number, text in enumerate(texts)]


def collect_rows_and_task_count(df: DataFrame) -> tuple[list[tuple], int]:
    rows = df.select("*", spark_partition_id()).collect()
    return sorted((row[:-1] for row in rows), key=repr), len({row[-1] for row in rows})


@pytest.mark.parametrize(
    "dialect", [{"lineterminator": "\n"}, {}, {"quoting": csv.QUOTE_ALL}]
)
def test_large_file_is_split_across_tasks(spark, tmp_path, dialect):
    rows = make_edge_case_rows(len(dialect))
    rows[600:600] = [
        ("a/b", text, None, -1)
        for text in [*EDGE_CASE_TEXTS[2:], "a field of many ranges\r\n" * 900]
    ]
    write_csv_rows(tmp_path / "large.csv", [HEADER, *rows], **dialect)
    actual, task_count = collect_rows_and_task_count(
        read_csv(spark, f"{tmp_path}/large.csv", COLUMNS, missing=())
    )
    assert actual == sorted(rows, key=repr) and task_count >= 6


def test_reads_large_and_small_files_across_project_partitions(spark, tmp_path):
    rows_by_project = {
        "007": make_edge_case_rows(1),
        "b": make_edge_case_rows(2),
        "c": make_edge_case_rows(3, 5),
    }
    for project, rows in rows_by_project.items():
        write_csv_rows(
            tmp_path / f"project={project}/rows.csv",
            [row[1:] for row in [HEADER, *rows]],
        )
    actual, _ = collect_rows_and_task_count(
        read_csv(spark, str(tmp_path), COLUMNS, missing=())
    )
    assert actual == sorted(
        (
            (project, *row[1:])
            for project, rows in rows_by_project.items()
            for row in rows
        ),
        key=repr,
    )


def test_byte_ranges_are_stable_when_session_config_changes_between_passes(
    spark, tmp_path, configure
):
    write_csv_rows(tmp_path / "large.csv", [HEADER, *make_edge_case_rows(4)])
    df = read_csv(spark, str(tmp_path), COLUMNS, missing=())
    configure({"spark.sql.files.maxPartitionBytes": "3k"})
    assert collect_rows_and_task_count(df)[0] == sorted(
        make_edge_case_rows(4), key=repr
    )


@pytest.mark.parametrize(
    "odd_texts", [['5" disk'], ['5" disk', '3" disk'], [f"a{chr(0xFFFF)}b"]]
)
def test_unsplittable_file_falls_back_to_single_task(spark, tmp_path, odd_texts):
    rows = [
        ("a/b", text, "ana", number)
        for odd_text in odd_texts
        for number, text in enumerate([odd_text, *["plain"] * 500])
    ]
    (tmp_path / "large.csv").write_text(
        "".join(",".join(map(str, row)) + "\n" for row in [HEADER, *rows])
    )
    assert collect_rows_and_task_count(read_csv(spark, str(tmp_path), COLUMNS)) == (
        sorted(rows, key=repr),
        1,
    )


def test_record_exceeding_max_end_bytes_falls_back_to_single_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_ranges, "MAX_END_BYTES", 1000)
    rows = [("a/b", "line\n" * 3000, "ana", 1)]
    write_csv_rows(tmp_path / "large.csv", [HEADER, *rows])
    assert collect_rows_and_task_count(read_csv(spark, str(tmp_path), COLUMNS)) == (
        rows,
        1,
    )


def test_rejects_large_file_with_mismatched_header(spark, tmp_path):
    write_csv_rows(tmp_path / "1.csv", [HEADER, *make_edge_case_rows(5)])
    write_csv_rows(
        tmp_path / "2.csv", [row[::-1] for row in [HEADER, *make_edge_case_rows(6)]]
    )
    with pytest.raises(PySparkException, match="same header"):
        read_csv(spark, str(tmp_path), COLUMNS).collect()
