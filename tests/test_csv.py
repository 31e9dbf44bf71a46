import csv
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from pullcast.errors import InputError
from pullcast.plans import storage
from pullcast.sources.csv_tables import read_csv, write_csv
from pullcast.sources.tables import read_table
from tests.made_up import EDGE_CASE_TEXTS, write_tables

COLUMNS = {
    "project": "string",
    "body": "string",
    "user_login": "string",
    "number": "bigint",
}

edge_case_text = st.text('",\\\r\n \t#a\x00\ufeff\U0001f600', min_size=1, max_size=6)
edge_case_texts = st.lists(edge_case_text, min_size=150, max_size=200)
# Each example runs Spark jobs, so limit the number of examples and disable shrinking.
few_examples = settings(
    max_examples=4,
    phases=[Phase.explicit, Phase.generate],
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def write_csv_rows(path: Path, rows: list, **dialect) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, **dialect).writerows(rows)


@few_examples
@given(texts=edge_case_texts)
@example(texts=[*EDGE_CASE_TEXTS[2:], '"\x00'])
def test_text_round_trips_through_read_csv_and_stdlib_reader(
    spark, tmp_path_factory, texts
):
    path = tmp_path_factory.mktemp("export")
    rows = [("a/b", text, text, number) for number, text in enumerate(texts)]
    write_csv(spark.createDataFrame(rows, list(COLUMNS)), str(path))

    assert (
        read_csv(spark, str(path), COLUMNS, missing=()).orderBy("number").collect()
        == rows
    )
    actual = {}
    for part_file in path.glob("project=a%2Fb/*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            actual.update(
                {
                    int(row["number"]): row["body"]
                    for row in csv.DictReader(file, strict=True)
                }
            )
    assert actual == dict(enumerate(texts))


@few_examples
@given(texts=edge_case_texts)
@example(texts=[*EDGE_CASE_TEXTS[2:], '"\x00'])
def test_reads_lf_and_crlf_files_together(spark, tmp_path_factory, texts):
    path = tmp_path_factory.mktemp("collected")
    rows = [("a/b", text, text, number) for number, text in enumerate(texts)] + [
        ("a/b", None, None, None)
    ]
    csv_rows = [["project", "body", "user/login", "number"], *rows]
    write_csv_rows(path / "crlf.csv", csv_rows, lineterminator="\r\n")
    write_csv_rows(path / "lf.csv", csv_rows, lineterminator="\n")
    write_csv_rows(
        path / "all-quoted.csv", csv_rows, lineterminator="\r\n", quoting=csv.QUOTE_ALL
    )
    actual = read_csv(spark, str(path), COLUMNS, missing=()).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(rows * 3, key=repr)


def test_null_markers_are_configurable_and_never_apply_to_project_column(
    spark, tmp_path
):
    rows = [["project", "login", "contributions"], ["N/A", "N/A", 1], ["", "-", 2]]
    write_csv_rows(tmp_path / "contributors.csv", rows)
    assert storage.scan_csv(spark, str(tmp_path), table="contributors").collect() == [
        ("N/A", None, 1),
        ("", "-", 2),
    ]
    actual = storage.scan_csv(
        spark, str(tmp_path), table="contributors", missing=["-"]
    ).collect()
    assert actual == [("N/A", "N/A", 1), ("", None, 2)]


def test_infers_narrowest_type_for_undeclared_columns(spark, tmp_path):
    header = ["", "project", "login", "contributions", "Avg. Size", "is_bot", "note"]
    rows = [
        [0, "a/b", "ana", "7.0", "1", "True", "1"],
        [1, "a/b", "zoe", "", "NaN", "False", "x"],
    ]
    write_csv_rows(tmp_path / "contributors.csv", [header, *rows])
    df = read_table(spark, str(tmp_path), "contributors")
    assert df.columns[3:] == ["unnamed_0", "avg._size", "is_bot", "note"]
    assert [row[2:] for row in df.collect()] == [
        (7, 0.0, 1.0, True, "1"),
        (None, 1.0, None, False, "x"),
    ]


def test_reads_single_project_file_by_column_name(spark, tmp_path):
    write_csv_rows(
        tmp_path / "contributors.csv", [["\ufeffcontributions", "Login"], [7, "ana"]]
    )
    assert read_table(spark, str(tmp_path), "contributors", "a/b").collect() == [
        ("a/b", "ana", 7)
    ]
    with pytest.raises(InputError, match="lacks the columns: project"):
        read_table(spark, str(tmp_path), "contributors")


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write_csv_rows(
        tmp_path / "contributors.csv/1.csv",
        [["project", "login", "contributions"], ["a/b", "1", 2]],
    )
    write_csv_rows(
        tmp_path / "contributors.csv/2.csv",
        [["project", "contributions", "login"], ["a/b", 3, "4"]],
    )
    with pytest.raises(
        PySparkException, match="contributions must hold bigint values but has: login"
    ):
        read_table(spark, str(tmp_path), "contributors").collect()


def test_export_is_idempotent(spark, odd_folder, tmp_path):
    counts = [
        storage.sink_csv(spark, odd_folder, output=str(tmp_path)).count()
        for _ in range(2)
    ]
    assert counts == [read_table(spark, odd_folder, "pr_details").count()] * 2


def test_skewed_project_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 20)) AS project", "id AS number"
    )
    write_csv(df, str(tmp_path))
    assert len(list(tmp_path.glob("project=hot/*.csv"))) >= 4
    assert read_csv(spark, str(tmp_path), COLUMNS).count() == 3000


@pytest.mark.parametrize(
    "other", ["user/login body number", "body author number", "body number"]
)
def test_rejects_mismatched_header_when_no_numeric_column_is_selected(
    spark, tmp_path, other
):
    write_csv_rows(
        tmp_path / "1.csv",
        [["project", "body", "user/login", "number"], ["a/b", "text", "ana", 1]],
    )
    write_csv_rows(tmp_path / "2.csv", [["project", *other.split()]])
    with pytest.raises(PySparkException, match="same header"):
        read_csv(spark, str(tmp_path), COLUMNS).select("body").collect()


def test_export_clears_projects_that_are_empty_or_missing_from_input(spark, tmp_path):
    def export(projects: str, **options) -> list[str]:
        folder = write_tables(
            tmp_path / projects,
            pr_details=[{"project": name, "number": 1} for name in projects],
        )
        return sorted(
            row.project
            for row in storage.sink_csv(
                spark, folder, output=str(tmp_path), **options
            ).collect()
        )

    assert export("abc") == ["a", "b", "c"]
    assert export("aac", project="b") == []
    stored_df = storage.scan_csv(spark, str(tmp_path), table="pr_details")
    assert sorted(row.project for row in stored_df.collect()) == ["a", "c"]
    assert export("aa") == ["a", "a"]
