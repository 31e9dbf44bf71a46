"""Tests for pagination and the resumable ingestion job. All API responses are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from pullcast.errors import InputError
from pullcast.operators import collection
from pullcast.plans import collect, collect_sql, features, storage
from pullcast.plans.stored_crawl import CRAWL_TABLE_SORT_KEYS
from pullcast.sources.csv_tables import write_csv
from pullcast.sources.reports import read_reports
from pullcast.sources.schemas import TABLE_SCHEMAS
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import (
    make_archive,
    make_numbered_records,
    make_response,
    write_tables,
)


def list_part_files(output: Path, table: str) -> set[Path]:
    return set(output.glob(f"{table}.*/project=*/part-*"))


def row_counts(counts_df) -> dict[str, int]:
    return {
        row.table_name: row.row_count
        for row in counts_df.filter("project = 'big/core'").collect()
    }


@pytest.fixture
def crawl(tmp_path) -> str:
    responses = [
        make_response(
            "pulls",
            make_numbered_records(1, 2, state="open")
            + make_numbered_records(3, 2, state="closed"),
        ),
        make_response(
            "contributors", [{"login": login, "contributions": 1} for login in "abc"]
        ),
        *(
            make_response("pull", {"additions": number}, number)
            for number in (1, 2, 3, 4, 99)
        ),
        *(
            make_response("files", [{"patch": "two\r\nlines\r"}], number)
            for number in (1, 3, 99)
        ),
        make_response("reviews", [{"id": 1}], 1),
        make_response("reviews", '[{"id": 2', 3),
        make_response("pull", "{}", 4, status=404),
    ]
    return write_tables(tmp_path / "archive", api_responses=make_archive(responses))


def test_pagination_stops_at_first_short_failed_or_unreadable_page(spark, tmp_path):
    full_page = make_numbered_records(0, 100)
    short_page = make_numbered_records(0, 3)
    pages_by_pr = {
        1: [
            (1, full_page, 200),
            (2, full_page, 200),
            (3, short_page, 200),
            (4, short_page, 200),
        ],
        2: [(1, full_page, 200), (2, full_page, 500), (3, full_page, 200)],
        3: [(1, full_page, 200), (5, full_page, 200)],
        4: [(1, short_page, 200), (1, "[{", 200)],
        5: [(1, None, 503), (1, [], 200)],
    }
    responses = make_archive(
        make_response("files", body, number, page=page, status=status)
        for number, pages in pages_by_pr.items()
        for page, body, status in pages
    )
    folder = write_tables(tmp_path, api_responses=responses * 2)
    assert {
        row[2]: row[3:] for row in collect.crawl_listing_audit(spark, folder).collect()
    } == {
        1: ("complete", 3, 203, 1, 0),
        2: ("failed", 2, 100, 1, 0),
        3: ("unfinished", None, 200, 0, 0),
        4: ("unreadable", 1, 0, 0, 1),
        5: ("complete", 1, 0, 0, 1),
    }
    ranks = (
        collect.explode_pages(spark, folder).select("pr_number", "item_rank").collect()
    )
    assert sorted(ranks) == [
        (pr, rank + 1)
        for pr, item_count in ((1, 203), (2, 100), (3, 200))
        for rank in range(item_count)
    ]


def test_ingested_tables_match_reference_sql(spark, folder, tmp_path):
    collect.ingest_crawl_archive(spark, folder, output=str(tmp_path))
    for table in CRAWL_TABLE_SORT_KEYS:
        stored_df = storage.scan_csv(spark, str(tmp_path), table=table, missing=())
        select_exprs = [
            f"nullif({name}, '') AS {name}" if dtype == "string" else name
            for name, dtype in stored_df.dtypes
        ]
        query = getattr(collect_sql, f"INGEST_{table.upper()}")
        assert_same_rows(
            stored_df,
            run_sql(folder, f"SELECT {', '.join(select_exprs)} FROM ({query})"),
        )


def test_changed_options_overwrite_tables_even_when_result_is_empty(
    spark, crawl, tmp_path
):
    output = str(tmp_path / "out")
    unfiltered_counts = row_counts(
        collect.ingest_crawl_archive(spark, crawl, output=output)
    )
    assert unfiltered_counts == {
        "pr_list": 4,
        "pr_details": 3,
        "pr_files": 2,
        "pr_reviews": 1,
        "contributors": 3,
    }
    reports = {
        name: df.select("pr_number", "reason").collect()
        for name, df in read_reports(spark, output).items()
    }
    assert reports == {
        "rejected_details": [(4, "failed")],
        "rejected_pages": [(3, "unreadable")],
    }

    filtered_counts_df = collect.ingest_crawl_archive(
        spark, crawl, output=output, state="closed", max_prs=1, max_contributors=2
    )
    assert row_counts(filtered_counts_df) == {
        "pr_list": 1,
        "pr_details": 1,
        "pr_files": 1,
        "pr_reviews": 0,
        "contributors": 2,
    }


def test_interrupted_run_resumes_without_rewriting_completed_tables(
    spark, crawl, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    output = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(collection, "pr_reviews", raise_interrupted)
        collect.ingest_crawl_archive(spark, crawl, output=str(output))
    files_before = {
        table: list_part_files(output, table) for table in CRAWL_TABLE_SORT_KEYS
    }

    assert (
        row_counts(collect.ingest_crawl_archive(spark, crawl, output=str(output)))[
            "pr_reviews"
        ]
        == 1
    )
    assert [
        table
        for table in CRAWL_TABLE_SORT_KEYS
        if list_part_files(output, table) != files_before[table]
    ] == ["pr_reviews"]


def test_no_tables_are_written_when_pr_list_write_fails(
    spark, crawl, tmp_path, monkeypatch
):
    def fail_on_pr_list_write(df, path):
        if path.endswith("pr_list.csv"):
            raise InterruptedError
        write_csv(df, path)

    output = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("pullcast.plans.stored_crawl.write_csv", fail_on_pr_list_write)
        collect.ingest_crawl_archive(spark, crawl, output=str(output))
    assert not list(output.glob("*.csv"))
    assert all(
        row_counts(
            collect.ingest_crawl_archive(spark, crawl, output=str(output))
        ).values()
    )


def test_skipped_tables_are_preserved_and_others_use_stored_pr_list(
    spark, crawl, tmp_path
):
    output = str(tmp_path / "out")
    with pytest.raises(InputError):
        collect.ingest_crawl_archive(spark, crawl, output=output, skip=["pr_list"])
    first_run_df = collect.ingest_crawl_archive(
        spark, crawl, output=output, state="open", skip=list(CRAWL_TABLE_SORT_KEYS)[1:]
    )
    assert row_counts(first_run_df) == {
        **dict.fromkeys(CRAWL_TABLE_SORT_KEYS, 0),
        "pr_list": 2,
    }
    second_run_df = collect.ingest_crawl_archive(
        spark, crawl, output=output, skip=["pr_list"]
    )
    assert row_counts(second_run_df) == {
        "pr_list": 2,
        "pr_details": 2,
        "pr_files": 1,
        "pr_reviews": 1,
        "contributors": 3,
    }


def test_changed_archive_is_reingested_and_other_projects_are_preserved(
    spark, crawl, tmp_path
):
    options = {"output": str(tmp_path / "out"), "skip": list(CRAWL_TABLE_SORT_KEYS)[1:]}
    collect.ingest_crawl_archive(spark, crawl, **options)
    write_tables(
        Path(crawl),
        api_responses=make_archive(
            [make_response("pulls", make_numbered_records(1, 7), project="new/one")]
        ),
    )
    collect.ingest_crawl_archive(spark, crawl, **options)
    counts_df = storage.scan_csv(spark, options["output"]).groupBy("project").count()
    assert dict(counts_df.collect()) == {"big/core": 4, "new/one": 7}


def test_repeated_feature_refresh_rewrites_only_recrawled_partitions(
    spark, odd_folder, tmp_path
):
    expected = features.replace_project_features(
        spark, odd_folder, output=str(tmp_path)
    ).toArrow()
    files_before = list_part_files(tmp_path, "pr_extracted_features")
    assert_same_rows(
        features.replace_project_features(spark, odd_folder, output=str(tmp_path)),
        expected,
    )
    unchanged_partitions = {
        path.parent.name
        for path in files_before & list_part_files(tmp_path, "pr_extracted_features")
    }
    assert (
        "project=007%2F1" in unchanged_partitions
        and "project=big%2Fcore" not in unchanged_partitions
    )


def test_writes_all_tables_with_headers_for_every_project(spark, odd_folder, tmp_path):
    counts_df = collect.ingest_crawl_archive(spark, odd_folder, output=str(tmp_path))
    project_count = counts_df.select("project").distinct().count()
    for table in CRAWL_TABLE_SORT_KEYS:
        part_files = list_part_files(tmp_path, table)
        assert len({path.parent for path in part_files}) == project_count
        assert {path.read_bytes().split(b"\n")[0].decode() for path in part_files} == {
            ",".join(list(TABLE_SCHEMAS[table])[1:])
        }


def test_failed_rebuild_preserves_existing_rows(spark, crawl, tmp_path, monkeypatch):
    output = str(tmp_path / "out")
    original_pr_reviews = collection.pr_reviews
    collect.ingest_crawl_archive(spark, crawl, output=output)
    failing_col = raise_error("broken on purpose").cast("string")
    monkeypatch.setattr(
        collection,
        "pr_reviews",
        lambda *args: original_pr_reviews(*args).withColumn("body", failing_col),
    )
    with pytest.raises(PySparkException, match="broken on purpose"):
        collect.ingest_crawl_archive(spark, crawl, output=output, state="open")
    assert storage.scan_csv(spark, output, table="pr_reviews").select(
        "id"
    ).collect() == [(1,)]


def test_features_include_only_current_archive_projects_when_output_is_reused(
    spark, tmp_path
):
    for project in ("old/one", "new/one"):
        list_response = make_response(
            "pulls",
            make_numbered_records(1, 1, state="closed", user={"login": "ana"}),
            project=project,
        )
        responses = make_archive(
            [list_response, make_response("pull", {}, 1, project=project)]
        )
        folder = write_tables(tmp_path / project, api_responses=responses)
        features_df = features.archive_to_features(
            spark, folder, output=str(tmp_path / "out")
        )
        assert features_df.select("project").collect() == [(project,)]


def test_response_body_cannot_escape_json_envelope(spark, tmp_path):
    suffixes = [
        '],"intact":true}',
        '],"more":[',
        '],"values":[[{"number":2}]',
        "]}",
        ",[]",
        "",
    ]
    responses = make_archive(
        make_response("files", '[{"number":1}]' + suffix, number)
        for number, suffix in enumerate(suffixes)
    )
    audit_df = collect.crawl_listing_audit(
        spark, write_tables(tmp_path, api_responses=responses)
    ).orderBy("pr_number")
    assert [row.outcome for row in audit_df.collect()] == ["unreadable"] * 5 + [
        "complete"
    ]
