import pyarrow.parquet as pq
import pytest

from pullcast.errors import InputError
from pullcast.operators.joins import join_wide
from pullcast.plans import datasets, features
from pullcast.sources.reports import read_reports
from pullcast.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.made_up import hours_after_start, write_tables


def test_crawled_features_match_hand_computed_values(spark, tmp_path):
    def make_rows(*records: dict) -> list[dict]:
        defaults = {
            "project": "a/b",
            "state": "closed",
            "created_at": hours_after_start(0),
            "updated_at": hours_after_start(1.5),
        }
        return [{**defaults, **row} for row in records]

    folder = write_tables(
        tmp_path,
        pr_list=make_rows(
            {
                "number": 1,
                "user_login": "bot[bot]",
                "title": "\U0001f600",
                "body": "a\r\nb",
                "merged_at": hours_after_start(1),
            },
            {"number": 2, "user_login": "bot[bot]"},
            {"number": 3, "user_login": "bot[bot]", "state": "open"},
            {"number": 4, "user_login": None},
            {"number": 5, "user_login": "ana", "body": "N/A"},
        ),
        pr_details=make_rows(*({"number": number} for number in (1, 3, 4, 5, 5))),
        pr_reviews=make_rows(
            {"pr_number": 1, "submitted_at": hours_after_start(-1)},
            {"pr_number": 1},
            {"pr_number": 5},
        ),
        contributors=make_rows(
            {"login": "bot[bot]", "contributions": 9},
            {"login": "Ana", "contributions": 2},
        ),
    )
    features_df = features.crawled_pr_features(spark, folder, output=folder)
    columns = [
        "number",
        "title_length",
        "body_length",
        "merge_proportion",
        "contributions",
        "last_comment_update",
    ]
    assert sorted(features_df.select(columns).collect()) == [
        (1, 1, 4, 0.5, 9, -1.0),
        *[(5, None, 0, 0.0, 0, None)] * 2,
    ]
    assert read_reports(spark, folder)["repeated_keys"].collect() == [
        ("pr_details", "a/b", "5", 2)
    ]


def test_feature_table_is_written_sorted_by_number_with_row_count_report(
    spark, odd_folder, tmp_path
):
    features_df = features.curated_pr_features_left(
        spark, odd_folder, output=str(tmp_path)
    )
    part_files = sorted(
        tmp_path.glob("pr_extracted_features.parquet/project=big%2Fcore/*.parquet")
    )
    numbers = [
        number
        for path in part_files
        for number in pq.read_table(path)["number"].to_pylist()
    ]
    assert numbers and numbers == sorted(numbers)
    counts = dict(read_reports(spark, str(tmp_path))["row_counts"].collect())
    assert counts["pr_extracted_features"] == features_df.count()
    assert (
        counts["pr_features"]
        == pq.read_metadata(f"{odd_folder}/pr_features.parquet").num_rows
    )


def test_single_project_rebuild_and_stored_dataset_match_full_build(
    spark, odd_folder, tmp_path
):
    output = str(tmp_path)
    expected = (
        features.curated_pr_features(spark, odd_folder, output=output)
        .filter("project = 'big/core'")
        .toArrow()
    )
    assert_same_rows(
        features.curated_pr_features(
            spark, odd_folder, project="big/core", output=output
        ),
        expected,
    )
    dataset_df = datasets.regression_dataset(spark, output, source="stored")
    assert_same_rows(
        dataset_df,
        datasets.regression_dataset(spark, odd_folder).select(*dataset_df.columns),
    )


def test_join_wide_keeps_leftmost_or_suffixes_duplicate_columns(spark):
    dfs = [
        spark.sql(f"SELECT 1 AS key, {size} AS size, 0 AS `Unnamed: 0`")
        for size in ("int(NULL)", 2, 3)
    ]
    assert join_wide(dfs, None, ["key"]).first().asDict() == {"key": 1, "size": None}
    assert join_wide(dfs, [], ["key"]).first().asDict() == {
        "key": 1,
        "size_x": None,
        "size_y": 2,
        "size_z": 3,
    }


def test_reused_output_contains_no_stale_rows(spark, odd_folder, tmp_path):
    output = str(tmp_path / "out")

    def build_features(state_by_project: dict[str, str], **options) -> list[str]:
        prs = [
            {"project": project, "number": 1, "state": state}
            for project, state in state_by_project.items()
        ]
        tables = dict.fromkeys(
            ["pr_info_add_conversation", "pr_features", "author_features"], prs
        )
        folder = write_tables(
            tmp_path / "-".join(state_by_project.values()), pr_comment_info=[], **tables
        )
        features_df = features.curated_pr_features(
            spark, folder, output=output, **options
        )
        return sorted(row.project for row in features_df.collect())

    features.crawled_pr_features(spark, odd_folder, output=output)
    with pytest.raises(InputError, match="of another kind"):
        build_features({"a/b": "closed"}, project="a/b")
    assert build_features({"a/b": "closed", "c/d": "closed", "e/f": "closed"}) == [
        "a/b",
        "c/d",
        "e/f",
    ]
    assert build_features({"a/b": "open"}, project="a/b") == []
    assert read_table(spark, output, "pr_extracted_features").count() == 2
    assert build_features({"a/b": "closed", "c/d": "open"}) == ["a/b"]
    assert read_table(spark, output, "pr_extracted_features").count() == 1
