from datetime import UTC
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pullcast import workspace
from pullcast.errors import InputError, JobError
from pullcast.plans import storage
from pullcast.sources.keyed_table import KeyedTable
from pullcast.sources.reports import read_reports
from pullcast.sources.tables import read_table, write_by_project
from tests.comparing import assert_same_rows
from tests.made_up import PROJECT_SIZES, hours_after_start


def test_input_error_names_missing_folder_table_or_column(spark, tmp_path):
    with pytest.raises(InputError, match="nowhere does not exist"):
        read_table(spark, f"{tmp_path}/nowhere", "pr_list")
    with pytest.raises(InputError, match="table pr_list is absent"):
        storage.validate_pr_tables(spark, str(tmp_path))
    pq.write_table(
        pa.table({"project": ["a/b"], "login": ["ana"]}),
        tmp_path / "contributors.parquet",
    )
    with pytest.raises(InputError, match="lacks the columns: contributions"):
        read_table(spark, str(tmp_path), "contributors")


@pytest.mark.parametrize(
    "time",
    [
        "2024-03-10T10:30:00+08:00",
        hours_after_start(2.5).replace(tzinfo=UTC),
        hours_after_start(2.5),
    ],
)
def test_read_table_conforms_to_schema_and_keeps_extra_columns(spark, tmp_path, time):
    row = {
        "Score": 0.5,
        "project": "a/b",
        "id": 1.0,
        "user/login": "ana",
        "body": "",
        "pr_number": 2,
    }
    pq.write_table(
        pa.Table.from_pylist([{**row, "submitted_at": time}]),
        tmp_path / "pr_reviews.parquet",
    )
    assert read_table(spark, str(tmp_path), "pr_reviews").collect() == [
        ("a/b", 1, "ana", "", hours_after_start(2.5), 2, 0.5)
    ]


def test_read_table_scans_only_requested_project_partition(spark, odd_folder, tmp_path):
    prs_df = read_table(spark, odd_folder, "pr_info")
    write_by_project(prs_df, str(tmp_path), "pr_info")
    for project in PROJECT_SIZES:
        project_df = read_table(spark, str(tmp_path), "pr_info", project)
        assert len({path.rsplit("/", 1)[0] for path in project_df.inputFiles()}) == 1
        assert_same_rows(project_df, prs_df.filter(prs_df.project == project))
    assert read_table(spark, str(tmp_path), "pr_info", "no/such").count() == 0


def test_scan_project_table_ranks_rows_and_reports_shape_and_preview(
    spark, odd_folder, tmp_path
):
    result_df = storage.scan_project_table(
        spark, odd_folder, table="pr_info", project="big/core", output=str(tmp_path)
    )
    rows = sorted(result_df.collect())
    reports = read_reports(spark, str(tmp_path))
    pr_numbers = sorted(
        row.number
        for row in read_table(spark, odd_folder, "pr_info", "big/core").collect()
    )
    assert [(row.row_rank, row.number) for row in rows] == list(
        enumerate(pr_numbers, 1)
    )
    assert "unnamed_0" not in result_df.columns
    assert reports["shape"].collect() == [(len(rows), 7)]
    assert sorted(reports["preview"].collect()) == rows[:5]


def test_keyed_table_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    expected = {}
    for version in range(6):
        updates = {version % 3: version, 10 + version: version}
        table.upsert(
            spark.createDataFrame(list(updates.items()), "key int, value int"), version
        )
        expected.update(updates)
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 2


def test_uncommitted_upsert_is_ignored_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(spark.sql("SELECT 1 AS key, 'old' AS value"), 0)
    (tmp_path / "changes/1").mkdir()
    pq.write_table(
        pa.table({"key": [1], "value": ["half written"]}),
        tmp_path / "changes/1/part.parquet",
    )
    assert (table.version(), table.read().collect()) == (0, [(1, "old")])
    table.upsert(spark.sql("SELECT 1 AS key, 'new' AS value"), 1)
    assert (table.version(), table.read().collect()) == (1, [(1, "new")])


def test_upsert_pr_list_is_idempotent(spark, odd_folder, tmp_path):
    first_run, second_run = (
        storage.upsert_pr_list(spark, odd_folder, output=str(tmp_path)).toArrow()
        for _ in range(2)
    )
    assert set(first_run["outcome"].to_pylist()) == {"kept", "inserted", "updated"}
    assert set(second_run["outcome"].to_pylist()) == {"kept"}
    assert_same_rows(
        first_run.drop_columns("outcome"), second_run.drop_columns("outcome")
    )


def test_append_review_batches_is_idempotent_per_batch_name(
    spark, odd_folder, tmp_path
):
    def append_and_count_by_batch(batch: str) -> dict[str, int]:
        reviews_df = storage.append_review_batches(
            spark, odd_folder, batch=batch, output=str(tmp_path)
        )
        return dict(reviews_df.groupBy("batch").count().collect())

    initial_counts = append_and_count_by_batch("may")
    assert append_and_count_by_batch("may") == initial_counts
    assert append_and_count_by_batch("june") == {
        **initial_counts,
        "june": initial_counts["may"],
    }


def test_output_folder_defaults_to_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.resolve_output_folder(
        spark, None, "job"
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
