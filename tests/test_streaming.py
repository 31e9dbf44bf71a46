import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from pullcast.errors import ModelError
from pullcast.plans import streams, streams_sql
from pullcast.sources.keyed_table import KeyedTable
from pullcast.sources.tables import read_table, write_by_project
from tests import made_up
from tests.comparing import assert_same_rows, run_sql

STREAMED_TABLES = {
    "stream_ingest_pr_details": "api_responses",
    "stream_last_review_lag": "pr_reviews",
    "stream_author_merge_rate": "pr_list",
    "stream_score_open_prs": "pr_info_add_conversation",
    "stream_model_metrics": "model_scores",
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_sql_despite_out_of_order_batches_crash_and_late_files(
    spark, odd_folder, tmp_path, monkeypatch, name
):
    table = STREAMED_TABLES[name]
    records = made_up.make_edge_case_tables()[table]
    random.Random(9).shuffle(records)
    original_upsert = KeyedTable.upsert

    def write_input_file(part: int) -> None:
        made_up.write_parquet_file(
            tmp_path / f"{table}.parquet/{part}.parquet", table, records[part::3]
        )

    def crash_after_second_write(self, df, version):
        original_upsert(self, df, version)
        if version == 1:
            raise InterruptedError("stopped before the batch was recorded as done")

    def run_stream():
        options = {
            "arrivals": str(tmp_path),
            "output": str(tmp_path / "out"),
            "files_per_batch": 1,
        }
        return getattr(streams, name)(spark, odd_folder, **options)

    write_input_file(0)
    write_input_file(1)
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patcher.setattr(KeyedTable, "upsert", crash_after_second_write)
        run_stream()
    write_input_file(2)
    assert_same_rows(
        run_stream(), run_sql(odd_folder, getattr(streams_sql, name.upper()))
    )
    assert sorted(path.name for path in tmp_path.glob("out/*/changes/*")) == [
        "0",
        "1",
        "2",
    ]


def test_failed_and_malformed_responses_are_quarantined_without_overwriting_details(
    spark, tmp_path
):
    # Synthetic responses; the last one contains truncated JSON.
    attempts = [
        ({"title": "good"}, 200),
        ({"title": "error page"}, 502),
        ('{"title": "cut', 200),
    ]
    responses = made_up.make_archive(
        made_up.make_response("pull", body, 1, status=status)
        for body, status in attempts
    )
    folder = made_up.write_tables(tmp_path, api_responses=responses)
    assert streams.stream_ingest_pr_details(spark, folder, output=folder).select(
        "title"
    ).collect() == [("good",)]
    rejected_df = spark.read.parquet(f"{folder}/current_pr_details/rejected").select(
        "response_id", "reason"
    )
    assert sorted(rejected_df.collect()) == [(1, "failed"), (2, "unreadable")]


def test_stream_reads_table_partitioned_by_project(spark, odd_folder, tmp_path):
    write_by_project(read_table(spark, odd_folder, "pr_list"), str(tmp_path), "pr_list")
    result_df = streams.stream_author_merge_rate(spark, str(tmp_path))
    assert_same_rows(
        result_df, run_sql(odd_folder, streams_sql.STREAM_AUTHOR_MERGE_RATE)
    )


def test_stream_starts_with_empty_source_folder(spark, tmp_path):
    (tmp_path / "model_scores.parquet").mkdir()
    result_df = streams.stream_model_metrics(spark, str(tmp_path))
    assert (result_df.count(), result_df.columns) == (
        0,
        ["model", "score_date", "row_count", "accuracy", "mae_hours"],
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    def write_input_file(pr_number: int) -> None:
        row = {
            "project": "a/b",
            "number": pr_number,
            "state": "closed",
            "user_login": "ana",
        }
        made_up.write_parquet_file(tmp_path / "next.parquet", "pr_list", [row])
        (tmp_path / "next.parquet").rename(
            tmp_path / f"pr_list.parquet/{pr_number}.parquet"
        )

    (tmp_path / "pr_list.parquet").mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_author_merge_rate, spark, str(tmp_path), every="1 second"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for pr_number in (1, 2):
                write_input_file(pr_number)
                query.processAllAvailable()
        finally:
            query.stop()
    assert future.result().collect() == [("a/b", "ana", 2, 0, 0.0)]


def test_scoring_raises_without_saved_model(spark, odd_folder, tmp_path):
    with pytest.raises(ModelError, match="no saved model"):
        streams.stream_score_open_prs(spark, odd_folder, model=str(tmp_path))


def test_scoring_reuses_initial_statistics_after_restart(spark, odd_folder, tmp_path):
    tables = made_up.make_edge_case_tables()
    prs = tables.pop("pr_info_add_conversation")
    folder = made_up.write_tables(tmp_path, **tables)
    historical_prs = [pr for pr in prs if pr["state"] != "open"]
    post_restart_prs = [
        pr if pr["state"] == "open" else {**pr, "additions": 10**6} for pr in prs
    ]
    for part, records in enumerate((historical_prs, post_restart_prs)):
        made_up.write_parquet_file(
            tmp_path / f"pr_info_add_conversation.parquet/{part}",
            "pr_info_add_conversation",
            records,
        )
        result_df = streams.stream_score_open_prs(spark, folder, output=f"{folder}/out")
    assert_same_rows(result_df, run_sql(odd_folder, streams_sql.STREAM_SCORE_OPEN_PRS))
