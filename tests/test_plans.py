"""Tests for the physical plan properties that jobs rely on to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from pullcast.cli import JOBS
from pullcast.operators import grids, joins
from pullcast.operators.hot_keys import UNIQUE_KEY_SUMMARY, summarize_keys
from pullcast.plans.inputs import load_feature_table
from tests.comparing import assert_same_rows
from tests.made_up import (
    make_archive,
    make_numbered_records,
    make_response,
    write_tables,
)

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.maxMetadataStringLength": "1000",
}


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def hot(spark, configure) -> DataFrame:
    configure(LARGE_DATA_CONF)
    return spark.range(0, 30_000, 1, 12).selectExpr(
        "nullif(if(id % 4 > 0, 0, id % 5000), 4) AS key", "id"
    )


def test_joining_aggregate_back_on_hot_key_uses_skew_join(hot):
    assert "skew=true" in get_final_plan(
        joins.null_safe_join(hot, hot.groupBy("key").count(), ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_side", [0, 1, 2])
@pytest.mark.parametrize("payload", ["id", "'the same in every row'"])
def test_join_chain_distributes_hot_key_on_any_side_across_partitions(
    spark, hot, configure, payload, hot_side, how
):
    configure({"spark.sql.adaptive.enabled": "false"})
    dfs = [
        spark.range(100).selectExpr("nullif(id, 99) AS key"),
        spark.range(50).selectExpr("id AS key", "-id AS x"),
    ]
    dfs.insert(hot_side, hot.selectExpr("key", f"{payload} AS payload"))
    joined_df = joins.join_chain([joins.JoinSide(df, how) for df in dfs], ["key"])
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 10_000
    )
    assert_same_rows(
        joined_df, dfs[0].join(dfs[1], "key", how).join(dfs[2], "key", how)
    )


@pytest.mark.parametrize("tasks", [4, 8])
@pytest.mark.parametrize("hot_side", [0, 1])
def test_duplicate_rows_in_one_input_partition_are_distributed_evenly(
    spark, configure, hot_side, tasks
):
    configure({"spark.sql.shuffle.partitions": str(tasks)})
    dfs = [spark.range(0, 1, 1, tasks).selectExpr("id AS key", "'once' AS other")]
    dfs.insert(
        hot_side,
        spark.range(0, 22_500, 1, 1).selectExpr("0L AS key", "'again' AS payload"),
    )
    joined_df = joins.join_chain([joins.JoinSide(df, "left") for df in dfs], ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (sum(partition_sizes), len(partition_sizes)) == (22_500, tasks) and max(
        partition_sizes
    ) - min(partition_sizes) <= 1


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("payload", ["id", "least(id, 7)"])
def test_join_chain_matches_plain_join_for_null_keys_and_keys_hot_on_both_sides(
    spark, monkeypatch, payload, how
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 10)
    monkeypatch.setattr(grids, "_COPIES_AT_ONCE", 50)
    left_df, right_df = (
        spark.range(n).selectExpr("nullif(id % 2, 1) AS key", f"{payload} AS of_{n}")
        for n in (200, 180)
    )
    joined_df = joins.join_chain(
        [joins.JoinSide(left_df), joins.JoinSide(right_df, how)], ["key"]
    )
    assert "Generate" in get_final_plan(joined_df)
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))


def test_key_with_a_thousandth_of_rows_is_hot_with_many_shuffle_partitions(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "20000"})
    df = spark.range(40_000_000).selectExpr("if(id % 1000 = 0, 0, id) AS key")
    (summary,) = summarize_keys([df], ["key"])
    assert summary.rows == 40_000_000 and list(summary.counts.values()) == [
        pytest.approx(40_000, rel=0.01)
    ]


def test_key_summary_is_cached_across_joins_until_table_changes(
    spark, hot, configure, tmp_path
):
    configure({"spark.sql.adaptive.enabled": "false"})
    hot.write.parquet(f"{tmp_path}/hot")
    original_df, reloaded_df = (spark.read.parquet(f"{tmp_path}/hot") for _ in range(2))
    unique_side = joins.JoinSide(
        spark.range(100).selectExpr("id AS key"), summary=UNIQUE_KEY_SUMMARY
    )
    summarize_keys([original_df], ["key"])

    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    joined_df = joins.join_chain(
        [
            unique_side,
            joins.JoinSide(reloaded_df.selectExpr("-id AS minus", "key"), "left"),
        ],
        ["key"],
    )
    assert set(tracker.getJobIdsForGroup()) <= job_ids_before
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 3500
    )

    hot.write.parquet(f"{tmp_path}/hot", mode="append")
    (before,), (after,) = (
        summarize_keys([df], ["key"])
        for df in (original_df, spark.read.parquet(f"{tmp_path}/hot"))
    )
    assert after.rows == 60_000 and after.counts == pytest.approx(
        (before + before).counts, rel=0.01
    )


def test_mismatched_key_summary_does_not_change_join_result(spark, hot):
    (summary,) = summarize_keys([hot], ["key"])
    left_df = spark.range(10).selectExpr("id AS key")
    right_df = hot.filter("key > 0")
    joined_df = joins.join_chain(
        [
            joins.JoinSide(left_df, summary=summary),
            joins.JoinSide(right_df, "left", summary),
        ],
        ["key"],
    )
    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))


def test_group_summary_is_broadcast_only_if_measured_size_is_within_limit(
    hot, monkeypatch
):
    summary_df = hot.groupBy("key").count()
    broadcast_plan = get_final_plan(joins.join_group_summary(hot, summary_df, ["key"]))
    assert (
        "BroadcastHashJoin" in broadcast_plan
        and "hashpartitioning" not in broadcast_plan
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert "Broadcast" not in get_final_plan(
        joins.join_group_summary(hot, summary_df, ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_chain_does_not_broadcast_large_highly_compressed_table(
    spark, tmp_path, how
):
    spark.range(300_000).selectExpr("'a/b' AS project", "id AS number").write.parquet(
        f"{tmp_path}/many"
    )
    large_df = spark.read.parquet(f"{tmp_path}/many")
    small_df = spark.range(5).selectExpr("'a/b' AS project", "id AS number")
    large_join_df, small_join_df = (
        joins.join_chain(
            [joins.JoinSide(large_df), joins.JoinSide(right_df, how)],
            ["project", "number"],
        )
        .groupBy()
        .count()
        for right_df in (large_df, small_df)
    )
    assert (
        "Broadcast" not in get_final_plan(large_join_df)
        and large_join_df.first()[0] == 300_000
    )
    assert "BroadcastHashJoin" in get_final_plan(small_join_df)


def test_crawled_features_push_down_filter_and_scan_body_column_once(
    spark, configure, small_folder
):
    configure(LARGE_DATA_CONF)
    scans = re.findall(
        r"FileScan parquet .*",
        get_final_plan(load_feature_table(spark, small_folder, source="crawled")),
    )
    assert all("EqualTo(state,closed)" in scan for scan in scans if "pr_list" in scan)
    assert sum("body:string" in scan for scan in scans) == 1


def test_wide_pr_table_shuffles_each_input_once(spark, configure, small_folder):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        get_final_plan(JOBS["wide_pr_table"](spark, small_folder)).count(
            "Exchange hashpartitioning"
        )
        == 4
    )


@pytest.mark.parametrize(
    "name", ["ingest_pr_list", "ingest_pr_files", "ingest_contributors"]
)
def test_listing_ingestion_scans_once_after_page_indexing_and_filters_before_parsing(
    spark, tmp_path, name
):
    responses = [
        make_response("pulls", make_numbered_records(1, 1)),
        make_response("files", [{}], 1),
        make_response("contributors", [{}]),
    ]
    plan = get_final_plan(
        JOBS[name](spark, write_tables(tmp_path, api_responses=make_archive(responses)))
    )
    assert plan.count("FileScan") == 1
    plan_above_scan = plan[: plan.index("FileScan")]
    assert "Exchange" not in plan_above_scan
    assert re.search(
        r"from_json.*BroadcastHashJoin \[.*row_index.*LeftSemi",
        plan_above_scan,
        re.DOTALL,
    )


def test_latest_prs_applies_window_group_limit_before_shuffle(spark, small_folder):
    assert re.search(
        r"WindowGroupLimit .* 200, Partial",
        get_final_plan(JOBS["latest_prs"](spark, small_folder)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "regression_dataset",
        "per_project_dataset",
        "score_density",
        "roc_auc",
        "explode_pages",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_row_wise_python_udf(
    spark, small_folder, name
):
    plan = get_final_plan(JOBS[name](spark, small_folder))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )
