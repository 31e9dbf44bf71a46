"""Tests for file listing when reading tables with many project partitions."""

import pytest

from pullcast.sources.tables import read_table


@pytest.mark.parametrize("kind", ["csv", "parquet"])
def test_file_listing_task_count_does_not_grow_with_partition_count(
    spark, tmp_path, kind
):
    sc = spark.sparkContext
    job_group = f"listing {kind}"
    num_projects = 2 * sc.defaultParallelism + 40
    source_df = spark.range(num_projects).selectExpr(
        "'p' || id AS project", "'someone' AS login", "id AS contributions"
    )
    source_df.write.partitionBy("project").save(
        f"{tmp_path}/contributors.{kind}", format=kind, header=True
    )
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        loaded_df = read_table(spark, str(tmp_path), "contributors")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(loaded_df.select(*source_df.columns).collect()) == sorted(
        source_df.collect()
    )
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids)
        <= 2 * sc.defaultParallelism
    )
