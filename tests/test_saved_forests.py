"""Tests for random forests persisted as node tables: batched training, reloading and scoring new rows."""

import numpy as np
import pytest
from pullcast.operators.labelling import TaskConfig
from pullcast.plans import datasets_sql, forests, streams_sql
from pullcast.sources.reports import read_reports
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, run_sql
from tests.test_forests import make_synthetic_dataset


@pytest.fixture(scope="module")
def dataset(spark):
    samples = np.random.default_rng(2).normal(size=(1500, 2)).tolist()
    rows = [("a/b", abs(9 * x + y), x, y) for x, y in samples]
    return make_synthetic_dataset(
        spark, rows, TaskConfig(predicts_merge=True, predicts_ttc=True)
    )


def test_forecast_covers_test_set_and_open_prs(spark, medium_folder):
    forecast = forests.saved_forest_forecast(spark, medium_folder).toPandas()
    test_forecast = forecast[forecast.kind == "test"]
    open_forecast = forecast[forecast.kind == "open"]
    expected_test = run_sql(
        medium_folder, f"FROM ({datasets_sql.MULTITASK_DATASET}) WHERE split = 'test'"
    ).to_pandas()
    expected_open = run_sql(
        medium_folder, streams_sql.STREAM_SCORE_OPEN_PRS
    ).to_pandas()
    for actual, expected in (
        (test_forecast, expected_test),
        (open_forecast, expected_open),
    ):
        assert sorted(zip(actual.project, actual.number)) == sorted(
            set(zip(expected.project, expected.number))
        )
    assert open_forecast[["merged", "ttc_hours"]].isna().all(axis=None)
    assert brute_force.roc_area(test_forecast.merged, test_forecast.probability) > 0.68
    assert (
        brute_force.r_squared(
            np.log1p(test_forecast.ttc_hours), test_forecast.predicted_log_ttc
        )
        > 0.22
    )

    inputs = (
        "FROM pr_info_add_conversation JOIN author_features USING (project, number)"
    )
    inputs = run_sql(
        medium_folder,
        f"SELECT DISTINCT project, number, additions, merge_proportion {inputs}",
    )
    open_with_features = open_forecast.merge(inputs.to_pandas())
    assert (
        brute_force.rank_correlation(
            open_with_features.additions, open_with_features.predicted_hours
        )
        > 0.4
    )
    assert (
        brute_force.rank_correlation(
            open_with_features.merge_proportion, open_with_features.probability
        )
        > 0.4
    )


def test_forests_saved_without_open_prs_can_score_them_later(
    spark, odd_folder, tmp_path
):
    tables = made_up.make_edge_case_tables()
    tables["pr_info_add_conversation"] = [
        pr for pr in tables["pr_info_add_conversation"] if pr["state"] != "open"
    ]
    training_dir = made_up.write_tables(tmp_path / "earlier", **tables)
    output_dir = f"{tmp_path}/out"
    assert (
        forests.saved_forest_forecast(
            spark, training_dir, output=output_dir, predict=False, trees=10
        ).count()
        == 0
    )

    single_run_df = forests.saved_forest_forecast(spark, odd_folder, trees=10)
    assert_same_rows(
        forests.saved_forest_forecast(
            spark, odd_folder, output=output_dir, train=False
        ),
        single_run_df,
        tolerance=0,
    )
    project_df = forests.saved_forest_forecast(
        spark, odd_folder, output=output_dir, train=False, project="big/core"
    )
    assert_same_rows(
        project_df.where("kind = 'open'"),
        single_run_df.where("kind = 'open' AND project = 'big/core'"),
        tolerance=0,
    )
    assert (
        spark.read.parquet(f"{output_dir}/forest_forecast.parquet")
        .where("project != 'big/core'")
        .count()
        > 0
    )


def test_forecast_handles_single_class_and_empty_training_set(spark, odd_folder):
    single_class_df = forests.saved_forest_forecast(
        spark, odd_folder, project="all/merged", trees=10
    )
    empty_df = forests.saved_forest_forecast(spark, odd_folder, project="one/row")
    assert {row.probability for row in single_class_df.collect()} == {1.0}
    assert (empty_df.count(), empty_df.dtypes) == (0, single_class_df.dtypes)


def test_merge_report_describes_one_fully_grown_forest(spark, medium_folder, tmp_path):
    (report,) = forests.forest_merge_report(
        spark, medium_folder, output=str(tmp_path)
    ).collect()
    tables = {
        name: df.toPandas() for name, df in read_reports(spark, str(tmp_path)).items()
    }
    scores = tables["test_predictions"]
    reference_dataset = run_sql(
        medium_folder, datasets_sql.CLASSIFICATION_DATASET
    ).to_pandas()
    assert (report.train_rows, report.test_rows) == (
        (reference_dataset.split == "train").sum(),
        len(scores),
    )
    assert (
        report.train_accuracy > 0.99
        and report.max_depth > 18
        and report.mean_leaves > report.train_rows / 20
    )
    assert [report.tn, report.fp, report.fn, report.tp] == scores.groupby(
        ["merged", "predicted"]
    ).size().tolist()
    assert report.roc_area == pytest.approx(
        brute_force.roc_area(scores.merged, scores.probability)
    )
    assert report.roc_area > 0.75 and tables[
        "top_importances"
    ].importance.sum() == pytest.approx(1)


def test_merge_report_handles_single_class_and_empty_training_set(spark, odd_folder):
    single_class_df = forests.forest_merge_report(
        spark, odd_folder, project="all/merged", trees=10
    )
    (report,), empty_df = single_class_df.collect(), forests.forest_merge_report(
        spark, odd_folder, project="one/row"
    )
    assert (
        report[2:9] == (0, 1.0, 1.0, 0, 0, 0, report.test_rows)
        and report.roc_area is None
    )
    assert (empty_df.count(), empty_df.dtypes) == (0, single_class_df.dtypes)
