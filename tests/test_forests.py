import numpy as np
import pytest
from pullcast.operators.labelling import TaskConfig
from pullcast.operators.preparation import prepare_dataset
from pullcast.plans import datasets_sql, features_sql, forests, studies_sql
from pullcast.sources.literals import create_small_df
from pullcast.sources.reports import read_reports
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import hours_after_start

SMALL_FOREST_PARAMS = {"trees": 10, "depth": 4}


def brute_force_tree_predict(
    features, labels, weights, queries, depth: int
) -> np.ndarray:
    """Return predictions for ``queries`` from a decision tree fitted recursively by exhaustive split search."""

    def weighted_sse(mask: np.ndarray) -> float:
        return (
            weights[mask]
            @ (labels[mask] - np.average(labels[mask], weights=weights[mask])) ** 2
        )

    splits = [
        (column, threshold)
        for column in range(features.shape[1])
        for threshold in np.unique(features[:, column])[:-1]
    ]
    predictions = np.full(len(queries), np.average(labels, weights=weights))
    if depth and splits:
        errors = [
            weighted_sse(features[:, column] <= threshold)
            + weighted_sse(features[:, column] > threshold)
            for column, threshold in splits
        ]
        column, threshold = splits[np.argmin(errors)]
        for is_left in (True, False):
            train_mask = (features[:, column] <= threshold) == is_left
            query_mask = (queries[:, column] <= threshold) == is_left
            predictions[query_mask] = brute_force_tree_predict(
                features[train_mask],
                labels[train_mask],
                weights[train_mask],
                queries[query_mask],
                depth - 1,
            )
    return predictions


def make_synthetic_dataset(spark, rows: list[tuple], config: TaskConfig, group_cols=()):
    """Build a dataset from (project, hours to close, x, y) rows in creation order, labelled merged if hours > 5."""
    records = [
        (
            project,
            n,
            hours_after_start(n),
            hours_after_start(n + hours),
            hours > 5,
            x,
            y,
        )
        for n, (project, hours, x, y) in enumerate(rows)
    ]
    schema = "project string, number long, created_at timestamp_ntz, closed_at timestamp_ntz, merged boolean"
    return prepare_dataset(
        create_small_df(spark, records, f"{schema}, x double, y double"),
        config,
        group_cols,
    )


def test_ttc_report_is_consistent_with_prediction_and_oob_jobs(
    spark, odd_folder, tmp_path
):
    report_df = forests.forest_ttc_report(
        spark, odd_folder, output=str(tmp_path), **SMALL_FOREST_PARAMS
    )
    (summary,), reports = report_df.collect(), read_reports(spark, str(tmp_path))
    scores, oob_df = (
        job(spark, odd_folder, **SMALL_FOREST_PARAMS)
        for job in (forests.forest_ttc, forests.forest_oob_score)
    )
    assert_same_rows(reports["test_predictions"], scores)
    assert_same_rows(reports["out_of_bag_predictions"], oob_df.drop("oob_r2"))
    scores = scores.toPandas()
    assert (summary.oob_r2, summary.r2_log, summary.r2_hours) == pytest.approx(
        (
            oob_df.first().oob_r2,
            brute_force.r_squared(np.log1p(scores.ttc_hours), scores.predicted_log_ttc),
            brute_force.r_squared(scores.ttc_hours, scores.predicted_hours),
        )
    )
    split_audit = run_sql(
        odd_folder, f"FROM ({studies_sql.MODEL_SPLIT_AUDIT}) WHERE model = 'forest_ttc'"
    ).to_pylist()[0]
    assert summary[:6] == tuple(split_audit.values())[1:7]
    empty_report_df = forests.forest_ttc_report(spark, odd_folder, project="one/row")
    assert (empty_report_df.count(), empty_report_df.dtypes) == (0, report_df.dtypes)


def test_ttc_forest_predicts_held_out_rows(spark, medium_folder, tmp_path):
    predictions = forests.forest_ttc(
        spark, medium_folder, output=str(tmp_path)
    ).toPandas()
    dataset = run_sql(medium_folder, datasets_sql.REGRESSION_DATASET).to_pandas()
    assert sorted(predictions.time_rank) == sorted(
        dataset.time_rank[dataset.split == "test"]
    )
    assert (
        brute_force.r_squared(
            np.log1p(predictions.ttc_hours), predictions.predicted_log_ttc
        )
        > 0.7
    )
    importances = dict(
        read_reports(spark, str(tmp_path))["top_importances"]
        .select("feature", "importance")
        .collect()
    )
    assert len(importances) == 10
    assert (
        sum(
            importance
            for name, importance in importances.items()
            if name.endswith("_update")
        )
        > 0.5
    )


def test_merge_forest_predicts_held_out_rows(spark, medium_folder):
    predictions = forests.forest_merge(spark, medium_folder).toPandas()
    assert brute_force.roc_area(predictions.merged, predictions.probability) > 0.75
    assert (predictions.predicted == (predictions.probability > 0.5)).all()


def test_oob_score_is_comparable_to_held_out_score(spark, medium_folder):
    oob_scores = forests.forest_oob_score(spark, medium_folder).toPandas()
    assert 36 < oob_scores.oob_trees.mean() < 38
    assert oob_scores.oob_r2.unique() == pytest.approx(
        [brute_force.r_squared(oob_scores.log_ttc_hours, oob_scores.oob_prediction)]
    )
    assert 0.7 < oob_scores.oob_r2[0] < 0.8


def test_rows_in_every_bootstrap_sample_have_null_oob_prediction(spark, odd_folder):
    oob_scores = forests.forest_oob_score(
        spark, odd_folder, trees=2, depth=2
    ).toPandas()
    assert (oob_scores.oob_trees == 0).any()
    assert (oob_scores.oob_prediction.isna() == (oob_scores.oob_trees == 0)).all()


@pytest.mark.parametrize(
    "job", [forests.forest_ttc_importances, forests.forest_merge_importances]
)
def test_importances_sum_to_one_and_are_independent_of_partitioning(
    spark, odd_folder, configure, job
):
    baseline = job(spark, odd_folder, **SMALL_FOREST_PARAMS).toArrow()
    importances = baseline.sort_by("feature_rank")["importance"].to_pylist()
    assert (
        sum(importances) == pytest.approx(1)
        and importances == sorted(importances, reverse=True)
        and importances[-1] >= 0
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(job(spark, odd_folder, **SMALL_FOREST_PARAMS), baseline)


def test_forest_supports_crawled_features_and_single_class_project(spark, odd_folder):
    predictions_df = forests.forest_merge(
        spark, odd_folder, project="all/merged", source="crawled", **SMALL_FOREST_PARAMS
    )
    assert {row.probability for row in predictions_df.collect()} == {1.0}


def test_trains_forest_for_every_project_with_at_least_two_rows(spark, odd_folder):
    project_sizes = (
        run_sql(odd_folder, features_sql.CRAWLED_PR_FEATURES)
        .to_pandas()
        .project.value_counts()
    )
    results = {
        row.project: row
        for row in forests.crawled_forest_per_project(spark, odd_folder).collect()
    }
    expected = {
        project: (size * 4 // 5, size - size * 4 // 5)
        for project, size in project_sizes.items()
        if size > 1
    }
    assert {
        project: (row.train_rows, row.test_rows) for project, row in results.items()
    } == expected
    assert results["all/merged"].tp == results["all/merged"].test_rows
    assert forests.crawled_forest_per_project(
        spark, odd_folder, project="big/core"
    ).collect() == [results["big/core"]]


def test_per_project_forests_have_above_chance_balanced_accuracy(spark, medium_folder):
    totals = forests.crawled_forest_per_project(spark, medium_folder).toPandas().sum()
    assert (
        totals.tp / (totals.tp + totals.fn) + totals.tn / (totals.tn + totals.fp)
    ) / 2 > 0.6


@pytest.mark.parametrize(
    "job", [forests.forest_ttc, forests.forest_merge, forests.forest_oob_score]
)
def test_forest_trained_on_single_row_predicts_its_label(spark, odd_folder, job):
    dataset = run_sql(odd_folder, datasets_sql.PER_PROJECT_DATASET).to_pandas()
    train_row = dataset[
        (dataset.project == "two/[rows]") & (dataset.split == "train")
    ].iloc[0]
    (actual,) = job(
        spark, odd_folder, project="two/[rows]", **SMALL_FOREST_PARAMS
    ).collect()
    expected = {
        "predicted_log_ttc": train_row.log_ttc_hours,
        "probability": train_row.merged,
        "oob_prediction": None,
    }
    assert all(
        actual[name] == pytest.approx(value)
        for name, value in expected.items()
        if name in actual
    )
