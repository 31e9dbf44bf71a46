from datetime import timedelta

import numpy as np
import pytest

from pullcast.errors import InputError, ModelError, OptionError
from pullcast.plans.boosting import boosted_trees
from pullcast.sources.reports import read_reports
from tests import brute_force, made_up
from tests.comparing import assert_same_rows

SMALL_PARAM_GRID = {"depths": [1, 2], "tree_counts": [1, 3]}


def test_selected_models_predict_held_out_rows(spark, medium_folder, tmp_path):
    predictions = boosted_trees(spark, medium_folder, output=str(tmp_path)).toPandas()
    reports = {
        name: df.toPandas() for name, df in read_reports(spark, str(tmp_path)).items()
    }
    roc_auc = brute_force.roc_area(predictions.merged, predictions.probability)
    assert (
        roc_auc > 0.7
        and brute_force.r_squared(
            np.log1p(predictions.ttc_hours), predictions.predicted_log_ttc
        )
        > 0.28
    )
    assert (predictions.predicted == (predictions.probability > 0.5)).all()

    candidates = reports["candidates"]
    best_indices = candidates.groupby("label").validation_loss.idxmin()
    assert len(candidates) == 12 and sorted(
        candidates.index[candidates.is_chosen]
    ) == sorted(best_indices)
    auc_metrics, regression_metrics = (
        reports[name].set_index("model")
        for name in ("curve_areas", "regression_metrics")
    )
    assert (
        auc_metrics.roc_area["boosted_trees"] == pytest.approx(roc_auc)
        and auc_metrics.roc_area["logistic"] > 0.6
    )
    assert regression_metrics.mae["boosted_trees"] == pytest.approx(
        (predictions.ttc_hours - predictions.predicted_hours).abs().mean()
    )
    assert regression_metrics.row_count["ridge"] == len(predictions)


def test_held_out_labels_do_not_leak_and_saved_models_reproduce_predictions(
    spark, odd_folder, tmp_path, configure
):
    baseline = boosted_trees(
        spark, odd_folder, output=f"{tmp_path}/out", **SMALL_PARAM_GRID
    ).toArrow()
    assert_same_rows(
        boosted_trees(spark, odd_folder, output=f"{tmp_path}/out", train=False),
        baseline,
        tolerance=0,
    )

    test_keys = set(
        zip(baseline["project"].to_pylist(), baseline["number"].to_pylist())
    )
    tables = made_up.make_edge_case_tables()
    test_keys.remove(
        tuple(
            baseline.sort_by("time_rank")
            .select(["project", "number"])
            .to_pylist()[0]
            .values()
        )
    )
    tables["pr_info_add_conversation"] = [
        (
            {
                **pr,
                "merged": not pr["merged"],
                "closed_at": pr["created_at"] + timedelta(hours=999),
            }
            if (pr["project"], pr["number"]) in test_keys
            else pr
        )
        for pr in tables["pr_info_add_conversation"]
    ]
    configure({"spark.sql.shuffle.partitions": "3"})
    relabeled_df = boosted_trees(
        spark, made_up.write_tables(tmp_path / "changed", **tables), **SMALL_PARAM_GRID
    )
    assert_same_rows(
        relabeled_df.drop("merged", "ttc_hours"),
        baseline.drop_columns(["merged", "ttc_hours"]),
    )


def test_raises_on_single_class_missing_model_or_empty_param_grid(
    spark, odd_folder, tmp_path
):
    with pytest.raises(InputError, match="both merged and unmerged"):
        boosted_trees(spark, odd_folder, project="all/merged")
    with pytest.raises(ModelError, match="no saved model"):
        boosted_trees(spark, odd_folder, output=str(tmp_path), train=False)
    with pytest.raises(OptionError):
        boosted_trees(spark, odd_folder, depths=[])
