"""Gradient-boosted trees for merge and time-to-close prediction, evaluated against linear baselines."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pullcast.errors import JobError, ModelError
from pullcast.models import boosting, linear
from pullcast.models.boosting import SearchSpace
from pullcast.operators import curves, metrics
from pullcast.operators.preparation import Dataset, has_both_classes
from pullcast.operators.splitting import get_test_rows
from pullcast.plans import model_reports
from pullcast.plans.inputs import MULTITASK, FeatureSource, load_feature_dataset
from pullcast.plans.linear import LOGISTIC_ITERATIONS, RIDGE_PENALTY
from pullcast.sources.reports import write_reports
from pullcast.workspace import materialize, resolve_output_folder


def boosted_trees(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    source: FeatureSource = "curated",
    output: str | None = None,
    train: bool = True,
    evaluate: bool = True,
    depths: Sequence[int] = SearchSpace.depths,
    tree_counts: Sequence[int] = SearchSpace.tree_counts,
    step_size: float = SearchSpace.step_size,
    seed: int = SearchSpace.seed,
) -> DataFrame:
    """Tune, train and save boosted trees for merge outcome and time to close, and score the newest pull requests.

    ``train`` searches over ``depths`` and ``tree_counts`` and saves both models to ``output``. ``evaluate`` scores the
    test rows with the saved models and reports their metrics alongside ridge and logistic baselines on the same rows.
    If ``evaluate`` is false, the job returns the hyperparameter candidates instead of predictions.
    """
    if not train and not evaluate:
        raise JobError(
            "There is nothing to do: switch on training, evaluation or both."
        )
    if not train and output is None:
        raise ModelError(
            "To evaluate without training, name the output folder that holds the saved models."
        )
    search_space = SearchSpace(depths, tree_counts, step_size, seed=seed)
    output = resolve_output_folder(spark, output, "boosting")
    dataset = load_feature_dataset(spark, folder, MULTITASK, project, source)
    models_path = f"{output}/boosted_models"

    reports = {**model_reports.split_reports(dataset)}
    if train:
        result = candidates = boosting.tune_and_save(dataset, models_path, search_space)
        reports["candidates"] = lambda: candidates
    if evaluate:
        scored = boosting.with_gbt_predictions(
            get_test_rows(dataset.rows), models_path, dataset.features
        )
        result = materialize(model_reports.select_predictions(scored, dataset))
        reports["regression_metrics"] = partial(
            _compare_errors_with_ridge, result, dataset
        )
        reports["curve_areas"] = partial(_compare_auc_with_logistic, result, dataset)
    write_reports(spark, output, reports)
    return result


def _compare_errors_with_ridge(scores: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute regression metrics for the boosted trees and a ridge baseline.

    Saved models may be evaluated on a dataset with no train rows, in which case the baseline is omitted.
    """
    predictions = _with_model_name(
        scores, "boosted_trees", "ttc_hours", "predicted_log_ttc"
    )
    if dataset.size.train_rows:
        model = linear.fit_ridge(dataset, RIDGE_PENALTY)
        ridge_scores = linear.with_linear_prediction(
            get_test_rows(dataset.scaled), model, dataset, "predicted_log_ttc"
        )
        predictions = predictions.union(
            _with_model_name(ridge_scores, "ridge", *predictions.columns[1:])
        )
    return metrics.regression_metrics(predictions, ["model"])


def _compare_auc_with_logistic(scores: DataFrame, dataset: Dataset) -> DataFrame:
    predictions = _with_model_name(scores, "boosted_trees", "merged", "probability")
    if has_both_classes(dataset):
        model = linear.fit_logistic(dataset, LOGISTIC_ITERATIONS)
        logistic_scores = linear.with_merge_probability(
            get_test_rows(dataset.scaled), model, dataset
        )
        predictions = predictions.union(
            _with_model_name(logistic_scores, "logistic", *predictions.columns[1:])
        )
    return curves.curve_areas(curves.threshold_sweep(predictions, ["model"]), ["model"])


def _with_model_name(scores: DataFrame, model: str, *columns: str) -> DataFrame:
    return scores.select(lit(model).alias("model"), *columns)
