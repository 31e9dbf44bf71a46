"""Linear models: ridge and polynomial regression for time to close, and logistic regression for merge prediction."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, first, lit, when

from pullcast.models import linear
from pullcast.operators import curves, metrics, preparation
from pullcast.operators.features import closed
from pullcast.operators.joins import join_group_summary
from pullcast.operators.labelling import ttc_filter_funnel
from pullcast.operators.preparation import Dataset, prepare_dataset
from pullcast.operators.splitting import get_test_rows
from pullcast.plans import inputs, model_reports
from pullcast.plans.inputs import (
    PER_PROJECT,
    FeatureSource,
    load_feature_dataset,
    load_wide_table,
)
from pullcast.plans.model_reports import TOP_FEATURES
from pullcast.sources.literals import create_small_df
from pullcast.sources.reports import write_reports
from pullcast.sources.tables import read_table
from pullcast.workspace import materialize, resolve_output_folder

RIDGE_PENALTY = 1.0
LOGISTIC_ITERATIONS = 3000
REPORT_ITERATIONS = 1000
REPORT_FEATURES = 20


def ridge_ttc(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    penalty: float = RIDGE_PENALTY,
    exclude: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Fit ridge regression on the wide table and predict hours to close for the newest pull requests."""
    wide_df = load_wide_table(spark, folder, project)
    dataset = prepare_dataset(wide_df, replace(inputs.WIDE_TTC_TASK, exclude=exclude))
    model = linear.fit_ridge(dataset, penalty)
    scores = model_reports.select_predictions(_predict_ttc(dataset, model), dataset)
    reports = {
        **model_reports.row_count_reports(wide_df, dataset),
        **model_reports.ttc_reports(scores),
        **model_reports.residual_reports(scores),
        **model_reports.histogram_reports(scores),
        "model": lambda: model.withColumn("features", lit(list(dataset.features))),
        "top_coefficients": lambda: linear.top_coefficients(
            model, dataset.features, TOP_FEATURES
        ),
    }
    write_reports(spark, resolve_output_folder(spark, output, "ridge"), reports)
    return scores


def ridge_top_coefficients(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    penalty: float = RIDGE_PENALTY,
    limit: int = TOP_FEATURES,
) -> DataFrame:
    """Return the features with the largest absolute coefficients in the ``ridge_ttc`` model."""
    dataset = prepare_dataset(
        load_wide_table(spark, folder, project), inputs.WIDE_TTC_TASK
    )
    return linear.top_coefficients(
        linear.fit_ridge(dataset, penalty), dataset.features, limit
    )


def ridge_ttc_per_project(
    spark: SparkSession, folder: str, *, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Fit one ridge model per project and evaluate it on that project's newest pull requests."""
    dataset = prepare_dataset(
        load_wide_table(spark, folder), inputs.WIDE_TTC_TASK, PER_PROJECT
    )
    scores = _predict_ttc(dataset, linear.fit_least_squares(dataset, penalty))
    error_aggs = metrics.error_aggregates()
    return scores.groupBy("project", "train_rows").agg(
        count("*").alias("test_rows"),
        first("intercept").alias("intercept"),
        expr("avg(abs(log_ttc_hours - predicted_log_ttc)) AS mae_log"),
        error_aggs["mae"].alias("mae_hours"),
        error_aggs["rmse"].alias("rmse_hours"),
        when(F.min("ttc_hours") < F.max("ttc_hours"), error_aggs["r2"]).alias(
            "r2_hours"
        ),
    )


def polynomial_ttc(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    exclude: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Fit degree-two polynomial regression and predict log time to close for the newest pull requests.

    The ``residuals`` report contains the predictions in hours, which can be extremely large for outliers.
    """
    wide_df = load_wide_table(spark, folder, project)
    dataset, model = _fit_polynomial(wide_df, exclude)
    scored_df = linear.with_linear_prediction(
        get_test_rows(dataset.rows), model, dataset, "predicted_log_ttc"
    )
    scores = materialize(model_reports.select_predictions(scored_df, dataset))
    shape = [
        (
            dataset.size.train_rows,
            dataset.size.group_rows - dataset.size.train_rows,
            len(dataset.features),
        )
    ]
    reports = {
        **model_reports.ttc_reports(scores),
        **model_reports.residual_reports(scores),
        **model_reports.split_reports(dataset),
        "row_funnel": lambda: ttc_filter_funnel(wide_df),
        "shape": lambda: create_small_df(
            spark, shape, "train_rows bigint, test_rows bigint, terms int"
        ),
        "top_coefficients": lambda: linear.top_coefficients(
            model, dataset.features, TOP_FEATURES
        ),
    }
    write_reports(spark, resolve_output_folder(spark, output, "polynomial"), reports)
    return scores.drop("predicted_hours")


def polynomial_top_coefficients(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    limit: int = TOP_FEATURES,
) -> DataFrame:
    """Return the ``polynomial_ttc`` terms with the largest absolute coefficients. The term a * b is named a__b."""
    dataset, model = _fit_polynomial(load_wide_table(spark, folder, project))
    return linear.top_coefficients(model, dataset.features, limit)


def logistic_merge(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    exclude: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Fit a class-balanced logistic model on the wide table and predict merge outcomes for the newest pull requests."""
    wide_df = load_wide_table(spark, folder, project, leftmost_only=True)
    dataset = prepare_dataset(
        closed(wide_df), replace(inputs.MERGE_TASK, exclude=exclude)
    )
    model = linear.fit_logistic(dataset, LOGISTIC_ITERATIONS)
    scores = _predict_merge(dataset, model)
    reports = {
        **model_reports.row_count_reports(wide_df, dataset),
        **model_reports.merge_reports(scores),
        "top_coefficients": lambda: linear.top_coefficients(
            model, dataset.features, TOP_FEATURES
        ),
    }
    write_reports(spark, resolve_output_folder(spark, output, "logistic"), reports)
    return scores


def logistic_top_coefficients(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    limit: int = TOP_FEATURES,
) -> DataFrame:
    """Return the ``logistic_merge`` features with the largest absolute coefficients. Positive values favour a merge."""
    dataset = prepare_dataset(
        closed(load_wide_table(spark, folder, project, leftmost_only=True)),
        inputs.MERGE_TASK,
    )
    return linear.top_coefficients(
        linear.fit_logistic(dataset, LOGISTIC_ITERATIONS), dataset.features, limit
    )


def logistic_merge_report(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    source: FeatureSource = "curated",
    exclude: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Fit the logistic model on the feature table, including lag features, and return one row of test metrics."""
    dataset = load_feature_dataset(
        spark, folder, replace(inputs.MERGE_TASK, exclude=exclude), project, source
    )
    model = linear.fit_logistic(dataset, REPORT_ITERATIONS)
    scores = _predict_merge(dataset, model)
    sweep_df = materialize(curves.threshold_sweep(scores))
    reports = {
        "roc_curve": lambda: curves.roc_curve(sweep_df),
        "precision_recall_curve": lambda: curves.precision_recall_curve(sweep_df),
        "missing_counts": lambda: dataset.statistics.select("feature", "missing_count"),
        **model_reports.split_reports(dataset),
        "class_balance": lambda: preparation.class_balance(dataset.rows),
        **model_reports.merge_reports(scores),
        "top_coefficients": lambda: linear.top_coefficients(
            model, dataset.features, REPORT_FEATURES
        ),
    }
    write_reports(spark, resolve_output_folder(spark, output, "logistic"), reports)
    return join_group_summary(
        metrics.binary_metrics(scores), curves.curve_areas(sweep_df), ()
    ).selectExpr(
        f"{dataset.size.train_rows}L AS train_rows",
        "row_count AS test_rows",
        "accuracy",
        "precision_score",
        "recall_score",
        "f1_score",
        "roc_area",
        "pr_area",
        "majority_baseline",
    )


def logistic_merge_per_project(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Fit one logistic model per project and predict merge outcomes for that project's newest pull requests.

    Projects whose training set does not contain both classes are skipped and listed in ``projects_left_out``.
    """
    dataset = prepare_dataset(
        closed(load_wide_table(spark, folder, leftmost_only=True)),
        inputs.MERGE_TASK,
        PER_PROJECT,
    )
    models = linear.fit_logistic_per_group(dataset, LOGISTIC_ITERATIONS)
    projects = read_table(spark, folder, "pr_info").select("project").distinct()
    reports = {
        "projects_left_out": lambda: projects.join(models, "project", "left_anti")
    }
    write_reports(spark, resolve_output_folder(spark, output, "logistic"), reports)
    return _predict_merge(dataset, models)


def _fit_polynomial(
    wide_df: DataFrame, exclude: Sequence[str] = ()
) -> tuple[Dataset, DataFrame]:
    """Return the dataset expanded with polynomial features and a model that applies to its unscaled rows."""
    dataset = prepare_dataset(
        wide_df, replace(inputs.WIDE_CAPPED_TTC_TASK, exclude=exclude)
    )
    preparation.require_train_rows(dataset)
    return preparation.with_polynomial_features(dataset), materialize(
        linear.fit_least_squares(dataset, degree_two=True)
    )


def _predict_ttc(dataset: Dataset, model: DataFrame) -> DataFrame:
    return linear.with_linear_prediction(
        get_test_rows(dataset.scaled), model, dataset, "predicted_log_ttc"
    )


def _predict_merge(dataset: Dataset, model: DataFrame) -> DataFrame:
    scored_df = linear.with_merge_probability(
        get_test_rows(dataset.scaled), model, dataset
    )
    return model_reports.select_predictions(scored_df, dataset)
