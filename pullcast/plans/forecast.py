"""Forecast jobs for open pull requests, using only features available when each pull request was opened."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from pullcast.errors import ModelError
from pullcast.functions.times import hours_to_close
from pullcast.models import linear
from pullcast.models.saved_network import load_statistics, save_model
from pullcast.operators import collection, features, metrics
from pullcast.operators.history import (
    OPENING_FEATURES,
    build_opening_features,
    is_finished,
)
from pullcast.operators.paging import Listings
from pullcast.operators.preparation import (
    Dataset,
    apply_statistics,
    require_both_classes,
    nullify_non_finite,
)
from pullcast.operators.splitting import split_by_condition
from pullcast.plans import model_reports
from pullcast.plans.linear import LOGISTIC_ITERATIONS, RIDGE_PENALTY
from pullcast.plans.stored_crawl import CheckpointedCrawl
from pullcast.session import run_concurrently
from pullcast.sources import files
from pullcast.sources.reports import write_reports
from pullcast.sources.schemas import PR_KEY
from pullcast.sources.tables import read_table, read_tables, replace_table
from pullcast.workspace import resolve_output_folder

_SAVED_MODELS = ("ttc_model", "merge_model")


def archive_to_forecast(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Predict the merge probability and hours to close of every open pull request in the archived responses.

    Ridge and logistic models are trained on all finished pull requests. The job writes the ingested tables,
    ``forecast_features``, both models with their imputation and scaling statistics, and ``forecast`` to ``output``.
    If ``model`` points to such a folder, the job uses the models saved there and skips training.
    """
    if model is not None and not all(
        files.exists(spark, f"{model}/{name}.parquet") for name in _SAVED_MODELS
    ):
        raise ModelError(
            f"There are no saved forecast models in {model}; run the job without a model first."
        )
    output = resolve_output_folder(spark, output, "forecast")
    crawl = CheckpointedCrawl(spark, folder, output, project)
    crawl.store()
    # Read from the archive rather than the stored tables, because CSV does not preserve empty strings.
    details = collection.flatten_details(
        collection.get_latest_listed_details(
            crawl.responses, crawl.listings.pr_numbers()
        )
    )
    dataset = _persist_dataset(
        build_opening_features(collection.pr_list(crawl.listings), details),
        output,
        project,
    )
    if model is None:
        _train_and_save(dataset, output)
    return replace_table(
        _forecast(dataset, model or output), output, "forecast", project
    )


def forecast_outcomes(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Forecast the pull requests that were open in the stored crawl, and join their outcomes from a later archive.

    The models are trained on the stored crawl only. ``later_state`` is null for pull requests missing from the archive,
    and ``merged`` and ``ttc_hours`` are null for unfinished ones. The reports evaluate finished pull requests only.
    """
    output = resolve_output_folder(spark, output, "forecast_outcomes")
    tables = read_tables(spark, folder, ("pr_list", "pr_details"), project)
    dataset = _persist_dataset(build_opening_features(**tables), output, project)
    _train_and_save(dataset, output)
    later_prs = collection.pr_list(
        Listings(read_table(spark, folder, "api_responses", project))
    ).drop("title", "body")
    outcomes = collection.get_latest_versions(later_prs).select(
        *PR_KEY,
        col("state").alias("later_state"),
        when(is_finished(), features.is_merged()).alias("merged"),
        when(is_finished(), hours_to_close()).alias("ttc_hours"),
    )
    joined_df = _forecast(dataset, output).join(outcomes, list(PR_KEY), "left")
    predictions = replace_table(joined_df, output, "forecast_outcomes", project)
    write_reports(
        spark,
        output,
        {
            **model_reports.ttc_reports(predictions),
            **model_reports.merge_reports(predictions),
        },
    )
    return predictions


def _persist_dataset(rows: DataFrame, output: str, project: str | None) -> Dataset:
    features_df = replace_table(rows, output, "forecast_features", project)
    return Dataset(
        nullify_non_finite(features_df, OPENING_FEATURES),
        OPENING_FEATURES,
        ("merged", "log_ttc_hours"),
    )


def _train_and_save(dataset: Dataset, output: str) -> None:
    train_set = replace(
        dataset,
        rows=split_by_condition(
            dataset.rows.filter("merged IS NOT NULL"), lit(True), (), PR_KEY
        ),
    )
    require_both_classes(train_set)
    statistics = train_set.statistics
    fit_tasks = [
        lambda: linear.fit_ridge(train_set, RIDGE_PENALTY),
        lambda: linear.fit_logistic(train_set, LOGISTIC_ITERATIONS),
    ]
    save_model(
        output,
        dict(
            zip(_SAVED_MODELS, run_concurrently(dataset.rows.sparkSession, fit_tasks))
        ),
        statistics,
    )


def _forecast(dataset: Dataset, model: str) -> DataFrame:
    spark = dataset.rows.sparkSession
    ridge, logistic = (
        spark.read.parquet(f"{model}/{name}.parquet") for name in _SAVED_MODELS
    )
    open_prs = apply_statistics(
        dataset.rows.filter("state = 'open'"),
        *load_statistics(spark, model, OPENING_FEATURES),
    )
    open_prs = linear.with_linear_prediction(
        open_prs, ridge, dataset, "predicted_log_ttc"
    ).drop("intercept")
    return linear.with_merge_probability(open_prs, logistic, dataset).select(
        *PR_KEY,
        "probability",
        "predicted_log_ttc",
        metrics.predicted_hours().alias("predicted_hours"),
    )
