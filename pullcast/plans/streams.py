"""Streaming jobs that incrementally update a result table as Parquet files arrive in a source table's folder."""

import json
from typing import TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession

from pullcast.models.saved_network import load_network, load_statistics, save_statistics
from pullcast.operators.features import AUTHOR_FEATURES, CONTENT_FEATURES
from pullcast.plans.inputs import MULTITASK, load_feature_dataset
from pullcast.plans.networks import TWO_HEADS
from pullcast.sources import files
from pullcast.sources.schemas import PR_KEY
from pullcast.sources.tables import read_table
from pullcast.streaming import tables
from pullcast.streaming.running import FILES_PER_BATCH, read_stream
from pullcast.workspace import resolve_output_folder


class StreamOptions(TypedDict, total=False):
    """Options shared by all streaming jobs.

    The source table is streamed from ``arrivals``, which defaults to the input folder. Static tables are read from
    the input folder. A job stops after processing all available data, unless ``every`` sets a trigger interval such
    as "1 minute". Rerunning a job with the same ``output`` resumes from its checkpoint.
    """

    arrivals: str | None
    output: str | None
    files_per_batch: int
    every: str | None


def stream_ingest_pr_details(
    spark: SparkSession, folder: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Upsert each pull request's latest details from a stream of API responses."""
    responses_df, path, trigger_interval = _prepare_stream(
        spark, folder, "api_responses", "current_pr_details", **options
    )
    return tables.upsert_pr_details(responses_df, path, trigger_interval)


def stream_last_review_lag(
    spark: SparkSession, folder: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Update each listed pull request's review count and latest review lag from a stream of reviews."""
    reviews_df, path, trigger_interval = _prepare_stream(
        spark, folder, "pr_reviews", "current_review_lags", **options
    )
    return tables.upsert_review_lags(
        reviews_df, read_table(spark, folder, "pr_list"), path, trigger_interval
    )


def stream_author_merge_rate(
    spark: SparkSession, folder: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Update each author's merge rate from a stream of ``pr_list`` rows."""
    pr_list_df, path, trigger_interval = _prepare_stream(
        spark, folder, "pr_list", "current_merge_rates", **options
    )
    return tables.upsert_merge_rates(pr_list_df, path, trigger_interval)


def stream_score_open_prs(
    spark: SparkSession,
    folder: str,
    *,
    model: str | None = None,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Predict merge probability and hours to close for open pull requests as they arrive.

    The multitask network is loaded from ``model``, which defaults to the input folder. Features are imputed and
    scaled with statistics fitted on the input folder's ``multitask_dataset`` during the first run. The statistics
    are saved with the result so that scoring stays consistent across restarts.
    """
    prs_df, path, trigger_interval = _prepare_stream(
        spark, folder, "pr_info_add_conversation", "current_open_pr_scores", **options
    )
    feature_names, statistics_df = _load_or_fit_statistics(spark, folder, path)
    network = load_network(spark, model or folder, len(feature_names), TWO_HEADS)
    lookup_dfs = [
        read_table(spark, folder, "pr_features").select(*PR_KEY, *CONTENT_FEATURES),
        read_table(spark, folder, "author_features").select(*PR_KEY, *AUTHOR_FEATURES),
    ]
    return tables.upsert_open_pr_scores(
        prs_df,
        lookup_dfs,
        network,
        feature_names,
        statistics_df,
        path,
        trigger_interval,
    )


def stream_model_metrics(
    spark: SparkSession, folder: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Update each model's daily accuracy and mean absolute error from a stream of scored pull requests."""
    scores_df, path, trigger_interval = _prepare_stream(
        spark, folder, "model_scores", "current_daily_metrics", **options
    )
    return tables.upsert_daily_metrics(scores_df, path, trigger_interval)


def _load_or_fit_statistics(
    spark: SparkSession, folder: str, path: str
) -> tuple[list[str], DataFrame]:
    """Return the feature names and statistics fitted on the first run. The ``_features`` marker is written last."""
    if not (features_json := files.read_marker(spark, f"{path}/_features")):
        dataset = load_feature_dataset(spark, folder, MULTITASK)
        if not dataset.size.train_rows:
            return list(dataset.features), dataset.statistics
        save_statistics(path, dataset.statistics)
        files.write_marker(
            spark, f"{path}/_features", features_json := json.dumps(dataset.features)
        )
    return load_statistics(spark, path, json.loads(features_json))


def _prepare_stream(
    spark: SparkSession,
    folder: str,
    source: str,
    result: str,
    *,
    arrivals: str | None = None,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> tuple[DataFrame, str, str | None]:
    """Return the streaming DataFrame for ``source``, the path of the ``result`` table and the trigger interval."""
    stream_df = read_stream(spark, arrivals or folder, source, files_per_batch)
    return (
        stream_df,
        f"{resolve_output_folder(spark, output, 'stream')}/{result}",
        every,
    )
