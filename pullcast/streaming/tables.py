"""Tables maintained by streaming upserts. Each function runs its query and returns the table stored at ``path``.

Rows may arrive late, duplicated or out of order, and none may be dropped, so no watermark is set. Results are
independent of micro-batch boundaries and restarts.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, expr, lit, when

from pullcast.functions.times import hours_between
from pullcast.models.network import Network
from pullcast.models.saved_network import with_network_outputs
from pullcast.operators import collection, features, metrics
from pullcast.operators.joins import broadcast_if_small
from pullcast.operators.preparation import apply_statistics, nullify_non_finite
from pullcast.sources.keyed_table import KeyedTable
from pullcast.sources.schemas import PR_KEY
from pullcast.streaming.running import run_upsert_stream
from pullcast.workspace import materialize


def upsert_pr_details(
    responses: DataFrame, path: str, every: str | None = None
) -> DataFrame:
    """Upsert the latest valid detail response for each pull request. A later failure never overwrites it.

    The table deduplicates by highest response ID, so the query is stateless. Failed and malformed responses
    are written to ``<path>/rejected``.
    """

    def get_latest_valid_details(batch_df: DataFrame) -> DataFrame:
        valid_df = batch_df.filter("detail IS NOT NULL AND pr_number IS NOT NULL")
        return collection.flatten_details(
            collection.get_latest_attempts(valid_df), "response_id"
        )

    table = KeyedTable(responses.sparkSession, path, PR_KEY, newest_by="response_id")
    details_df = collection.parse_detail_responses(responses)
    return run_upsert_stream(
        details_df, table, get_latest_valid_details, collection.rejected_details, every
    )


def upsert_review_lags(
    reviews: DataFrame, pr_list: DataFrame, path: str, every: str | None = None
) -> DataFrame:
    """Upsert the review count and hours from creation to latest review for each reviewed pull request in ``pr_list``.

    A redelivered review may have a different timestamp, so IDs and timestamps are deduplicated separately.
    """
    unpivot_expr = "stack(2, true, id, NULL, false, NULL, submitted_at) AS (is_id, review_id, review_time)"
    events_df = reviews.selectExpr(
        "project", "pr_number AS number", unpivot_expr
    ).filter("is_id OR review_time IS NOT NULL")
    review_stats_df = (
        _deduplicate_stream(events_df)
        .groupBy(*PR_KEY)
        .agg(
            count("review_id").alias("review_count"),
            F.max("review_time").alias("last_submitted_at"),
        )
    )
    created_df = materialize(features.get_earliest_created_at(pr_list))

    def with_review_lag(batch_df: DataFrame) -> DataFrame:
        lag = hours_between("created_at", "last_submitted_at").alias(
            "last_comment_update"
        )
        return batch_df.join(
            _filter_to_batch_keys(batch_df, [created_df])[0], list(PR_KEY)
        ).select(*batch_df.columns, lag)

    return run_upsert_stream(
        review_stats_df,
        KeyedTable(reviews.sparkSession, path, PR_KEY),
        with_review_lag,
        every=every,
    )


def upsert_merge_rates(
    pr_list: DataFrame, path: str, every: str | None = None
) -> DataFrame:
    """Upsert each author's merge rate. A closed pull request counts once, and as merged if any of its rows is."""
    closed_df = features.closed(pr_list).filter("user_login IS NOT NULL")
    events_df = closed_df.select(
        *features.AUTHOR_KEY,
        "number",
        explode(array(lit(False), features.is_merged())).alias("is_merge")
    )
    counts_df = (
        _deduplicate_stream(events_df)
        .groupBy(*features.AUTHOR_KEY)
        .agg(
            expr("count_if(NOT is_merge) AS closed_prs"),
            expr("count_if(is_merge) AS merged_prs"),
        )
    )
    table = KeyedTable(pr_list.sparkSession, path, features.AUTHOR_KEY)
    return run_upsert_stream(
        features.with_merge_proportion(counts_df), table, every=every
    )


def upsert_open_pr_scores(
    prs: DataFrame,
    lookups: Sequence[DataFrame],
    network: Network,
    feature_columns: Sequence[str],
    statistics: DataFrame,
    path: str,
    every: str | None = None,
) -> DataFrame:
    """Upsert a two-headed network's predictions for every pull request that was observed in the open state.

    The static ``lookups`` supply the ``feature_columns`` that the stream lacks. The precomputed ``statistics``
    are used to impute any remaining missing values and to scale the features.
    """
    deduplicated_lookups = [
        materialize(lookup.dropDuplicates(list(PR_KEY))) for lookup in lookups
    ]

    def score_batch(batch_df: DataFrame) -> DataFrame:
        df = batch_df.dropDuplicates(list(PR_KEY))
        for lookup in _filter_to_batch_keys(batch_df, deduplicated_lookups):
            df = df.join(lookup, list(PR_KEY), "left")
        scaled_df = apply_statistics(
            nullify_non_finite(df, feature_columns), feature_columns, statistics
        )
        return with_network_outputs(scaled_df, network, feature_columns).select(
            *PR_KEY,
            "probability",
            "predicted_log_ttc",
            metrics.predicted_hours().alias("predicted_hours")
        )

    return run_upsert_stream(
        prs.filter("state = 'open'"),
        KeyedTable(prs.sparkSession, path, PR_KEY),
        score_batch,
        every=every,
    )


def upsert_daily_metrics(
    scores: DataFrame, path: str, every: str | None = None
) -> DataFrame:
    """Upsert accuracy and mean absolute error per model and UTC scoring date."""
    keys = ("model", "score_date")
    daily_df = (
        scores.withColumn("score_date", col("scored_at").cast("date"))
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            avg(
                when(metrics.has_merge_score(), metrics.is_correct().cast("int"))
            ).alias("accuracy"),
            avg(when(metrics.has_ttc_score(), F.abs(metrics.residual()))).alias(
                "mae_hours"
            ),
        )
    )
    return run_upsert_stream(
        daily_df, KeyedTable(scores.sparkSession, path, keys), every=every
    )


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows. Streaming has no map-side deduplication, so each Arrow batch is deduplicated first."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def _filter_to_batch_keys(
    batch_df: DataFrame, static_dfs: Sequence[DataFrame]
) -> list[DataFrame]:
    """Semi-join static tables to the batch's pull request keys, broadcast if small, to avoid shuffling the tables."""
    keys_df = broadcast_if_small(batch_df.select(*PR_KEY))
    return [df.join(keys_df, list(PR_KEY), "left_semi") for df in static_dfs]
