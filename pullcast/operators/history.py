"""Point-in-time features for projects, authors and reviewers, computed without leaking future data.

Opens and closes are treated as timestamped events, and running totals give the state just before each open.
This avoids self-joining pull requests to their history, so cost stays proportional to row count even for a busy
project or bot.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, log1p, when

from pullcast.functions.times import SECONDS_PER_HOUR, hours_between, hours_to_close
from pullcast.operators.collection import get_latest_versions
from pullcast.operators.features import (
    AUTHOR_KEY,
    SIZE_FEATURES,
    is_merged,
    with_text_lengths,
)
from pullcast.operators.joins import null_safe_join
from pullcast.operators.ordering import with_running_totals
from pullcast.session import run_concurrently
from pullcast.sources.schemas import PR_KEY
from pullcast.workspace import materialize

HISTORY_FEATURES = (
    "open_backlog",
    "author_opened",
    "author_closed",
    "author_merge_share",
    "author_mean_hours",
)
OPENING_FEATURES = (*HISTORY_FEATURES, "title_length", "body_length", *SIZE_FEATURES)

_REVIEWER_KEY = ("project", "reviewer")


def is_finished() -> Column:
    """Return true for closed pull requests whose ``closed_at`` is non-null and not before ``created_at``."""
    return expr("coalesce(state = 'closed' AND closed_at >= created_at, false)")


def with_history_features(prs_df: DataFrame) -> DataFrame:
    """Add the ``HISTORY_FEATURES`` to a materialized DataFrame with one row per pull request.

    A pull request's history consists of the earlier finished or open pull requests in its project. Those closed before
    it was created count as settled, and the rest as backlog. Author features are null if the author is null.
    """
    project_totals_df, author_totals_df = run_concurrently(
        prs_df.sparkSession,
        [
            lambda: _prior_totals(prs_df, ["project"]),
            lambda: _prior_totals(prs_df.filter("user_login IS NOT NULL"), AUTHOR_KEY),
        ],
    )
    backlog_df = project_totals_df.selectExpr(
        "project", "created_at", "opened - settled AS open_backlog"
    )
    author_stats_df = author_totals_df.selectExpr(
        *AUTHOR_KEY,
        "created_at",
        "opened AS author_opened",
        "settled AS author_closed",
        "try_divide(settled_merges, settled) AS author_merge_share",
        f"try_divide(double(settled_seconds), settled) / {SECONDS_PER_HOUR} AS author_mean_hours",
    )
    with_backlog_df = null_safe_join(prs_df, backlog_df, ["project", "created_at"])
    return null_safe_join(
        with_backlog_df, author_stats_df, [*AUTHOR_KEY, "created_at"], "left"
    )


def build_opening_features(
    pr_list: DataFrame, pr_details: DataFrame, **extra_cols: Column
) -> DataFrame:
    """Build the ``OPENING_FEATURES`` for each listed pull request, plus ``extra_cols`` from its latest record.

    Labels are null for unfinished pull requests.
    """
    latest_df = get_latest_versions(
        pr_list.filter("created_at IS NOT NULL")
    ).withColumns(extra_cols)
    prs_df = with_history_features(materialize(with_text_lengths(latest_df)))
    sizes_df = pr_details.groupBy(*PR_KEY).agg(
        *(F.max(name).alias(name) for name in SIZE_FEATURES)
    )
    labels = {
        "merged": is_merged().cast("int"),
        "log_ttc_hours": log1p(hours_to_close()),
    }
    label_cols = [
        when(is_finished(), label).alias(name) for name, label in labels.items()
    ]
    with_sizes_df = prs_df.join(sizes_df, list(PR_KEY), "left")
    return with_sizes_df.select(
        *PR_KEY, "state", "created_at", *label_cols, *OPENING_FEATURES, *extra_cols
    )


def reviewer_history(prs_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Return one row of history features per pull request and reviewer, excluding self-reviews.

    ``prs_df`` must have one row per pull request. Reviews with a null reviewer or timestamp are ignored. A row's
    history is the reviewer's rows in the same project with a strictly earlier ``first_review_at``. ``open_load`` counts
    those whose pull request is open, or finished at or after this first review. ``earlier_with_author`` is null if the
    author is null.
    """
    valid_reviews_df = reviews_df.filter(
        "user_login IS NOT NULL AND submitted_at IS NOT NULL"
    )
    review_stats_df = valid_reviews_df.groupBy(
        "project", col("pr_number").alias("number"), col("user_login").alias("reviewer")
    ).agg(
        count_distinct("id").alias("review_count"),
        F.min("submitted_at").alias("first_review_at"),
    )
    first_reviews_df = materialize(
        null_safe_join(review_stats_df, prs_df, PR_KEY).filter(
            "NOT reviewer <=> user_login"
        )
    )
    start_events_df = first_reviews_df.select(
        *_REVIEWER_KEY,
        "first_review_at",
        lit(1).alias("earlier_prs"),
        expr("cast(first_review_at - created_at AS decimal(18, 6)) AS earlier_seconds"),
        (is_finished() | (col("state") == "open")).cast("int").alias("open_load"),
    )
    # If the first review came after the close, the +1 and -1 to open_load share a timestamp and cancel out.
    end_events_df = first_reviews_df.filter(is_finished()).selectExpr(
        *_REVIEWER_KEY,
        "greatest(first_review_at, closed_at) AS first_review_at",
        "-1 AS open_load",
    )
    pair_key = [*_REVIEWER_KEY, "user_login"]
    pair_events_df = first_reviews_df.filter("user_login IS NOT NULL").selectExpr(
        *pair_key, "first_review_at", "1 AS earlier_with_author"
    )
    timelines = (
        start_events_df.unionByName(end_events_df, allowMissingColumns=True),
        _REVIEWER_KEY,
    ), (pair_events_df, pair_key)
    jobs = [
        partial(tallies_before, events, by, "first_review_at")
        for events, by in timelines
    ]
    reviewer_totals_df, pair_totals_df = run_concurrently(prs_df.sparkSession, jobs)
    with_history_df = null_safe_join(
        first_reviews_df, reviewer_totals_df, [*_REVIEWER_KEY, "first_review_at"]
    )
    return null_safe_join(
        with_history_df, pair_totals_df, [*pair_key, "first_review_at"], "left"
    ).select(
        *PR_KEY,
        "reviewer",
        "review_count",
        "first_review_at",
        hours_between("created_at", "first_review_at").alias("response_hours"),
        "earlier_prs",
        expr(
            f"try_divide(double(earlier_seconds), earlier_prs) / {SECONDS_PER_HOUR} AS earlier_mean_hours"
        ),
        "earlier_with_author",
        "open_load",
    )


def tallies_before(events: DataFrame, by: Sequence[str], time: str) -> DataFrame:
    """For each group and distinct ``time``, sum every other column over the strictly earlier ``events``."""
    value_cols = [name for name in events.columns if name not in (*by, time)]
    per_timestamp_df = events.groupBy(*by, time).agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in value_cols)
    )
    totals_df = with_running_totals(per_timestamp_df, by, [time], value_cols)
    return totals_df.selectExpr(
        *by, time, *(f"running_{name} - {name} AS {name}" for name in value_cols)
    )


def _prior_totals(prs_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's opened and settled totals strictly before each of its open and close events."""
    open_events_df = prs_df.select(
        *by,
        "created_at",
        (is_finished() | (col("state") == "open")).cast("int").alias("opened"),
    )
    close_events_df = prs_df.filter(is_finished()).selectExpr(
        *by,
        "closed_at AS created_at",
        "1 AS settled",
        "int(merged_at IS NOT NULL) AS settled_merges",
        "cast(closed_at - created_at AS decimal(18, 6)) AS settled_seconds",
    )
    return tallies_before(
        open_events_df.unionByName(close_events_df, allowMissingColumns=True),
        by,
        "created_at",
    )
