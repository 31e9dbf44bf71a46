"""Build one feature row per closed pull request from crawled or curated tables.

Duplicate keys are not removed, so they fan out in the joins; ``validation`` detects them. Some features leak
information from after prediction time: both lags may extend past the close, and the crawled ``merge_proportion``
includes the pull request's own outcome and later ones. Use a recipe's ``exclude`` to omit them from a model.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit

from pullcast.functions.text import null_if_missing
from pullcast.functions.times import hours_between, parse_utc
from pullcast.operators.hot_keys import UNIQUE_KEY_SUMMARY
from pullcast.operators.joins import JoinSide, null_safe_join, join_chain
from pullcast.sources.schemas import PR_KEY

AUTHOR_KEY = ("project", "user_login")
PR_TIMESTAMP_COLUMNS = ("created_at", "updated_at", "merged_at", "closed_at")
LAG_FEATURES = ("last_pr_update", "last_comment_update")
SIZE_FEATURES = ("additions", "deletions", "changed_files")
CONTENT_FEATURES = (
    "title_length",
    "body_length",
    "files_added",
    "files_deleted",
    "files_updated",
)
AUTHOR_FEATURES = ("changes_per_week", "merge_proportion")


def closed(prs: DataFrame) -> DataFrame:
    """Filter to closed pull requests, whether merged or not."""
    return prs.filter(col("state") == "closed")


def is_merged() -> Column:
    """Derive ``merged`` from ``merged_at``, since the pull request list has no merged flag."""
    return col("merged_at").isNotNull().alias("merged")


def with_text_lengths(pr_list: DataFrame) -> DataFrame:
    """Replace title and body with their lengths in code points: null for a missing title, 0 for a missing body."""
    title_length, body_length = (
        length(null_if_missing(name)).cast("bigint") for name in ("title", "body")
    )
    length_cols = {
        "title_length": title_length,
        "body_length": coalesce(body_length, lit(0)),
    }
    return pr_list.withColumns(length_cols).drop("title", "body")


def author_merge_rates(pr_list: DataFrame) -> DataFrame:
    """Compute the closed and merged pull request counts and the merge rate per project and author."""
    authored_df = closed(pr_list).filter("user_login IS NOT NULL")
    counts_df = authored_df.groupBy(*AUTHOR_KEY).agg(
        count("*").alias("closed_prs"), count("merged_at").alias("merged_prs")
    )
    return with_merge_proportion(counts_df)


def with_merge_proportion(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn(
        "merge_proportion", col("merged_prs") / col("closed_prs")
    )


def with_size_features(prs: DataFrame, pr_details: DataFrame) -> DataFrame:
    """Add the changed line and file counts. Pull requests without details are dropped."""
    return join_chain(
        [JoinSide(prs), JoinSide(pr_details.select(*PR_KEY, *SIZE_FEATURES))], PR_KEY
    )


def with_contributions(
    authors: DataFrame, contributors: DataFrame, once_each: bool = False
) -> DataFrame:
    """Add each author's commit count in the project, defaulting to 0 for authors not listed as contributors."""
    contributions_df = contributors.filter("login IS NOT NULL").selectExpr(
        "project", "login AS user_login", "contributions"
    )
    join_sides = [
        JoinSide(authors, summary=UNIQUE_KEY_SUMMARY if once_each else None),
        JoinSide(contributions_df, "left"),
    ]
    return join_chain(join_sides, AUTHOR_KEY).fillna({"contributions": 0})


def get_latest_activity(
    activity: DataFrame, pr_number_col: str, timestamp: Column
) -> DataFrame:
    """Return the latest ``timestamp`` per pull request. Aggregating before the join avoids skew from long threads."""
    return activity.groupBy("project", col(pr_number_col).alias("number")).agg(
        F.max(timestamp).alias("last_activity_at")
    )


def latest_review_lags(prs: DataFrame, pr_reviews: DataFrame) -> DataFrame:
    """Return the hours from creation to the latest review: one row per reviewed pull request, even if duplicated."""
    latest_reviews_df = get_latest_activity(
        pr_reviews, "pr_number", col("submitted_at")
    )
    return (
        get_earliest_created_at(prs)
        .join(latest_reviews_df, list(PR_KEY))
        .select(*PR_KEY, activity_lag())
    )


def get_earliest_created_at(prs: DataFrame) -> DataFrame:
    """Return the earliest ``created_at`` for each pull request."""
    return prs.groupBy(*PR_KEY).agg(F.min("created_at").alias("created_at"))


def review_lags(prs: DataFrame, pr_reviews: DataFrame) -> DataFrame:
    """Return one row per pull request and review, with the lag in hours. Unreviewed pull requests keep one row."""
    reviews_df = pr_reviews.selectExpr(
        "project",
        "pr_number AS number",
        "id AS review_id",
        "user_login AS reviewer",
        "submitted_at",
    )
    joined_df = join_chain(
        [JoinSide(prs.select(*PR_KEY, "created_at")), JoinSide(reviews_df, "left")],
        PR_KEY,
    )
    return joined_df.withColumn(
        "lag_hours", hours_between("created_at", "submitted_at")
    )


def build_crawled_features(
    pr_list: DataFrame,
    pr_details: DataFrame,
    pr_reviews: DataFrame,
    contributors: DataFrame,
) -> DataFrame:
    """Build size, author and activity lag features for every closed pull request that has an author and details.

    ``pr_list`` is the output of ``with_text_lengths``, so title and body text is not shuffled. An author's merge
    rate covers all of their closed pull requests, including those without details.
    """
    cleaned_df = pr_list.withColumn("user_login", null_if_missing("user_login"))
    authored_df = closed(cleaned_df).filter("user_login IS NOT NULL")
    authors_df = with_contributions(
        author_merge_rates(cleaned_df), contributors, once_each=True
    )

    prs = authored_df.select(
        *PR_KEY, "user_login", "title_length", "body_length", *PR_TIMESTAMP_COLUMNS
    )
    sizes_df = pr_details.select(*PR_KEY, *SIZE_FEATURES)
    lags_df = latest_review_lags(authored_df, pr_reviews)
    prs = join_chain(
        [
            JoinSide(prs),
            JoinSide(sizes_df),
            JoinSide(lags_df, "left", UNIQUE_KEY_SUMMARY),
        ],
        PR_KEY,
    )
    return null_safe_join(prs, authors_df, AUTHOR_KEY).select(
        *PR_KEY,
        "title_length",
        "body_length",
        *PR_TIMESTAMP_COLUMNS,
        is_merged(),
        "merge_proportion",
        update_lag(),
        *SIZE_FEATURES,
        "contributions",
        "last_comment_update",
    )


def build_curated_features(
    pr_info_add_conversation: DataFrame,
    pr_features: DataFrame,
    author_features: DataFrame,
    pr_comment_info: DataFrame | None = None,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join closed pull requests to their text, file and author features, adding the comment lag if comments are given.

    Pull requests missing from either feature table are dropped, or kept with nulls if ``keep_unmatched`` is set.
    """
    prs = closed(pr_info_add_conversation).select(
        *PR_KEY, *PR_TIMESTAMP_COLUMNS, "merged", "additions", "deletions", update_lag()
    )
    content_df = pr_features.select(*PR_KEY, *CONTENT_FEATURES)
    author_df = author_features.select(*PR_KEY, *AUTHOR_FEATURES)
    join_sides = [
        JoinSide(prs),
        *(
            JoinSide(df, "left" if keep_unmatched else "inner")
            for df in (content_df, author_df)
        ),
    ]
    return (
        join_chain(join_sides, PR_KEY)
        if pr_comment_info is None
        else _join_with_comment_lag(join_sides, pr_comment_info)
    )


def build_open_pr_features(
    pr_info_add_conversation: DataFrame,
    pr_features: DataFrame,
    author_features: DataFrame,
) -> DataFrame:
    """Return one row per open pull request with its curated features, null where a feature table has no match."""
    prs = pr_info_add_conversation.filter("state = 'open'").select(
        *PR_KEY, "additions", "deletions"
    )
    tables = (
        prs,
        pr_features.select(*PR_KEY, *CONTENT_FEATURES),
        author_features.select(*PR_KEY, *AUTHOR_FEATURES),
    )
    return join_chain(
        [
            JoinSide(df.dropDuplicates(list(PR_KEY)), "left", UNIQUE_KEY_SUMMARY)
            for df in tables
        ],
        PR_KEY,
    )


def with_comment_lag(prs: DataFrame, pr_comment_info: DataFrame) -> DataFrame:
    """Add the hours from creation to the latest parsable comment update time, or null if there is none."""
    return _join_with_comment_lag([JoinSide(prs)], pr_comment_info)


def update_lag() -> Column:
    """Return the hours from creation to the pull request's last update."""
    return hours_between("created_at", "updated_at").alias("last_pr_update")


def activity_lag() -> Column:
    """Return the hours from creation to the ``last_activity_at`` computed by ``get_latest_activity``."""
    return hours_between("created_at", "last_activity_at").alias("last_comment_update")


def _join_with_comment_lag(
    join_sides: list[JoinSide], pr_comment_info: DataFrame
) -> DataFrame:
    latest_comments_df = get_latest_activity(
        pr_comment_info, "belong_to_pr", parse_utc(col("updated_at"))
    )
    joined_df = join_chain(
        [*join_sides, JoinSide(latest_comments_df, "left", UNIQUE_KEY_SUMMARY)], PR_KEY
    )
    return joined_df.select("*", activity_lag()).drop("last_activity_at")
