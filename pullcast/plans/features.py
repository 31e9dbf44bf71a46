"""Feature extraction: one row per closed pull request, stored per project as ``pr_extracted_features``.

Running a job for all projects overwrites its whole table; running it for one project overwrites only that project.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pullcast.functions.times import parse_utc
from pullcast.operators import collection, features, validation
from pullcast.operators.changed_files import with_file_features
from pullcast.operators.history import (
    HISTORY_FEATURES,
    reviewer_history,
    with_history_features,
)
from pullcast.operators.paging import Listings
from pullcast.plans.inputs import (
    CURATED_TABLES,
    read_crawled_tables,
    load_feature_table,
    load_wide_table,
)
from pullcast.plans.stored_crawl import CheckpointedCrawl
from pullcast.session import run_concurrently
from pullcast.sources import files
from pullcast.sources.reports import write_reports
from pullcast.sources.schemas import FEATURE_TABLE, PR_KEY
from pullcast.sources.tables import (
    read_table_like,
    read_table,
    read_tables,
    replace_table,
    write_by_project,
)
from pullcast.workspace import materialize, resolve_output_folder

# Reviews and comments are aggregated before the join, so their duplicate keys cause no fan-out.
_ACTIVITY_TABLES = ("pr_reviews", "pr_comment_info")


def crawled_pr_features(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build size, author and activity lag features for every closed pull request in the crawled tables.

    Duplicate pull request numbers and logins cause join fan-out; the ``repeated_keys`` report lists them.
    """
    tables = read_crawled_tables(spark, folder, project)
    return _write_features(
        features.build_crawled_features(**tables),
        tables,
        project,
        resolve_output_folder(spark, output, "features"),
    )


def curated_pr_features(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build text, file, author and comment features for closed pull requests matched across the curated tables.

    Duplicate rows cause join fan-out; the ``repeated_keys`` report lists their keys.
    """
    tables = read_tables(spark, folder, CURATED_TABLES, project)
    return _write_features(
        features.build_curated_features(**tables),
        tables,
        project,
        resolve_output_folder(spark, output, "features"),
    )


def curated_pr_features_left(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build ``curated_pr_features`` with left joins, leaving missing text or author features null.

    The ``row_counts`` report compares the row count of the result with that of each input.
    """
    output = resolve_output_folder(spark, output, "features")
    tables = read_tables(spark, folder, CURATED_TABLES, project)
    features_df = _write_features(
        features.build_curated_features(**tables, keep_unmatched=True),
        tables,
        project,
        output,
    )
    write_reports(
        spark,
        output,
        {
            "row_counts": lambda: validation.row_counts(
                {**tables, FEATURE_TABLE: features_df}
            )
        },
    )
    return features_df


def archive_to_features(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build the feature table from archived responses. An interrupted run resumes from the tables in ``output``."""
    output = resolve_output_folder(spark, output, "features")
    crawl = CheckpointedCrawl(spark, folder, output, project)
    crawl.store()
    # The output folder may also contain ingested tables for projects from another archive.
    tables = {
        name: crawl.of_archived_projects(table)
        for name, table in read_crawled_tables(spark, output, project).items()
    }
    return _write_features(
        features.build_crawled_features(**tables), tables, project, output
    )


def pr_history_features(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute the project backlog and author history as of each listed pull request's creation time.

    Later events are excluded. The result is stored per project as ``pr_history_features``.
    """
    prs = materialize(
        collection.get_latest_versions(
            read_table(spark, folder, "pr_list", project)
        ).drop("title", "body")
    )
    history_df = with_history_features(prs).select(
        *PR_KEY, "user_login", "created_at", *HISTORY_FEATURES
    )
    return replace_table(
        history_df,
        resolve_output_folder(spark, output, "history"),
        "pr_history_features",
        project,
    )


def reviewer_history_features(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute each reviewer's response time per crawled pull request, with point-in-time history and open workload."""
    tables = read_tables(spark, folder, ("pr_list", "pr_reviews"), project)
    prs = collection.get_latest_versions(tables["pr_list"]).drop("title", "body")
    history_df = reviewer_history(prs, tables["pr_reviews"])
    return replace_table(
        history_df,
        resolve_output_folder(spark, output, "history"),
        "reviewer_history_features",
        project,
    )


def pr_file_features(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute file type, folder and prior change count features for every archived pull request.

    The ``incomplete_file_listings`` report lists pull requests whose file listing is missing or truncated.
    """
    output = resolve_output_folder(spark, output, "files")
    listings = Listings(
        read_table(spark, folder, "api_responses", project), ("pulls", "files")
    )
    listed_prs = collection.pr_list(listings).select(*PR_KEY, "created_at").dropna()
    prs = materialize(features.get_earliest_created_at(listed_prs))

    def write_file_features() -> DataFrame:
        features_df = with_file_features(prs, collection.pr_files(listings, prs))
        return replace_table(features_df, output, "pr_file_features", project)

    reports = {
        "incomplete_file_listings": lambda: collection.find_incomplete_listings(
            listings, prs, "files"
        )
    }
    return run_concurrently(
        spark, [write_file_features, lambda: write_reports(spark, output, reports)]
    )[0]


def replace_project_features(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Refresh the feature table in ``output`` from the archived crawl, overwriting only the projects it covers.

    The first run initializes the table from the crawled tables in ``folder``.
    """
    output = resolve_output_folder(spark, output, "features")
    marker_path = f"{output}/_finished/{FEATURE_TABLE}"

    def initialize_table() -> None:
        if not files.exists(spark, marker_path):
            write_by_project(
                load_feature_table(spark, folder, source="crawled"),
                output,
                FEATURE_TABLE,
            )
            files.write_marker(spark, marker_path, folder)

    _, recrawled_df = run_concurrently(
        spark,
        [
            initialize_table,
            lambda: materialize(_build_features_from_archive(spark, folder)),
        ],
    )
    write_by_project(recrawled_df, output, FEATURE_TABLE)
    return read_table_like(recrawled_df, output, FEATURE_TABLE)


def wide_pr_table(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    leftmost_only: bool = False,
) -> DataFrame:
    """Left join ``pr_info`` with the other three curated tables, dropping their leftover index columns.

    Duplicate column names are suffixed as ``name_x`` and ``name_y``; ``leftmost_only`` keeps only the leftmost column.
    """
    return load_wide_table(spark, folder, project, leftmost_only)


def normalize_timestamps(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Parse each comment's two timestamp strings as UTC and count the parse failures per row."""
    comments_df = read_table(spark, folder, "pr_comment_info", project)
    non_null_count = expr("int(created_at IS NOT NULL) + int(updated_at IS NOT NULL)")
    timestamp_cols = [
        parse_utc(col(name)).alias(name) for name in ("created_at", "updated_at")
    ]
    parsed_df = comments_df.select(
        "id", "project", "belong_to_pr", non_null_count.alias("given"), *timestamp_cols
    )
    return parsed_df.withColumn("unreadable", col("given") - non_null_count).drop(
        "given"
    )


def author_merge_rate(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Compute the fraction of each author's closed pull requests that were merged, per project."""
    return features.author_merge_rates(read_table(spark, folder, "pr_list", project))


def pr_review_lags(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Join closed pull requests with their reviews and compute the hours from creation to each review."""
    tables = read_tables(spark, folder, ("pr_list", "pr_reviews"), project)
    return features.review_lags(
        features.closed(tables["pr_list"]), tables["pr_reviews"]
    )


def _write_features(
    rows: DataFrame,
    input_tables: Mapping[str, DataFrame],
    project: str | None,
    output: str,
) -> DataFrame:
    """Write the feature table and a duplicate key report for its inputs, and return the table as read back."""
    spark = rows.sparkSession
    tables_to_check = {
        name: table
        for name, table in input_tables.items()
        if name not in _ACTIVITY_TABLES
    }
    reports = {"repeated_keys": lambda: validation.repeated_keys(tables_to_check)}
    write = partial(replace_table, rows, output, FEATURE_TABLE, project)
    return run_concurrently(
        spark, [write, lambda: write_reports(spark, output, reports)]
    )[0]


def _build_features_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Build the same rows as ``archive_to_features`` without writing the intermediate tables."""
    responses = read_table(spark, folder, "api_responses")
    listings = Listings(responses, ("pulls", "reviews", "contributors"))
    pr_numbers = materialize(listings.pr_numbers())
    return features.build_crawled_features(
        materialize(features.with_text_lengths(collection.pr_list(listings))),
        collection.flatten_details(
            collection.get_latest_listed_details(responses, pr_numbers)
        ),
        collection.pr_reviews(listings, pr_numbers),
        collection.contributors(listings, pr_numbers),
    )
