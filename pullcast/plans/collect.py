"""Ingestion jobs that flatten an archive of API responses into tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pullcast.functions.payloads import Fields
from pullcast.operators import collection
from pullcast.operators.collection import State
from pullcast.operators.joins import null_safe_join
from pullcast.operators.paging import LISTING, PAGED_ENDPOINTS, Listings, item_key
from pullcast.plans.stored_crawl import (
    CheckpointedCrawl,
    ingest_details_and_report_rejects,
)
from pullcast.sources.schemas import REPOSITORY_FIELDS
from pullcast.sources.tables import read_table
from pullcast.workspace import resolve_output_folder


def ingest_crawl_archive(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    project: str | None = None,
    state: State = "all",
    max_prs: int | None = None,
    max_contributors: int | None = None,
    skip: Sequence[str] = (),
) -> DataFrame:
    """Write the five tables of every archived project as CSV and return their row counts.

    The pull request list is written first, and the other tables cover the pull requests in that stored list.
    Tables named in ``skip`` are left unchanged. A rerun with the same ``output`` rebuilds only the tables that
    were not completed for this archive and these options. Failed and unparseable responses are quarantined in
    the ``rejected_pages`` and ``rejected_details`` reports.
    """
    crawl = CheckpointedCrawl(
        spark, folder, resolve_output_folder(spark, output, "crawl"), project
    )
    crawl.store(state, max_prs, max_contributors, skip)
    return crawl.counts()


def explode_pages(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Explode each paginated listing into one row per item, as JSON text, up to the page where pagination stops."""
    items_df = Listings(_archive(spark, folder, project)).items(
        PAGED_ENDPOINTS, "string", ranked=True
    )
    key_col = item_key(col("endpoint"), col("item")).alias("item_key")
    return items_df.select(*LISTING, "item_rank", "page", key_col, "item")


def ingest_pr_list(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    state: State = "all",
    limit: int | None = None,
) -> DataFrame:
    """Return the archived pull requests, optionally filtered by ``state`` or capped at ``limit`` per listing."""
    return collection.pr_list(
        Listings(_archive(spark, folder, project), ["pulls"]), state, limit
    )


def ingest_pr_details(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return the details of each listed pull request. Those without a valid response go to ``rejected_details``."""
    responses_df = _archive(spark, folder, project)
    pr_numbers_df = Listings(responses_df, ["pulls"]).pr_numbers()
    return ingest_details_and_report_rejects(
        responses_df, pr_numbers_df, resolve_output_folder(spark, output, "details")
    )


def ingest_pr_files(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Return one row per changed file of each listed pull request, including the full patch."""
    listings = Listings(_archive(spark, folder, project), ["pulls", "files"])
    return collection.pr_files(listings, listings.pr_numbers())


def ingest_pr_reviews(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Return one row per review of each listed pull request."""
    listings = Listings(_archive(spark, folder, project), ["pulls", "reviews"])
    return collection.pr_reviews(listings, listings.pr_numbers())


def ingest_contributors(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return contributor logins and commit counts in listing order, for projects that have pull requests."""
    listings = Listings(_archive(spark, folder, project), ["pulls", "contributors"])
    return collection.contributors(listings, listings.pr_numbers(), limit)


def ingest_repo_metadata(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    path: str = "base.repo",
    fields: Fields = REPOSITORY_FIELDS,
) -> DataFrame:
    """Extract each project's description, language, timestamps and counters from its listed pull requests.

    ``path`` locates the nested JSON object, and ``fields`` maps dotted paths within it to Spark types.
    """
    return collection.extract_first_nested_object(
        Listings(_archive(spark, folder, project), ["pulls"]), path, fields
    )


def crawl_listing_audit(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Report each archived listing's outcome (complete, failed, unreadable or unfinished) and its stop page."""
    listings = Listings(_archive(spark, folder, project))
    return null_safe_join(
        listings.outcomes().drop("last_page"), listings.extra_attempts(), LISTING
    )


def crawl_resume_plan(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Return the pending requests of an interrupted or partially failed crawl, without sending them."""
    return collection.find_pending_requests(_archive(spark, folder, project))


def _archive(spark: SparkSession, folder: str, project: str | None) -> DataFrame:
    return read_table(spark, folder, "api_responses", project)
