"""Build flat tables from the archived API responses of a crawl."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    try_variant_get,
    when,
)

from pullcast.errors import OptionError
from pullcast.functions.payloads import (
    Fields,
    field,
    flatten,
    object_schema,
    parse_json_strict,
)
from pullcast.operators.joins import null_safe_join, distinct_pr_keys
from pullcast.operators.ordering import top_n_per_group
from pullcast.operators.paging import ITEM_ORDER, LISTING, Listings, failure_reason
from pullcast.operators.positions import (
    POSITION_COLUMN,
    filter_by_position,
    with_position,
)
from pullcast.sources import schemas
from pullcast.sources.schemas import PR_KEY

State = Literal["all", "open", "closed"]

# The pull request number of a detail row comes from the request, not from the response body.
_DETAIL_BODY = {
    path: data_type
    for path, data_type in schemas.PR_DETAIL_FIELDS.items()
    if path != "number"
}
_REQUEST = (*LISTING, "page", "response_id", "status")


def pr_list(
    listings: Listings,
    state: State = "all",
    limit: int | None = None,
    fields: Fields = schemas.PR_LIST_FIELDS,
) -> DataFrame:
    """Return the listed pull requests in ``state``, keeping only the first (newest) ``limit`` per listing if set."""
    if state not in ("all", "open", "closed"):
        raise OptionError(f"The state must be all, open or closed, not {state!r}.")
    items_df = listings.items(["pulls"], object_schema({"state": "string", **fields}))
    if state != "all":
        items_df = items_df.filter(col("item.state") == state)
    if limit:
        items_df = top_n_per_group(items_df, LISTING, ITEM_ORDER, limit, "item_rank")
    return items_df.select("project", *flatten(col("item"), fields))


def parse_detail_responses(responses: DataFrame) -> DataFrame:
    """Return all pull request detail responses, with the parsed body in ``detail`` (null if failed or unparsable)."""
    return responses.filter(col("endpoint") == "pull").select(
        *_REQUEST, _parse_detail()
    )


def get_latest_attempts(details: DataFrame) -> DataFrame:
    """Deduplicate the output of ``parse_detail_responses``, keeping the latest attempt for each pull request."""
    latest_attempt = max_by(
        struct("page", "response_id", "status", "detail"), "response_id"
    )
    return (
        details.groupBy(*LISTING)
        .agg(latest_attempt.alias("last"))
        .select(*LISTING, "last.*")
    )


def get_latest_listed_details(responses: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the latest detail response for each listed pull request, even if only an earlier attempt succeeded."""
    attempts_df = with_position(responses, "response_id").filter(
        "endpoint = 'pull' AND page = 1"
    )
    latest_df = attempts_df.groupBy("project", "pr_number").agg(
        F.max(struct("response_id", POSITION_COLUMN)).alias("last")
    )
    positions_df = latest_df.join(
        distinct_pr_keys(listed, "pr_number"), ["project", "pr_number"]
    ).select("last.*")
    return parse_detail_responses(filter_by_position(attempts_df, positions_df))


def flatten_details(details: DataFrame, *keep_cols: str) -> DataFrame:
    """Flatten each successfully parsed detail response into one row, with ``keep_cols`` appended."""
    return details.filter("detail IS NOT NULL").select(
        "project",
        col("pr_number").alias("number"),
        *flatten(col("detail"), _DETAIL_BODY),
        *keep_cols,
    )


def rejected_details(details: DataFrame) -> DataFrame:
    """Return the detail responses that failed or could not be parsed, with the failure reason."""
    return _with_failure_reason(details.filter("detail IS NULL"))


def rejected_pages(listings: Listings) -> DataFrame:
    """Return the pages whose latest attempt failed or could not be parsed, with the failure reason."""
    return _with_failure_reason(listings.ledger.filter("item_count IS NULL"))


def pr_files(listings: Listings, listed: DataFrame) -> DataFrame:
    """Return one row per changed file of each listed pull request."""
    return _flatten_listed_pr_items(listings, listed, "files", schemas.FILE_FIELDS)


def pr_reviews(listings: Listings, listed: DataFrame) -> DataFrame:
    """Return one row per review of each listed pull request."""
    return _flatten_listed_pr_items(listings, listed, "reviews", schemas.REVIEW_FIELDS)


def contributors(
    listings: Listings, listed: DataFrame, limit: int | None = None, ranked: bool = True
) -> DataFrame:
    """Return the first ``limit`` contributors of each project with pull requests. ``ranked`` adds ``item_rank``."""
    fields = schemas.CONTRIBUTOR_FIELDS
    items_df = listings.items(
        ["contributors"], object_schema(fields), ranked=ranked or bool(limit)
    )
    if limit:
        items_df = items_df.filter(col("item_rank") <= limit)
    contributors_df = items_df.select(
        "project", *(["item_rank"] if ranked else []), *flatten(col("item"), fields)
    )
    return null_safe_join(
        contributors_df, listed.select("project").distinct(), ["project"], "left_semi"
    )


def extract_first_nested_object(
    listings: Listings, path: str, fields: Fields
) -> DataFrame:
    """For each project, extract ``fields`` from the object at ``path`` in the first listed pull request with one."""
    root_field = path.split(".")[0]
    items_df = listings.items(["pulls"], object_schema({root_field: "variant"})).filter(
        "pr_number IS NULL"
    )
    item = col("item")
    is_object = try_variant_get(
        field(item, path, "variant"), "$", "map<string, variant>"
    ).isNotNull()
    field_cols = [
        field(item, f"{path}.{name}", data_type).alias(name.replace(".", "_"))
        for name, data_type in fields.items()
    ]
    first_object = min_by(struct(*field_cols), struct(*ITEM_ORDER))
    return (
        items_df.filter(is_object)
        .groupBy("project")
        .agg(first_object.alias("first"))
        .select("project", "first.*")
    )


def find_pending_requests(responses: DataFrame) -> DataFrame:
    """Return the crawl's outstanding requests, each with the page to resume from and the reason it is pending."""
    listings = Listings(responses)
    listed = (
        listings.pr_numbers()
        .select("project", col("number").alias("pr_number"))
        .distinct()
    )
    required_df = listed.select("project", inline(_required_requests())).unionByName(
        responses.select("project", lit("pulls").alias("endpoint")),
        allowMissingColumns=True,
    )
    listing_outcomes_df = listings.outcomes().select(
        *LISTING,
        coalesce("stop_page", col("last_page") + 1).alias("next_page"),
        "outcome",
    )
    outcome = when(col("detail").isNotNull(), "complete").otherwise(
        failure_reason(col("status"))
    )
    detail_outcomes_df = (
        parse_detail_responses(responses.filter(col("page") == 1))
        .groupBy(*LISTING)
        .agg(max_by(outcome, "response_id").alias("outcome"))
    )
    progress_df = null_safe_join(
        required_df.distinct(),
        listing_outcomes_df.unionByName(detail_outcomes_df, allowMissingColumns=True),
        LISTING,
        "left",
    )
    return progress_df.filter("outcome IS DISTINCT FROM 'complete'").selectExpr(
        *LISTING,
        "coalesce(next_page, 1) AS next_page",
        "coalesce(outcome, 'missing') AS reason",
    )


def find_incomplete_listings(
    listings: Listings, listed: DataFrame, endpoint: str
) -> DataFrame:
    """Return the listed pull requests whose ``endpoint`` listing is missing or incomplete, with its ``outcome``."""
    outcomes_df = (
        listings.outcomes()
        .filter(col("endpoint") == endpoint)
        .withColumnRenamed("pr_number", "number")
    )
    progress_df = (
        distinct_pr_keys(listed)
        .join(outcomes_df, list(PR_KEY), "left")
        .fillna({"outcome": "missing", "item_count": 0})
    )
    return progress_df.filter("outcome != 'complete'").select(
        *PR_KEY, "outcome", "stop_page", "item_count"
    )


def get_latest_versions(prs: DataFrame) -> DataFrame:
    """Deduplicate pull requests, keeping the most recently updated row for each.

    Ties are broken by the greatest values in the remaining columns, so the result does not depend on row order.
    """
    value_cols = [name for name in prs.columns if name not in (*PR_KEY, "updated_at")]
    latest_df = (
        prs.filter("number IS NOT NULL")
        .groupBy(*PR_KEY)
        .agg(F.max(struct("updated_at", *value_cols)).alias("row"))
    )
    return latest_df.select(*PR_KEY, "row.*").select(*prs.columns)


def detect_list_changes(stored_df: DataFrame, crawled_df: DataFrame) -> DataFrame:
    """Return the crawled pull requests to upsert, with ``outcome`` set to ``inserted`` or ``updated``.

    The stored row is kept when update times are equal, so reapplying the same crawl is idempotent. Only the keys
    and update times are read from ``stored_df``.
    """
    stored_versions_df = stored_df.selectExpr(
        *PR_KEY, "updated_at AS stored_at", "true AS is_stored"
    )
    joined_df = get_latest_versions(crawled_df).join(
        stored_versions_df, list(PR_KEY), "left"
    )
    changed_df = joined_df.filter(
        "is_stored IS NULL OR coalesce(updated_at > stored_at, updated_at IS NOT NULL)"
    )
    return changed_df.selectExpr(
        *crawled_df.columns, "if(is_stored, 'updated', 'inserted') AS outcome"
    )


def _parse_detail() -> Column:
    return when(
        col("status") == 200,
        parse_json_strict(col("body"), object_schema(_DETAIL_BODY)),
    ).alias("detail")


def _flatten_listed_pr_items(
    listings: Listings, listed: DataFrame, endpoint: str, fields: Fields
) -> DataFrame:
    items_df = listings.items([endpoint], object_schema(fields), only_prs=listed)
    return items_df.select("project", "pr_number", *flatten(col("item"), fields))


def _required_requests() -> Column:
    """Return the requests required for a pull request list row, as an array.

    Project contributors are always required; details, files and reviews only if ``pr_number`` is not null.
    """
    number = col("pr_number")

    def build_request(endpoint: str, pr_number: Column) -> Column:
        return struct(
            lit(endpoint).alias("endpoint"), pr_number.cast("bigint").alias("pr_number")
        )

    contributors_request = build_request("contributors", lit(None))
    pr_requests = [
        build_request(endpoint, number) for endpoint in ("pull", "files", "reviews")
    ]
    return when(number.isNull(), array(contributors_request)).otherwise(
        array(contributors_request, *pr_requests)
    )


def _with_failure_reason(requests: DataFrame) -> DataFrame:
    return requests.select(*_REQUEST, failure_reason(col("status")).alias("reason"))
