"""Read paginated listings from an archive of API responses.

A collector reads a listing page by page. It stops before a failed or unparseable page, and after a page that is
not full. A first scan of the response bodies builds a small page index (``ledger``), which determines the pages to
include and the pull requests listed. The index records each response's position, so a second scan can parse just
the requested fields of the included pages without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    from_json,
    lit,
    posexplode_outer,
    struct,
    when,
)

from pullcast.functions.payloads import parse_items
from pullcast.operators.joins import (
    null_safe_join,
    broadcast_if_small,
    distinct_pr_keys,
)
from pullcast.operators.ordering import with_running_totals
from pullcast.operators.positions import (
    POSITION_COLUMN,
    filter_by_position,
    with_position,
)
from pullcast.workspace import materialize

LISTING = ("project", "endpoint", "pr_number")
ITEM_ORDER = ("page", "position")
PAGE_SIZE = 100

# Maps each paginated endpoint to the key field of its items.
ITEM_KEYS = {
    "pulls": "number",
    "files": "filename",
    "reviews": "id",
    "contributors": "login",
}
PAGED_ENDPOINTS = tuple(ITEM_KEYS)


class Listings:
    """Reader for the paginated listings of the given ``endpoints`` in an archive.

    ``ledger`` is the page index, with one row per listing and page describing the latest attempt. Its ``item_count``
    is null if that attempt failed or could not be parsed.
    """

    def __init__(
        self, responses: DataFrame, endpoints: Sequence[str] = PAGED_ENDPOINTS
    ):
        self._endpoints = endpoints
        self._responses = with_position(responses, "response_id").filter(
            col("endpoint").isin(*endpoints)
        )
        attempts = self._responses.withColumn(
            "items", _parse_page_items("struct<number: bigint>")
        ).selectExpr(
            *LISTING,
            "page",
            f"struct(response_id, {POSITION_COLUMN}, status, array_size(items) AS item_count,"
            " if(endpoint = 'pulls', items.number, NULL) AS numbers) AS attempt",
        )
        latest_attempts = attempts.groupBy(*LISTING, "page").agg(
            F.max("attempt").alias("attempt")
        )
        self.ledger = materialize(latest_attempts.select(*LISTING, "page", "attempt.*"))

    def pr_numbers(self) -> DataFrame:
        """Return the project and ``number`` of every listed pull request, using only the page index."""
        return self._taken_pages(["pulls"]).select(
            "project", explode("numbers").alias("number")
        )

    def items(
        self,
        endpoints: Sequence[str],
        item_schema: str,
        ranked: bool = False,
        only_prs: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per item on an included page: its listing key, ``page``, ``position`` and parsed ``item``.

        ``ranked`` adds ``item_rank``, the 1-based rank within the listing. ``only_prs`` restricts the result to the
        listings of those pull requests.
        """
        included_pages = self._taken_pages(endpoints).select(
            *LISTING, "page", POSITION_COLUMN, "item_count"
        )
        if only_prs is not None:
            included_pages = null_safe_join(
                included_pages,
                distinct_pr_keys(only_prs, "pr_number"),
                ("project", "pr_number"),
            )
        responses = filter_by_position(
            self._responses.filter(col("endpoint").isin(*endpoints)), included_pages
        )
        pages = responses.select(
            *LISTING,
            "page",
            POSITION_COLUMN,
            _parse_page_items(item_schema).alias("items"),
        )
        if ranked:
            totals = with_running_totals(
                included_pages, LISTING, ["page"], ["item_count"]
            )
            offsets = materialize(
                totals.selectExpr(
                    POSITION_COLUMN, "running_item_count - item_count AS earlier_items"
                )
            )
            pages = pages.join(broadcast_if_small(offsets), POSITION_COLUMN)
        # Included pages are never empty. A plain explode would push down a non-empty filter that parses every body.
        items = pages.select("*", posexplode_outer("items").alias("position", "item"))
        rank_cols = (
            [expr("earlier_items + position + 1 AS item_rank")] if ranked else []
        )
        return items.select(*LISTING, *rank_cols, *ITEM_ORDER, "item")

    def outcomes(self) -> DataFrame:
        """Return one row per listing with its outcome, stop page, item count, ignored page count and ``last_page``."""
        stop = col("stop")
        listings = (
            _with_stop_page(self.ledger)
            .groupBy(*LISTING, "stop")
            .agg(
                F.sum(when(_is_included_page(), col("item_count")).otherwise(0)).alias(
                    "item_count"
                ),
                count_if(col("page") > stop["page"]).alias("ignored_pages"),
                F.max("page").alias("last_page"),
            )
        )
        outcome = (
            when(stop.isNull(), "unfinished")
            .when(stop["item_count"].isNotNull(), "complete")
            .otherwise(failure_reason(stop["status"]))
        )
        outcome_cols = [outcome.alias("outcome"), stop["page"].alias("stop_page")]
        return listings.select(
            *LISTING, *outcome_cols, "item_count", "ignored_pages", "last_page"
        )

    def extra_attempts(self) -> DataFrame:
        """Count the retried requests per listing."""
        pages = self._responses.groupBy(*LISTING, "page").agg(
            count_distinct("response_id").alias("attempts")
        )
        return pages.groupBy(*LISTING).agg(
            F.sum(col("attempts") - 1).alias("extra_attempts")
        )

    def _taken_pages(self, endpoints: Sequence[str]) -> DataFrame:
        if missing_endpoints := set(endpoints) - set(self._endpoints):
            raise ValueError(
                f"These listings were opened without the endpoints {sorted(missing_endpoints)}."
            )
        return _with_stop_page(
            self.ledger.filter(col("endpoint").isin(*endpoints))
        ).filter(_is_included_page())


def failure_reason(status: Column) -> Column:
    """Classify a response without a usable body as ``failed`` (non-200 status) or ``unreadable``."""
    return when(status != 200, "failed").otherwise("unreadable")


def item_key(endpoint: Column, item_json: Column) -> Column:
    """Extract the endpoint's key field from an item's JSON string."""
    keys = (
        when(endpoint == name, from_json(item_json, f"{key} string")[key])
        for name, key in ITEM_KEYS.items()
    )
    return coalesce(*keys)


def _parse_page_items(item_schema: str) -> Column:
    return when(col("status") == 200, parse_items(col("body"), item_schema))


def _with_stop_page(page_index: DataFrame) -> DataFrame:
    """Add ``stop``, the page at which each listing's pagination stops, or null if all its pages are valid and full."""
    is_stop_page = coalesce("item_count", lit(0)) < PAGE_SIZE
    first_stop_page = F.min(when(is_stop_page, struct("page", "status", "item_count")))
    return null_safe_join(
        page_index,
        page_index.groupBy(*LISTING).agg(first_stop_page.alias("stop")),
        LISTING,
    )


def _is_included_page() -> Column:
    return expr("item_count > 0 AND (stop IS NULL OR page <= stop.page)")
