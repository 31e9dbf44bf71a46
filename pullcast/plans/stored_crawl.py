"""Write a crawl's five CSV tables to an output folder, with checkpoints so that an interrupted run can resume."""

import json
import logging
from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from pullcast.errors import OptionError
from pullcast.operators import collection
from pullcast.operators.collection import State
from pullcast.operators.joins import broadcast_if_small, union_batches
from pullcast.operators.paging import Listings
from pullcast.session import run_concurrently
from pullcast.sources import files
from pullcast.sources.csv_tables import read_csv, write_csv, write_empty_csv
from pullcast.sources.reports import write_reports
from pullcast.sources.schemas import TABLE_SCHEMAS
from pullcast.sources.tables import fingerprint, read_table
from pullcast.workspace import materialize

# Maps each crawl table to its pull request number column, if it has one.
CRAWL_TABLE_SORT_KEYS = {
    "pr_list": "number",
    "pr_details": "number",
    "pr_files": "pr_number",
    "pr_reviews": "pr_number",
    "contributors": None,
}

log = logging.getLogger(__name__)


class CheckpointedCrawl:
    """Resumable crawl writer. Each table's completion marker records the archive and options it was built from."""

    def __init__(
        self, spark: SparkSession, folder: str, output: str, project: str | None = None
    ):
        self.spark = spark
        self.output = output
        self.project = project
        self.responses = read_table(spark, folder, "api_responses", project)
        load_projects = partial(
            materialize, self.responses.select("project").distinct()
        )
        self._archive, self._projects = run_concurrently(
            spark, [partial(fingerprint, spark, folder, "api_responses"), load_projects]
        )

    def store(
        self,
        state: State = "all",
        max_prs: int | None = None,
        max_contributors: int | None = None,
        skip: Sequence[str] = (),
    ) -> None:
        """Write ``pr_list``, then its dependent tables concurrently, omitting any that are skipped or up to date."""
        if unknown_tables := set(skip) - CRAWL_TABLE_SORT_KEYS.keys():
            raise OptionError(
                f"Cannot skip {sorted(unknown_tables)}: the tables are {', '.join(CRAWL_TABLE_SORT_KEYS)}."
            )

        list_lineage = self._origin(state, max_prs)
        if "pr_list" not in skip and self._note("pr_list") != list_lineage:
            self._write(
                "pr_list",
                list_lineage,
                lambda: collection.pr_list(self.listings, state, max_prs),
            )

        list_version = self._note("pr_list") or fingerprint(
            self.spark, self.output, "pr_list"
        )
        lineage_by_table = {
            name: self._origin(list_version)
            for name in CRAWL_TABLE_SORT_KEYS
            if name != "pr_list"
        }
        lineage_by_table["contributors"] = self._origin(list_version, max_contributors)
        pending_tables = [
            name
            for name in lineage_by_table
            if name not in skip and self._note(name) != lineage_by_table[name]
        ]
        if not pending_tables:
            return
        pr_keys_df = materialize(
            read_table(self.spark, self.output, "pr_list", self.project).select(
                "project", "number"
            )
        )
        listings = self.listings
        builders = {
            "pr_details": lambda: ingest_details_and_report_rejects(
                self.responses, pr_keys_df, self.output
            ),
            "pr_files": lambda: collection.pr_files(listings, pr_keys_df),
            "pr_reviews": lambda: collection.pr_reviews(listings, pr_keys_df),
            "contributors": lambda: collection.contributors(
                listings, pr_keys_df, max_contributors, ranked=False
            ),
        }
        run_concurrently(
            self.spark,
            [
                partial(self._write, name, lineage_by_table[name], builders[name])
                for name in pending_tables
            ],
        )

    def counts(self) -> DataFrame:
        """Read the tables back and count rows and distinct pull requests per archived project and table."""

        def read_keys(name: str) -> DataFrame:
            return read_csv(
                self.spark, self._path(name), TABLE_SCHEMAS[name]
            ).selectExpr(
                "project",
                f"'{name}' AS table_name",
                f"bigint({CRAWL_TABLE_SORT_KEYS[name] or 'NULL'}) AS number",
                "true AS is_row",
            )

        placeholder_df = self._projects.select(
            "project",
            explode(lit(list(CRAWL_TABLE_SORT_KEYS))).alias("table_name"),
            expr("bigint(NULL) AS number"),
            expr("false AS is_row"),
        )
        existing_tables = [
            name
            for name in CRAWL_TABLE_SORT_KEYS
            if files.exists(self.spark, self._path(name))
        ]
        keys_df = union_batches(
            [
                placeholder_df,
                *run_concurrently(
                    self.spark, [partial(read_keys, name) for name in existing_tables]
                ),
            ]
        )
        counts_df = keys_df.groupBy("project", "table_name").agg(
            expr("count_if(is_row) AS row_count"),
            expr(
                "if(table_name = 'contributors', NULL, count(DISTINCT number)) AS pr_count"
            ),
            expr("bool_or(NOT is_row) AS is_archived"),
        )
        return counts_df.filter("is_archived").drop("is_archived")

    def of_archived_projects(self, df: DataFrame) -> DataFrame:
        return df.join(self._projects_to_join, "project", "left_semi")

    @cached_property
    def _projects_to_join(self) -> DataFrame:
        return broadcast_if_small(self._projects)

    @cached_property
    def listings(self) -> Listings:
        listings = Listings(self.responses)
        write_reports(
            self.spark,
            self.output,
            {"rejected_pages": lambda: collection.rejected_pages(listings)},
        )
        return listings

    def _write(
        self, name: str, lineage: str, build_df: Callable[[], DataFrame]
    ) -> None:
        path = self._path(name)
        columns = list(TABLE_SCHEMAS[name])
        # Materialize before overwriting anything, so a failed rebuild leaves the existing table intact.
        df = materialize(build_df().select(*columns))
        is_new_table = not files.exists(self.spark, path)
        files.write_marker(self.spark, self._note_path(name), "")
        unmatched_projects_df = self._projects.join(
            df.select("project").distinct(), "project", "left_anti"
        )
        _, empty_projects_df = run_concurrently(
            self.spark,
            [partial(write_csv, df, path), partial(materialize, unmatched_projects_df)],
        )
        if not empty_projects_df.isEmpty():
            write_empty_csv(empty_projects_df, columns, path, is_new_table)
        files.write_marker(self.spark, self._note_path(name), lineage)
        log.info("Stored %s", path)

    def _origin(self, *options: object) -> str:
        return json.dumps([self._archive, self.project, *options])

    def _note(self, name: str) -> str | None:
        return files.read_marker(self.spark, self._note_path(name))

    def _note_path(self, name: str) -> str:
        return f"{self.output}/_finished/{name}"

    def _path(self, name: str) -> str:
        return f"{self.output}/{name}.csv"


def ingest_details_and_report_rejects(
    responses_df: DataFrame, pr_keys_df: DataFrame, output: str
) -> DataFrame:
    """Return the details of the listed pull requests. Report those with no valid response in ``rejected_details``."""
    latest_df = materialize(
        collection.get_latest_listed_details(responses_df, pr_keys_df)
    )
    write_reports(
        responses_df.sparkSession,
        output,
        {"rejected_details": lambda: collection.rejected_details(latest_df)},
    )
    return collection.flatten_details(latest_df)
