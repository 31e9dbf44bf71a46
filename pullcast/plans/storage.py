"""Table maintenance jobs: export, load, upsert, append and validate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from pullcast.errors import OptionError
from pullcast.functions.text import NULL_MARKERS
from pullcast.operators import collection, validation
from pullcast.operators.joins import drop_index_columns, filter_to_listed_prs
from pullcast.operators.ordering import with_rank
from pullcast.plans.collect import ingest_pr_list, ingest_pr_reviews
from pullcast.sources.csv_tables import write_csv
from pullcast.sources.keyed_table import VERSION_COLUMN, KeyedTable
from pullcast.sources.reports import write_reports
from pullcast.sources.schemas import PR_KEY
from pullcast.sources.tables import read_table_like, read_table, read_tables
from pullcast.workspace import resolve_output_folder

PREVIEW_ROWS = 5


def sink_csv(
    spark: SparkSession,
    folder: str,
    *,
    table: str = "pr_details",
    project: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export a table as CSV with headers, partitioned by project, and return the data read back from the export.

    Overwrites any previous export, or only the partition for ``project`` if one is given.
    """
    output = resolve_output_folder(spark, output, "export")
    write_csv(
        read_table(spark, folder, table, project),
        f"{output}/{table}.csv",
        "table",
        project,
    )
    return scan_csv(spark, output, table=table, project=project, missing=())


def scan_csv(
    spark: SparkSession,
    folder: str,
    *,
    table: str = "pr_list",
    project: str | None = None,
    missing: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Load a table from CSV files with LF or CRLF line endings. Empty strings and values in ``missing`` become null."""
    return read_table(spark, folder, table, project, formats=["csv"], missing=missing)


def scan_project_table(
    spark: SparkSession,
    folder: str,
    *,
    table: str,
    project: str,
    output: str | None = None,
) -> DataFrame:
    """Return one project's rows ranked by pull request number, and write the ``shape`` and ``preview`` reports."""
    df = drop_index_columns(read_table(spark, folder, table, project))
    sort_columns = [
        name
        for name in ("number", "pr_number", "belong_to_pr", "id", "login")
        if name in df.columns
    ]
    ranked_df = with_rank(df, (), sort_columns, "row_rank").select(
        "row_rank", *df.columns
    )
    shape_exprs = [
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
    ]
    reports = {
        "shape": lambda: ranked_df.agg(*shape_exprs),
        "preview": lambda: ranked_df.filter(col("row_rank") <= PREVIEW_ROWS),
    }
    write_reports(spark, resolve_output_folder(spark, output, "project"), reports)
    return ranked_df


def upsert_pr_list(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the archived crawl into ``<output>/current_pr_list``, which has one row per pull request.

    The first run initializes the table from ``pr_list``. Only inserted and updated rows are written.
    The ``outcome`` column reports whether this run inserted, updated or kept each row.
    """
    table = KeyedTable(
        spark, f"{resolve_output_folder(spark, output, 'list')}/current_pr_list", PR_KEY
    )
    crawled_df = ingest_pr_list(spark, folder)
    if table.version() is None:
        initial_df = collection.get_latest_versions(
            read_table(spark, folder, "pr_list").select(*crawled_df.columns)
        )
        table.upsert(initial_df.withColumn("outcome", lit("inserted")), 0)
    version = table.version() + 1
    table.upsert(
        collection.detect_list_changes(table.read("updated_at"), crawled_df), version
    )
    outcome = when(col(VERSION_COLUMN) == version, col("outcome")).otherwise("kept")
    return table.read_versioned().withColumn("outcome", outcome).drop(VERSION_COLUMN)


def append_review_batches(
    spark: SparkSession,
    folder: str,
    *,
    batch: str = "archive",
    output: str | None = None,
) -> DataFrame:
    """Write the stored reviews and the archived reviews, labeled ``batch``, to one table and read it back.

    Rows are not merged or deduplicated. The table is partitioned by batch, so rewriting a batch
    overwrites its partition instead of appending duplicates.
    """
    if batch == "stored":
        raise OptionError(
            "The name 'stored' is taken by the reviews that are appended to."
        )
    output = resolve_output_folder(spark, output, "reviews")
    archived_df = ingest_pr_reviews(spark, folder).select(
        lit(batch).alias("batch"), "*"
    )
    stored_df = read_table(spark, folder, "pr_reviews").withColumn(
        "batch", lit("stored")
    )
    batches_df = archived_df.unionByName(stored_df, allowMissingColumns=True)
    writer = batches_df.write.partitionBy("batch").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(f"{output}/review_batches.parquet", mode="overwrite")
    return read_table_like(batches_df, output, "review_batches")


def restrict_to_listed_prs(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Return the detail and review rows whose pull request appears in its project's ``pr_list``."""
    tables = read_tables(
        spark, folder, ("pr_list", "pr_details", "pr_reviews"), project
    )
    details_df = tables["pr_details"].selectExpr(
        "'pr_details' AS table_name",
        *PR_KEY,
        "bigint(NULL) AS review_id",
        "user_login",
        "updated_at AS event_at",
    )
    reviews_df = tables["pr_reviews"].selectExpr(
        "'pr_reviews' AS table_name",
        "project",
        "pr_number AS number",
        "id AS review_id",
        "user_login",
        "submitted_at AS event_at",
    )
    return filter_to_listed_prs(details_df.unionByName(reviews_df), tables["pr_list"])


def validate_pr_tables(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Count null, duplicate and conflicting keys and orphaned rows in every input table of the feature jobs."""
    return validation.validate_keys(
        read_tables(spark, folder, list(validation.KEY_CONSTRAINTS), project)
    )
