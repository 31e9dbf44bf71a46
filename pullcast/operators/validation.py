"""Key uniqueness and referential integrity checks for the inputs of the feature jobs."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from pullcast.functions.text import quoted
from pullcast.operators.joins import union_batches
from pullcast.sources.schemas import PR_KEY


class KeyConstraint(NamedTuple):
    """A table's unique ``key`` within a project, and the ``parent`` table that its foreign key ``number`` references."""

    key: str
    parent: str | None = None
    number: str = "number"


KEY_CONSTRAINTS = {
    "pr_list": KeyConstraint("number"),
    "pr_details": KeyConstraint("number", "pr_list"),
    "pr_reviews": KeyConstraint("id", "pr_list", "pr_number"),
    "contributors": KeyConstraint("login"),
    "pr_info": KeyConstraint("number"),
    "pr_features": KeyConstraint("number", "pr_info"),
    "author_features": KeyConstraint("number", "pr_info"),
    "pr_info_add_conversation": KeyConstraint("number", "pr_info"),
    "pr_comment_info": KeyConstraint("id", "pr_info", "belong_to_pr"),
}


def validate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, null keys, duplicate keys, conflicting keys and orphaned rows per table and project.

    Rows with the same key are compared by a 64-bit hash of their values to avoid shuffling text.
    """
    by = ("table_name", "project")
    checks = (
        _aggregate_by_key(tables)
        .groupBy(*by)
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(if(key IS NULL, copies, 0)) AS null_keys"),
            expr("count_if(key IS NOT NULL AND copies > 1) AS repeated_keys"),
            expr("count_if(key IS NOT NULL AND differs) AS conflicting_keys"),
        )
    )
    return checks.join(_count_orphans(tables), list(by), "left")


def repeated_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the non-null keys that have more than one row and would cause fan-out in a join."""
    duplicates = _aggregate_by_key(tables).filter("key IS NOT NULL AND copies > 1")
    return duplicates.selectExpr("table_name", "project", "key", "copies AS row_count")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_batches(
        df.agg(lit(name).alias("name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def _count_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows without a parent row per table and project, grouping all tables by pull request in one shuffle."""
    parents = {
        name: KEY_CONSTRAINTS[name].parent
        for name in tables
        if KEY_CONSTRAINTS[name].parent
    }
    related_tables = sorted({*parents, *parents.values()})
    pr_keys = union_batches(
        tables[name].selectExpr(
            "project", f"{KEY_CONSTRAINTS[name].number} AS number", f"{index} AS source"
        )
        for index, name in enumerate(related_tables)
    )
    counts_per_pr = pr_keys.groupBy(*PR_KEY).agg(
        *(
            expr(f"count_if(source = {index}) AS {name}")
            for index, name in enumerate(related_tables)
        )
    )
    orphan_counts = counts_per_pr.groupBy("project").agg(
        *(
            expr(f"sum(if(number IS NULL OR {parent} = 0, {name}, 0)) AS {name}")
            for name, parent in parents.items()
        )
    )
    return orphan_counts.unpivot("project", list(parents), "table_name", "orphan_rows")


def _aggregate_by_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each key's row count (``copies``) and whether its rows have conflicting values (``differs``)."""

    def aggregate_table(name: str, df: DataFrame) -> DataFrame:
        key = KEY_CONSTRAINTS[name].key
        # xxhash64 skips nulls, so include a null indicator for each column.
        row_hash = f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in map(quoted, df.columns))})"
        key_stats = df.groupBy("project", key).agg(
            expr("count(*) AS copies"),
            expr(f"min({row_hash}) != max({row_hash}) AS differs"),
        )
        return key_stats.selectExpr(
            f"'{name}' AS table_name",
            "project",
            f"string({key}) AS key",
            "copies",
            "differs",
        )

    return union_batches(aggregate_table(name, df) for name, df in tables.items())
