"""Pull request features derived from changed files: file types, folder counts and prior change counts."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    left,
    length,
    lit,
    substring_index,
    translate,
    when,
)

from pullcast.operators.history import tallies_before
from pullcast.operators.joins import null_safe_join
from pullcast.sources.schemas import PR_KEY
from pullcast.workspace import materialize

_FILE_KEY = ("project", "filename")


def with_file_features(prs: DataFrame, pr_files: DataFrame) -> DataFrame:
    """Add changed-file features to ``prs``, which must have one row per pull request and a ``created_at`` column.

    Files with a null name are ignored and the rest are deduplicated, using the maximum ``changes`` as the line count.
    A file's folder is the path before the last slash, and its type is the lowercased extension; both may be empty.
    ``main_type`` is the type with the most changed lines, with ties broken by ascending code point order.
    ``earlier_changes`` sums, over the files, the number of strictly earlier pull requests in the project that changed
    each file, and ``first_seen_files`` counts the files with none. Pull requests without files get 0 for the numeric
    features and a null ``main_type``.
    """
    grouped_files = pr_files.filter("filename IS NOT NULL").groupBy(
        "project", col("pr_number").alias("number"), "filename"
    )
    files_df = materialize(
        null_safe_join(
            grouped_files.agg(F.expr("coalesce(max(changes), 0) AS lines")), prs, PR_KEY
        )
    )
    history_df = tallies_before(
        files_df.select(*_FILE_KEY, "created_at", lit(1).alias("earlier")),
        _FILE_KEY,
        "created_at",
    )

    basename = substring_index("filename", "/", -1)
    extension = when(
        basename.contains("."), substring_index(basename, ".", -1)
    ).otherwise("")
    folder = left("filename", length("filename") - length(basename) - 1)
    typed_df = files_df.withColumn(
        "type", translate(extension, string.ascii_uppercase, string.ascii_lowercase)
    )
    enriched_df = null_safe_join(typed_df, history_df, [*_FILE_KEY, "created_at"])
    aggregations = {
        "file_count": count("*"),
        "changed_lines": F.sum("lines"),
        "earlier_changes": F.sum("earlier"),
        "first_seen_files": count_if(col("earlier") == 0),
    }
    type_totals_df = enriched_df.groupBy(*PR_KEY, "type").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    pr_totals_df = type_totals_df.groupBy(*PR_KEY).agg(
        *(F.sum(name).alias(name) for name in aggregations),
        count("*").alias("type_count"),
        F.expr("min(struct(-changed_lines, type)).type AS main_type"),
    )
    folder_counts_df = files_df.groupBy(*PR_KEY).agg(
        count_distinct(folder).alias("folder_count")
    )
    joined_df = prs.join(pr_totals_df, list(PR_KEY), "left").join(
        folder_counts_df, list(PR_KEY), "left"
    )
    feature_cols = "file_count changed_lines folder_count type_count main_type earlier_changes first_seen_files".split()
    return joined_df.select(*prs.columns, *feature_cols).fillna(0, feature_cols)
