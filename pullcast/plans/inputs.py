"""Loaders for the derived tables and datasets shared by multiple jobs."""

from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from pullcast.errors import OptionError
from pullcast.operators import features
from pullcast.operators.joins import join_wide
from pullcast.operators.labelling import TaskConfig
from pullcast.operators.preparation import Dataset, prepare_dataset
from pullcast.operators.splitting import chronological_split
from pullcast.session import run_concurrently
from pullcast.sources.schemas import FEATURE_TABLE, PR_KEY
from pullcast.sources.tables import read_table, read_tables, resolve_table_path
from pullcast.workspace import materialize

# Features are either built from the curated or crawled tables, or read from a feature job's stored output.
FeatureSource = Literal["curated", "crawled", "stored"]

CRAWLED_TABLES = ("pr_list", "pr_details", "pr_reviews", "contributors")
CURATED_TABLES = (
    "pr_info_add_conversation",
    "pr_features",
    "author_features",
    "pr_comment_info",
)
WIDE_TABLES = ("pr_info", "pr_features", "author_features", "pr_info_add_conversation")

PER_PROJECT = ("project",)

# Task configs for the feature table.
TTC_TASK = TaskConfig(predicts_ttc=True, lags="both", boolean_features=True)
MERGE_TASK = TaskConfig(predicts_merge=True, lags="raw")
MERGE_TASK_WITHOUT_LAGS = TaskConfig(predicts_merge=True)
MULTITASK = TaskConfig(predicts_merge=True, predicts_ttc=True)

# Task configs for the wide table.
WIDE_TTC_TASK = TaskConfig(predicts_ttc=True, max_hours=None, lags="raw")
WIDE_CAPPED_TTC_TASK = TaskConfig(predicts_ttc=True, lags="raw")


def read_crawled_tables(
    spark: SparkSession, folder: str, project: str | None = None
) -> dict[str, DataFrame]:
    """Read the input tables for ``build_crawled_features``, keyed by parameter name.

    ``pr_list``, ``pr_details`` and ``contributors`` are scanned several times. Unlike Parquet, CSV cannot prune long
    text columns, and it has one file per project, so CSV inputs are materialized to parse them only once.
    """
    tables = read_tables(spark, folder, CRAWLED_TABLES, project)
    pruned_tables = {
        "pr_list": features.with_text_lengths(tables["pr_list"]),
        "pr_details": tables["pr_details"].select(*PR_KEY, *features.SIZE_FEATURES),
        "contributors": tables["contributors"],
    }
    csv_table_names = [
        name
        for name in pruned_tables
        if resolve_table_path(spark, folder, name).endswith(".csv")
    ]
    materialized_dfs = run_concurrently(
        spark, [partial(materialize, pruned_tables[name]) for name in csv_table_names]
    )
    return tables | pruned_tables | dict(zip(csv_table_names, materialized_dfs))


def load_feature_table(
    spark: SparkSession,
    folder: str,
    project: str | None = None,
    source: FeatureSource = "curated",
    with_comments: bool = True,
) -> DataFrame:
    """Load one feature row per closed pull request. Jobs without lag features skip reading the curated comments."""
    if source == "curated":
        table_names = [
            name
            for name in CURATED_TABLES
            if with_comments or name != "pr_comment_info"
        ]
        return features.build_curated_features(
            **read_tables(spark, folder, table_names, project)
        )
    if source == "crawled":
        return features.build_crawled_features(
            **read_crawled_tables(spark, folder, project)
        )
    if source == "stored":
        return read_table(spark, folder, FEATURE_TABLE, project)
    raise OptionError(f"The source must be curated, crawled or stored, not {source!r}.")


def load_wide_table(
    spark: SparkSession,
    folder: str,
    project: str | None = None,
    leftmost_only: bool = False,
) -> DataFrame:
    """Join the four curated tables. Only the leftmost ``created_at`` is kept, because it is the sort key."""
    tables = read_tables(spark, folder, WIDE_TABLES, project)
    return join_wide(
        list(tables.values()), keep_leftmost=None if leftmost_only else ["created_at"]
    )


def load_feature_dataset(
    spark: SparkSession,
    folder: str,
    task_config: TaskConfig,
    project: str | None = None,
    source: FeatureSource = "curated",
    by: Sequence[str] = (),
) -> Dataset:
    """Load the feature table and prepare it according to ``task_config``."""
    return prepare_dataset(
        load_feature_table(
            spark, folder, project, source, with_comments=task_config.lags != "none"
        ),
        task_config,
        by,
    )


def load_merge_split(
    spark: SparkSession, folder: str, project: str | None, source: FeatureSource
) -> DataFrame:
    """Load the keys, time ranks and labels of the ``MERGE_TASK`` dataset without reading its feature columns."""
    features_df = load_feature_table(
        spark, folder, project, source, with_comments=False
    )
    labelled_df = features_df.filter("merged IS NOT NULL").selectExpr(
        *PR_KEY, "created_at", "int(merged) AS merged"
    )
    return chronological_split(labelled_df, tie_breakers=["merged"])
