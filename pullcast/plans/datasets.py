"""Jobs that build labelled, split, imputed and standardized datasets for model training."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pullcast.operators import splitting
from pullcast.operators.features import closed
from pullcast.operators.labelling import MAX_HOURS, LagMode
from pullcast.operators.preparation import (
    prepare_dataset,
    with_balanced_weights,
    with_polynomial_features,
)
from pullcast.plans import inputs
from pullcast.plans.inputs import (
    PER_PROJECT,
    FeatureSource,
    load_feature_dataset,
    load_wide_table,
)
from pullcast.sources.schemas import PR_KEY
from pullcast.sources.tables import read_table


def chronological_split(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    train_share: float = splitting.TRAIN_FRACTION,
) -> DataFrame:
    """Rank each project's pull requests by creation time; the oldest ``train_share`` go to train, the rest to test."""
    prs_df = read_table(spark, folder, "pr_info", project).select(*PR_KEY, "created_at")
    split_df = splitting.chronological_split(prs_df, PER_PROJECT, train_share)
    return split_df.select("project", "time_rank", "number", "created_at", "split")


def approx_chronological_split(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    train_share: float = splitting.TRAIN_FRACTION,
) -> DataFrame:
    """Split all pull requests at one cutoff time approximating ``train_share``. Use when exact ranks are not needed."""
    prs_df = read_table(spark, folder, "pr_info", project).select(*PR_KEY, "created_at")
    return splitting.split_at_cutoff(prs_df, train_share)


def regression_dataset(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    source: FeatureSource = "curated",
    max_hours: float | None = MAX_HOURS,
    lags: LagMode = "both",
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Build the standardized time-to-close dataset from pull requests that closed within ``max_hours``."""
    config = replace(inputs.TTC_TASK, max_hours=max_hours, lags=lags, exclude=exclude)
    return load_feature_dataset(spark, folder, config, project, source).as_table()


def classification_dataset(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    source: FeatureSource = "curated",
    lags: LagMode = "raw",
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Build the standardized merge classification dataset, with no limit on time to close."""
    config = replace(inputs.MERGE_TASK, lags=lags, exclude=exclude)
    return load_feature_dataset(spark, folder, config, project, source).as_table()


def multitask_dataset(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    source: FeatureSource = "curated",
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Build the standardized dataset with both labels.

    Lag features are excluded because they are not known while a pull request is open.
    """
    return load_feature_dataset(
        spark, folder, replace(inputs.MULTITASK, exclude=exclude), project, source
    ).as_table()


def per_project_dataset(
    spark: SparkSession,
    folder: str,
    *,
    source: FeatureSource = "curated",
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Build ``multitask_dataset`` with median imputation, splitting and scaling applied per project."""
    config = replace(inputs.MULTITASK, exclude=exclude)
    return load_feature_dataset(
        spark, folder, config, source=source, by=PER_PROJECT
    ).as_table()


def wide_regression_dataset(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Build the standardized wide-table dataset for the linear time-to-close model, with no limit on time to close."""
    return prepare_dataset(
        load_wide_table(spark, folder, project),
        replace(inputs.WIDE_TTC_TASK, exclude=exclude),
    ).as_table()


def wide_classification_dataset(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Build the standardized wide-table dataset of closed pull requests for the logistic merge model."""
    wide_df = load_wide_table(spark, folder, project, leftmost_only=True)
    return prepare_dataset(
        closed(wide_df), replace(inputs.MERGE_TASK, exclude=exclude)
    ).as_table()


def polynomial_features(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Build standardized degree-2 polynomial wide-table features for pull requests closed within 1000 hours."""
    return with_polynomial_features(
        prepare_dataset(
            load_wide_table(spark, folder, project), inputs.WIDE_CAPPED_TTC_TASK
        )
    ).as_table()


def feature_statistics(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    source: FeatureSource = "curated",
) -> DataFrame:
    """Return the missing-value counts, exact medians, and training means and scales for ``regression_dataset``."""
    return load_feature_dataset(
        spark, folder, inputs.TTC_TASK, project, source
    ).statistics.drop("position")


def balanced_class_weights(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    source: FeatureSource = "curated",
) -> DataFrame:
    """Weight each training row so that the merged and unmerged classes have equal total weight."""
    train_df = splitting.get_train_rows(
        inputs.load_merge_split(spark, folder, project, source)
    )
    return with_balanced_weights(train_df).select(
        "time_rank", *PR_KEY, "merged", "weight"
    )
