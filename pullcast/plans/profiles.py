"""Data profiling jobs for exploring the data before model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, avg, col, count, desc, expr, lit, when

from pullcast.functions.times import hours_to_close
from pullcast.operators import distributions, labelling, preparation, splitting
from pullcast.operators.distributions import QUARTILES
from pullcast.operators.joins import union_batches
from pullcast.operators.ordering import top_n_per_group
from pullcast.operators.quantiles import approximate_quantiles, exact_quantiles
from pullcast.plans.inputs import (
    MULTITASK,
    PER_PROJECT,
    FeatureSource,
    load_feature_table,
    load_merge_split,
    load_wide_table,
)
from pullcast.sources.literals import create_small_df
from pullcast.sources.schemas import PR_KEY
from pullcast.sources.tables import read_table
from pullcast.workspace import materialize


def latest_prs(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    limit: int | None = 200
) -> DataFrame:
    """Return the newest pull requests per project. A limit of None or 0 returns all of them, ranked."""
    prs = read_table(spark, folder, "pr_list", project).select(*PR_KEY, "created_at")
    ranked_df = top_n_per_group(
        prs, PER_PROJECT, [desc("created_at"), desc("number")], limit, "newest_rank"
    )
    return ranked_df.select("project", "newest_rank", "number", "created_at")


def top_contributors(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    limit: int | None = 10
) -> DataFrame:
    """Return the contributors with the most commits per project. A limit of None or 0 returns all of them, ranked."""
    contributors = read_table(spark, folder, "contributors", project).select(
        "project", "login", "contributions"
    )
    order_by = [desc("contributions"), asc_nulls_last("login")]
    ranked_df = top_n_per_group(
        contributors, PER_PROJECT, order_by, limit, "contributor_rank"
    )
    return ranked_df.select("project", "contributor_rank", "login", "contributions")


def describe_target(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Compute exact summary statistics of raw and log time to close, per project."""
    measures = distributions.unpivot_ttc_measures(
        _read_prs_with_ttc(spark, folder, project), "project"
    )
    return distributions.describe(measures, "value", ("project", "measure"))


def ttc_histogram(
    spark: SparkSession, folder: str, *, project: str | None = None, bins: int = 50
) -> DataFrame:
    """Compute histograms of raw and log time to close, which show why the models train on the log target."""
    measures = distributions.unpivot_ttc_measures(
        _read_prs_with_ttc(spark, folder, project)
    )
    return distributions.histogram(measures, "value", ["measure"], bins)


def approx_ttc_quartiles(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Approximate the time-to-close quartiles per project in a single pass, with at most 0.01% rank error."""
    quartiles = approximate_quantiles("ttc_hours", list(QUARTILES.values()))
    quartile_cols = [
        quartiles[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return (
        _read_prs_with_ttc(spark, folder, project)
        .groupBy("project")
        .agg(count("*").alias("row_count"), *quartile_cols)
    )


def missing_value_counts(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Count missing values in the wide table's numeric features before imputation, per project."""
    labelled_df = labelling.with_time_to_close(load_wide_table(spark, folder, project))
    return preparation.missing_counts(
        labelled_df, labelling.get_feature_names(labelled_df), PER_PROJECT
    )


def approx_column_medians(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Approximate the medians of the wide table's numeric features in a single pass, with at most 0.01% rank error."""
    wide_df = load_wide_table(spark, folder, project)
    features = labelling.get_feature_names(wide_df)
    # Add a null placeholder per feature so that each gets an output row even if the table is empty.
    nulls_df = create_small_df(
        spark,
        [(index, None) for index in range(len(features))],
        "position int, value double",
    )
    medians = (
        preparation.unpivot_features(wide_df, features)
        .unionByName(nulls_df)
        .groupBy("position")
        .agg(
            count("value").alias("finite_count"),
            approximate_quantiles("value", 0.5).alias("median_value"),
        )
    )
    return medians.select(
        preparation.feature_at_position(features), "finite_count", "median_value"
    )


def class_balance(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    source: FeatureSource = "curated"
) -> DataFrame:
    """Compute the merged and unmerged class proportions and the majority baseline for the training and test sets."""
    return preparation.class_balance(
        load_merge_split(spark, folder, project, source).filter("train_rows > 0")
    )


def split_summary(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    source: FeatureSource = "curated"
) -> DataFrame:
    """Return the size and date range of each project's training and test sets in ``per_project_dataset``."""
    labelled_df = labelling.build_labelled_rows(
        load_feature_table(spark, folder, project, source, with_comments=False),
        MULTITASK,
    )
    split_df = splitting.chronological_split(
        labelled_df.select(*PR_KEY, "created_at"), PER_PROJECT
    )
    return splitting.split_summary(split_df.filter("train_rows > 0"), PER_PROJECT)


def row_funnel(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    max_hours: float | None = labelling.MAX_HOURS
) -> DataFrame:
    """Count the rows remaining per project after joining and after each time-to-close filter."""
    loaded_counts = (
        read_table(spark, folder, "pr_info", project)
        .groupBy("project")
        .agg(count("*").alias("loaded_rows"))
    )
    return loaded_counts.join(
        labelling.ttc_filter_funnel(load_wide_table(spark, folder, project), max_hours),
        "project",
    )


def compare_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Compare all crawled and curated projects by merge rate, comment activity, median time to close and size."""
    ttc_hours = hours_to_close()
    prs = union_batches(
        load_feature_table(spark, folder, source=origin).select(
            lit(origin).alias("origin"),
            "project",
            expr("int(merged) AS merged"),
            expr("int(last_comment_update IS NOT NULL) AS active"),
            when(ttc_hours.between(0, labelling.MAX_HOURS), ttc_hours).alias(
                "ttc_hours"
            ),
            col("additions").cast("double"),
        )
        for origin in ("crawled", "curated")
    )
    prs = materialize(prs)
    group_cols = ["origin", "project"]
    rates = prs.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        avg("merged").alias("merge_rate"),
        avg("active").alias("activity_share"),
    )
    measures = prs.unpivot(group_cols, ["ttc_hours", "additions"], "measure", "value")
    medians = (
        exact_quantiles(measures, "value", {"median": 0.5}, (*group_cols, "measure"))
        .groupBy(*group_cols)
        .agg(
            expr(
                "max(median) FILTER (WHERE measure = 'ttc_hours') AS median_ttc_hours"
            ),
            expr(
                "max(median) FILTER (WHERE measure = 'additions') AS median_additions"
            ),
        )
    )
    return rates.join(medians, group_cols, "left")


def _read_prs_with_ttc(
    spark: SparkSession, folder: str, project: str | None
) -> DataFrame:
    return labelling.with_time_to_close(
        read_table(spark, folder, "pr_info_add_conversation", project)
    )
