"""Individual steps of the feature and model jobs, for debugging unexpected values and dropped rows."""

from pyspark.sql import DataFrame, SparkSession

from pullcast.functions.payloads import Fields
from pullcast.functions.times import hours_to_close
from pullcast.operators import collection, features, labelling, metrics, preparation
from pullcast.operators.joins import null_safe_join
from pullcast.operators.ordering import top_n_per_group
from pullcast.operators.paging import Listings
from pullcast.operators.quantiles import exact_quantiles
from pullcast.plans import inputs
from pullcast.plans.inputs import (
    PER_PROJECT,
    FeatureSource,
    load_feature_table,
    load_wide_table,
)
from pullcast.sources.schemas import PR_KEY, REPOSITORY_FIELDS
from pullcast.sources.tables import read_table, read_tables
from pullcast.workspace import materialize

NESTED_FIELDS = {
    "number": "bigint",
    "user.login": "string",
    **{f"base.repo.{name}": dtype for name, dtype in REPOSITORY_FIELDS.items()},
}


def flatten_json_fields(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    fields: Fields = NESTED_FIELDS,
) -> DataFrame:
    """Extract ``fields``, a mapping from dotted JSON paths of any depth to Spark types, from each archived list item."""
    listings = Listings(read_table(spark, folder, "api_responses", project), ["pulls"])
    return collection.pr_list(listings, fields=fields)


def filter_closed(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Return the closed pull requests in ``pr_list`` with a merged flag, including those with a null author."""
    prs = features.closed(read_table(spark, folder, "pr_list", project))
    return prs.select(
        *PR_KEY, "user_login", *features.PR_TIMESTAMP_COLUMNS, features.is_merged()
    )


def text_lengths(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Return the title and body length, in code points, of each pull request in ``pr_list``."""
    lengths_df = features.with_text_lengths(
        read_table(spark, folder, "pr_list", project)
    )
    return lengths_df.select(*PR_KEY, "title_length", "body_length")


def hours_between(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Compute the signed hours from creation to last update and to close, before any filtering."""
    prs = read_table(spark, folder, "pr_info_add_conversation", project)
    return prs.select(
        *PR_KEY, features.update_lag(), hours_to_close().alias("ttc_hours")
    )


def join_pr_attributes(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Inner join ``pr_list`` to its changed line and file counts. Duplicate keys fan out; unmatched rows are dropped."""
    tables = read_tables(spark, folder, ("pr_list", "pr_details"), project)
    return features.with_size_features(
        tables["pr_list"].select(*PR_KEY, "state"), tables["pr_details"]
    )


def join_contributions(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Left join ``pr_list`` to each author's commit count, defaulting to 0 for unknown authors."""
    tables = read_tables(spark, folder, ("pr_list", "contributors"), project)
    return features.with_contributions(
        tables["pr_list"].select(*PR_KEY, "user_login"), tables["contributors"]
    )


def join_back_aggregate(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Join each closed pull request with a non-null author to that author's merge rate and its underlying counts."""
    pr_list = read_table(spark, folder, "pr_list", project)
    prs = features.closed(pr_list).select(*PR_KEY, "user_login")
    return null_safe_join(
        prs, features.author_merge_rates(pr_list), features.AUTHOR_KEY
    )


def last_activity_lag(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Compute the hours from creation to the latest comment for each curated pull request, regardless of state."""
    tables = read_tables(
        spark, folder, ("pr_info_add_conversation", "pr_comment_info"), project
    )
    prs = tables["pr_info_add_conversation"].select(*PR_KEY, "created_at")
    return features.with_comment_lag(prs, tables["pr_comment_info"])


def sort_by_number(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    source: FeatureSource = "curated",
    limit: int | None = None,
) -> DataFrame:
    """Rank the feature table by pull request number within each project. Set ``limit`` to preview the first rows."""
    return top_n_per_group(
        load_feature_table(spark, folder, project, source),
        PER_PROJECT,
        ["number"],
        limit,
        "row_rank",
    )


def resolve_join_suffixes(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Return the wide table used by the logistic model, taking each duplicate column from the leftmost table."""
    return load_wide_table(spark, folder, project, leftmost_only=True)


def filter_ttc_range(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    max_hours: float | None = labelling.MAX_HOURS,
) -> DataFrame:
    """Return the curated pull requests that have both timestamps and closed within ``max_hours``, with their labels."""
    labelled_df = labelling.with_time_to_close(
        read_table(spark, folder, "pr_info_add_conversation", project), max_hours
    )
    return labelled_df.select(*PR_KEY, "created_at", "closed_at", *labelling.TTC_LABELS)


def log_durations(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    source: FeatureSource = "curated",
) -> DataFrame:
    """Return the raw and log-transformed time to close and lag features of the regression rows."""
    df = labelling.build_labelled_rows(
        load_feature_table(spark, folder, project, source), inputs.TTC_TASK
    )
    return df.select(
        *PR_KEY,
        *(
            name
            for raw_col in ("ttc_hours", *features.LAG_FEATURES)
            for name in (raw_col, f"log_{raw_col}")
        ),
    )


def select_numeric_features(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Select the wide table's candidate features as doubles, with booleans as 0/1 and non-finite values as null."""
    df = labelling.cast_booleans_to_int(load_wide_table(spark, folder, project))
    feature_cols = labelling.get_feature_names(df)
    return preparation.nullify_non_finite(
        df.select(*PR_KEY, *feature_cols), feature_cols
    )


def column_medians(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Compute the exact median of each numeric feature in the wide table, omitting features with no finite values."""
    wide_df = load_wide_table(spark, folder, project)
    feature_cols = labelling.get_feature_names(wide_df)
    unpivoted_df = preparation.unpivot_features(
        materialize(wide_df.select(*feature_cols)), feature_cols
    )
    medians = exact_quantiles(
        unpivoted_df, "value", {"median_value": 0.5}, ["position"]
    )
    return medians.select(preparation.feature_at_position(feature_cols), "median_value")


def impute_median(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    source: FeatureSource = "curated",
    medians_from_train: bool = False,
) -> DataFrame:
    """Return ``regression_dataset`` after median imputation but before feature scaling."""
    features_df = load_feature_table(spark, folder, project, source)
    return preparation.prepare_dataset(
        features_df, inputs.TTC_TASK, medians_from_train=medians_from_train
    ).as_table(scale=False)


def threshold_scores(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Return each valid merge probability in the prediction log with its predicted class."""
    scores = read_table(spark, folder, "model_scores", project).filter(
        metrics.has_probability()
    )
    return metrics.with_predictions(
        scores.select("model", *PR_KEY, "merged", "probability")
    )
