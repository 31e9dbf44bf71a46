"""Evaluate whether text features improve merge prediction over numeric features alone."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, size

from pullcast.functions.text import distinct_words
from pullcast.models import keywords, linear
from pullcast.operators import curves, metrics
from pullcast.operators.history import OPENING_FEATURES, build_opening_features
from pullcast.operators.preparation import Dataset, nullify_non_finite
from pullcast.operators.splitting import chronological_split, get_test_rows
from pullcast.plans import model_reports
from pullcast.plans.linear import LOGISTIC_ITERATIONS
from pullcast.session import run_concurrently
from pullcast.sources.literals import create_small_df
from pullcast.sources.reports import write_reports
from pullcast.sources.schemas import PR_KEY, to_ddl
from pullcast.sources.tables import read_tables
from pullcast.workspace import materialize, resolve_output_folder

TOP_WORDS = 20

_COLUMNS = {
    "project": "string",
    "number": "bigint",
    "merged": "int",
    "word_count": "bigint",
    "known_words": "bigint",
    "probability": "double",
    "base_probability": "double",
}


def keyword_merge_model(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Predict merge probability for the newest closed crawled pull requests, with and without text features.

    ``base_probability`` comes from a class-balanced logistic model of the features available at creation time.
    ``probability`` comes from a model that adds one feature per word in the training set's titles and bodies.
    The result is empty if there are no training rows.
    """
    tables = read_tables(spark, folder, ("pr_list", "pr_details"), project)
    prs = build_opening_features(
        **tables, words=distinct_words("title", "body")
    ).filter("merged IS NOT NULL")
    split_df = chronological_split(
        materialize(nullify_non_finite(prs, OPENING_FEATURES))
    )
    dataset = Dataset(split_df, OPENING_FEATURES, ("merged",), medians_from_train=True)
    if not dataset.size.train_rows:
        return create_small_df(spark, [], to_ddl(_COLUMNS))

    test_df = get_test_rows(dataset.scaled).withColumn(
        "word_count", size("words").cast("bigint")
    )
    fit_tasks = [
        partial(fit, dataset, LOGISTIC_ITERATIONS)
        for fit in (linear.fit_logistic, keywords.fit_with_words)
    ]
    base_model, keyword_model = run_concurrently(spark, fit_tasks)
    test_df = linear.with_merge_probability(
        test_df, base_model, dataset
    ).withColumnRenamed("probability", "base_probability")
    scores = materialize(
        keywords.with_keyword_probability(
            test_df, keyword_model, OPENING_FEATURES
        ).select(*_COLUMNS)
    )

    words = keyword_model.filter("kind = 'word'").selectExpr(
        "term AS word", "coefficient", "abs(coefficient) AS abs_coefficient"
    )
    reports = {
        **model_reports.split_reports(dataset),
        "comparison": partial(_compare_models, scores),
        "vocabulary": lambda: words.agg(count("*").alias("word_count")),
        "top_words": lambda: words.orderBy(desc("abs_coefficient"), "word").limit(
            TOP_WORDS
        ),
    }
    write_reports(spark, resolve_output_folder(spark, output, "keywords"), reports)
    return scores


def _compare_models(scores: DataFrame) -> DataFrame:
    probability_cols = [
        col("probability").alias("with_words"),
        col("base_probability").alias("numbers_only"),
    ]
    unpivoted_df = scores.unpivot(
        [*PR_KEY, "merged"], probability_cols, "model", "probability"
    )
    auc_df = curves.curve_areas(
        curves.threshold_sweep(unpivoted_df, ["model"]), ["model"]
    )
    metrics_df = metrics.binary_metrics(unpivoted_df, ["model"]).join(auc_df, "model")
    return metrics_df.select(
        "model", "row_count", "accuracy", "roc_area", "majority_baseline"
    )
