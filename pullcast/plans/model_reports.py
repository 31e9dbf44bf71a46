"""Prediction output and report builders shared by the model jobs."""

from functools import partial

from pyspark.sql import DataFrame

from pullcast.operators import distributions, metrics
from pullcast.operators.preparation import Dataset
from pullcast.operators.splitting import get_test_rows, split_summary, get_train_rows
from pullcast.operators.validation import row_counts
from pullcast.sources.reports import Reports
from pullcast.sources.schemas import PR_KEY

SCORE_BINS = 30
TOP_FEATURES = 10


def select_predictions(scored_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Select the key, label and prediction columns, dropping the features."""
    label_cols = [name for name in ("merged", "ttc_hours") if name in dataset.labels]
    prediction_cols = [
        name
        for name in ("probability", "predicted_log_ttc")
        if name in scored_df.columns
    ]
    return metrics.with_predictions(
        scored_df.select(*dataset.keys, *label_cols, *prediction_cols)
    )


def row_count_reports(joined_df: DataFrame, dataset: Dataset) -> Reports:
    """Build reports of the row counts after joining, after filtering and in the training and test sets."""
    filtered_df = dataset.rows
    stages = {
        "joined": joined_df,
        "filtered": filtered_df,
        "train": get_train_rows(filtered_df),
        "test": get_test_rows(filtered_df),
    }
    return {"row_counts": partial(row_counts, stages), **split_reports(dataset)}


def split_reports(dataset: Dataset) -> Reports:
    """Build a report of the size and date range of the training and test sets."""
    return {"split_summary": partial(split_summary, dataset.rows)}


def ttc_reports(scores: DataFrame) -> Reports:
    return {"regression_metrics": partial(metrics.regression_metrics, scores)}


def residual_reports(scores: DataFrame) -> Reports:
    return {
        "residuals": partial(metrics.residuals, scores, "time_rank", *PR_KEY),
        "metrics_by_ttc_range": partial(metrics.metrics_by_range, scores),
    }


def merge_reports(scores: DataFrame) -> Reports:
    return {
        "confusion_matrix": partial(metrics.confusion_matrix, scores),
        "classification_report": partial(metrics.classification_report, scores),
    }


def histogram_reports(scores: DataFrame) -> Reports:
    measures = distributions.unpivot_score_measures(scores)
    return {
        "histograms": partial(
            distributions.histogram, measures, "value", ["measure"], SCORE_BINS
        )
    }
