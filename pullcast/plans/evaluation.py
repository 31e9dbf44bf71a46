"""Evaluation jobs for the ``model_scores`` prediction log, which may cover multiple models and projects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pullcast.operators import curves, distributions, metrics
from pullcast.operators.thresholds import choose_threshold
from pullcast.plans.model_reports import SCORE_BINS
from pullcast.sources.schemas import PR_KEY
from pullcast.sources.tables import read_table

PER_MODEL = ("model",)
PER_MODEL_AND_PROJECT = ("model", "project")


def regression_metrics(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Compute time-to-close error metrics, in hours, per model and project."""
    return metrics.regression_metrics(
        _read_scores(spark, folder, project), PER_MODEL_AND_PROJECT
    )


def metrics_by_ttc_range(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    ranges: Sequence[tuple[float, float]] = metrics.TTC_RANGES,
) -> DataFrame:
    """Compute each model's error metrics bucketed by actual time to close. ``ranges`` are in hours and may overlap."""
    return metrics.metrics_by_range(
        _read_scores(spark, folder, project), PER_MODEL, ranges
    )


def prediction_residuals(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Return every valid time-to-close prediction in hours, with its residual and absolute error."""
    return metrics.residuals(_read_scores(spark, folder, project), "model", *PR_KEY)


def prediction_histograms(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    bins: int = SCORE_BINS,
) -> DataFrame:
    """Compute histograms of each model's residuals, absolute errors and merge probabilities."""
    measures_df = distributions.unpivot_score_measures(
        _read_scores(spark, folder, project), "model"
    )
    return distributions.histogram(measures_df, "value", ("model", "measure"), bins)


def validation_loss(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Compute mean squared log error, binary cross-entropy and their sum per model and project."""
    return metrics.compute_losses(
        _read_scores(spark, folder, project), PER_MODEL_AND_PROJECT
    )


def multitask_metrics(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Return merge and time-to-close metrics in long format for the models that predict both."""
    return metrics.multitask_metrics(_read_scores(spark, folder, project), PER_MODEL)


def compare_models(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Rank the models per project and task, and include a naive baseline for comparison."""
    return metrics.rank_models(_read_scores(spark, folder, project))


def confusion_matrix(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Count predictions by actual and predicted merge outcome per model and project."""
    return metrics.confusion_matrix(
        _read_scores(spark, folder, project), PER_MODEL_AND_PROJECT
    )


def binary_metrics(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Compute accuracy, precision, recall and F1 of the merge predictions per model and project."""
    return metrics.binary_metrics(
        _read_scores(spark, folder, project), PER_MODEL_AND_PROJECT
    ).drop("majority_baseline")


def classification_report(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with macro and weighted averages, per model and project."""
    return metrics.classification_report(
        _read_scores(spark, folder, project), PER_MODEL_AND_PROJECT
    )


def roc_curve(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant points."""
    return curves.roc_curve(
        curves.threshold_sweep(_read_scores(spark, folder, project), PER_MODEL),
        PER_MODEL,
    )


def roc_auc(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Compute the exact ROC AUC per model and project."""
    return _compute_curve_areas(spark, folder, project).drop("pr_area")


def approx_roc_auc(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Approximate each model's ROC AUC to within 0.001, without sorting the prediction log."""
    return curves.approximate_roc_area(_read_scores(spark, folder, project), PER_MODEL)


def precision_recall_curve(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Compute each model's exact precision and recall at every threshold."""
    return curves.precision_recall_curve(
        curves.threshold_sweep(_read_scores(spark, folder, project), PER_MODEL),
        PER_MODEL,
    )


def precision_recall_auc(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Compute the precision-recall AUC per model and project using the trapezoidal rule."""
    return _compute_curve_areas(spark, folder, project).selectExpr(
        *PER_MODEL_AND_PROJECT,
        "positives + negatives AS row_count",
        "positives",
        "pr_area",
    )


def score_density(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    points: int = distributions.DENSITY_POINTS,
) -> DataFrame:
    """Compute a kernel density estimate of each model's merge probabilities, including unlabelled predictions."""
    scores_df = _read_scores(spark, folder, project).filter(metrics.has_probability())
    return distributions.kernel_density(scores_df, "probability", PER_MODEL, points)


def choose_merge_threshold(
    spark: SparkSession, folder: str, *, project: str | None = None
) -> DataFrame:
    """Tune each model's merge threshold for F1 on earlier scores and compare it with the 0.5 default on later ones."""
    return choose_threshold(_read_scores(spark, folder, project), PER_MODEL)


def _read_scores(spark: SparkSession, folder: str, project: str | None) -> DataFrame:
    return read_table(spark, folder, "model_scores", project)


def _compute_curve_areas(
    spark: SparkSession, folder: str, project: str | None
) -> DataFrame:
    sweep_df = curves.threshold_sweep(
        _read_scores(spark, folder, project), PER_MODEL_AND_PROJECT
    )
    return curves.curve_areas(sweep_df, PER_MODEL_AND_PROJECT)
