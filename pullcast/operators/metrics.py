"""Evaluation metrics for predictions, grouped by any columns ``by``.

A scored table has ground truth in ``merged`` (boolean or 0/1) and ``ttc_hours``, and model outputs in
``probability`` and ``predicted_log_ttc``. Each metric uses only the rows that are valid for its task. All are
plain aggregates, so they are partially aggregated within each input partition and are unaffected by group skew.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expm1,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    row_number,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from pullcast.functions.numbers import is_finite, ratio_or_zero
from pullcast.operators.joins import join_group_summary

MERGE_THRESHOLD = 0.5
# Caps the loss of a fully confident wrong prediction, which would otherwise be infinite.
MAX_LOG_LOSS = 100.0
# Ranges in hours: under a day, under a week, under a month, and longer.
TTC_RANGES = ((0, 24), (24, 168), (168, 720), (720, math.inf))
# Maps each confusion matrix cell to its (actual, predicted) class.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def has_probability() -> Column:
    return col("probability").between(0, 1)


def has_merge_score() -> Column:
    return col("merged").isNotNull() & has_probability()


def has_ttc_score() -> Column:
    return (
        (col("ttc_hours") >= 0)
        & is_finite("ttc_hours")
        & is_finite("predicted_log_ttc")
    )


def predicted_class() -> Column:
    """Return 1 if the merge probability is strictly above ``MERGE_THRESHOLD``, else 0."""
    return (col("probability") > MERGE_THRESHOLD).cast("int")


def is_correct() -> Column:
    return predicted_class() == col("merged").cast("int")


def predicted_hours() -> Column:
    """Invert the ln(1 + hours) transform. The result is not clamped, so it can be negative or infinite."""
    return expm1("predicted_log_ttc")


def residual() -> Column:
    """Return the actual minus the predicted time to close, in hours."""
    return col("ttc_hours") - predicted_hours()


def with_predictions(scores: DataFrame) -> DataFrame:
    """Add ``predicted`` and ``predicted_hours``, each directly after the raw model output it is derived from."""
    derived_cols = {
        "probability": predicted_class().alias("predicted"),
        "predicted_log_ttc": predicted_hours().alias("predicted_hours"),
    }
    columns: list[Column | str] = []
    for name in scores.columns:
        columns += [name, derived_cols[name]] if name in derived_cols else [name]
    return scores.select(*columns)


def residuals(scores: DataFrame, *keep: str) -> DataFrame:
    """Return each valid time-to-close prediction in hours, with its signed and absolute error."""
    return scores.filter(has_ttc_score()).select(
        *keep,
        "ttc_hours",
        predicted_hours().alias("predicted_hours"),
        residual().alias("residual"),
        F.abs(residual()).alias("abs_error"),
    )


def r_squared(actual: Column, error: Column) -> Column:
    """Return an R-squared aggregate.

    It is null for a single row. If all actual values are equal, it is 1 for a perfect fit and 0 otherwise.
    """
    mse = avg(error * error)
    r2 = when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual)))
    return r2.when(count("*") > 1, (F.max(F.abs(error)) == 0).cast("double"))


def log_residual() -> Column:
    """Return the residual on the log scale that regressors are trained on."""
    return log1p("ttc_hours") - col("predicted_log_ttc")


def log_r_squared() -> Column:
    return r_squared(log1p("ttc_hours"), log_residual()).alias("r2_log")


def error_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the errors in hours. Apply them to rows with a valid time-to-close score."""
    error = residual()
    mae = avg(F.abs(error))
    mse = avg(error * error)
    r2 = r_squared(col("ttc_hours"), error)
    return {
        "row_count": count("*"),
        "mae": mae,
        "mae_days": mae / 24,
        "mse": mse,
        "rmse": sqrt(mse),
        "r2": r2,
    }


def regression_metrics(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute MAE in hours and days, MSE, RMSE and R-squared."""
    return (
        scores.filter(has_ttc_score())
        .groupBy(*by)
        .agg(*alias_columns(error_aggregates()))
    )


def metrics_by_range(
    scores: DataFrame,
    by: Sequence[str] = (),
    ranges: Sequence[tuple[float, float]] = TTC_RANGES,
) -> DataFrame:
    """Compute MAE and R-squared per range of actual time to close. Ranges are [low, high) and may overlap."""
    hours = col("ttc_hours")
    range_labels = [
        when(
            (hours >= low) & (hours < high),
            f"{low:.12g}+" if math.isinf(high) else f"{low:.12g}-{high:.12g}",
        )
        for low, high in dict.fromkeys(map(tuple, ranges))
    ]
    in_range_df = scores.withColumn("ttc_range", explode(array(*range_labels))).filter(
        "ttc_range IS NOT NULL"
    )
    return regression_metrics(in_range_df, (*by, "ttc_range")).select(
        *by, "ttc_range", "row_count", "mae", "r2"
    )


def confusion_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the confusion matrix counts. Apply them to rows with a valid merge score."""
    cell_index = col("merged").cast("int") * 2 + predicted_class()
    return {
        name: count_if(cell_index == actual * 2 + predicted)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    }


def confusion_counts(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with the columns ``tn``, ``fp``, ``fn`` and ``tp``."""
    return (
        scores.filter(has_merge_score())
        .groupBy(*by)
        .agg(*alias_columns(confusion_aggregates()))
    )


def accuracy() -> Column:
    """Return the fraction of correct predictions, computed from the ``confusion_counts`` columns."""
    return expr("try_divide(tn + tp, tn + fp + fn + tp) AS accuracy")


def confusion_matrix(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return four rows per group, one for each (actual, predicted) pair, including zero counts."""
    stack_args = ", ".join(
        f"{actual}, {predicted}, {name}"
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return confusion_counts(scores, by).selectExpr(
        *by, f"stack(4, {stack_args}) AS (actual, predicted, row_count)"
    )


def binary_metrics(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, the merged class's precision, recall and F1, and the majority-class baseline accuracy."""
    return confusion_counts(scores, by).select(
        *by,
        expr("tn + fp + fn + tp AS row_count"),
        accuracy(),
        *alias_columns(precision_recall_f1("tp", "fp", "fn")),
        expr(
            "try_divide(greatest(tp + fn, tn + fp), tn + fp + fn + tp) AS majority_baseline"
        ),
    )


def classification_report(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support for both classes, with their macro and support-weighted averages."""
    neg_metrics = precision_recall_f1("tn", "fn", "fp")
    pos_metrics = precision_recall_f1("tp", "fp", "fn")
    neg_support = expr("tn + fp")
    pos_support = expr("tp + fn")
    total_support = neg_support + pos_support
    denominator = greatest(total_support, lit(1))
    macro_avg = {
        name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in pos_metrics
    }
    weighted_avg = {
        name: (neg_metrics[name] * neg_support + pos_metrics[name] * pos_support)
        / denominator
        for name in pos_metrics
    }
    entries = [
        struct(
            lit(entry).alias("entry"), *alias_columns(metrics), support.alias("support")
        )
        for entry, metrics, support in (
            ("not_merged", neg_metrics, neg_support),
            ("merged", pos_metrics, pos_support),
            ("macro_avg", macro_avg, total_support),
            ("weighted_avg", weighted_avg, total_support),
        )
    ]
    return confusion_counts(scores, by).select(*by, inline(array(*entries)), accuracy())


def log_loss() -> Column:
    """Return the per-row cross-entropy, or null if the merge score is invalid."""
    true_class_prob = expr("if(boolean(merged), probability, 1 - probability)")
    # log(0) is null in Spark and least() skips nulls, so a probability of 0 yields MAX_LOG_LOSS.
    return when(has_merge_score(), least(-log(true_class_prob), lit(MAX_LOG_LOSS)))


def compute_losses(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the neural network training losses: MSE on log hours, binary cross-entropy, and their sum."""
    log_error = when(has_ttc_score(), log_residual())
    losses_df = scores.groupBy(*by).agg(
        count(log_error).alias("ttc_rows"),
        avg(log_error * log_error).alias("mse_loss"),
        count(log_loss()).alias("merge_rows"),
        avg(log_loss()).alias("bce_loss"),
    )
    return losses_df.withColumn("total_loss", col("mse_loss") + col("bce_loss"))


def multitask_metrics(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute merge and time-to-close metrics in long format, over the rows that are valid for both tasks."""
    metrics = scores.filter(has_merge_score() & has_ttc_score()).groupBy(*by)
    metrics = metrics.agg(
        *alias_columns(confusion_aggregates()), *alias_columns(error_aggregates())
    )
    class_metrics = {
        name.removesuffix("_score"): value
        for name, value in precision_recall_f1("tp", "fp", "fn").items()
    }
    metrics_by_task = {
        "merge": [*CONFUSION_CELLS, "accuracy", *class_metrics],
        "ttc": ["mae", "mse"],
    }
    stack_rows = [
        f"'{task}', '{metric}', double(`{metric}`)"
        for task, names in metrics_by_task.items()
        for metric in names
    ]
    return metrics.select("*", accuracy(), *alias_columns(class_metrics)).selectExpr(
        *by,
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (task, metric, metric_value)",
    )


def rank_models(scores: DataFrame) -> DataFrame:
    """Rank the models within each project and task, alongside a naive baseline that ignores the features.

    Time-to-close models are scored by MAE, with always predicting the mean as the baseline. Merge models are scored by
    accuracy, with always predicting the majority class as the baseline.
    """
    by = ("project", "model")
    errors_df = residuals(scores, *by)
    means_df = errors_df.groupBy(*by).agg(avg("ttc_hours").alias("mean_hours"))
    ttc_df = (
        join_group_summary(errors_df, means_df, by)
        .groupBy(*by)
        .agg(
            lit("ttc").alias("task"),
            count("*").alias("row_count"),
            avg("abs_error").alias("score"),
            avg(F.abs(col("ttc_hours") - col("mean_hours"))).alias("baseline"),
        )
    )
    merge_df = binary_metrics(scores, by).selectExpr(
        *by,
        "'merge' AS task",
        "row_count",
        "accuracy AS score",
        "majority_baseline AS baseline",
    )
    rank_window = Window.partitionBy("project", "task").orderBy(
        expr("if(task = 'ttc', score, -score)"), "model"
    )
    combined_df = ttc_df.unionByName(merge_df).select(
        "project", "task", "model", "row_count", "score", "baseline"
    )
    return combined_df.withColumn("model_rank", row_number().over(rank_window))


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def precision_recall_f1(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    """Return precision, recall and F1 from three count columns. Each is 0 when its denominator is zero."""
    tp = col(tp_col)
    fp = col(fp_col)
    fn = col(fn_col)
    return {
        "precision_score": ratio_or_zero(tp, tp + fp),
        "recall_score": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
