"""Prediction intervals for time to close, based on a model's out-of-sample errors (Zhang et al. 2020).

Errors are measured in log hours, so intervals widen as the prediction grows. Error quantiles are exact regardless of
project size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expm1, expr, isnull, lit, when

from pullcast.errors import OptionError
from pullcast.functions.numbers import finite_or_null
from pullcast.operators.joins import null_safe_join, broadcast_if_small
from pullcast.operators.quantiles import exact_quantiles
from pullcast.workspace import materialize

_SCOPE_COLUMNS = ["is_pooled", "project"]


@dataclass(frozen=True)
class IntervalConfig:
    """The target ``coverage`` of the intervals, and the ``min_errors`` a project needs to get its own bounds."""

    coverage: float = 0.9
    min_errors: int = 200

    def __post_init__(self) -> None:
        if not 0 < self.coverage < 1:
            raise OptionError(
                f"The coverage must lie between 0 and 1, not {self.coverage}."
            )


def error_bounds(
    holdout_df: DataFrame, config: IntervalConfig = IntervalConfig()
) -> DataFrame:
    """Compute the ``low`` and ``high`` log error quantiles, both pooled and for each project with enough ``errors``.

    ``holdout_df`` must have ``project``, ``log_ttc_hours`` and ``predicted_log_ttc``. Rows without a finite error are
    ignored.
    """
    errors_df = holdout_df.selectExpr(
        "project", "log_ttc_hours - predicted_log_ttc AS error"
    )
    scopes = expr("stack(2, false, project, true, '') AS (is_pooled, project)")
    errors_df = materialize(
        errors_df.filter(finite_or_null("error").isNotNull())
    ).select("error", scopes)
    counts_df = errors_df.groupBy(*_SCOPE_COLUMNS).agg(count("*").alias("errors"))
    tail_prob = (1 - config.coverage) / 2
    bounds_df = null_safe_join(
        counts_df,
        exact_quantiles(
            errors_df,
            "error",
            {"low": tail_prob, "high": 1 - tail_prob},
            _SCOPE_COLUMNS,
        ),
        _SCOPE_COLUMNS,
    )
    return materialize(
        bounds_df.filter(col("is_pooled") | (col("errors") >= config.min_errors))
    )


def with_intervals(scores: DataFrame, bounds_df: DataFrame) -> DataFrame:
    """Add ``lower_hours``, ``upper_hours`` and ``is_pooled`` to a DataFrame with ``predicted_log_ttc``.

    Projects without their own bounds fall back to the pooled ones. Both endpoints are clamped at zero, and are null if
    no bounds are available.
    """
    pooled_bounds = bounds_df.filter("is_pooled").first()
    joined_df = null_safe_join(
        scores,
        broadcast_if_small(bounds_df.filter("NOT is_pooled")),
        ["project"],
        "left",
    )

    def bound_to_hours(bound_col: str) -> Column:
        log_hours = col("predicted_log_ttc") + coalesce(
            bound_col, lit(pooled_bounds and pooled_bounds[bound_col])
        )
        return when(log_hours < 0, 0.0).otherwise(expm1(log_hours))

    interval_cols = bound_to_hours("low").alias("lower_hours"), bound_to_hours(
        "high"
    ).alias("upper_hours")
    return joined_df.select(
        *scores.columns, *interval_cols, isnull("is_pooled").alias("is_pooled")
    )


def interval_coverage(ranged: DataFrame) -> DataFrame:
    """Compute the fraction of ``ttc_hours`` within, below and above the interval for each project.

    The row with a null project holds the overall figures.
    """
    return (
        ranged.dropna(subset=["ttc_hours", "lower_hours"])
        .rollup("project")
        .agg(
            count("*").alias("row_count"),
            expr(
                "avg(int(ttc_hours BETWEEN lower_hours AND upper_hours)) AS share_within"
            ),
            expr("avg(int(ttc_hours < lower_hours)) AS share_below"),
            expr("avg(int(ttc_hours > upper_hours)) AS share_above"),
        )
    )
