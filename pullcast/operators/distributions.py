"""Per-group distributions of a numeric column: summary statistics, histograms and kernel density estimates."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    stddev_samp,
    struct,
    when,
)

from pullcast.errors import OptionError
from pullcast.functions.numbers import is_finite
from pullcast.operators.joins import null_safe_join, join_group_summary
from pullcast.operators.labelling import TTC_LABELS
from pullcast.operators.metrics import (
    has_probability,
    has_ttc_score,
    alias_columns,
    residual,
)
from pullcast.operators.quantiles import exact_quantiles

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
DENSITY_POINTS = 200

# These give 14 digits of accuracy up to 39 bandwidths, beyond which the normal density underflows to 0 as a double.
_CELLS_PER_BANDWIDTH = 16
_SERIES_TERMS = 19


def describe(rows: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum, maximum and exact quartiles per group."""
    aggregations = {
        "row_count": count(value),
        "mean_value": avg(value),
        "std_value": stddev_samp(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
    }
    summary_df = null_safe_join(
        rows.groupBy(*by).agg(*alias_columns(aggregations)),
        exact_quantiles(rows, value, QUARTILES, by),
        by,
    )
    return summary_df.select(
        *by,
        "row_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def histogram(rows: DataFrame, value: str, by: Sequence[str], bins: int) -> DataFrame:
    """Count finite values in ``bins`` equal-width bins between each group's minimum and maximum, keeping empty bins.

    The last bin includes its upper edge. If all values are equal, the range is widened by 0.5 on each side.
    """
    if bins < 1:
        raise OptionError(f"A histogram needs at least one bin, not {bins}.")
    values_df = rows.select(*by, col(value).alias("value")).filter(is_finite("value"))
    padding = expr("if(min(value) = max(value), 0.5D, 0D)")
    ranges_df = values_df.groupBy(*by).agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    bin_index = expr(
        f"int(least(floor(try_divide(value - low, high - low) * {bins}), {bins - 1})) AS bin"
    )
    counts_df = (
        join_group_summary(values_df, ranges_df, by)
        .groupBy(*by, "low", "high", bin_index)
        .count()
    )
    counts_by_bin = map_from_entries(collect_list(struct("bin", "count")))
    return (
        counts_df.groupBy(*by, "low", "high")
        .agg(counts_by_bin.alias("filled"))
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .selectExpr(
            *by,
            "bin",
            f"low + (high - low) * bin / {bins} AS bin_start",
            f"low + (high - low) * (bin + 1) / {bins} AS bin_end",
            "coalesce(filled[bin], 0) AS row_count",
        )
    )


def kernel_density(
    rows: DataFrame, value: str, by: Sequence[str], num_points: int = DENSITY_POINTS
) -> DataFrame:
    """Estimate a Gaussian kernel density with Scott's bandwidth, on a uniform grid from each group's minimum to maximum.

    Groups with fewer than two distinct values are dropped. To avoid cross joining the values with the grid, they are
    aggregated into a few moments per narrow cell. A Taylor series then gives each cell's kernel sum at any point to 14
    digits (the fast Gauss transform of Yang et al. 2003).
    """
    if num_points < 2:
        raise OptionError(f"A density needs at least two points, not {num_points}.")
    values_df = rows.select(*by, col(value).alias("value")).filter(is_finite("value"))
    stats_df = values_df.groupBy(*by).agg(
        expr("count(*) AS size"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr("stddev_samp(value) * pow(count(*), -0.2) AS bandwidth"),
    )
    # ``place`` is the distance from the group minimum, in units of bandwidth.
    binned_df = join_group_summary(
        values_df, stats_df.filter("low < high AND bandwidth > 0"), by
    ).selectExpr(
        *stats_df.columns,
        "(value - low) / bandwidth AS place",
        f"rint(place * {_CELLS_PER_BANDWIDTH}) / {_CELLS_PER_BANDWIDTH} AS centre",
        "place - centre AS shift",
        "exp(-shift * shift / 2) AS weight",
    )
    orders = range(_SERIES_TERMS)
    moment_exprs = [
        f"sum(weight{' * shift' * order}) / {math.factorial(order)} AS moment{order}"
        for order in orders
    ]
    cells_df = binned_df.groupBy(*stats_df.columns, "centre").agg(
        *map(expr, moment_exprs)
    )

    grid_df = cells_df.selectExpr(
        "*", f"explode(sequence(0, {num_points - 1})) AS grid_index"
    ).selectExpr(
        "*",
        f"if(grid_index = {num_points - 1}, high, low + (high - low) * grid_index / {num_points - 1}) AS grid_value",
        "(grid_value - low) / bandwidth - centre AS distance",
    )
    taylor_series = " + distance * (".join(
        f"moment{order}" for order in orders
    ) + ")" * (_SERIES_TERMS - 1)
    return grid_df.groupBy(*by, "grid_index", "grid_value", "bandwidth").agg(
        expr(
            f"sum(exp(-distance * distance / 2) * ({taylor_series}) / size) / (bandwidth * sqrt(2 * pi())) AS density"
        )
    )


def unpivot_ttc_measures(ttc_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot time to close and its logarithm into ``measure`` and ``value`` columns."""
    return ttc_df.unpivot(list(keep_cols), list(TTC_LABELS), "measure", "value")


def unpivot_score_measures(scores: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot the residual, absolute error and probability, where available, into ``measure`` and ``value`` columns."""
    measures = {}
    if "predicted_log_ttc" in scores.columns:
        error = when(has_ttc_score(), residual())
        measures.update(residual=error, abs_error=F.abs(error))
    if "probability" in scores.columns:
        measures.update(probability=when(has_probability(), col("probability")))
    return scores.select(*keep_cols, *alias_columns(measures)).unpivot(
        list(keep_cols), list(measures), "measure", "value"
    )
