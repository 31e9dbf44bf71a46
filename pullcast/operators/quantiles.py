"""Exact, linearly interpolated quantiles that scale to groups of any size.

Spark's ``percentile`` holds every distinct value of a group in one task. This module instead builds a histogram with
a bounded number of ordered buckets per group. Cumulative counts identify the buckets containing the target ranks,
and only those are subdivided, until each holds a single distinct value. Each iteration is one scan with a count
aggregation, and three iterations are usually enough for a hundred billion values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from pullcast.functions.numbers import double_array
from pullcast.operators.joins import null_safe_join, broadcast_if_small, union_batches
from pullcast.workspace import materialize

# Up to this many values get one bucket each; larger sets are binned into at most roughly this many buckets.
MAX_CELLS = 65_536

_SKETCH_ACCURACY = 10_000


def exact_quantiles(
    rows: DataFrame, value: str, fractions: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Return one row per group with non-null values, with a quantile column for each named fraction.

    The ``value`` column must contain only finite doubles or nulls.
    """
    large_groups = materialize(
        rows.groupBy(*by)
        .agg((count(value) > MAX_CELLS).alias("is_large"))
        .filter("is_large")
    )
    if large_groups.isEmpty():
        return quantiles_of_sized_groups(rows, value, fractions, by, None)
    flagged_df = null_safe_join(rows, broadcast_if_small(large_groups), by, "left")
    return quantiles_of_sized_groups(flagged_df, value, fractions, by, col("is_large"))


def quantiles_of_sized_groups(
    rows: DataFrame,
    value: str,
    fractions: Mapping[str, float],
    by: Sequence[str],
    is_large: Column | None,
) -> DataFrame:
    """Compute ``exact_quantiles`` for groups of known size, skipping the scan that counts them.

    ``is_large`` must be true for the rows of groups with more than ``MAX_CELLS`` values. Pass None if there are none.
    """
    values = rows.withColumn("value", col(value)).filter("value IS NOT NULL")
    bucket = col("value")
    if is_large is not None:
        bucket = when(is_large, _round_to_leading_bits(bucket)).otherwise(bucket)
    initial_cols = {"cell": bucket, "before": expr("0L"), "total": expr("bigint(NULL)")}
    buckets = _find_quantile_buckets(fractions, values.withColumns(initial_cols), by)
    if is_large is not None:
        buckets = _refine_buckets(buckets, values.select(*by, "value"), fractions, by)

    def interpolate_quantile(fraction: float) -> Column:
        rank = f"{fraction!r}D * (total - 1)"
        lower, upper = (
            f"max(if(before <= {round_fn}({rank}), low, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return expr(f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))")

    quantiles = [
        interpolate_quantile(fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    return buckets.groupBy(*by, "total").agg(*quantiles).drop("total")


def approximate_quantiles(
    value: Column | str, fractions: float | Sequence[float]
) -> Column:
    """Return a bounded-memory quantile aggregate with a relative rank error of at most 0.01%."""
    probabilities = (
        double_array(fractions) if isinstance(fractions, Sequence) else float(fractions)
    )
    return percentile_approx(value, probabilities, _SKETCH_ACCURACY)


def _find_quantile_buckets(
    fractions: Mapping[str, float], values: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count ``values`` per bucket (``cell``) and keep the buckets containing a rank adjacent to a target quantile.

    A bucket has ``size`` values from ``low`` to ``high``; ``before`` of the group's ``total`` values are smaller.
    In the input, ``before`` and ``total`` describe each value's parent bucket.
    """
    buckets = values.groupBy(*by, "before", "total", "cell").agg(
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    bucket_window = Window.partitionBy(*by, "before").orderBy("cell")
    running_count, total_count = (
        F.sum("size").over(
            bucket_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (Window.currentRow, Window.unboundedFollowing)
    )
    ranked = buckets.withColumns(
        {
            "before": running_count + expr("before - size"),
            "total": coalesce("total", total_count),
        }
    )
    ranks = [f"{fraction!r}D * (total - 1)" for fraction in fractions.values()]
    has_target_rank = " OR ".join(
        f"before <= ceil({rank}) AND floor({rank}) < before + size" for rank in ranks
    )
    return ranked.filter(has_target_rank).drop("cell")


def _refine_buckets(
    buckets: DataFrame,
    values: DataFrame,
    fractions: Mapping[str, float],
    by: Sequence[str],
) -> DataFrame:
    """Subdivide buckets until each holds one distinct value. Each iteration separates at least its min and max."""
    sub_bucket = expr(
        f"if(size <= {MAX_CELLS}, value, floor((value - low) / (high - low) * {MAX_CELLS}))"
    )
    levels = [materialize(buckets)]
    while not (unresolved := levels[-1].filter("low < high")).isEmpty():
        candidates = null_safe_join(values, broadcast_if_small(unresolved), by).filter(
            "value BETWEEN low AND high"
        )
        levels.append(
            materialize(
                _find_quantile_buckets(
                    fractions, candidates.withColumn("cell", sub_bucket), by
                )
            )
        )
    return union_batches(levels).filter("low = high")


def _round_to_leading_bits(value: Column) -> Column:
    """Round to eight significant bits (Veltkamp splitting), giving buckets that suit any scale or heavy tail."""
    clamped = least(greatest(value, lit(-1e290)), lit(1e290))
    scaled = clamped * float(2**45 + 1)
    return scaled - (scaled - clamped)
