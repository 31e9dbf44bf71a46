"""Exact ranks and running totals that scale to groups of any size.

A window partitioned by group sorts each group in a single task. These operators instead range-partition the table
into partitions of roughly equal size, regardless of group boundaries. Each partition is ranked or summed
independently, and a summary with one row per group and partition supplies the cross-partition offsets.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from pullcast.errors import OptionError
from pullcast.operators.joins import join_group_summary
from pullcast.workspace import materialize

SortOrder = Sequence[Column | str]

GROUP_ROWS = "group_rows"


def with_rank(
    df: DataFrame, by: Sequence[str], order: SortOrder, rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each group as ``rank_col``, and the group size as ``group_rows``."""
    sorted_df = _sort_into_partitions(df, by, order)
    partition_stats = sorted_df.groupBy(*by, "_slice").agg(
        count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    if by:
        group_window = Window.partitionBy(*by)
        rows_before = F.sum("_rows").over(group_window.orderBy("_slice")) - col("_rows")
        offsets = partition_stats.select(
            *by,
            "_slice",
            (rows_before - col("_first")).alias("_shift"),
            F.sum("_rows").over(group_window).alias(GROUP_ROWS),
        )
        offset_df = join_group_summary(sorted_df, offsets, (*by, "_slice"))
    else:
        offset_df = _apply_global_offsets(sorted_df, partition_stats)
    return offset_df.withColumn(rank_col, expr("_place + _shift + 1")).drop(
        "_slice", "_place", "_shift"
    )


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: SortOrder, count_cols: Sequence[str]
) -> DataFrame:
    """Add three columns for each of the non-null ``count_cols``, computed per group in the given ``order``.

    ``running_<name>`` is the cumulative sum including the current row, ``total_<name>`` is the group total, and
    ``next_<name>`` is the next row's value (null for the last row). Unused columns are pruned at no cost.
    """
    sorted_df = _sort_into_partitions(df, by, order)
    partition_keys = (*by, "_slice")
    group_window = Window.partitionBy(*by)
    across_partitions = group_window.orderBy("_slice")
    within_partition = Window.partitionBy(*partition_keys).orderBy("_place")
    running_window = within_partition.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    partition_aggs = []
    offset_cols = {}
    output_cols = {}
    for name in count_cols:
        partition_aggs += [
            F.sum(name).alias(name),
            min_by(name, "_place").alias(f"_first_{name}"),
        ]
        offset_cols[f"running_{name}"] = F.sum(name).over(across_partitions) - col(name)
        offset_cols[f"total_{name}"] = F.sum(name).over(group_window)
        offset_cols[f"next_{name}"] = lead(f"_first_{name}").over(across_partitions)
        output_cols[f"running_{name}"] = col(f"running_{name}") + F.sum(name).over(
            running_window
        )
        output_cols[f"next_{name}"] = coalesce(
            lead(name).over(within_partition), f"next_{name}"
        )
    offsets = (
        sorted_df.groupBy(*partition_keys)
        .agg(*partition_aggs)
        .withColumns(offset_cols)
        .select(*partition_keys, *offset_cols)
    )
    return (
        join_group_summary(sorted_df, offsets, partition_keys)
        .withColumns(output_cols)
        .drop("_slice", "_place")
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, limit: int | None, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked in ``rank_col``. A limit of None or 0 keeps all rows."""
    if limit is not None and limit < 0:
        raise OptionError(f"A limit cannot be negative: {limit}")
    # Up to this threshold, Spark applies the per-group limit within each input partition before the shuffle.
    pushdown_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit and limit <= pushdown_threshold:
        ranked = df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
        return ranked.filter(col(rank_col) <= limit).withColumn(
            rank_col, col(rank_col).cast("bigint")
        )
    ranked = with_rank(df, by, order, rank_col).drop(GROUP_ROWS)
    return ranked.filter(col(rank_col) <= limit) if limit else ranked


def _sort_into_partitions(
    df: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Sort the rows and add the partition ID ``_slice`` and a row ID ``_place``, consecutive within each partition.

    The input partition ID is the last sort key, which spreads heavily skewed keys over several partitions.
    Range boundaries are sampled, so the result must be materialized to stay consistent across reads.
    """
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*by, *order, "_origin")
        .drop("_origin")
    )
    return materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )


def _apply_global_offsets(
    sorted_df: DataFrame, partition_stats: DataFrame
) -> DataFrame:
    """Add offsets for ungrouped data. With one per shuffle partition, they fit in an array literal and need no join."""
    stats = sorted(partition_stats.collect())
    rows_before = [0, *accumulate(size for _, size, _ in stats)]
    offsets = [0] * (stats[-1][0] + 1 if stats else 1)
    for (partition_id, _, first_row_id), preceding_count in zip(stats, rows_before):
        offsets[partition_id] = preceding_count - first_row_id
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[_slice]")
    return sorted_df.withColumns(
        {"_shift": offset, GROUP_ROWS: lit(rows_before[-1]).cast("bigint")}
    )
