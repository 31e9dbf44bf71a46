"""Chronological train/test splits: models are trained on older pull requests and tested on newer ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    when,
)

from pullcast.operators.joins import join_group_summary
from pullcast.operators.ordering import GROUP_ROWS, with_rank
from pullcast.operators.quantiles import approximate_quantiles
from pullcast.sources.schemas import PR_KEY

TRAIN_FRACTION = 0.8


def chronological_split(
    rows: DataFrame,
    by: Sequence[str] = (),
    train_fraction: float = TRAIN_FRACTION,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Rank each group by creation time, nulls last, and assign exactly the oldest ``train_fraction`` to train.

    Adds ``time_rank``, ``split``, and the per-group counts ``group_rows`` and ``train_rows``.
    """
    order = [
        asc_nulls_last("created_at"),
        *(key for key in PR_KEY if key not in by),
        *tie_breakers,
    ]
    ranked = with_rank(rows, by, order, "time_rank").withColumn(
        "train_rows", floor(col(GROUP_ROWS) * train_fraction)
    )
    return ranked.withColumn(
        "split", _split_label(col("time_rank") <= col("train_rows"))
    )


def split_by_condition(
    rows: DataFrame, is_train: Column, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Split on ``is_train``, adding the same columns as ``chronological_split``. Train rows rank first in each group."""
    ranked = with_rank(
        rows.withColumn("split", _split_label(is_train)),
        by,
        [desc("split"), *order],
        "time_rank",
    )
    train_counts = ranked.groupBy(*by).agg(
        expr("count_if(split = 'train') AS train_rows")
    )
    return join_group_summary(ranked, train_counts, by)


def split_at_cutoff(
    rows: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Split at the approximate ``train_fraction`` quantile of creation time. Avoids a sort and keeps ties together."""
    cutoff = rows.agg(approximate_quantiles("created_at", train_fraction)).scalar()
    return rows.withColumn("split", _split_label(col("created_at") <= cutoff))


def get_train_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("split = 'train'")


def get_test_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("split = 'test'")


def split_summary(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count and date range of each split."""
    return rows.groupBy(*by, "split").agg(
        count("*").alias("row_count"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )


def split_aggregates() -> list[Column]:
    """Return the ``split_summary`` aggregates in wide format, from ``train_rows`` to ``test_last_at``."""
    split_filters = {split: col("split") == split for split in ("train", "test")}
    bound_aggs = {"first": F.min, "last": F.max}
    return [
        count_if(in_split).alias(f"{split}_rows")
        for split, in_split in split_filters.items()
    ] + [
        agg_fn(when(in_split, col("created_at"))).alias(f"{split}_{bound}_at")
        for split, in_split in split_filters.items()
        for bound, agg_fn in bound_aggs.items()
    ]


def _split_label(is_train: Column) -> Column:
    return when(is_train, "train").otherwise("test")
