"""Salted join for hot keys, which have too many rows for a single task.

Each key gets a grid of tasks, with one grid row per left salt bucket and one grid column per right salt bucket.
The salt is a hash of the row's values, so it is deterministic across task retries. A hash cannot separate duplicates,
so they are first collapsed into one row with a count. Counts are split across buckets, multiplied in the join, and
expanded back into duplicate rows at the end.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod

from pullcast.functions.text import quoted
from pullcast.session import get_shuffle_partitions
from pullcast.sources.literals import create_small_df

_GRID = "_key bigint, _first int, _left_rows double, _right_rows double, _lefts int, _rights int"
_GRID_COLUMNS = [column.split()[0] for column in _GRID.split(", ")[1:]]
# Maximum array length when expanding duplicate rows.
_COPIES_AT_ONCE = 10_000


def collapsed(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and store the number of occurrences in ``_copies``."""
    return rows.groupBy(*map(quoted, rows.columns)).agg(F.count("*").alias("_copies"))


def expand_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``_copies`` times."""
    chunks_df = rows.withColumn(
        "_copies", expr(f"explode(sequence(_copies, 1, -{_COPIES_AT_ONCE}))")
    )
    return chunks_df.withColumn(
        "_copies", expr(f"explode(sequence(1, least(_copies, {_COPIES_AT_ONCE})))")
    )


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    sizes: Mapping[int, tuple[float, float]],
    rows_per_bucket: float,
) -> DataFrame:
    """Join two ``collapsed`` DataFrames whose ``_key`` column is the hash of ``keys``.

    ``sizes`` maps each hash to its estimated left and right row counts. Bad estimates can skew the tasks but never
    change the result.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    shapes = [
        _grid_shape(*(count / rows_per_bucket for count in counts), num_partitions)
        for counts in sizes.values()
    ]
    offsets = accumulate(map(math.prod, shapes), initial=0)
    grids = [
        (key, offset % num_partitions, *map(float, sizes[key]), *shape)
        for key, offset, shape in zip(sizes, offsets, shapes)
    ]
    grids = broadcast(create_small_df(left.sparkSession, grids, _GRID))

    # Replicate a left row across the right buckets only if its key has a match on the right.
    right_keys_df = broadcast(
        right.select(*keys, lit(True).alias("_matched")).distinct()
    )
    left = _assign_salt(
        left.join(grids, "_key").join(right_keys_df, list(keys), how), "_left"
    )
    left = left.withColumn(
        "_right", expr("explode(sequence(0, if(_matched, _rights - 1, 0)))")
    )
    right = _assign_salt(
        right.join(grids, "_key").drop("_key"), "_right"
    ).withColumnRenamed("_copies", "_partners")
    right = right.withColumn("_left", expr("explode(sequence(0, _lefts - 1))"))

    joined_df = _repartition_by_cell(left, num_partitions).join(
        _repartition_by_cell(right, num_partitions).hint("merge"),
        ["_task", "_cell", *keys],
        how,
    )
    joined_df = joined_df.filter("_partners IS NOT NULL OR _matched IS NULL")
    return joined_df.withColumn(
        "_copies", expr("_copies * coalesce(_partners, 1)")
    ).drop("_partners", "_matched")


def _grid_shape(
    left_buckets: float, right_buckets: float, num_partitions: int
) -> tuple[int, int]:
    """Return the grid's (rows, columns) in roughly the requested ratio, with at most ``num_partitions`` cells."""
    left_buckets = max(left_buckets, 1)
    right_buckets = max(right_buckets, 1)
    grid_rows = min(
        math.ceil(
            left_buckets
            * min(math.sqrt(num_partitions / (left_buckets * right_buckets)), 1)
        ),
        num_partitions,
    )
    return grid_rows, min(math.ceil(right_buckets), num_partitions // grid_rows)


def _assign_salt(rows: DataFrame, salt_col: str) -> DataFrame:
    """Assign each row a bucket in ``salt_col``. A row with too many copies for one bucket is split across several."""
    num_splits = expr(
        f"least({salt_col}s, _copies, ceil(_copies / {salt_col}_rows * {salt_col}s))"
    )
    rows = rows.withColumns(
        {salt_col: pmod(F.hash("*"), col(f"{salt_col}s")), "_parts": num_splits}
    )
    split_cols = {
        salt_col: expr(f"({salt_col} + _part) % {salt_col}s"),
        "_copies": expr("_copies div _parts + int(_part < _copies % _parts)"),
    }
    return (
        rows.selectExpr("*", "explode(sequence(0, _parts - 1)) AS _part")
        .withColumns(split_cols)
        .drop("_part", "_parts")
    )


def _repartition_by_cell(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Assign grid cells to partitions round-robin, since hash partitioning would put several in the same one."""
    rows = rows.withColumn("_cell", expr("int(_left * _rights + _right)"))
    rows = rows.withColumn("_task", expr(f"(_first + _cell) % {num_partitions}"))
    return rows.drop("_left", "_right", *_GRID_COLUMNS).repartitionById(
        num_partitions, "_task"
    )
