"""Join and union helpers. All joins are equi-joins, structured so that Spark can split skewed keys."""

import re
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from functools import partial, reduce
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from pullcast.functions.numbers import double_array
from pullcast.functions.text import quoted
from pullcast.operators import grids
from pullcast.operators.hot_keys import KeySummary, key_hash, summarize_keys
from pullcast.session import get_shuffle_partitions
from pullcast.sources.schemas import PR_KEY
from pullcast.workspace import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
# This many narrow rows produce a hash table of roughly MAX_BROADCAST_BYTES.
MAX_BROADCAST_ROWS = 250_000
# Keys with fewer rows than this are never worth salting.
MIN_HOT_ROWS = 10_000

# Matches the index column left behind by a spreadsheet export.
_INDEX_COLUMN = re.compile(r"unnamed(: |_)0", re.IGNORECASE)
# Suffixes that disambiguate duplicate column names, from left to right.
_CLASH_SUFFIXES = ("_x", "_y", "_z")
# A hot key's salt buckets are this many times smaller than an average task, to keep tasks balanced.
_PIECES_PER_TASK = 4


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``other`` to ``rows`` on ``keys``, treating nulls as equal, as ``groupBy`` does.

    Adaptive query execution (AQE) splits a skewed key only if both sides come directly from a shuffle, which is not the
    case for an aggregate joined back on its grouping columns. Null-safe keys are hashed differently, which forces one.
    """
    # Reverse the keys: the last is the most selective, and sorting is fastest when the first column breaks most ties.
    key_aliases = {key: f"_other_{key}" for key in reversed(keys)}
    join_condition = expr(
        " AND ".join(
            f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
        )
    )
    return rows.join(other.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_group_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to its group's single ``summary`` row, avoiding a shuffle of ``rows`` where possible.

    Rows whose group has no summary are dropped. If ``by`` is empty, the summary is added as literal columns.
    """
    if not by:
        return _with_literal_columns(rows, summary)
    return null_safe_join(rows, broadcast_if_small(materialize(summary)), by)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Estimate a DataFrame's size and add a broadcast hint if it is small. Otherwise a join will shuffle it.

    AQE would also detect the size, but only after needlessly shuffling the other side.
    """
    size_bytes = (
        materialized_df.agg(expr("sum(octet_length(string(struct(*))))")).first()[0]
        or 0
    )
    return (
        broadcast(materialized_df)
        if size_bytes <= MAX_BROADCAST_BYTES
        else materialized_df
    )


class JoinSide(NamedTuple):
    """An input to ``join_chain``: a table, its join type and an optional precomputed key ``summary``."""

    table: DataFrame
    how: Literal["inner", "left"] = "inner"
    summary: KeySummary | None = None


def join_chain(sides: Sequence[JoinSide], keys: Sequence[str]) -> DataFrame:
    """Join the remaining ``sides`` to the first on ``keys``, handling key skew on any side.

    Spark does not split a hot key on the right side of a left join or, by default, in a chain of joins. Keys with more
    rows than an average task are therefore identified from the key summaries and routed through the salted join in
    ``grids``. For all other keys, each side is shuffled once.

    Spark would broadcast any table with small files, but millions of keys can compress to a few megabytes. A side with
    more than ``MAX_BROADCAST_ROWS`` rows therefore uses a sort-merge join. A side without a row count is assumed to be
    as large as the largest.
    """
    computed_summaries = iter(
        summarize_keys([side.table for side in sides if side.summary is None], keys)
    )
    summaries = [side.summary or next(computed_summaries) for side in sides]
    max_rows = max(summary.rows for summary in summaries)
    sides = [sides[0]] + [
        (
            side._replace(table=side.table.hint("merge"))
            if (summary.rows or max_rows) > MAX_BROADCAST_ROWS
            else side
        )
        for side, summary in zip(sides[1:], summaries[1:])
    ]
    num_partitions = get_shuffle_partitions(sides[0].table.sparkSession)
    rows_per_task = max(
        sum(summary.rows for summary in summaries) / num_partitions, MIN_HOT_ROWS
    )
    hot_keys = sorted(
        {key for summary in summaries for key in summary.above(rows_per_task)}
    )
    if not hot_keys:
        return _unsalted_join_chain(sides, keys)

    keyed_dfs = [side.table.withColumn("_key", key_hash(keys)) for side in sides]
    is_hot = expr(f"_key IN ({', '.join(f'{key}L' for key in hot_keys)})")
    cold_df = _unsalted_join_chain(
        [
            JoinSide(table.filter(~is_hot).drop("_key"), side.how)
            for table, side in zip(keyed_dfs, sides)
        ],
        keys,
    )
    hot_df, *right_dfs = (grids.collapsed(table.filter(is_hot)) for table in keyed_dfs)
    left_counts = summaries[0].counts
    for right_df, side, summary in zip(right_dfs, sides[1:], summaries[1:]):
        sizes = {
            key: (left_counts.get(key, 1), summary.counts.get(key, 1))
            for key in hot_keys
        }
        hot_df = grids.grid_join(
            hot_df, right_df, keys, side.how, sizes, rows_per_task / _PIECES_PER_TASK
        )
        left_counts = {key: left * right for key, (left, right) in sizes.items()}
    return cold_df.union(
        grids.expand_copies(hot_df).selectExpr(*map(quoted, cold_df.columns))
    )


def union_batches(
    batches: Iterable[DataFrame], fill_missing: bool = False
) -> DataFrame:
    """Union all ``batches`` by column name, keeping duplicates."""
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=fill_missing), batches
    )


def distinct_pr_keys(pr_list: DataFrame, number: str = "number") -> DataFrame:
    """Return the distinct pull request keys in ``pr_list``, with the number column aliased to ``number``."""
    return (
        pr_list.filter("number IS NOT NULL")
        .select("project", col("number").alias(number))
        .distinct()
    )


def filter_to_listed_prs(
    rows: DataFrame, pr_list: DataFrame, number: str = "number"
) -> DataFrame:
    """Keep the rows whose project and ``number`` column match a pull request in ``pr_list``."""
    return null_safe_join(
        rows, distinct_pr_keys(pr_list, number), ("project", number), "left_semi"
    )


def drop_index_columns(rows: DataFrame) -> DataFrame:
    """Drop index columns left by an earlier export. They are numeric and would be mistaken for features."""
    return rows.drop(*filter(_INDEX_COLUMN.search, rows.columns))


def join_wide(
    tables: Sequence[DataFrame],
    keep_leftmost: Collection[str] | None,
    keys: Sequence[str] = PR_KEY,
) -> DataFrame:
    """Left-join the remaining ``tables`` to the first, after dropping their index columns.

    If a column name appears in several tables and is in ``keep_leftmost``, or ``keep_leftmost`` is None, only the
    leftmost column is kept, even where it is null. Other duplicate columns are all kept, as ``name_x``, ``name_y``
    and so on. Dropped columns are never read.
    """
    tables = [drop_index_columns(table) for table in tables]
    name_counts = Counter(name for table in tables for name in table.columns)
    seen: Counter[str] = Counter()
    renamed_dfs = []
    for table in tables:
        aliases = {key: key for key in keys}
        for name in (name for name in table.columns if name not in keys):
            occurrence = seen[name]
            seen[name] += 1
            if (
                name_counts[name] > 1
                and keep_leftmost is not None
                and name not in keep_leftmost
            ):
                aliases[name] = name + (
                    _CLASH_SUFFIXES[occurrence]
                    if occurrence < len(_CLASH_SUFFIXES)
                    else f"_{occurrence + 1}"
                )
            elif occurrence == 0:
                aliases[name] = name
        renamed_dfs.append(
            table.selectExpr(
                *(f"{quoted(old)} AS {quoted(new)}" for old, new in aliases.items())
            )
        )
    return join_chain([JoinSide(table, "left") for table in renamed_dfs], keys)


def _unsalted_join_chain(sides: Sequence[JoinSide], keys: Sequence[str]) -> DataFrame:
    joined_df = reduce(
        lambda left, side: left.join(side.table, list(keys), side.how),
        sides[1:],
        sides[0].table,
    )
    return joined_df.selectExpr(
        *map(
            quoted, dict.fromkeys(name for side in sides for name in side.table.columns)
        )
    )


def _with_literal_columns(rows: DataFrame, single_row_df: DataFrame) -> DataFrame:
    summary_rows = single_row_df.take(2)
    if len(summary_rows) > 1:
        raise ValueError(
            "The summary of a whole table must not have more than one row."
        )
    values = summary_rows[0] if summary_rows else [None] * len(single_row_df.columns)
    literal_cols = {
        name: (
            double_array(value)
            if value and dtype == "array<double>"
            else lit(value).cast(dtype)
        )
        for (name, dtype), value in zip(single_row_df.dtypes, values)
    }
    return (rows if summary_rows else rows.filter(lit(False))).withColumns(literal_cols)
