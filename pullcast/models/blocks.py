"""Fit one model per group in parallel, for any number of groups of any size.

Training rows are assigned round-robin to blocks of bounded size. A single-block group is fitted within one task.
Larger groups are trained together, one Spark job per pass: each block is summarized using its group's current
model, the summaries are summed, and the model is updated. Models are stored in a DataFrame and are never
collected to the driver.
"""

import math
import pickle
from collections.abc import Callable, Sequence
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod

from pullcast.functions.text import quoted
from pullcast.operators.joins import union_batches
from pullcast.session import get_shuffle_partitions
from pullcast.workspace import materialize

BLOCK_ROWS = 100_000
# Maximum number of block summaries merged at once in the tree aggregation.
FAN_IN = 16

State = dict[str, Any]


class Learner(Protocol):
    """A model that can be fitted from additive per-block summaries."""

    def start(self, columns: int) -> State:
        """Return the initial state for the given number of input columns."""

    def encode(self, rows: np.ndarray) -> Any:
        """Convert a block of rows to the format that ``summarize`` expects."""

    def summarize(self, state: State, block: Any) -> np.ndarray:
        """Compute the block statistics needed for the next step. They must be additive across blocks."""

    def step(self, state: State, total: np.ndarray) -> tuple[State, bool]:
        """Return the updated state and whether training has finished."""


def assemble_values(columns: Sequence[str]) -> Column:
    """Combine numeric columns into a single array of doubles named ``values``."""
    return expr(
        f"array({', '.join(f'double({quoted(name)})' for name in columns)})"
    ).alias("values")


def to_matrix(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty ``assemble_values`` column to a matrix with one row per table row."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def serialize_values(values: Sequence[Any]) -> pa.Array:
    """Pickle arrays or model states into a binary column."""
    return pa.array([pickle.dumps(value) for value in values], pa.binary())


def deserialize_values(column: pa.Array | pa.ChunkedArray) -> list[Any]:
    return [pickle.loads(value.as_buffer()) for value in column]


def encode_segments(values: np.ndarray, offsets: Sequence[int]) -> pa.Array:
    """Encode ``values`` as a binary column, with the raw bytes of each segment between consecutive ``offsets``."""
    row_bytes = values.itemsize * math.prod(values.shape[1:])
    buffers = [
        None,
        pa.py_buffer(np.array(offsets, np.int64) * row_bytes),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def decode_segments(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode an ``encode_segments`` column into a single flat array."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)


def build_schema(df: DataFrame, columns: Sequence[str], *extra_fields: str) -> str:
    """Build a DDL schema for a UDF's output from the ``columns`` of ``df``, followed by ``extra_fields``."""
    dtypes = dict(df.dtypes)
    return ", ".join(
        [*(f"{quoted(name)} {dtypes[name]}" for name in columns), *extra_fields]
    )


def build_keyed_table(
    source: pa.Table, keys: Sequence[str], **columns: pa.Array
) -> pa.Table:
    """Build a table from ``columns``, repeating the ``keys`` from the first row of ``source`` on every row."""
    first_row_indices = np.zeros(len(next(iter(columns.values()))), dtype=np.int64)
    return pa.table(
        {**{key: source[key].take(first_row_indices) for key in keys}, **columns}
    )


def assign_blocks(df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Assign each group's ranked rows round-robin to ``blocks``, so every ``block`` spans the full time range."""
    with_block_count_df = df.withColumn(
        "blocks", expr(f"ceil(train_rows / {block_rows})")
    )
    return with_block_count_df.withColumn(
        "block", expr("try_mod(time_rank - 1, blocks)")
    )


def combine_blocks(
    summaries_df: DataFrame,
    keys: Sequence[str],
    num_blocks: int,
    combine: Callable[[list], Any] = sum,
) -> DataFrame:
    """Tree-aggregate the ``summary`` of adjacent blocks until at most ``FAN_IN`` blocks remain.

    Summaries are always merged in block order, so the sums do not depend on task completion order.
    """

    def merge_summaries(child_blocks: pa.Table) -> pa.Table:
        merged = combine(deserialize_values(child_blocks.sort_by("block")["summary"]))
        return build_keyed_table(
            child_blocks,
            keys,
            block=child_blocks["parent"][:1],
            summary=serialize_values([merged]),
        )

    while num_blocks > FAN_IN:
        schema = build_schema(summaries_df, [*keys, "block"], "summary binary")
        with_parent_df = summaries_df.withColumn("parent", expr(f"block div {FAN_IN}"))
        summaries_df = with_parent_df.groupBy(*keys, "parent").applyInArrow(
            merge_summaries, schema
        )
        num_blocks = math.ceil(num_blocks / FAN_IN)
    return summaries_df


def fit_groups(
    train_df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    learner: Learner,
) -> DataFrame:
    """Fit ``learner`` on the given ``columns`` of the ``assign_blocks`` output. Return one ``state`` per group."""
    values_df = train_df.select(
        *group_cols, "blocks", "block", "time_rank", assemble_values(columns)
    )
    schema = build_schema(
        values_df, [*group_cols, "blocks"], "state binary", "done boolean"
    )

    def init_model(block: pa.Table) -> pa.Table:
        state = learner.start(len(columns))
        is_single_block = block["blocks"][0].as_py() == 1
        if is_single_block:
            state = _fit_single_block(learner, state, _encode_block(learner, block))
        return build_keyed_table(
            block,
            [*group_cols, "blocks"],
            state=serialize_values([state]),
            done=pa.array([is_single_block]),
        )

    first_blocks_df = repartition_round_robin(
        values_df.filter("block = 0"), group_cols, "block"
    )
    pass_dfs = [
        materialize(
            first_blocks_df.groupBy("seat", *group_cols).applyInArrow(
                init_model, schema
            )
        )
    ]
    max_blocks, total_blocks = (
        pass_dfs[0].filter("NOT done").agg(F.max("blocks"), F.sum("blocks")).first()
    )
    if not total_blocks:
        return pass_dfs[0].drop("done")
    large_groups_df = repartition_round_robin(
        values_df.filter("blocks > 1"), group_cols, "block", total_blocks
    ).persist()
    try:
        while not (unfinished_df := pass_dfs[-1].filter("NOT done")).isEmpty():
            pass_dfs.append(
                materialize(
                    _run_training_pass(
                        large_groups_df,
                        unfinished_df,
                        group_cols,
                        learner,
                        max_blocks,
                        total_blocks,
                    )
                )
            )
    finally:
        large_groups_df.unpersist()
    return union_batches(pass_dfs).filter("done").drop("done")


def repartition_round_robin(
    df: DataFrame,
    group_cols: Sequence[str],
    index_col: str,
    max_tasks: float = math.inf,
) -> DataFrame:
    """Assign each group's consecutive work units to consecutive partitions, and store the partition id in ``seat``.

    Does nothing if ``df`` already has that column. The units are few and expensive, so hash partitioning would
    cause skew, and Spark would coalesce partitions that are small in bytes but compute-heavy.
    """
    if "seat" in df.columns:
        return df
    num_partitions = min(get_shuffle_partitions(df.sparkSession), max_tasks)
    partition_id = pmod(
        F.hash(lit(0), *group_cols).cast("bigint") + col(index_col), lit(num_partitions)
    ).cast("int")
    return (
        df.withColumn("seat", partition_id)
        .repartitionById(num_partitions, "seat")
        .sortWithinPartitions("seat", *group_cols, index_col)
    )


def _encode_block(learner: Learner, block: pa.Table) -> Any:
    return learner.encode(to_matrix(block.sort_by("time_rank")["values"]))


def _fit_single_block(learner: Learner, state: State, block: Any) -> State:
    done = False
    while not done:
        state, done = learner.step(state, learner.summarize(state, block))
    return state


def _run_training_pass(
    train_df: DataFrame,
    models_df: DataFrame,
    group_cols: Sequence[str],
    learner: Learner,
    max_blocks: int,
    max_tasks: int,
) -> DataFrame:
    def summarize_block(block: pa.Table, model: pa.Table) -> pa.Table:
        if not model:
            return pa.table({})
        summary = learner.summarize(
            deserialize_values(model["state"])[0], _encode_block(learner, block)
        )
        return build_keyed_table(
            block, [*group_cols, "block"], summary=serialize_values([summary])
        )

    def update_model(summaries: pa.Table, model: pa.Table) -> pa.Table:
        state, done = learner.step(
            deserialize_values(model["state"])[0],
            sum(deserialize_values(summaries.sort_by("block")["summary"])),
        )
        return build_keyed_table(
            model,
            [*group_cols, "blocks"],
            state=serialize_values([state]),
            done=pa.array([done]),
        )

    replicated_models_df = models_df.withColumn(
        "block", explode(expr("sequence(0L, blocks - 1)"))
    )
    rows_by_block, models_by_block = (
        repartition_round_robin(df, group_cols, "block", max_tasks).groupBy(
            "seat", *group_cols, "block"
        )
        for df in (train_df, replicated_models_df)
    )
    summaries_df = rows_by_block.cogroup(models_by_block).applyInArrow(
        summarize_block,
        build_schema(train_df, [*group_cols, "block"], "summary binary"),
    )
    combined_df = combine_blocks(summaries_df, group_cols, max_blocks)
    return (
        combined_df.groupBy(*group_cols)
        .cogroup(models_df.groupBy(*group_cols))
        .applyInArrow(update_model, models_df.schema)
    )
