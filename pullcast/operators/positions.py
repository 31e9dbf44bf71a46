"""Filter a stored table by file and row index, without shuffling or parsing the excluded rows.

A first scan selects rows using narrow columns and records their positions. These become a bitmap index with one bit
per row of each file, which a second scan uses to drop all other rows. Among duplicates, only the recorded row is kept.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, struct, xxhash64

from pullcast.operators import joins
from pullcast.workspace import materialize

POSITION_COLUMN = "_position"

# Size of the bitmaps produced by Spark's bitmap_construct_agg.
_BITMAP_BYTES = 4096


def with_position(df: DataFrame, id_col: str) -> DataFrame:
    """Add ``POSITION_COLUMN``: the file hash and row index for a direct Parquet scan, otherwise ``id_col``.

    Rows with the same ``id_col`` value must be exact duplicates.
    """
    if not has_row_index(df):
        return df.withColumn(POSITION_COLUMN, struct(col(id_col).alias("identifier")))
    metadata = df.metadataColumn("_metadata")
    position_fields = xxhash64(metadata["file_path"]).alias("file"), metadata[
        "row_index"
    ].alias("row_index")
    return df.withColumn(POSITION_COLUMN, struct(*position_fields))


def filter_by_position(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``POSITION_COLUMN`` appears in ``positions``, one row per position.

    An index too large to broadcast is split by file into batches, each applied in turn to only its own files.
    """
    if "file" not in df.schema[POSITION_COLUMN].dataType.names:
        return df.join(
            positions.select(POSITION_COLUMN), POSITION_COLUMN, "left_semi"
        ).dropDuplicates([POSITION_COLUMN])
    file = col(f"{POSITION_COLUMN}.file")
    bucket = expr(f"{POSITION_COLUMN}.row_index div {8 * _BITMAP_BYTES}")
    bit = f"int({POSITION_COLUMN}.row_index % {8 * _BITMAP_BYTES})"
    index = positions.groupBy(file.alias("_file"), bucket.alias("_run")).agg(
        expr(f"bitmap_construct_agg({bit}) AS _bits")
    )
    is_set = expr(
        f"getbit(int(conv(hex(substring(_bits, {bit} div 8 + 1, 1)), 16, 10)), {bit} % 8) = 1"
    )

    def filter_by_bitmaps(batch_df: DataFrame, bitmaps: DataFrame) -> DataFrame:
        return batch_df.join(
            broadcast(bitmaps),
            (file == col("_file")) & (bucket == col("_run")) & is_set,
            "left_semi",
        )

    index = materialize(index)
    num_batches = math.ceil(
        index.count() / max(joins.MAX_BROADCAST_BYTES // _BITMAP_BYTES, 1)
    )
    if num_batches <= 1:
        return filter_by_bitmaps(df, index)
    row_batch, bitmap_batch = (
        pmod(column, lit(num_batches)) for column in (file, "_file")
    )
    return joins.union_batches(
        materialize(
            filter_by_bitmaps(
                df.filter(row_batch == i), index.filter(bitmap_batch == i)
            )
        )
        for i in range(num_batches)
    )


def has_row_index(df: DataFrame) -> bool:
    """Return whether ``df`` is a single file scan with ``row_index`` metadata. A join could duplicate positions."""
    plan = df._jdf.queryExecution().analyzed()
    metadata = plan.metadataOutput()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation"
        and metadata.nonEmpty()
        and "row_index" in metadata.head().dataType().sql()
    )
