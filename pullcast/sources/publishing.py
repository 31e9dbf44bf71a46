"""Staged writes, which keep a folder's existing contents readable until the new contents are complete."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pullcast.sources import files


@contextmanager
def staged(spark: SparkSession, table: str, part: str | None = None) -> Iterator[str]:
    """Yield a staging path that replaces ``table``, or its subfolder ``part``, if the block succeeds.

    The path is under ``_staged`` next to the table, so publishing is a rename. The previous contents are backed
    up to a timestamped folder under ``_replaced`` and can be restored from there. A failed write leaves the
    target unchanged.
    """
    parent, name = files.qualify_path(spark, table).rsplit("/", 1)
    version = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    staging_path = f"{parent}/_staged/{version}"
    backup_path = f"{parent}/_replaced/{version}"
    target = part or table
    yield staging_path
    if target_existed := files.exists(spark, target):
        files.move_path(spark, target, backup_path)
    try:
        files.move_path(spark, staging_path, target)
    except BaseException:
        if target_existed:
            files.move_path(spark, backup_path, target)
        raise


def publish_tables(tables: Mapping[str, DataFrame]) -> None:
    """Write related tables to their paths as Parquet. No table is replaced until all have been staged."""
    with ExitStack() as stack:
        for path, df in tables.items():
            df.write.parquet(stack.enter_context(staged(df.sparkSession, path)))
