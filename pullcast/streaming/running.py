"""Read a table as a stream, and upsert a stream into a keyed table with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pullcast.sources import files
from pullcast.sources.keyed_table import KeyedTable
from pullcast.sources.literals import create_small_df
from pullcast.sources.schemas import TABLE_SCHEMAS, to_ddl
from pullcast.sources.tables import read_table, resolve_table_path

FILES_PER_BATCH = 1000


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a table's Parquet files with its declared schema, oldest file first."""
    # Validate the schema with the batch reader, because the stream would silently read missing columns as null.
    read_table(spark, folder, name, formats=["parquet"])
    path = resolve_table_path(spark, folder, name, ["parquet"])
    if not files.is_folder(spark, path):
        # The file source requires a folder or a glob, so turn a single-file path into a glob with one match.
        path = path.removesuffix("parquet") + "{parquet}"
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def run_upsert_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    get_rejected: Callable[[DataFrame], DataFrame] | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply ``transform`` to each micro-batch of ``stream_df``, upsert the result into ``table`` and return the table.

    The query stops once all available data is processed, unless ``every`` sets a trigger interval such as
    "1 minute". The checkpoint is stored inside the table's folder, and the rows selected by ``get_rejected`` go
    to its ``rejected`` subfolder. Both writes are idempotent: a batch replayed after a restart has the same
    batch ID and overwrites its earlier attempt.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            if get_rejected is not None:
                get_rejected(batch_df).write.parquet(
                    f"{table.path}/rejected/batch={batch_id}", mode="overwrite"
                )
            table.upsert(transform(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}/progress"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.foreachBatch(write_batch).start().awaitTermination()
    return (
        transform(create_small_df(table.spark, [], stream_df.schema))
        if table.version() is None
        else table.read()
    )
