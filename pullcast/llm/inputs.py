"""Read corpus tables and define the 20% label holdout that is excluded from training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from pullcast.sources.tables import resolve_table_path

HOLDOUT_MODULUS = 5


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(resolve_table_path(spark, folder, table, ["parquet"]))


def is_held_out() -> Column:
    """Return whether a document's labels are held out for evaluation. False for a null id, which has no labels."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0, lit(False)
    )


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus(spark, folder, "labels").filter(~is_held_out())
