"""Tables partitioned by project, with one Hive-style ``project=<name>`` folder per partition."""

import re
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from pullcast.session import get_shuffle_partitions
from pullcast.sources import files
from pullcast.sources.publishing import staged

# What a write overwrites: the project partitions present in the data, the whole table, or nothing (append).
OverwriteScope = Literal["projects", "table", "nothing"]

# Cap the file size, because most readers cannot split a CSV file with multi-line fields.
MAX_ROWS_PER_FILE = 1_000_000

# The characters that Spark percent-encodes in partition folder names, and its partition name for empty values.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def project_partition_path(table_path: str, project: str) -> str:
    """Return the path of the table's partition folder for ``project``."""
    escaped_name = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", project
    )
    return f"{table_path}/project={escaped_name or _DEFAULT_PARTITION_NAME}"


def write_project_partitions(
    rows: DataFrame,
    path: str,
    order: str,
    overwrite: OverwriteScope = "projects",
    project: str | None = None,
    **options: object,
) -> None:
    """Write ``rows`` to ``path``, partitioned by project and sorted by ``order``, using the writer ``options``.

    If ``project`` is given, all rows must belong to it and only that partition is overwritten, even if ``rows``
    is empty. Nothing is overwritten until all new files are complete, so a failed write leaves the existing
    data readable.

    Range partitioning writes a small project to one file and splits a large one across several tasks. The task
    count is fixed, because writing many small files is slow regardless of their size. Range bounds are sampled,
    so an input that is expensive to compute should be materialized first.
    """
    spark = rows.sparkSession
    # Salt the range key with the input partition ID, so that heavily skewed values still spread across tasks.
    ranged_df = rows.withColumn("_origin", spark_partition_id())
    ranged_df = ranged_df.repartitionByRange(
        get_shuffle_partitions(spark), "project", order, "_origin"
    ).drop("_origin")
    sorted_df = ranged_df.sortWithinPartitions("project", order)
    writer = (
        sorted_df.write.partitionBy("project")
        if project is None
        else sorted_df.drop("project").write
    )
    writer = writer.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
    if project is not None or overwrite == "table" or not files.exists(spark, path):
        with staged(
            spark,
            path,
            None if project is None else project_partition_path(path, project),
        ) as staging_path:
            writer.save(staging_path, **options)
    else:
        # Spark handles staging itself for dynamic partition overwrites and appends.
        mode = "overwrite" if overwrite == "projects" else "append"
        writer.save(path, mode=mode, partitionOverwriteMode="dynamic", **options)
