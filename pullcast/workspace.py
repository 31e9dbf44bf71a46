"""The shared folder used for checkpoints and as the default job output location."""

import atexit
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from pullcast.errors import JobError
from pullcast.sources import files

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder until the process ends.
    On a cluster, such a folder would be lost with its machine.
    """
    context = spark.sparkContext
    with _shared_folder_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = context.getCheckpointDir()
        if configured_dir:
            if current_dir is None or not current_dir.startswith(
                files.qualify_path(spark, configured_dir)
            ):
                context.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not context.master.startswith("local"):
                raise JobError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            temp_dir = tempfile.TemporaryDirectory(
                prefix="pullcast-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            context.setCheckpointDir(temp_dir.name)
        return context.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if set, otherwise a unique path for this run inside the shared folder."""
    return output or f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so that they are computed once and survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
