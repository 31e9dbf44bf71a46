"""File operations that the DataFrame API does not provide. They work on any Hadoop file system."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from pullcast.session import overriding

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context that caps partition discovery at two tasks per core instead of one task per folder."""
    max_tasks = min(
        int(spark.conf.get(_LISTING_PARALLELISM_KEY)),
        2 * spark.sparkContext.defaultParallelism,
    )
    return overriding(spark, _LISTING_PARALLELISM_KEY, max_tasks)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI, including its file system scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def find_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the first non-empty, non-hidden file under ``path``, if any, without listing the whole tree."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    statuses = file_system.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        if status.getPath().getName().startswith(("_", ".")):
            continue
        child_path = status.getPath().toString()
        if status.isDirectory():
            if data_file := find_data_file(spark, child_path):
                return data_file
        elif status.getLen():
            return child_path
    return None


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the text that ``write_marker`` wrote to ``path``, or None if the file does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a stage completion marker."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a ``target`` that does not exist yet."""
    (file_system, src), (_, dst) = _get_fs_and_path(spark, source), _get_fs_and_path(
        spark, target
    )
    if file_system.exists(dst) or not (
        file_system.mkdirs(dst.getParent()) and file_system.rename(src, dst)
    ):
        raise OSError(f"Cannot move {source} to {target}.")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
