"""SparkSession configuration and a helper for running independent actions concurrently."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings affect performance and scalability only, not results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even when a downstream operator would have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streaming jobs accept arbitrarily late data, so their state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # By default, listing the files of a table partitioned by project launches one task per project.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
    # The JVM does not JIT-compile larger methods, which codegen would otherwise produce for very wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Iterative training reruns the same plans and needs more than the default 100 cached generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates the cost of building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 8
# Without this setting, a completed action's shuffle files remain until the driver runs garbage collection.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps (session, config key) to the original value, if any, and the reference count of active overrides.
_conf_overrides: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}
_conf_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF``. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("pullcast").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Return a copy of the session with ``settings`` applied, without affecting work in other threads."""
    cloned_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if cloned_session.conf.isModifiable(key):
            cloned_session.conf.set(key, value)
    return cloned_session


@contextmanager
def overriding(
    spark: SparkSession, key: str, value: str | int | bool
) -> Iterator[None]:
    """Override a setting that does not affect results, and restore it when the last thread exits the context.

    Cloning the session would also work, but executors keep a separate pool of Python workers for each session.
    """
    with _conf_overrides_lock:
        original_value, ref_count = _conf_overrides.get((spark, key)) or (
            spark.conf.get(key, None),
            0,
        )
        spark.conf.set(key, value)
        _conf_overrides[spark, key] = original_value, ref_count + 1
    try:
        yield
    finally:
        with _conf_overrides_lock:
            original_value, ref_count = _conf_overrides.pop((spark, key))
            if ref_count > 1:
                _conf_overrides[spark, key] = original_value, ref_count - 1
            elif original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager within which the session deletes each action's shuffle files as soon as it completes."""
    return overriding(spark, SHUFFLE_CLEANUP_KEY, True)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    After a failure, any actions that are still queued are canceled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
