"""Read and write a job's report tables: row counts, quality metrics, curves and rejected rows."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pullcast.session import run_concurrently
from pullcast.sources import files
from pullcast.sources.publishing import publish_tables

# Report builders by name. Reports are built lazily, because building some of them triggers Spark jobs.
Reports = Mapping[str, Callable[[], DataFrame]]

log = logging.getLogger(__name__)


def write_reports(spark: SparkSession, output: str, reports: Reports) -> None:
    """Compute the reports concurrently and write each as Parquet to ``<output>/reports/<name>``.

    If a report fails, its previous version remains readable.
    """

    def write_report(name: str) -> None:
        publish_tables({f"{output}/reports/{name}": reports[name]()})

    run_concurrently(spark, [partial(write_report, name) for name in reports])
    log.info("Wrote %s to %s/reports", ", ".join(reports), output)


def read_reports(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Return the reports in an output folder, keyed by name."""
    paths = files.glob_paths(spark, f"{output}/reports/[^_]*")
    return {path.rsplit("/", 1)[1]: spark.read.parquet(path) for path in paths}
