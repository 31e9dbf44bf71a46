"""A Parquet table that holds one row per key and supports upserts."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from pullcast.errors import InputError
from pullcast.sources import files

VERSION_COLUMN = "table_version"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each upsert is written to its own version folder, and reads keep the latest row per key.

    The cost of an upsert therefore scales with its own size, not the table's. A version is visible only once
    committed and rewriting it is idempotent, so a job can safely stop at any point. After ``snapshot_every``
    upserts the table is compacted into a snapshot, and folders older than that snapshot are no longer read.

    ``newest_by`` is the ordering column used to deduplicate rows by key. It defaults to the table version.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    newest_by: str = VERSION_COLUMN
    snapshot_every: int = 32

    def version(self) -> int | None:
        """Return the latest committed version, or None if nothing has been committed."""
        return max(
            (int(folder.rsplit("/", 1)[1]) for folder in self._current_folders()),
            default=None,
        )

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, which must have unique keys, as ``version``. Versions are consecutive and start at 0."""
        self._write(
            df.withColumn(VERSION_COLUMN, lit(version).cast("bigint")),
            "changes",
            version,
        )
        if len(self._current_folders()) > self.snapshot_every:
            self._write(self.read_versioned(), "snapshots", version)

    def read(self, *columns: str) -> DataFrame:
        """Return the latest row per key. Pass ``columns`` to prune the others from the scan and the shuffle."""
        return self.read_versioned(*columns).drop(VERSION_COLUMN)

    def read_versioned(self, *columns: str) -> DataFrame:
        """Return the latest row per key, including the version that wrote it."""
        folders = self._current_folders()
        if not folders:
            raise InputError(
                f"Nothing has been written to the table at {self.path} yet."
            )
        df = self.spark.read.parquet(*folders)
        if columns:
            df = df.select(
                *dict.fromkeys([*self.keys, *columns, self.newest_by, VERSION_COLUMN])
            )
        if len(folders) == 1:
            return df
        values = struct(*(name for name in df.columns if name not in self.keys))
        latest_df = df.groupBy(*self.keys).agg(
            max_by(values, self.newest_by).alias("newest")
        )
        return latest_df.select(*self.keys, "newest.*")

    def _write(self, df: DataFrame, subfolder: str, version: int) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{subfolder}/{version}", mode="overwrite")

    def _current_folders(self) -> list[str]:
        """Return the folders of the latest committed snapshot and later changes, without listing older changes."""
        snapshots = files.glob_paths(self.spark, f"{self.path}/snapshots/*")
        versions_desc = sorted(
            (int(path.rsplit("/", 1)[1]) for path in snapshots), reverse=True
        )
        snapshot = next(
            (
                version
                for version in versions_desc
                if self._is_finished(f"{self.path}/snapshots/{version}")
            ),
            -1,
        )
        changes = takewhile(
            self._is_finished,
            (f"{self.path}/changes/{version}" for version in count(snapshot + 1)),
        )
        return (
            [*changes]
            if snapshot < 0
            else [f"{self.path}/snapshots/{snapshot}", *changes]
        )

    def _is_finished(self, folder: str) -> bool:
        return files.exists(self.spark, f"{folder}/_SUCCESS")
