"""Hot key detection for skewed joins. The estimates affect only the join plan, never the result.

Each task feeds all its keys into frequent-items sketches (Misra and Gries 1982), which Spark merges. Summaries are
cached for the lifetime of the application, so a table is scanned once regardless of how many joins use it.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from pullcast.session import get_shuffle_partitions

# This many counters per task keeps the count error below a fifth of an average task's rows.
_COUNTERS_PER_TASK = 16
# Keys are sketched per hash bucket so that no single task has to merge every sketch.
_MAX_RANGES = 64
_MAX_CACHE_ENTRIES = 256


@dataclass(frozen=True)
class KeySummary:
    """A table's total row count and the approximate row count of each frequent key, indexed by ``key_hash``.

    Adding summaries corresponds to a union of their tables. A summary can also be reused for any subset of its table.
    """

    rows: int = 0
    counts: Mapping[int, int] = field(default_factory=dict)

    def __add__(self, other: "KeySummary") -> "KeySummary":
        return KeySummary(
            self.rows + other.rows, Counter(self.counts) + Counter(other.counts)
        )

    def above(self, threshold: float) -> dict[int, int]:
        return {key: count for key, count in self.counts.items() if count > threshold}


# Summary for a table with one row per key.
UNIQUE_KEY_SUMMARY = KeySummary()

_summary_cache: dict[tuple, KeySummary] = {}


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns as strings, so that hashes match across tables with different numeric types."""
    return xxhash64(*(col(key).cast("string") for key in keys))


def summarize_keys(
    tables: Sequence[DataFrame], keys: Sequence[str]
) -> list[KeySummary]:
    """Return a key frequency summary for each table.

    A summary includes every key with more rows than an average task, and holds at most two keys per task. Cached
    summaries are reused even if the non-key columns differ. All uncached tables are sketched in a single job.
    """
    hashed = [table.select(key_hash(keys).alias("key")) for table in tables]
    cache_keys = list(map(_cache_key, hashed))
    summaries = {cache_key: _summary_cache.get(cache_key) for cache_key in cache_keys}
    if uncached := {
        cache_key: table
        for cache_key, table in zip(cache_keys, hashed)
        if summaries[cache_key] is None
    }:
        summaries.update(zip(uncached, _sketch_keys(list(uncached.values()))))
        if len(_summary_cache) > _MAX_CACHE_ENTRIES:
            _summary_cache.clear()
        _summary_cache.update(summaries)
    return [summaries[cache_key] for cache_key in cache_keys]


def _sketch_keys(hashed: Sequence[DataFrame]) -> list[KeySummary]:
    num_partitions = get_shuffle_partitions(hashed[0].sparkSession)
    num_buckets = min(_MAX_RANGES, math.ceil(num_partitions / _MAX_RANGES))
    num_counters = _COUNTERS_PER_TASK * max(
        math.ceil(num_partitions / num_buckets), _MAX_RANGES
    )
    top_keys = expr(
        f"approx_top_k(key, {min(num_counters, 2 * num_partitions)}, {num_counters})"
    )
    tagged_df = reduce(
        DataFrame.union,
        (table.withColumn("place", lit(index)) for index, table in enumerate(hashed)),
    )
    sketches_df = tagged_df.groupBy("place", pmod("key", lit(num_buckets))).agg(
        F.count("*"), top_keys
    )
    totals = [KeySummary()] * len(hashed)
    for index, _, row_count, counts in sketches_df.collect():
        totals[index] += KeySummary(row_count, dict(counts))
    return [
        KeySummary(total.rows, total.above(total.rows / (2 * num_partitions)))
        for total in totals
    ]


def _cache_key(hashed: DataFrame) -> tuple:
    """Build a cache key that is equal for tables reading the same keys from the same files, after column pruning."""
    spark = hashed.sparkSession
    plan = hashed._jdf.queryExecution().optimizedPlan()
    input_files_hash = hash(frozenset(hashed.inputFiles()))
    return (
        spark.sparkContext.applicationId,
        get_shuffle_partitions(spark),
        plan.semanticHash(),
        input_files_hash,
    )
