"""Link texts that are too similar for prefix filtering to prune, such as many texts generated from one template.

Each such dense cluster (a ``crowd``) is split into tiles of bounded size. A task takes two tiles, computes their shingle
overlaps by matrix multiplication, and returns only a spanning forest over their components. Pairs are never materialized.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, expr, greatest, nvl, size

from pullcast.llm.arrays import (
    factorize,
    sizes_to_offsets,
    offsets_to_segment_ids,
    sizes_of,
)
from pullcast.llm.components import connected_components
from pullcast.llm.tables import materialize_lookup, materialize
from pullcast.operators.joins import null_safe_join
from pullcast.session import get_shuffle_partitions

# A shingle is hot if it would pair each of its texts with more than this many components.
CROWDED_COMPONENTS = 16
TILE_TEXTS = 1000
TILE_SHINGLES = 500_000

# Tiling compares all pairs in a cluster, which pays off once more than one in this many would be a candidate pair.
_PAIRS_PER_PROPOSAL = 50
_SHINGLES_AT_ONCE = 4096


def find_hot_shingles(prefixes: DataFrame) -> DataFrame | None:
    """Return each ``shingle`` that is cheaper to handle by tiling, with its cluster id ``crowd``, or None if none is hot.

    ``prefixes`` lists the prefix shingles on which each ``node`` could first match another. A cluster contains all
    nodes connected by hot shingles, so two nodes that share a hot prefix shingle are always in the same cluster.
    """
    group_stats = prefixes.groupBy("shingle", "group")
    group_stats = group_stats.agg(
        count("*").alias("n"),
        F.min("node").alias("node"),
        expr("bool_or(reach >= size) AS pairs"),
    )
    aggregates = (
        count_if("pairs").alias("components"),
        F.sum("n").alias("n"),
        F.min("node").alias("first"),
    )
    hot_shingles = materialize(
        group_stats.groupBy("shingle")
        .agg(*aggregates)
        .filter(col("components") > CROWDED_COMPONENTS)
    )
    if hot_shingles.isEmpty():
        return None
    hot_prefixes = null_safe_join(prefixes, hot_shingles, ["shingle"])
    roots = connected_components(hot_prefixes.select("node", "first")).toDF(
        "first", "crowd"
    )
    cluster_sizes = roots.groupBy("crowd").agg((count("*") + 1.0).alias("texts"))
    hot_shingles = null_safe_join(hot_shingles, roots, ["first"], "left").withColumn(
        "crowd", nvl("crowd", "first")
    )
    candidate_counts = (
        hot_shingles.groupBy("crowd")
        .agg(expr("sum(double(n) * components) AS proposals"))
        .join(cluster_sizes, "crowd")
    )
    dense_clusters = candidate_counts.filter(
        col("proposals") * _PAIRS_PER_PROPOSAL > col("texts") ** 2
    )
    return materialize_lookup(
        null_safe_join(hot_shingles, dense_clusters, ["crowd"]).select(
            "shingle", "crowd"
        )
    )


def find_hot_shingle_links(members: DataFrame, threshold_percent: int) -> DataFrame:
    """Return edges between components, given ``members`` with ``node``, ``group``, ``crowd`` and ``shingles`` columns."""
    num_tiles = ceil(
        greatest(count("*") / TILE_TEXTS, F.sum(size("shingles")) / TILE_SHINGLES)
    ).alias("tiles")
    with_tile_counts = members.join(
        materialize_lookup(members.groupBy("crowd").agg(num_tiles)), "crowd"
    )
    replicated = with_tile_counts.selectExpr(
        "*",
        "pmod(xxhash64(node), tiles) AS tile",
        "explode(sequence(0L, tiles - 1)) AS partner",
    )
    replicated = replicated.selectExpr(
        "*", "least(tile, partner) AS low", "greatest(tile, partner) AS high"
    )
    partitioned = replicated.repartition(
        get_shuffle_partitions(members.sparkSession), "crowd", "low", "high"
    )
    by_tile_pair = partitioned.groupBy("crowd", "low", "high")
    return by_tile_pair.applyInArrow(
        lambda texts: _find_spanning_links(threshold_percent, texts),
        "node bigint, other bigint",
    )


def _find_spanning_links(threshold_percent: int, texts: pa.Table) -> pa.Table:
    shingle_sets = texts["shingles"].combine_chunks()
    tile_ids = texts["tile"].to_numpy()
    tile_rows = [
        np.flatnonzero(tile_ids == texts[tile_col][0].as_py())
        for tile_col in ("low", "high")
    ]
    sizes = sizes_of(shingle_sets).astype(np.int64)
    is_similar = (100 + threshold_percent) * _intersection_sizes(
        shingle_sets, *tile_rows
    ) >= threshold_percent * (sizes[tile_rows[0], None] + sizes[tile_rows[1]])

    groups, group_indices = factorize(texts["group"].to_numpy())
    src, dst = (
        group_indices[rows[match_indices]]
        for rows, match_indices in zip(tile_rows, np.nonzero(is_similar))
    )
    roots = np.arange(len(groups))
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(groups)))
    return pa.table({"node": groups[non_roots], "other": groups[roots[non_roots]]})


def _intersection_sizes(
    sets: pa.ListArray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the intersection sizes between the sets indexed by ``rows`` and ``columns``. Self-pairs may be undercounted."""
    set_ids, (_, elements) = offsets_to_segment_ids(
        sizes_to_offsets(sizes_of(sets))
    ), factorize(sets.flatten().to_numpy())
    is_shared = np.bincount(elements) > 1
    set_ids = set_ids[is_shared[elements]]
    elements = (np.cumsum(is_shared) - 1)[elements[is_shared[elements]]]
    overlaps = np.zeros((len(rows), len(columns)), np.int64)
    for start in range(0, is_shared.sum(), _SHINGLES_AT_ONCE):
        in_batch = (elements >= start) & (elements < start + _SHINGLES_AT_ONCE)
        incidence = np.zeros(
            (len(sets), elements[in_batch].max() - start + 1), np.float32
        )
        incidence[set_ids[in_batch], elements[in_batch] - start] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return overlaps
