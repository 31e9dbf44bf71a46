"""Near-duplicate detection: LSH banding of sketches generates candidate pairs, and full shingle sets verify them.

A bucket is never expanded into all of its pairs. Each member is compared with the bucket's most central member, which
connects a large cluster of near duplicates with one comparison each. If a bucket still spans several components, its
members go through an exact prefix filter so that no link between them is missed. Where even that filter would keep
most pairs, the texts are compared by the ``crowds`` module.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    max_by,
    monotonically_increasing_id,
    nvl,
    row_number,
    size,
    struct,
)

from pullcast.errors import OptionError
from pullcast.llm.arrays import (
    blockwise_udf,
    unique_per_segment,
    list_array,
    struct_array,
)
from pullcast.llm.components import connected_components
from pullcast.llm.crowds import find_hot_shingles, find_hot_shingle_links
from pullcast.llm.sketches import compute_band_keys, compute_sketches
from pullcast.llm.tables import (
    digest,
    materialize_lookup,
    deduplicate_by_group,
    materialize,
)
from pullcast.llm.words import SHINGLE_WORDS, Words
from pullcast.operators.joins import null_safe_join, broadcast_if_small


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``.

    Each LSH band has ``band_rows`` rows. The number of bands is chosen so that a pair exactly at the threshold is
    missed with a probability of at most ``miss_rate``. More similar pairs are missed far less often.
    """

    percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    band_rows: int = 4
    miss_rate: float = 1e-6

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        shingles, offsets, _ = unique_per_segment(
            *Words(pc.ascii_lower(texts)).shingles(self.shingle_words)
        )
        return list_array(shingles, offsets)

    def buckets(self, texts: pa.Array) -> pa.StructArray:
        sets = self.shingle_sets(texts)
        offsets = sets.offsets.to_numpy()
        band_keys = compute_band_keys(
            compute_sketches(
                sets.values.to_numpy(), offsets, self.bands * self.band_rows
            ),
            self.bands,
        )
        buckets = list_array(band_keys.ravel(), np.arange(len(offsets)) * self.bands)
        return struct_array(n_shingles=np.diff(offsets), buckets=buckets)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than a shingle counts as one
    shingle. A null or blank text has no shingles and is never linked. ``kept`` is true if the row's id equals the
    component id, so it also holds for all duplicates of that row. The component id is null only if all of its ids are.
    Other columns of ``docs`` are ignored, and empty input produces empty output.
    """
    members = _assign_components(docs, similarity)
    groups = members.groupBy("group").agg(
        F.min("doc_id").alias("first"), count("*").alias("size")
    )
    component_id = coalesce("first", "doc_id")
    return members.join(
        materialize_lookup(groups.filter("size > 1")), "group", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def without_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per component, the one with the smallest id, keeping all columns."""
    return deduplicate_by_group(docs, _assign_components(docs, similarity))


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``n_shingles`` and ``group`` per row. Exact duplicates share one graph node."""
    if not 0 < similarity.percent <= 100:
        raise OptionError(
            f"A similarity is 1 to 100 percent, not {similarity.percent}."
        )
    sketch = blockwise_udf(
        similarity.buckets, "n_shingles bigint, buckets array<bigint>"
    )("text")
    df = (
        docs.select("doc_id", digest(), sketch.alias("sketch"))
        .select("*", "sketch.*")
        .drop("sketch")
    )
    df = materialize(df.withColumn("row", monotonically_increasing_id()))
    digest_counts = (
        df.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("row").alias("first"), count("*").alias("n"))
    )
    df = df.join(
        materialize_lookup(digest_counts.filter("n > 1")), "digest", "left"
    ).withColumn("node", nvl("first", "row"))
    texts = df.filter("node = row AND n_shingles > 0").select(
        "node", "digest", "buckets"
    )

    candidate_pairs = _generate_candidate_pairs(texts)
    sets = _build_shingle_sets(docs, texts, candidate_pairs, similarity)
    roots = connected_components(_confirmed(candidate_pairs, sets, similarity.percent))
    if remaining_links := _find_remaining_links(
        _find_unresolved_nodes(candidate_pairs, roots), sets, similarity.percent
    ):
        roots = connected_components(reduce(DataFrame.union, remaining_links, roots))
    return materialize(
        _with_group(df, roots).select("doc_id", "digest", "n_shingles", "group")
    )


def _with_group(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(broadcast_if_small(roots), "node", "left").withColumn(
        "group", nvl("root", "node")
    )


def _generate_candidate_pairs(texts: DataFrame) -> DataFrame:
    """Pair each ``node`` in a ``bucket`` with ``other``, the member whose shared buckets are largest in total."""
    memberships = texts.select("node", explode("buckets").alias("bucket"))
    collisions = materialize(
        memberships.join(
            materialize_lookup(
                memberships.groupBy("bucket").count().filter("count > 1")
            ),
            "bucket",
        )
    )
    scored = collisions.withColumn(
        "company", F.sum("count").over(Window.partitionBy("node"))
    )
    centres = scored.groupBy("bucket").agg(
        max_by("node", struct("company", "node")).alias("other")
    )
    return materialize(
        null_safe_join(collisions, centres, ["bucket"])
        .filter("node != other")
        .select("bucket", "node", "other")
    )


def _build_shingle_sets(
    docs: DataFrame, texts: DataFrame, pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute full shingle sets, only for the nodes that appear in ``pairs``."""
    paired_nodes = pairs.select(
        explode(array("node", "other")).alias("node")
    ).distinct()
    node_digests = materialize_lookup(
        texts.select("node", "digest").join(paired_nodes, "node")
    )
    node_texts = (
        docs.select(digest(), "text")
        .join(node_digests, "digest")
        .dropDuplicates(["node"])
    )
    return materialize(
        node_texts.select(
            "node",
            blockwise_udf(similarity.shingle_sets, "array<bigint>")("text").alias(
                "shingles"
            ),
        )
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold.

    The potentially skewed side is joined last, when Spark sees its actual size in bytes.
    """
    joined = (
        pairs.select("node", "other")
        .distinct()
        .join(sets, "node")
        .join(sets.toDF("other", "theirs"), "other")
    )
    intersection_size = size(array_intersect("shingles", "theirs")).cast("bigint")
    total_size = size("shingles").cast("bigint") + size("theirs")
    return joined.filter(
        (100 + percent) * intersection_size >= percent * total_size
    ).select("node", "other")


def _find_unresolved_nodes(candidate_pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``node`` and ``group`` for nodes that share a bucket with an uncompared node of another component."""
    members = _with_group(candidate_pairs, roots)
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("group") != F.max("group")).alias("is_mixed"))
        .filter("is_mixed")
    )
    return (
        null_safe_join(members, mixed_buckets, ["bucket"], "left_semi")
        .select("node", "group")
        .distinct()
    )


def _find_remaining_links(
    nodes: DataFrame, sets: DataFrame, percent: int
) -> list[DataFrame]:
    """Return edge DataFrames that connect every two components containing a similar pair of ``nodes``."""
    prefixes = _build_prefixes(nodes, sets, percent)
    links = []
    if (hot_shingles := find_hot_shingles(prefixes)) is not None:
        members = (
            prefixes.join(hot_shingles, "shingle")
            .select("node", "group", "crowd")
            .distinct()
        )
        links.append(
            find_hot_shingle_links(
                sets.join(materialize_lookup(members), "node"), percent
            )
        )
        prefixes = prefixes.join(hot_shingles, "shingle", "left_anti")
    pairs = _find_remaining_pairs(prefixes)
    return links if pairs.isEmpty() else [*links, _confirmed(pairs, sets, percent)]


def _build_prefixes(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return each node's prefix shingles with ``reach``, the largest size of a set that could first match there.

    Only shingles that occur in at least two components matter, and each node orders them from rarest to most common.
    A pair's overlap is at most the length of either suffix starting at its first common shingle, which bounds the size
    of a match (Xiao et al. 2008). Passages shared by many texts sort last and generate no candidates.
    """
    postings = sets.join(materialize_lookup(nodes), "node")
    postings = postings.select(
        "node",
        "group",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("n"), (F.min("group") != F.max("group")).alias("is_mixed")
    )
    postings = postings.join(
        materialize_lookup(shingle_stats.filter("is_mixed").drop("is_mixed")), "shingle"
    )
    suffix_length = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("n"), "shingle"))
        .cast("bigint")
    )
    postings = postings.withColumn(
        "reach", floor(suffix_length * (100 + percent) / percent) - col("size")
    ).drop("n")
    return materialize(
        postings.filter(100 * col("reach") >= percent * col("size").cast("bigint"))
    )


def _find_remaining_pairs(prefixes: DataFrame) -> DataFrame:
    """Return the distinct pairs of nodes from different components that pass the prefix filter."""
    # The smaller node of a pair must have reach >= size. Prune by its component's bounds before joining single nodes.
    column_mapping = {
        "node": "other",
        "group": "other_group",
        "size": "other_size",
        "reach": "other_reach",
    }
    smaller_nodes = prefixes.filter("reach >= size").withColumnsRenamed(column_mapping)
    component_bounds = smaller_nodes.groupBy("shingle", "other_group").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    candidate_filter = "group != other_group AND other_size <= least(size, reach) AND size <= other_reach"
    candidates = (
        null_safe_join(prefixes, component_bounds, ["shingle"])
        .filter(candidate_filter)
        .drop("other_size", "other_reach")
    )
    pairs = candidates.join(smaller_nodes, ["shingle", "other_group"]).filter(
        candidate_filter
    )
    return materialize(
        pairs.filter("other_size < size OR other < node")
        .select("node", "other")
        .distinct()
    )
