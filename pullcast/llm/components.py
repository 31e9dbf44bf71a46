"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from pullcast.llm.tables import materialize
from pullcast.operators.joins import null_safe_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes are omitted from the output. Each step is a min aggregation and a join, so a node's neighbours never
    have to be collected in one task, and long paths shrink by a constant factor per iteration.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    ).filter("node != root")
    while not _is_finished(edges := materialize(edges.distinct())):
        large_star = null_safe_join(
            edges,
            _min_root_per_node(edges).withColumnRenamed("node", "root"),
            ["root"],
            "left",
        )
        large_star = large_star.select("node", coalesce("lowest", "root").alias("root"))
        relinked_node = when(col("root") == col("lowest"), col("node")).otherwise(
            col("root")
        )
        edges = null_safe_join(
            large_star, _min_root_per_node(large_star), ["node"]
        ).select(relinked_node.alias("node"), col("lowest").alias("root"))
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_finished(edges: DataFrame) -> bool:
    """Check for convergence: every node has at most one root, and no root has a root of its own."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "node"))
    role_counts = endpoints.groupBy("node").agg(
        (F.sum(1 - col("is_root")) + F.max("is_root")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0
