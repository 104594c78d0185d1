"""Connected components by alternating large-star and small-star steps (Kiveris et al.)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from hourcast.llm import tasks
from hourcast.workspace import Scratch


def _run_star_contraction_step(edges: DataFrame, n_edges: int) -> DataFrame:
    """Run one large-star and one small-star step on edges from a ``node`` to a smaller ``root``.

    Each neighbourhood is aggregated to its minimum and joined back, so adjacency lists are never
    collected.
    """

    def get_min_roots(df: DataFrame, join_key: str) -> DataFrame:
        min_roots = df.groupBy(col("node").alias(join_key)).agg(
            F.min("root").alias("least")
        )
        return tasks.broadcast_if_small(min_roots, n_edges)

    large_star = edges.join(get_min_roots(edges, "root"), "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    small_star = large_star.join(get_min_roots(large_star, "node"), "node")
    return small_star.select(
        new_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.where((col("points") == 1) & (col("edges") > 1)).isEmpty()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest id in its component.

    Roots themselves have no row. Every iteration is checkpointed to ``scratch``, so losing an
    executor recomputes at most one iteration.
    """
    src_col, dst_col = links.columns
    edges = links.where(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = scratch.keep(edges)
    while not _is_star_forest(edges):
        edges = scratch.keep(_run_star_contraction_step(edges, edges.count()))
    return edges
