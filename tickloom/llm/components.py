"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import join_salted
from tickloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (node, other), return (node, root) for each non-root node. A component's root is its smallest node.

    In each iteration, every node takes its smallest neighbour as its parent and is reattached to its grandparent,
    and its other edges move to the parents of their endpoints (connect, shortcut and alter; Liu and Tarjan, 2019).
    This halves path lengths, so the graph becomes a star forest in a few iterations. Each iteration is
    materialized, and salted joins spread the edges of high-degree nodes across tasks.
    """
    edges = _orient_edges(edges, F.col("node"), F.col("other"))
    while True:
        edges = materialize(edges, "links")
        if _is_star_forest(edges):
            return edges.select("node", F.col("other").alias("root"))
        parents = edges.groupBy("node").agg(F.min("other").alias("parent"))
        joined = join_salted(edges, parents, ["node"])
        joined = join_salted(
            joined,
            parents.toDF("other", "other_parent"),
            ["other"],
            "left",
            keys_from=edges,
        )
        new_src = F.when(F.col("other") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        edges = _orient_edges(joined, new_src, F.coalesce("other_parent", "other"))


def _orient_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Direct each edge from its larger endpoint to its smaller one, dropping duplicates and self-loops."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")
    return df.filter(src != dst).select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "other")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.min("side").alias("first_side")
    )
    return (
        degrees.filter((F.col("first_side") == 0) & (F.col("links") > 1)).count() == 0
    )
