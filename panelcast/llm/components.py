"""Union-find over an edge list, using the alternating star algorithm (Kiveris et al., 2014).

Every edge points from a node to a smaller one, its parent. Path compression re-links children to
their smallest grandparent, and the union step links all of a node's parents to the smallest one.
Neither step adds edges, each is an aggregation and a join, and a chain collapses in about log n
iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from panelcast.llm.scratch import ScratchDir


def connected_components(
    input_edges: DataFrame, scratch: ScratchDir, size_bound: DataFrame | None = None
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has two node columns. Edge direction, duplicates, self-loops and nulls are
    ignored. The edges are first saved to scratch storage unless ``size_bound`` is given, in which
    case they must be a plain subset of the rows of that already saved table.
    """
    pairs = input_edges.toDF("a", "b").filter(col("a") != col("b"))
    edges = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    if size_bound is None:
        edges = size_bound = scratch.save(edges)
    while True:
        relinked = _link_to_min_parent(
            edges, scratch.lookup(_min_parents(edges), size_bound)
        )
        grandparents = scratch.lookup(_min_parents(relinked), size_bound)
        compressed = with_root(relinked.toDF("node", "parent"), grandparents, "parent")
        edges = size_bound = scratch.save(compressed.select("node", "root").distinct())
        if _is_star_forest(edges):
            return edges


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str = "node", root_col: str = "root"
) -> DataFrame:
    """Add the root of each node in ``node_col``. A node missing from ``roots`` is its own root."""
    joined = df.join(roots.toDF(node_col, root_col), node_col, "left")
    return joined.withColumn(root_col, coalesce(root_col, node_col))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _link_to_min_parent(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    child = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = edges.join(min_parents, "node")
    return joined.select(child.alias("node"), col("smallest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and no children."""
    endpoints = edges.select(stack(lit(2), "node", lit(True), "root", lit(False)))
    is_deep = bool_or("is_child") & (count("*") > 1)
    nodes = (
        endpoints.toDF("node", "is_child").groupBy("node").agg(is_deep.alias("is_deep"))
    )
    return nodes.filter("is_deep").count() == 0
