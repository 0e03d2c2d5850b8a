"""Connected components, computed in memory for small graphs and with Spark for graphs of any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    stack,
    when,
)

from tablewright.operators.relational.joins import materialize_lookup
from tablewright.session import materialize


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``num_nodes`` - 1."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have multiple parents, or both a parent and children, each with its smallest parent."""
    endpoints = edges.select(
        stack(lit(2), "node", "parent", "parent", lit(None)).alias("node", "parent")
    )
    is_unconverged = (F.min("parent") < F.max("parent")) | bool_or(isnull("parent"))
    min_parents = endpoints.groupBy("node").agg(
        when(is_unconverged, F.min("parent")).alias("least")
    )
    return materialize_lookup(min_parents.filter(isnotnull("least")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node in its component as ``root``.

    Each input edge links a ``node`` to a smaller ``parent``. Roots have no row in the output. In each iteration, the
    edge to a node's smallest parent is redirected to its grandparent, and its other edges move to the parents of
    both endpoints (based on Liu and Tarjan, 2019). Path lengths roughly halve, the edge count never grows, and no
    task needs all the edges of a node.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    while not (unconverged := _find_unconverged_nodes(edges)).isEmpty():
        joined = edges.join(unconverged, "node", "left").join(
            unconverged.toDF("parent", "above"), "parent", "left"
        )
        source = when(col("least") < col("parent"), col("least")).otherwise(col("node"))
        endpoints = source, coalesce("above", "parent")
        updated_edges = joined.select(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
        )
        edges = materialize(updated_edges.filter(col("node") != col("parent")))
    return edges.distinct().toDF("node", "root")
