"""All-pairs shortest paths in a directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tablewright.operators.relational.joins import materialize_lookup
from tablewright.session import materialize, union_all


def _materialize_paths(paths: DataFrame, max_hops: int) -> tuple[DataFrame, int]:
    """Materialize ``paths`` and count those of length ``max_hops``, which form the next search frontier."""
    materialized = materialize(paths)
    return materialized, materialized.filter(col("hops") == max_hops).count()


def find_shortest_paths(edges: DataFrame, graph_col: str) -> DataFrame:
    """Return the minimum ``hops`` between each pair of distinct connected nodes.

    ``edges`` has the columns ``graph_col``, ``source`` and ``target``.

    Each iteration extends only the frontier, the longest paths found so far. A small frontier is joined
    to all known paths, doubling the search depth, so a chain of n edges takes log n iterations. A large
    frontier is extended by one edge, since doubling would produce many duplicates of each pair. Graphs
    with an empty frontier are excluded from later iterations.
    """
    pair_key = [graph_col, "source", "target"]
    distinct_edges = (
        edges.select(*pair_key).filter(col("source") != col("target")).distinct()
    )
    one_hop, edge_count = _materialize_paths(
        distinct_edges.withColumn("hops", lit(1)), 1
    )
    path_dfs = [one_hop]
    depth = 1
    frontier_size = edge_count
    while frontier_size:
        frontier = (
            path_dfs[-1]
            .filter(col("hops") == depth)
            .select(graph_col, "source", col("target").alias("via"))
        )
        active_graphs = materialize_lookup(frontier.select(graph_col).distinct())
        known, direct = [
            paths.join(active_graphs, graph_col, "left_semi")
            for paths in (union_all(path_dfs), one_hop)
        ]
        extensions, step = (
            (known, depth) if frontier_size <= 2 * edge_count else (direct, 1)
        )
        new_paths = (
            frontier.join(
                extensions.withColumnRenamed("source", "via").hint("merge"),
                [graph_col, "via"],
            )
            .filter(col("source") != col("target"))
            .select(*pair_key, (col("hops") + depth).alias("hops"))
            .unionByName(known)
            .groupBy(*pair_key)
            .agg(F.min("hops").alias("hops"))
            .filter(col("hops") > depth)
        )
        depth += step
        materialized, frontier_size = _materialize_paths(new_paths, depth)
        path_dfs.append(materialized)
    return union_all(path_dfs)
