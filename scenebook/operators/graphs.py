"""Forest traversal and connected components in O(log n) iterations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from scenebook.operators.skew import salted_lookup_join
from scenebook.sinks.scratch import Scratch, stage_result


def trace_to_roots(edges: DataFrame) -> DataFrame:
    """Compute each node's `root`, `depth` and total `weight` from the edges (node, parent, weight) of a forest.

    Uses pointer jumping: each path is extended by the known path from its endpoint. Completed paths leave the
    working set after each iteration, and the join is salted to handle skew when many paths end at the same ancestor.
    """
    with Scratch(edges.sparkSession) as scratch:
        return stage_result(_trace_to_roots(edges, scratch))


def _trace_to_roots(edges: DataFrame, scratch: Scratch) -> DataFrame:
    is_pending = ~col("done")
    initial_paths = edges.withColumns(
        {"root": col("parent"), "depth": lit(1), "done": lit(False)}
    )
    paths, pending_count = scratch.stage_and_sum(initial_paths, is_pending)
    completed_paths = []
    while pending_count:
        known_paths = reduce(DataFrame.unionByName, completed_paths, paths)
        completed_paths.append(paths.filter("done"))
        paths, pending_count = scratch.stage_and_sum(
            extend_paths(paths.filter(is_pending), known_paths, pending_count),
            is_pending,
        )
    return reduce(DataFrame.unionByName, completed_paths, paths).drop("done")


def extend_paths(
    paths: DataFrame, known_paths: DataFrame, path_count: int
) -> DataFrame:
    """Run one pointer-jumping step, extending each path by the known path that starts at its endpoint."""
    extensions = known_paths.select(
        col("node").alias("root"),
        struct("root", "depth", "weight", "done").alias("onward"),
    )
    return salted_lookup_join(
        paths, extensions, ["root"], "node", row_count=path_count
    ).select(
        "node",
        "parent",
        coalesce("onward.root", "root").alias("root"),
        (col("depth") + coalesce("onward.depth", lit(0))).alias("depth"),
        (col("weight") + coalesce("onward.weight", lit(0))).alias("weight"),
        coalesce("onward.done", lit(True)).alias("done"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected edges (a, b), omitting each component's representative node.

    Each iteration attaches every node to its smallest neighbour, if that is smaller than the node, and contracts the
    resulting trees. The node count at least halves every two iterations. Ordering nodes by hash keeps the trees
    shallow even when their ids form a chain.
    """
    a, b = (
        struct(xxhash64(side).alias("rank"), col(side).alias("name")) for side in "ab"
    )
    node = greatest(a, b)["name"].alias("node")
    parent = F.min(least(a, b))["name"].alias("parent")
    with Scratch(edges.sparkSession) as scratch:
        contractions = []
        edges, edge_count = scratch.stage_and_sum(_normalize_edges(edges), lit(1))
        while edge_count:
            contractions.append(
                _flatten_forest(edges.groupBy(node).agg(parent), scratch)
            )
            for side in "ab":
                joined = salted_lookup_join(
                    edges,
                    contractions[-1].toDF(side, "root"),
                    [side],
                    "ab".replace(side, ""),
                    row_count=edge_count,
                )
                edges = joined.withColumn(side, coalesce("root", side)).drop("root")
            edges, edge_count = scratch.stage_and_sum(_normalize_edges(edges), lit(1))
        forest = reduce(DataFrame.union, contractions, edges)
        return stage_result(
            (
                _flatten_forest(forest, scratch) if len(contractions) > 1 else forest
            ).toDF("node", "component")
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _flatten_forest(forest: DataFrame, scratch: Scratch) -> DataFrame:
    return _trace_to_roots(
        forest.toDF("node", "parent").withColumn("weight", lit(0)), scratch
    ).select("node", "root")
