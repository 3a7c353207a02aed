"""Root finding and connected components, with an iteration count logarithmic in the depth.

Each iteration is staged in the scratch directory, so plans stay short and losing an executor costs one iteration.
Every join is salted, because a large share of all nodes may descend from a single root.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.execution import stage
from tagflow.operators.skew import Salting


def find_forest_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of every ``node`` that has a ``parent``. The graph must be acyclic.

    Uses pointer jumping: each node repeatedly replaces its pointer with that of its target. Nodes that
    have reached their root are not written again.
    """
    pointers = stage(
        edges.select(
            "node",
            F.col("parent").alias("root"),
            F.lit(1).cast("bigint").alias("depth"),
            F.lit(False).alias("arrived"),
        )
    )
    resolved, unresolved = pointers.limit(0), pointers
    while not unresolved.isEmpty():
        pointers = stage(_jump_pointers(unresolved, resolved.unionByName(unresolved)))
        resolved = resolved.unionByName(pointers.where("arrived"))
        unresolved = pointers.where(~F.col("arrived"))
    return resolved.drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of edges (a, b) with ``component``, the smallest node in its component.

    The smallest node itself is omitted. Each iteration links every node to its smallest neighbor if
    that is smaller than itself, contracts the resulting trees to their roots, and continues with the
    edges between trees. The node count at least halves every two iterations, and no step collects
    a node's adjacency list.
    """
    edges = stage(_canonicalize_edges(edges))
    components = edges.limit(0).toDF("node", "component")
    while not edges.isEmpty():
        parents = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        roots = find_forest_roots(parents).select("node", "root")
        if not components.isEmpty():
            components = stage(_replace_with_roots(components, roots, "component"))
        components = components.union(roots)
        edges = stage(_canonicalize_edges(_replace_with_roots(edges, roots, "a", "b")))
    return components


def _jump_pointers(unresolved: DataFrame, pointers: DataFrame) -> DataFrame:
    """Advance each unresolved pointer along its target's pointer; a target without one is a root."""
    next_hops = pointers.select(
        F.col("node").alias("root"), F.struct("root", "depth", "arrived").alias("ahead")
    )
    return (
        Salting.measure("root", unresolved)
        .look_up(unresolved, next_hops, ["node"])
        .select(
            "node",
            F.coalesce("ahead.root", "root").alias("root"),
            (F.col("depth") + F.zeroifnull("ahead.depth")).alias("depth"),
            F.coalesce("ahead.arrived", F.lit(True)).alias("arrived"),
        )
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger node to the smaller, and deduplicate."""
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def _replace_with_roots(df: DataFrame, roots: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in the given columns with their roots. ``df`` should already be staged."""
    result = df
    for column in columns:
        joined = Salting.measure(column, df).look_up(
            result, roots.toDF(column, "_root"), df.columns
        )
        result = joined.withColumn(column, F.coalesce("_root", column)).select(
            *df.columns
        )
    return result
