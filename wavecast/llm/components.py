"""Connected components of a graph given as edges, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavecast.llm.common import in_few_tasks, saved


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node with an edge.

    ``edges`` has the columns ``a`` and ``b``.  In each step every node moves to
    one node among itself and its neighbours, and edges are redrawn between these
    targets, until none is left.  Steps alternate between the smallest id, which
    folds stars at once, and the smallest hash, which halves long chains whatever
    their ids.  Each step is saved in the checkpoint folder.
    """
    steps = []
    left = saved(edges.select("a", "b").where("a <> b").distinct(), "components")
    while n := left.count():
        left = in_few_tasks(left, n)
        order = F.col("b") if len(steps) % 2 == 0 else F.xxhash64("b", F.lit(len(steps)))
        both = in_few_tasks(left.union(left.select("b", "a")), n)
        near = both.groupBy("a").agg(F.min(F.struct(order.alias("o"), "b")).alias("near"))
        own = F.struct((F.col("a") if len(steps) % 2 == 0 else F.xxhash64("a", F.lit(len(steps)))).alias("o"), F.col("a").alias("b"))
        moves = in_few_tasks(saved(near.select(F.col("a").alias("node"), F.least("near", own)["b"].alias("to")), "components"), n)
        steps.append(moves)
        left = saved(
            left.join(moves.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(moves.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "components")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    roots = steps[0].withColumnRenamed("to", "root")
    for moves in steps[1:]:
        roots = (roots.join(moves.select(F.col("node").alias("root"), "to"), "root", "left")
                 .select("node", F.coalesce("to", "root").alias("root")))
    roots = saved(roots, "components")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")
