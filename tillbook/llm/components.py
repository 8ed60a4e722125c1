"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ranking import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node in ``edges`` (a long, b long); a component is named by one of its nodes.

    Every node moves to its least neighbour and edges are redrawn between
    those, which shrinks the graph by a constant factor each time, until no
    edge is left.  Only minima are gathered per node, so a node with a third
    of all edges needs no task of its own.
    """
    moves = []
    left = materialize(edges.where("a <> b").distinct())
    while left.take(1):
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = materialize(both.groupBy("a").agg(F.min("b").alias("b"))
                           .select(F.col("a").alias("node"), F.least("a", "b").alias("to")))
        moves.append(move)
        ends = left.join(move.select(F.col("node").alias("a"), F.col("to").alias("x")), "a").join(
            move.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
        left = materialize(ends.where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    named = moves.pop()
    while moves:
        step = moves.pop()
        later = named.select(F.col("node").alias("to"), F.col("to").alias("final"))
        named = materialize(step.join(later, "to", "left").select("node", F.coalesce("final", "to").alias("to")))
    return named.withColumnRenamed("to", "component")
