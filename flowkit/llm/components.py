"""Connected components of a link table, without collecting any part of it.

Each round every node moves to the neighbour of lowest priority (a hash of its
id, so that chains of rising ids shrink as fast as any other graph), links are
rewritten to the new names and repeated ones dropped.  The number of links
falls by a constant factor a round.  Each round is stored in the checkpoint
folder, so a lost executor re-reads it instead of replaying earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowkit.operators.layout import durable_checkpoint


def _named(node: Column) -> Column:
    return F.struct(F.xxhash64(node).alias("p"), node.alias("v"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links``; component is the smallest node reachable.

    Rows with a null end are ignored; a link from a node to itself keeps the
    node in the result.  An empty table gives an empty result.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    edges = durable_checkpoint(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    names = None
    while names is None or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = durable_checkpoint(
            both.groupBy("a").agg(F.min(_named(F.col("b"))).alias("near"))
            .select(F.col("a").alias("node"), F.least("near", _named(F.col("a")))["v"].alias("to")))
        if names is None:
            names = moved
        else:
            later = moved.select(F.col("node").alias("to"), F.col("to").alias("next"))
            names = names.join(later, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
        edges = durable_checkpoint(
            edges.join(moved.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(moved.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    names = durable_checkpoint(names)
    smallest = names.groupBy("to").agg(F.min("node").alias("component"))
    return names.join(smallest, "to").select("node", "component")
