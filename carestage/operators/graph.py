"""Connected components over links, and over rows that share keys.

A component is found by pointing nodes at ever smaller neighbours, so long
chains take few rounds and no round makes the graph larger.  Rows that share a
key are each linked to the key's least row, never to each other: a key carried
by a third of all rows is one partial aggregation, not a quadratic fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestage.session import keep


def connected(links: DataFrame) -> DataFrame:
    """Smallest node that each node of ``links`` (a, b) can reach.

    Returns (node, root); a node that reaches no smaller one has no row.  Each round points a
    node and its neighbours at the smallest of them, alternately for larger
    and for smaller neighbours, so a chain of n links takes about log n
    rounds.  The number of links never grows.
    """
    edges = keep(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while True:
        # larger neighbours move to the smallest neighbour
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
        edges = keep(large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v"), "large")
        # smaller neighbours, and the node itself, move to the smallest one
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = keep(moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "small")
        # done when every node has one root, and no root has one of its own
        ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("roots"), F.lit(0).alias("is_root")).unionByName(edges.select(F.col("v").alias("node"), F.lit(0).alias("roots"), F.lit(1).alias("is_root")))
        if ends.groupBy("node").agg((F.sum("roots") + F.max("is_root")).alias("n")).where("n > 1").isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the least node id of its component.

    ``nodes`` has a ``node`` column (unique ids); ``edges`` has ``node`` and
    ``key`` columns.  Returns ``node`` and ``component``.
    """
    least = edges.groupBy("key").agg(F.min("node").alias("b"))
    roots = connected(edges.join(least, "key").select(F.col("node").alias("a"), "b"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("component"))
