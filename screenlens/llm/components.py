"""Connected components of a graph held as a table of links.

Each round, every node picks the neighbour (or itself) that comes first in a
random order; the graph is then contracted onto the picked nodes.  The random
order, new in every round, shrinks any graph by a constant factor per round,
long chains included, so the number of rounds grows with the logarithm of the
nodes.  All of it is joins and grouped minimums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlens.llm.scratch import Scratch


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest node reachable, the node itself included.
    Links with a NULL end and links from a node to itself connect nothing and
    are left out; a node that has no other link is not in the result.  Repeated
    and reversed links count once.  Two columns ``a`` and ``b`` of one type are
    needed, others are ignored.
    """
    spark = links.sparkSession
    rounds, kept = Scratch(spark), Scratch(spark)
    ends = links.select("a", "b").where("a <> b")
    graph = rounds.save(ends.union(ends.select("b", "a")).distinct())
    picks: list[DataFrame] = []
    while not graph.isEmpty():
        order = F.lit(len(picks))
        first = graph.groupBy("a").agg(F.min_by("b", F.xxhash64(order, "b")).alias("b"))
        own_first = F.xxhash64(order, "a") <= F.xxhash64(order, "b")
        pick = kept.save(first.select("a", F.when(own_first, F.col("a")).otherwise(F.col("b")).alias("pick")))
        picks.append(pick)
        left = graph.join(pick, "a").select(F.col("pick").alias("x"), "b")
        right = left.join(pick.withColumnRenamed("a", "b"), "b").select("x", F.col("pick").alias("y"))
        smaller, old = Scratch(spark), rounds
        graph = smaller.save(right.where("x <> y").distinct().toDF("a", "b"))
        old.clear()
        rounds = smaller
    if not picks:
        return graph.select(F.col("a").alias("node"), F.col("b").alias("component"))
    label = picks[-1]
    for pick in reversed(picks[:-1]):
        later = label.select(F.col("a").alias("pick"), F.col("pick").alias("last"))
        label = pick.join(later, "pick", "left").select("a", F.coalesce("last", "pick").alias("pick"))
    label = kept.save(label)
    smallest = label.groupBy("pick").agg(F.min("a").alias("component"))
    return label.join(smallest, "pick").select(F.col("a").alias("node"), "component")
