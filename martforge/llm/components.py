"""Connected components of a graph that is too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges(a, b)``.

    Stars are rewired towards their smallest node until nothing changes: first the larger
    neighbours of every node move to its smallest neighbour, then the smaller ones do. The number of
    rounds grows with the logarithm of the longest path. Every round is stored, so a lost executor
    costs one round at most. Edges may repeat, and loops are ignored.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "components")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        edges = stored(small.select("a", F.col("low").alias("b"))
                       .union(small.where("b <> low").select("b", "low")).distinct(), "components")
        before, state = state, edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stored(edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots), "components")
