"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecat.session import scratch_path


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with an edge; the component is its smallest node.

    Alternates two steps until every node points straight at the smallest one:
    each node hands its smallest neighbour to its larger neighbours, then to its
    smaller ones.  That takes a number of rounds that grows with the logarithm
    of the longest chain, and a node with very many edges is only ever reduced to
    a minimum and joined.  Loops are ignored.

    Every step is stored as a table rather than a checkpoint: Spark then knows
    its size, and joins without a shuffle once few edges are left.
    """
    path = scratch_path(edges.sparkSession, "components")

    def stored(pairs: DataFrame, step: str) -> DataFrame:
        pairs.write.parquet(f"{path}/{step}")
        return edges.sparkSession.read.schema(pairs.schema).parquet(f"{path}/{step}")

    pairs = stored(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high != low").distinct(), "0")
    turn = 0
    while not _settled(pairs):
        turn += 1
        both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        upward = both.filter("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        upward = stored(upward, f"{turn}-up")
        least = upward.groupBy("high").agg(F.min("low").alias("least"))
        ends = F.explode(F.array("high", "low")).alias("high")
        pairs = stored(upward.join(least, "high").select(ends, F.col("least").alias("low")).filter("high != low").distinct(), str(turn))
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def _settled(pairs: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour or only larger ones."""
    ends = pairs.select(F.col("high").alias("node"), "low").unionByName(pairs.select(F.col("low").alias("node"), "low"))
    return ends.groupBy("node").agg(F.min("low").alias("x"), F.max("low").alias("y")).filter("x != y").isEmpty()
