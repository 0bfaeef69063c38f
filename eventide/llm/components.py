"""Connected components of a graph given as links, without bringing any of it to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import saved


def components(links: DataFrame) -> DataFrame:
    """For every id in ``links`` (columns a and b), the smallest id that it is connected to, as ``component``.

    Alternates two steps until nothing changes: every node links its larger neighbours to the smallest node it sees,
    then its smaller ones. The number of rounds grows with the logarithm of the longest path. The least neighbours are
    saved before they are joined back, so that Spark can split the links of a node with very many.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        seen = saved(least.select(F.col("a").alias("b"), F.least("a", "low").alias("low")), "least")
        large = saved(edges.join(seen, "b").select("a", F.col("low").alias("b")).distinct(), "large")
        low = saved(large.groupBy("a").agg(F.min("b").alias("low")), "low")
        rest = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(low.select("a", F.col("low").alias("b")).union(rest).distinct(), "links")
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
