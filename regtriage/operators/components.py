"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regtriage.sources.store import write_and_reload


def connected_components(edges: DataFrame, name: str = "components",
                         store: Callable[[DataFrame, str], DataFrame] = write_and_reload) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b): the smallest node it can reach.

    Alternates the large-star and small-star steps: every node hands its
    neighbours over to its smallest neighbour until only stars remain.  The
    edge list never grows, each step is one aggregation and one join, and each
    round is written out by ``store``, so a lost executor costs a re-read.
    Nodes whose edges all lead to themselves are left out.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = store(edges.where("a <> b").select(high.alias("a"), low.alias("b")).distinct(), name)
    before = state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = store(small.unionByName(smallest.withColumnRenamed("m", "b")).distinct(), name)
        after = state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
