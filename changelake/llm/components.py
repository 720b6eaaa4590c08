"""Connected components of a graph given by its edges, all as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.workspace import work_root


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for each node but the smallest ones.

    ``edges`` has columns a and b. Each round hangs every node's larger neighbours on its
    smallest one, then every node's smaller neighbours on the smallest of them, until only
    stars are left; that takes about as many rounds as the logarithm of the longest path.
    A neighbourhood is never gathered in one place: its minimum is combined within each task
    first, and Spark splits the rows of a node with very many edges when it joins them, which
    it does only if the minima have been stored.
    """
    work_root(edges.sparkSession)
    now = (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
           .distinct().checkpoint())
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")).checkpoint()
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = large.checkpoint()
        least = large.groupBy("a").agg(F.min("b").alias("m")).checkpoint()
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        now = small.select("e.*").where("a != b").distinct().checkpoint()
