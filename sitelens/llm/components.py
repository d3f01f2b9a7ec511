"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every node of ``links`` (columns a, b).

    Alternates two steps until nothing changes: every node links its larger neighbours to its smallest one,
    then its smaller neighbours and itself to the smallest.  Paths shrink to stars in a few rounds.  The
    smallest neighbour is an aggregate that combines before the shuffle, so a hub of any degree is harmless.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = written(large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
                        .union(least.select("u", F.col("m").alias("v"))).distinct(), "components")
        ends = (edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
                .union(edges.select("v", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")))
        if ends.where("up + down > 1").isEmpty():  # every node is a root or has one: all stars
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())
