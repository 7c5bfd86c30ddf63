"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of links (a, b) with the smallest node they reach: node, component.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to its smallest neighbour. Each step leaves components as they are and the number
    of links no larger, and the graph ends as one star per component. The number of rounds grows with
    the logarithm of the longest chain. Nodes without a link aren't returned.
    """
    star = saved(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                 .where("high <> low").distinct(), "links")
    seen = None
    while (state := star.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != seen:
        seen = state
        both = star.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            star.select(F.col("low"), F.col("high")))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        up = (both.where("other > node").join(least, "node")
              .select(F.col("other").alias("high"), F.col("root").alias("low")).where("high <> low").distinct())
        lowest = up.groupBy("high").agg(F.min("low").alias("root"))
        down = up.join(lowest, "high")
        star = saved(down.select(F.col("low").alias("high"), F.col("root").alias("low")).where("high <> low")
                     .union(lowest.select("high", "root")).distinct(), "links")
    roots = star.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return star.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
