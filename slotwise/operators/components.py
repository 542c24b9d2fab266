"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.sources.sinks import stored


def _all_stars(links: DataFrame) -> bool:
    """Whether every node that hangs on another hangs on one only, on which nothing but such nodes hang."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("below")).union(links.select("b", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("below").alias("parents"), F.min("below").alias("root")).where(
        "parents > 1 or (parents = 1 and root = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to the least node it is connected with.

    Each round hangs all larger neighbours of a node onto its least one, then
    all smaller ones, which halves long chains; the links turn into stars
    around the least nodes. Links are stored after every round. Returns
    node, component; a node without links does not appear. Links from a node
    to itself are ignored.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    while not _all_stars(stars):
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = larger.where("a <> b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        smaller = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = stored(smaller.union(least).where("a <> b").distinct(), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
