"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that ``a`` and ``b`` of the links
    reach from it; nodes without links are left out.

    In turns, every node hands its larger neighbours, then its smaller ones, to
    the smallest it knows. That keeps the components, never adds links beyond
    their number, and ends with a star around each root after a number of turns
    that grows with the logarithm of the longest chain. Only minima are
    gathered by node, so a node with very many links is no burden to one task.
    """
    stars, before = materialize(links.select("a", "b").where("a <> b").distinct(), "links"), None
    while True:
        both = stars.select("a", "b").union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = materialize(larger.distinct(), "links")  # a is above b from here on
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = materialize(smaller.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stars.select("b", "b").distinct())
        before = state
