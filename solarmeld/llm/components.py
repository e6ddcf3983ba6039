"""Connected components of links between ids, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarmeld.llm.store import written


def components(links: DataFrame) -> DataFrame:
    """For links (a, b): every linked id (``node``) with the smallest id it reaches (``root``).

    Each round every node hands its neighbours the smallest id next to it,
    first to larger neighbours, then to smaller ones, until each component is
    a star around its smallest id.  Rounds grow with the logarithm of the
    component size, and no round gathers a node's neighbours in one place.
    """
    edges = written(links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), "links")
    while True:
        known = (edges.unionByName(edges.select(F.col("v").alias("u"), "v")).groupBy("u")
                 .agg(F.min("v").alias("root"), F.max("v").alias("other")))
        if known.filter("root != other").isEmpty():
            return known.select(F.col("u").alias("node"), "root")
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        larger = both.join(nearest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        nearest = larger.groupBy("u").agg(F.min("v").alias("least"))
        edges = written(larger.join(nearest, "u").select(
            F.when(F.col("v") > F.col("least"), F.col("v")).otherwise(F.col("u")).alias("u"), F.col("least").alias("v"))
            .unionByName(nearest.select("u", F.col("least").alias("v"))).distinct(), "links")
