"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climate_spark.llm.staging import Staging


def _to_smallest(near: DataFrame) -> DataFrame:
    """Each row (u, v) with ``m``, the smallest of u and all its v.

    The minimum is combined before the shuffle and joined back, so that no
    task ever holds all neighbours of one node.
    """
    least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return near.join(least, "u")


def large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of each node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    near = _to_smallest(down)
    moved = near.select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(near.select("u", F.col("m").alias("v"))).where("u <> v").distinct()


def components(links: DataFrame, staging: Staging) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node that has a link.

    ``links`` has columns u and v of one orderable type, in any order and with
    repeats; links with a null end or of a node to itself are ignored.  A node
    without links has no row.
    """
    links = staging.keep(links.select("u", "v").where("u <> v").distinct())
    mark = None
    while True:
        links = staging.keep(small_star(large_star(links)))
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
