"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.sinks import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it reaches.

    Alternates two steps until the links no longer change: each node hands
    its larger neighbours to its smallest one, then its smaller neighbours
    likewise.  Links then form stars around the smallest node.  Each round is
    one aggregation and one join, written to the shared folder.  Nodes without
    links are not listed.

    Returns ``node, component``.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    stars = links.where("a <> b").select(high.alias("u"), low.alias("v")).distinct()
    stars, seen = materialize(spark, stars, "links"), None
    while True:
        mark = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        stars = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = stars.groupBy("u").agg(F.min("v").alias("m"))
        moved = stars.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = materialize(spark, moved.union(least).distinct(), "links")
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        stars.select("v", "v").distinct())
