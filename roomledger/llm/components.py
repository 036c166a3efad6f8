"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.session import fresh_dir
from roomledger.sources.tables import stage


def connected_components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """One row (node, component) for each linked node; the component is its smallest node.

    Alternating star steps: every node hands its larger, then its smaller neighbours to the
    smallest node it knows, until each component is one star. The number of steps grows with
    the logarithm of the longest chain. A node's smallest neighbour is aggregated before it
    is joined back and written first, so that a node with very many links can be split over
    tasks. Every step is written to the shared folder, which cuts lineage.
    """
    spark, folder = links.sparkSession, fresh_dir(links.sparkSession, "components")
    ordered = links.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v")).where("u != v").distinct()
    edges, before, step = stage(spark, ordered, f"{folder}/0"), None, 0
    while (now := edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()) != before:
        before, step = now, step + 1
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        least = stage(spark, least, f"{folder}/{step}-all")
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stage(spark, large, f"{folder}/{step}-large")
        least = stage(spark, large.groupBy("u").agg(F.min("v").alias("m")), f"{folder}/{step}-smaller")
        moved = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stage(spark, moved.union(least).distinct(), f"{folder}/{step}")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
