"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def only_stars(links: DataFrame) -> bool:
    """Whether every id is either the smallest of its component or linked to that one alone."""
    end = lambda id_, high: links.select(F.col(id_).alias("id"), F.lit(high).alias("high"))
    roles = end("low", 0).union(end("high", 1)).groupBy("id").agg(F.sum("high").alias("high"), F.count("*").alias("n"))
    return roles.where("high > 0 and n > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """id, component for every id in ``links`` (low, high with low < high; no repeated rows).

    A component is named by its smallest id.  Each round links every id's
    larger neighbours to its smallest one, then every id to the smallest of
    its smaller neighbours, until only stars remain; the number of rounds
    grows with the logarithm of the longest path.
    """
    links = links.checkpoint()
    while not only_stars(links):
        both = links.union(links.select("high", "low"))
        least = both.groupBy(F.col("low").alias("id")).agg(F.min("high").alias("near"))
        # Joins of two stored inputs can split the links of a hub over several tasks.
        least = least.select("id", F.least("id", "near").alias("least")).checkpoint()
        large = links.join(least, links["low"] == least["id"]).select(F.col("least").alias("low"), "high").union(least.select(F.col("least").alias("low"), F.col("id").alias("high")))
        large = large.where("low < high").distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(smallest, "high").select(F.col("least").alias("low"), F.explode(F.array("low", "high")).alias("high"))
        links = small.where("low < high").distinct().checkpoint()
    own = links.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("id"), F.col("low").alias("component")).union(own)
