"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boheom.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every end of a link.

    ``links`` has the columns ``a`` and ``b``. Each round points every node at
    its smallest neighbour, first for its larger neighbours, then for its
    smaller ones (Kiveris et al., 2014), until all links are stars around
    their smallest node. The number of rounds grows with the logarithm of the
    longest path, and no node's links are gathered in one place.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while (now := links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state = now
        # Larger neighbours of each node go to its smallest neighbour (or the node itself).
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Smaller neighbours and the node itself go to its smallest neighbour.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = stored(small.where("a != b").distinct(), "links")
    members = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.unionAll(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
