"""Connected components of a link graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import WorkTables


def connected_components(edges: DataFrame, work: WorkTables) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``, both long.

    ``component`` is the smallest node reachable.  Nodes without a link to
    another node are not returned.  Each round points every node at the
    smallest neighbour known to it (first its larger, then its smaller
    neighbours), which halves the remaining paths, and is written to the shared
    folder.  Smallest neighbours are combined before the shuffle and joined
    back, so a node with very many links is split by the skew join.
    """
    links = work.save(edges.filter("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), "links")
    state = _checksum(links)
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = work.save(large.filter("a <> b").distinct(), "large-star")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", F.col("low").alias("b"))).distinct())
        following = work.save(small, "small-star")
        work.drop(links, large)
        links, before, state = following, state, _checksum(following)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _checksum(links: DataFrame) -> tuple:
    """Number of links and a sum over their hashes, to see when nothing changes."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
