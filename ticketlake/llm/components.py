"""Connected components of a large graph by alternating stars (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.tasks import settle


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Attach to each link (a, b) the smallest of a and all its neighbours, as `low`."""
    lows = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    return links.join(lows, F.col("a") == F.col("node")).select("a", "b", F.least("a", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the links (a, b): node and component (the smallest id in it), for every node with a link.

    Every round points neighbours at the smallest id near them; it ends when the links are stars. Repeated links and
    links from a node to itself change nothing.
    """
    links = settle(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _lowest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        lowest = _lowest_neighbour(large)
        links = settle(
            lowest.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b"))).where("a != b").distinct()
        )
        state = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hash")).first()
        if state == seen:
            break
        seen = state
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
