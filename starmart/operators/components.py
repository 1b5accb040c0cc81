"""Connected components of a graph given as a table of links.

Alternates the large-star and small-star steps of Kiveris et al. ("Connected
Components in MapReduce and Beyond", 2014): every link is re-hung on the
smallest known neighbour until each node hangs on the smallest node of its
component.  The number of links never grows, and a node with very many links
only meets a minimum with partial results and a join to one row per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir


def _rehang(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links (a, b) with a > b."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a") \
        .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
    return small.union(least).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    Links are undirected; repeated links, loops and nulls are ignored.  Nodes
    without a link to another node don't appear.
    """
    checkpoint_dir(links.sparkSession)
    x, y = F.col(a), F.col(b)
    links = links.where(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")) \
        .distinct().checkpoint()
    seen = None
    while True:
        # The same links give the same count and sum, whatever their order.
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen, links = mark, _rehang(links).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
