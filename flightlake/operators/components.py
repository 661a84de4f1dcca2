"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph, for nodes of any orderable type.

    ``links`` has two columns, the ends of each link; repeated links, loops and
    nulls do no harm.  Returns ``node, component``, where the component is its
    smallest node; nodes without a link to another node are absent.

    Each round first hangs every larger neighbour of a node on the smallest
    node around it, then does the same with the smaller neighbours.  That ends
    in one star per component after a number of rounds that grows with the
    logarithm of the component's size, and never gathers a node's neighbours.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns[:2]
    stars = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where(
        "node > to").distinct().checkpoint()
    state = None
    while True:
        both = stars.union(stars.select("to", "node"))
        lowest = both.groupBy("node").agg(F.min("to").alias("low"))
        large = both.where("to > node").join(lowest, "node").select(
            F.col("to").alias("node"), F.least("low", "node").alias("to")).distinct()
        lowest = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(lowest, "node")
        stars = small.select("node", F.col("low").alias("to")).union(
            small.where("to > low").select(F.col("to").alias("node"), "low")).distinct().checkpoint()
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if now == state:
            break
        state = now
    return stars.select("node", F.col("to").alias("component")).union(
        stars.select("to", "to").distinct())
