"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicsync.session import checkpoint_root


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, of every linked node.

    Links are replaced round by round until each node is linked with the
    smallest of its component alone: first every node's larger neighbours are
    linked with its smallest neighbour, then its smaller ones. The rounds grow
    with the logarithm of the graph's size, and no step needs a component in one
    place. Each round is written to the checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    stars = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
             .where("node <> to").distinct().checkpoint())
    before = _mark(stars)
    while before[0]:
        both = stars.union(stars.select("to", "node"))
        smallest = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = (both.where("to > node").join(smallest, "node")
                  .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())
        smallest = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = (larger.join(smallest, "node").where("to <> low")
                   .select(F.col("to").alias("node"), F.col("low").alias("to")))
        stars = smaller.union(smallest).distinct().checkpoint()
        after = _mark(stars)
        if after == before:
            break
        before = after
    return stars.select("node", F.col("to").alias("component"))


def _mark(stars: DataFrame) -> tuple:
    """Tells whether a round changed anything."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "to") % (1 << 40)),
                           F.bit_xor(F.xxhash64("to", "node"))).first())
