"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root) for every node of `links` (a, b) but the roots; the root is a component's smallest node.

    Each round hangs a node's larger neighbours under its smallest one, then the node and its smaller neighbours under
    the smallest of those (large star, small star). The number of rounds grows with the logarithm of the component's
    size. Only minima are gathered by node, never lists of neighbours, so a node with very many links does no harm.
    """
    number, before = 0, None
    stars = scratch.write(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "stars-0")
    while True:
        mark = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if mark == before:
            return stars
        before, number = mark, number + 1
        both = stars.union(stars.select("root", "node"))
        smallest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("smallest"))
        large = both.where("root > node").join(smallest, "node").select(F.col("root").alias("node"), F.col("smallest").alias("root"))
        large = scratch.write(large.distinct(), f"large-{number}")
        smallest = large.groupBy("node").agg(F.min("root").alias("smallest"))
        small = large.join(smallest, "node").where("root <> smallest").select(F.col("root").alias("node"), F.col("smallest").alias("root"))
        stars = scratch.write(small.union(smallest.select("node", "smallest")).distinct(), f"stars-{number}")
        scratch.drop(f"large-{number}")
        scratch.drop(f"stars-{number - 1}")
