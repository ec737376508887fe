"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.texts import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``root``.

    ``links`` has two columns of node ids (long). Each step ties a node's
    neighbours to the smallest of them, first the larger neighbours, then the
    smaller ones, until only stars are left. The number of steps grows with the
    logarithm of the graph's size, and a node with many neighbours is only
    aggregated, never gathered.
    """
    first, second = links.columns
    stars = cut_lineage(
        links.filter(F.col(first) != F.col(second))
        .select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .distinct()
    )
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (
            both.filter("b > a").join(lowest, "a")
            .select(F.col("b").alias("a"), F.least("low", "a").alias("b"))
            .distinct()
        )
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = cut_lineage(smaller.filter("a <> b").union(lowest).distinct())
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
