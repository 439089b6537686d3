"""Connected components of a link table, by alternating star operations.

Each step links nodes to the lowest neighbour they know, so the components turn
into stars in a number of steps that grows with the logarithm of their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.staging import staged


def _to_lowest(edges: DataFrame, centre: str, other: str) -> DataFrame:
    """Each row's centre with its lowest neighbour or itself, as column ``low``."""
    lows = edges.groupBy(centre).agg(F.least(F.min(other), F.first(centre)).alias("low"))
    return edges.join(lows, centre)


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the lowest id reachable, for every node of ``links`` (``a``, ``b``).

    Nodes that are their own component's lowest are left out, as are loops and nulls.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_lowest(both, "a", "b").filter("b > a and b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _to_lowest(large, "a", "b")
        small = small.select("a", F.col("low").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = staged(small.filter("a > b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
