"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrsignal.session import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every linked id; a component is named by its smallest id.

    ``links`` has columns a and b.  Each round hangs all larger neighbours of
    a node on the smallest one, then all smaller neighbours, until only stars
    are left.  A node's neighbours are never gathered; only their minimum is.
    """
    a, b = F.col("a"), F.col("b")
    edges = staged(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        # Larger neighbours of each node hang on the node's smallest neighbour (or itself).
        large = (both.where(b > a).join(lowest, "a").select(b.alias("a"), F.least("a", "low").alias("b")).distinct())
        large = staged(large, "links-large")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        # Smaller neighbours of each node, and the node, hang on the smallest one.
        small = large.join(lowest, "a").select(
            F.explode(F.array(F.struct(b.alias("a"), F.col("low").alias("b")),
                              F.struct(a.alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
        edges = staged(small.where(a != b).distinct(), "links-small")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(a.alias("id"), b.alias("component")).union(
        edges.select(b.alias("id"), b.alias("component")).distinct())
