"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.storage import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _is_flat(links: DataFrame) -> bool:
    """Every node hangs on one root, and no root hangs on another node."""
    roots = links.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
    if not roots.where("low <> high").isEmpty():
        return False
    return links.select(F.col("b").alias("a")).distinct().join(roots, "a", "left_semi").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    ``links`` has integer columns ``a`` and ``b``; direction, repeats and links
    to oneself do not matter. Returns ``node`` and ``component`` for every node
    with a link to another one. Each pass hangs larger neighbours on the
    smallest one (alternating between both sides), so paths shrink
    exponentially; a hub costs one row per neighbour, never pairs of them.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    while not _is_flat(links):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _smallest_neighbour(both).select("a", F.least("a", "low").alias("low"))
        far = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(far.where("a <> b").distinct(), "links")
        low = _smallest_neighbour(links)
        near = links.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
            F.struct(F.col("a"), F.col("low").alias("b")),
        )).alias("link")).select("link.a", "link.b")
        links = stored(near.where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
