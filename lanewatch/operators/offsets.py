"""Consumer-group read positions and backlog.

The commit history is reduced to the current position per (group, topic,
partition) -- the latest commit by time, the larger offset on a tie. That table has
one row per group and partition. Messages are counted once per stretch between two
positions of their partition, however many groups read it. Message scans read
only topic, partition and offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACE = ["topic", "partition"]


def current_positions(commits: DataFrame) -> DataFrame:
    """Current committed position per (group_id, topic, partition)."""
    latest = F.max_by(
        F.struct("committed_offset", "committed_at"), F.struct("committed_at", "committed_offset")
    )
    return (
        commits.groupBy("group_id", "topic", "partition")
        .agg(latest.alias("_c"))
        .select("group_id", "topic", "partition", "_c.committed_offset", "_c.committed_at")
    )


def backlog(positions: DataFrame, messages: DataFrame) -> DataFrame:
    """Positions with ``backlog``: messages of their topic and partition at or past the position."""
    starts = positions.groupBy(*PLACE).agg(F.collect_set("committed_offset").alias("starts"))
    # A message is past as many different positions as lie at or before it.
    passed = F.size(F.filter("starts", lambda s: s <= F.col("offset")))
    counts = messages.select(*PLACE, "offset").join(starts, PLACE).groupBy(*PLACE, passed.alias("rank")).agg(F.count(F.lit(1)).alias("n"))
    rank = F.dense_rank().over(Window.partitionBy(*PLACE).orderBy("committed_offset"))
    ranked = positions.withColumn("rank", rank).withColumn("n", F.lit(0).cast("long"))
    onwards = Window.partitionBy(*PLACE).orderBy(F.desc("rank")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranked.unionByName(counts, allowMissingColumns=True).withColumn("backlog", F.sum("n").over(onwards))
        .where(F.col("group_id").isNotNull())
        .select("group_id", *PLACE, "committed_offset", "committed_at", "backlog")
    )


def unconsumed(messages: DataFrame, positions: DataFrame, group_id: str) -> DataFrame:
    """Messages at or past ``group_id``'s position; partitions without a commit are read from the start."""
    starts = positions.where(F.col("group_id") == group_id).select(
        "topic", "partition", F.col("committed_offset").alias("_start")
    )
    joined = messages.join(starts, PLACE, "left")
    return joined.where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))).drop("_start")
