"""Committed positions and backlog, with rows worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from lanewatch.operators.offsets import backlog, current_positions, unconsumed

COMMITS = [  # group, partition, offset, second of the commit
    ("a", 0, 5, 10), ("a", 0, 9, 20), ("a", 0, 7, 20),  # two at the latest time: the larger offset counts
    ("a", 1, 0, 10), ("b", 0, 9, 5), ("c", 0, 3, 30), ("c", 0, 12, 20),  # c went back to 3
    ("b", 2, 4, 1),  # no messages there
]


def test_backlog_by_hand(spark):
    commits = spark.createDataFrame(COMMITS, "group_id string, partition int, committed_offset long, s int").select(
        "group_id", F.lit("t").alias("topic"), "partition", "committed_offset", F.timestamp_seconds("s").alias("committed_at"))
    offsets = [(0, o) for o in (2, 3, 4, 8, 9, 9, 11)] + [(1, 0), (1, 6), (3, 1)]
    messages = spark.createDataFrame(offsets, "partition int, offset long").withColumn("topic", F.lit("t"))
    positions = current_positions(commits)
    got = {(r.group_id, r.partition): (r.committed_offset, r.backlog) for r in backlog(positions, messages).collect()}
    assert got == {("a", 0): (9, 3), ("b", 0): (9, 3), ("c", 0): (3, 6), ("a", 1): (0, 2), ("b", 2): (4, 0)}
    rest = sorted((r.partition, r.offset) for r in unconsumed(messages, positions, "b").collect())
    assert rest == [(0, 9), (0, 9), (0, 11), (1, 0), (1, 6), (3, 1)]  # b has no commit on partitions 1 and 3
