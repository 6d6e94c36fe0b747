"""Turning typed readings into message records.

``value`` is the UTF-8 JSON of the reading, ``key`` an optional UTF-8 key.
For a topic folder the records also get what a broker would assign: a
partition (by key hash, or by payload hash for null keys, so one hot key
cannot pin unkeyed data to one partition), an offset that grows in send
order within each partition, and the send timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.normalize import encode_json
from lanewatch.schemas import Feed

DEFAULT_KEY = "city"


def to_messages(readings: DataFrame, feed: Feed, topic: str | None = None, key: Column | str | None = DEFAULT_KEY) -> DataFrame:
    """``key, value, topic`` rows, one per typed reading.

    ``key`` is a constant string, a column (null keys allowed) or None.
    """
    if key is None:
        key_col = F.lit(None).cast("binary")
    elif isinstance(key, str):
        key_col = F.lit(key).cast("binary")
    else:
        key_col = key.cast("binary")
    return readings.select(
        key_col.alias("key"),
        encode_json(feed).cast("binary").alias("value"),
        F.lit(topic or feed.topic).alias("topic"),
    )


def lane_key() -> Column:
    """The lane as message key; a blank lane gives a null key."""
    lane = F.col("vehicle_lane")
    return F.when(lane != "", lane)


def assign_offsets(messages: DataFrame, partitions: int = 4, first_offset: int = 0) -> DataFrame:
    """Give ``key, value, topic`` rows a partition, offset, send timestamp and timestamp type.

    Offsets count the messages from ``first_offset`` on in row order, over all
    partitions together: within each they grow and are unique. The rows are read
    twice, first to count those of each task; they must come in the same order both times, as from stored files.
    """
    task = F.spark_partition_id()
    sizes = dict(messages.groupBy(task.alias("task")).count().collect())
    firsts = [first_offset]
    for t in range(max(sizes, default=0)):
        firsts.append(firsts[-1] + sizes.get(t, 0))
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # the row's place in its task
    by = F.when(F.col("key").isNotNull(), F.xxhash64("key")).otherwise(F.xxhash64("value"))
    return messages.select(
        "key",
        "value",
        "topic",
        F.pmod(by, F.lit(partitions)).cast("int").alias("partition"),
        (F.get(F.lit(firsts).cast("array<bigint>"), task) + place).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
    )
