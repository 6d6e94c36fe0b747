"""Topic folders: repeated publications, unique offsets, and subscriptions that start at the latest message."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from lanewatch.operators.encode import assign_offsets
from lanewatch.schemas import MESSAGE_SCHEMA
from lanewatch.sources.messages import next_offset, publish, read_messages, subscribe
from lanewatch.streaming.jobs import Trigger, await_all


def messages(spark, first, n, partition=0):
    return spark.range(first, first + n).select(
        F.lit(None).cast("binary").alias("key"), F.col("id").cast("string").cast("binary").alias("value"), F.lit("t").alias("topic"),
        F.lit(partition).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"), F.lit(0).alias("timestamp_type"))


def drain(stream, root):
    writer = stream.writeStream.format("parquet").option("path", f"{root}/seen").option("checkpointLocation", f"{root}/progress")
    await_all([Trigger().apply(writer).start()])
    return sorted(r.offset for r in stream.sparkSession.read.schema(MESSAGE_SCHEMA).parquet(f"{root}/seen").collect())


def test_half_written_messages_are_not_seen(spark, scratch_dir):
    topic = f"{scratch_dir}/topic"
    publish(messages(spark, 0, 3), topic)
    messages(spark, 3, 3).write.parquet(f"{topic}/_staged-left-behind")  # as a job stopped before the last step leaves it
    assert read_messages(spark, topic).count() == 3 and next_offset(spark, topic) == 3


def test_latest_start_is_fixed_once(spark, scratch_dir):
    topic, start = f"{scratch_dir}/topic", f"{scratch_dir}/start"
    publish(messages(spark, 0, 10), topic)
    with pytest.raises(ValueError, match="start_file"):
        subscribe(spark, topic, starting="latest")
    again = lambda: drain(subscribe(spark, topic, starting="latest", start_file=start), scratch_dir)
    assert again() == []
    publish(messages(spark, 10, 5), topic)  # sent while the job is down
    publish(messages(spark, 0, 4, partition=1), topic)  # a partition that was empty at the first start
    assert again() == sorted([*range(10, 15), *range(4)])


def test_offsets_are_consecutive(spark):
    rows = spark.range(1000).repartition(7).where("id % 3 > 0").select(
        F.lit(None).cast("binary").alias("key"), F.col("id").cast("string").cast("binary").alias("value"), F.lit("t").alias("topic"))
    got = assign_offsets(rows.persist(), 4, 2**62)
    assert sorted(r.offset - 2**62 for r in got.collect()) == list(range(rows.count()))
    assert assign_offsets(rows.limit(0)).count() == 0
