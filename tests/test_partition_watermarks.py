"""Windows closed by each partition's own watermark, for any order of reading."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from lanewatch.sinks.keyed_table import traffic_table
from lanewatch.sources.messages import publish, subscribe
from lanewatch.streaming import jobs
from lanewatch.streaming.partition_watermarks import sliding_job_by_partition


def test_a_partition_without_valid_readings_does_not_hold_windows_open(spark, scratch_dir):
    payload = lambda second: f'{{"vehicle_id": 7, "vehicle_lane": "a", "timestep_time": {second}}}'
    rows = [(0, s, payload(s)) for s in range(0, 600, 10)] + [(1, s, "{broken") for s in range(5)] + [(2, s, payload(s)) for s in range(0, 400, 10)]
    messages = spark.createDataFrame(rows, "partition int, offset long, value string").select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit("t").alias("topic"), "partition", "offset",
        F.timestamp_seconds("offset").alias("timestamp"), F.lit(0).alias("timestamp_type"))
    topic, table = f"{scratch_dir}/topic", traffic_table(f"{scratch_dir}/traffic")

    def closed_after(partition):
        publish(messages.where(F.col("partition") == partition), topic)
        jobs.await_all(sliding_job_by_partition(jobs.SLIDING_TRAFFIC, subscribe(spark, topic), messages, table, jobs.JobPaths(f"{scratch_dir}/progress")))
        return {int(r.date.timestamp()): r.vehicleCount for r in table.read(spark).collect()}

    assert closed_after(0) == {} and closed_after(2) == {}
    windows = closed_after(1)
    assert max(windows) + 120 == 360 and windows[240] == 24  # 390 s less 20 s
