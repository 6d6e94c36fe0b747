"""Late-data scripts: one lane, one file per micro-batch, event times in seconds.

Sliding scripts run the sliding traffic aggregate (send-time clock, 20 s
watermark, append); the tumbling script runs distinct vehicles per
minute on payload time in update mode. Each reading is a distinct vehicle,
so counts are reading counts.
"""

from __future__ import annotations

import datetime as dt
import json
import time

from lanewatch.schemas import MESSAGE_COLUMNS
from lanewatch.sources.messages import publish, subscribe
from lanewatch.streaming import jobs


def _publish_batches(spark, topic_dir, batches):
    offset = 0
    for batch in batches:
        rows = []
        for t in batch:
            offset += 1
            payload = {"timestep_time": float(t), "vehicle_id": offset, "vehicle_lane": "a"}
            send = dt.datetime.fromtimestamp(t, dt.timezone.utc).replace(tzinfo=None)
            rows.append((b"a", json.dumps(payload).encode(), "fcd-readings", 0, offset, send, 0))
        df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                         "timestamp timestamp, timestamp_type int")
        publish(df.coalesce(1).select(*MESSAGE_COLUMNS), topic_dir)
        time.sleep(0.05)


def _run(spark, scratch, batches, build, mode):
    topic_dir = f"{scratch}/topic"
    jobs.late_rows(spark)
    _publish_batches(spark, topic_dir, batches)
    emitted = []

    def collect(batch, batch_id):
        for r in batch.collect():
            start = int((r["date"] - dt.datetime(1970, 1, 1)).total_seconds())
            emitted.append((batch_id, start, r["vehicleCount"]))

    stream = subscribe(spark, topic_dir, max_files_per_trigger=1)
    q = (build(stream).writeStream.outputMode(mode).option("checkpointLocation", f"{scratch}/cp")
         .foreachBatch(collect).trigger(availableNow=True).start())
    q.awaitTermination()
    _run.last_query = q
    return sorted(emitted)


def test_l1_late_row_dropped_from_closed_windows_only(spark, scratch_dir):
    out = _run(spark, scratch_dir, [[10, 40], [85], [86], [15], [400]], jobs.sliding_traffic, "append")
    assert {(s, c) for _, s, c in out} == {(-90, 1), (-60, 2), (-30, 5), (0, 5), (30, 3), (60, 2)}
    assert jobs.rows_dropped_by_watermark(spark, _run.last_query) == 2  # row 15 in its two closed windows


def test_l2_late_filter_lags_one_batch(spark, scratch_dir):
    out = _run(spark, scratch_dir, [[10, 40], [85], [15], [400]], jobs.sliding_traffic, "append")
    assert {(s, c) for _, s, c in out} == {(-90, 2), (-60, 3), (-30, 4), (0, 4), (30, 2), (60, 1)}


def test_l3_update_mode_revises_old_windows(spark, scratch_dir):
    out = _run(spark, scratch_dir, [[10, 40], [85], [86], [15], [400]],
               jobs.tumbling_traffic, "update")
    assert [(s, c) for _, s, c in out] == [(0, 2), (60, 1), (60, 2), (0, 3), (360, 1)]


def test_late_rows_are_counted_beyond_the_last_reports(spark, scratch_dir):
    # Late ones behind a watermark of 980 s: each reading is late for all windows that contain it.
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        _run(spark, scratch_dir, [[1000], [1001], [1002], *[[t] for t in range(100, 800, 100)], [1003], [1004]], jobs.sliding_traffic, "append")
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert len(_run.last_query.recentProgress) <= 2
    assert jobs.rows_dropped_by_watermark(spark, _run.last_query) == 7 * 4


def test_each_session_counts_its_own_late_rows(spark):
    other = spark.newSession()
    assert jobs.late_rows(other) is not jobs.late_rows(spark)
    assert jobs.late_rows(other) is jobs.late_rows(other)
