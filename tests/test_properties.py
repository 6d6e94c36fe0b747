"""Properties checked against brute force on small generated inputs."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from lanewatch.operators.lateness import arrival_watermarks, late_readings
from lanewatch.schemas import TRAFFIC_SCHEMA
from lanewatch.sinks.keyed_table import KeyedTable

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

arrivals = st.lists(
    st.tuples(st.integers(0, 40), st.integers(0, 2), st.integers(0, 300)),  # send second, partition, event second
    min_size=1, max_size=40,
)


def _epoch(s):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)


@SETTINGS
@given(arrivals)
def test_watermark_scan_equals_brute_force(spark, rows):
    data = [(_epoch(send), part, i, _epoch(t)) for i, (send, part, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "timestamp timestamp, partition int, offset long, t timestamp")
    got = {(r["partition"], r["offset"]): r["watermark"] for r in arrival_watermarks(df, slices=3).collect()}
    ordered = sorted(data, key=lambda r: (r[0], r[1], r[2]))
    running = None
    for send, part, off, t in ordered:
        expected = None if running is None else running - dt.timedelta(seconds=20)
        assert got[(part, off)] == expected
        running = t if running is None else max(running, t)


@SETTINGS
@given(arrivals)
def test_late_readings_are_behind_their_watermark(spark, rows):
    data = [(_epoch(send), part, i, _epoch(t)) for i, (send, part, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "timestamp timestamp, partition int, offset long, t timestamp")
    for r in late_readings(arrival_watermarks(df, slices=2)).collect():
        assert r["lateness_s"] > 0 and 0 <= r["closed_windows"] <= 4


updates = st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["a", "b", ""]), st.integers(0, 9)), max_size=20)


@SETTINGS
@given(updates, st.integers(1, 4))
def test_keyed_table_last_write_wins_and_retries_change_nothing(spark, tmp_path_factory, rows, per_batch):
    table = KeyedTable(str(tmp_path_factory.mktemp("keyed")), TRAFFIC_SCHEMA)
    expected = {}
    batches = [rows[i:i + per_batch] for i in range(0, len(rows), per_batch)]
    for batch_id, batch in enumerate(batches):
        dedup = {}
        for minute, lane, count in batch:
            dedup[(minute, lane)] = count
        df = spark.createDataFrame([(_epoch(60 * m), lane, c) for (m, lane), c in dedup.items()], TRAFFIC_SCHEMA)
        table.write_batch(df, batch_id)
        table.write_batch(df, batch_id)  # a retried batch
        expected.update(dedup)
    got = {(int((r["date"] - _epoch(0)).total_seconds()) // 60, r["laneId"]): r["vehicleCount"]
           for r in table.read(spark).collect()}
    assert got == expected


lines = st.lists(st.tuples(
    st.floats(0, 1e7, allow_nan=False), st.floats(-1e3, 1e3, allow_nan=False), st.integers(-2**31, 2**31 - 1),
    st.text(max_size=8), st.floats(allow_nan=False, allow_infinity=False),
), min_size=1, max_size=20)


@SETTINGS
@given(updates, st.integers(1, 4), st.integers(1, 3))
def test_compacted_keyed_table_reads_the_same(spark, tmp_path_factory, rows, per_batch, every):
    plain = KeyedTable(str(tmp_path_factory.mktemp("plain")), TRAFFIC_SCHEMA)
    compacted = KeyedTable(str(tmp_path_factory.mktemp("compacted")), TRAFFIC_SCHEMA, compact_every=every)
    batches = [rows[i:i + per_batch] for i in range(0, len(rows), per_batch)]
    for batch_id, batch in enumerate(batches):
        dedup = {(m, lane): c for m, lane, c in batch}
        df = spark.createDataFrame([(_epoch(60 * m), lane, c) for (m, lane), c in dedup.items()], TRAFFIC_SCHEMA)
        plain.write_batch(df, batch_id)
        compacted.write_batch(df, batch_id)
    def key(r):
        return (r["date"], r["laneId"])

    assert sorted(plain.read(spark).collect(), key=key) == sorted(compacted.read(spark).collect(), key=key)
    if batches:
        middle = len(batches) // 2
        assert sorted(plain.read(spark, middle).collect(), key=key) == sorted(compacted.read(spark, middle).collect(), key=key)
