"""Per-arrival lateness against a reading-by-reading simulation, on generated arrivals."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lanewatch.functions.windows import SLIDING_TWO_MINUTES
from lanewatch.operators.lateness import arrival_watermarks, counted_window_rows, late_readings

EPOCH = dt.datetime(1970, 1, 1)
arrivals = st.lists(
    st.tuples(st.integers(0, 30), st.integers(0, 1), st.integers(0, 400).map(lambda s: s / 2),
              st.sampled_from(["a", "b"]), st.integers(0, 9)),  # send second, partition, event time, lane, measure
    min_size=1, max_size=40,
)


def simulate(rows):
    """Walk the readings in arrival order, keeping the watermark; return late rows and window sums."""
    late, sums, max_t = {}, defaultdict(float), None
    for send, part, off, t, lane, co in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        wm = None if max_t is None else max_t - 20
        first = (t // 30) * 30
        starts = [first - 30 * k for k in range(4)]
        closed = [s for s in starts if wm is not None and t < wm and s + 120 <= wm]
        if wm is not None and t < wm:
            late[(part, off)] = (wm - t, len(closed))
        for s in starts:
            if s not in closed:
                sums[(s, lane)] += co
        max_t = t if max_t is None else max(max_t, t)
    final = max(r[3] for r in rows) - 20
    return late, {k: v for k, v in sums.items() if k[0] + 120 <= final}


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(arrivals)
def test_lateness_matches_a_simulation(spark, generated):
    rows = [(send, part, n, t, lane, float(co)) for n, (send, part, t, lane, co) in enumerate(generated)]
    df = spark.createDataFrame(
        [(EPOCH + dt.timedelta(seconds=s), p, o, EPOCH + dt.timedelta(seconds=t), lane, co) for s, p, o, t, lane, co in rows],
        "timestamp timestamp, partition int, offset long, t timestamp, vehicle_lane string, vehicle_CO double",
    )
    marked = arrival_watermarks(df, slices=3)
    want_late, want_sums = simulate(rows)
    got_late = {(r["partition"], r["offset"]): (r["lateness_s"], r["closed_windows"])
                for r in late_readings(marked).collect()}
    assert got_late == want_late
    pairs = counted_window_rows(marked, SLIDING_TWO_MINUTES.column("t"))
    final = df.agg(F.max("t")).first()[0] - dt.timedelta(seconds=20)
    sums = pairs.groupBy("_w", "vehicle_lane").agg(F.sum("vehicle_CO").alias("co")).where(F.col("_w.end") <= final)
    got_sums = {(int((r["_w"]["start"] - EPOCH).total_seconds()), r["vehicle_lane"]): r["co"] for r in sums.collect()}
    assert got_sums == want_sums
