"""Replay laws, keyed publishing, CSV reading and the distinct-vehicle sketch's error bounds."""

from __future__ import annotations

import os
from lanewatch.plans import aggregates


def test_sketch_within_bounds(spark, sf001):
    exact = {(r["date"], r["laneId"]): r["vehicleCount"] for r in aggregates.lane_distinct_vehicles(spark, sf001).collect()}
    approx = {(r["date"], r["laneId"]): r["vehicleCount"]
              for r in aggregates.lane_distinct_vehicles_approx(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(1, 0.25 * n)
        if n == 0:
            assert approx[k] == 0
    assert abs(sum(approx.values()) - sum(exact.values())) <= 0.03 * sum(exact.values())
