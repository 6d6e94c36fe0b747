"""Queries whose result SQL cannot state exactly, checked by round trips, bounds or brute force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lanewatch.functions.decode import decode_permissive
from lanewatch.plans import aggregates, reports, streams
from tests.helpers import rows_of, same_multiset


def _within_sketch_bounds(approx: dict, exact: dict) -> None:
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(1, 0.25 * n), (k, n, approx[k])
    assert abs(sum(approx.values()) - sum(exact.values())) <= 0.03 * max(1, sum(exact.values()))


def _exact_located(spark, tables_dir) -> dict:
    exact = aggregates.lane_distinct_vehicles(spark, tables_dir).where(F.col("laneId").isNotNull())
    return {(r["date"], r["laneId"]): r["vehicleCount"] for r in exact.collect()}


def test_tumbling_traffic_job_counts_within_sketch_bounds(spark, sf001):
    got = {(r["date"], r["laneId"]): r["vehicleCount"] for r in streams.tumbling_traffic_job(spark, sf001).collect()}
    _within_sketch_bounds(got, _exact_located(spark, sf001))


def test_run_tumbling_profile_stacks_both_tables(spark, sf001):
    stacked = streams.run_tumbling_profile(spark, sf001)
    pollution = stacked.where(F.col("table_name") == "pollution").drop("table_name", "vehicleCount")
    expected = aggregates.lane_pollution_mean(spark, sf001).where(F.col("laneId").isNotNull())
    assert same_multiset(rows_of(pollution), rows_of(expected))
    traffic = stacked.where(F.col("table_name") == "traffic")
    assert traffic.where(F.col("laneCO").isNotNull()).count() == 0
    got = {(r["date"], r["laneId"]): r["vehicleCount"] for r in traffic.collect()}
    _within_sketch_bounds(got, _exact_located(spark, sf001))


def _decodes_back(spark, encoded, feed, typed) -> None:
    decoded = decode_permissive(encoded.withColumn("value", F.col("value").cast("binary")), feed, keep=[])
    assert same_multiset(rows_of(decoded.select(*feed.names)), rows_of(typed.select(*feed.names)))


def test_preview_is_the_first_rows_by_window_and_lane(spark, sf0001):
    preview = reports.preview_pollution(spark, sf0001, n=7).collect()
    ordered = sorted(aggregates.lane_pollution_mean(spark, sf0001).collect(),
                     key=lambda r: (r["date"], "" if r["laneId"] is None else "\x01" + r["laneId"]))
    assert [(r["date"], r["laneId"]) for r in preview] == [(r["date"], r["laneId"]) for r in ordered[:7]]


def test_output_time_replaces_the_window_start(spark, sf0001):
    before = dt.datetime.now()
    stamped = reports.result_rows_output_time(spark, sf0001)
    rows = stamped.collect()
    closed = reports.finalize_traffic_on_watermark(spark, sf0001)
    assert len(rows) == closed.count()
    assert all(r["date"] >= before - dt.timedelta(minutes=5) for r in rows)
    assert same_multiset([(r["window_start"], r["laneId"], r["vehicleCount"]) for r in rows],
                         [(r["date"], r["laneId"], r["vehicleCount"]) for r in closed.collect()])
