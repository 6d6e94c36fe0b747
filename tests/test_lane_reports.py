"""Lane reports on a few made-up messages, with expected rows worked out by hand."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from lanewatch.functions.decode import decode_permissive, decode_strict
from lanewatch.plans import lanes
from lanewatch.schemas import MEASURES, POSITIONS
from lanewatch.streaming.jobs import supervise

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int"


def at(seconds):
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def write(spark, folder, table, payloads):
    rows = [(None, (p if isinstance(p, str) else json.dumps(p)).encode(), table, i % 2, i, at(i), 0) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/{table}.parquet")


def position(t, vehicle, lane, speed=1.0):
    return {"timestep_time": t, "vehicle_id": vehicle, "vehicle_lane": lane, "vehicle_speed": speed}


def emission(t, vehicle, lane, each):
    return {"timestep_time": t, "vehicle_id": vehicle, "vehicle_lane": lane, **dict.fromkeys(MEASURES, each)}


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_speed_profile_interpolates(spark, scratch_dir):
    write(spark, scratch_dir, "fcd_messages", [position(1.0, 1, "a", 0.0), position(2.0, 1, "a", 10.0), position(61.0, 2, "a", None)])
    assert rows(lanes.lane_speed_profile(spark, scratch_dir)) == [
        (at(0), "a", 1, 5.0, 1.5, 5.0, 8.5), (at(60), "a", 1, None, None, None, None)]


def test_segments_split_after_more_than_a_second(spark, scratch_dir):
    times = [3.0, 1.0, 2.0, 2.0, 4.5, 5.5]
    write(spark, scratch_dir, "fcd_messages", [position(t, 7, "a") for t in times] + [position(2.5, 7, "b"), position(1.0, 0, "a")])
    assert rows(lanes.vehicle_trip_segments(spark, scratch_dir)) == [
        (7, "a", at(1), at(3), 3), (7, "a", at(4.5), at(5.5), 2), (7, "b", at(2.5), at(2.5), 1)]


def test_consistency_counts_lost_readings(spark, scratch_dir):
    write(spark, scratch_dir, lanes.FLEET_POSITIONS, [position(1.0, 1, "a"), position(2.0, 1, "a"), position(3.0, 1, "a"), "broken"])
    write(spark, scratch_dir, lanes.FLEET_EMISSIONS, [emission(1.0, 1, "a", 1.0), emission(9.0, 1, "a", 1.0), emission(9.0, 1, "a", 1.0)])
    assert rows(lanes.emission_position_consistency(spark, scratch_dir)) == [
        (lanes.FLEET_EMISSIONS, 0, 2, 0, 1), (lanes.FLEET_EMISSIONS, 1, 1, 0, 1),
        (lanes.FLEET_POSITIONS, 0, 2, 0, 1), (lanes.FLEET_POSITIONS, 1, 2, 1, 1)]


def test_hotspots_need_three_windows_in_a_row(spark, scratch_dir):
    dirty = [emission(300.0 * w, 1, "hot", 9.0) for w in (0, 1, 2, 4, 5)]
    write(spark, scratch_dir, "emission_messages", dirty + [emission(300.0 * w, 2, "clean", 1.0) for w in range(6)])
    got = rows(lanes.lane_pollution_hotspots(spark, scratch_dir))
    assert got == [("hot", at(0), at(900), 3, 162.0)]


def test_pollution_per_vehicle_keeps_both_sides(spark, scratch_dir):
    write(spark, scratch_dir, lanes.FLEET_POSITIONS, [position(1.0, 1, "a"), position(2.0, 2, "a"), position(1.0, 1, "b")])
    write(spark, scratch_dir, lanes.FLEET_EMISSIONS, [emission(1.0, 1, "a", 4.0), emission(1.0, 1, "c", 4.0)])
    assert rows(lanes.lane_pollution_per_vehicle(spark, scratch_dir).select("laneId", "vehicleCount", "COPerVehicle").fillna(-1)) == [
        ("a", 2, 2.0), ("b", 1, -1.0), ("c", -1, -1.0)]


@pytest.mark.parametrize("tail", [" xyz", ' {"vehicle_id": 8}', ',{"vehicle_id": 8}', "}", ","])
def test_text_after_the_object_is_broken_json(spark, tail):
    good = json.dumps({"vehicle_id": 7, "vehicle_lane": "a} b"})
    values = spark.createDataFrame([(good.encode(),), ((good + tail).encode(),)], "value binary")
    read = decode_permissive(values, POSITIONS, ["vehicle_id", "vehicle_lane"], keep=[]).collect()
    assert [tuple(r) for r in read] == [(7, "a} b"), (None, None)]
    assert decode_strict(values, POSITIONS, ["vehicle_id"], keep=[]).count() == 1


def test_supervise_raises_for_a_query_that_failed_before(spark):
    class Failed:
        isActive = False

        def exception(self):
            return RuntimeError("lost its input")

    with pytest.raises(RuntimeError, match="lost its input"):
        supervise(spark, [Failed()])
