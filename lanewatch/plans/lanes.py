"""Reports that relate traffic, pollution and single vehicles per lane.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. Payloads are
decoded permissively and windows lie on the payload's simulated time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewatch.functions.decode import decode_permissive, event_time
from lanewatch.functions.windows import TUMBLING_MINUTE
from lanewatch.operators import aggregates as agg
from lanewatch.operators.filters import filter_located_emissions
from lanewatch.plans.aggregates import (
    POSITION_TABLE,
    emission_readings_on_payload_time,
    position_readings_on_payload_time,
)
from lanewatch.schemas import EMISSIONS, MEASURES, POSITIONS
from lanewatch.session import work_dir
from lanewatch.sources.messages import read_message_table

FLEET_POSITIONS, FLEET_EMISSIONS = "fleet_fcd_messages", "fleet_emission_messages"


def lane_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vehicles, and mean and exact percentiles of their speed, per lane and minute."""
    msgs = read_message_table(spark, tables_dir, POSITION_TABLE)
    fields = ["timestep_time", "vehicle_id", "vehicle_lane", "vehicle_speed"]
    readings = decode_permissive(msgs, POSITIONS, fields, keep=[]).withColumn("t", event_time())
    group = [TUMBLING_MINUTE.column("t").alias("w"), F.col("vehicle_lane").alias("laneId")]
    speeds = readings.groupBy(*group).agg(
        F.count_distinct("vehicle_id").cast("int").alias("vehicleCount"), F.avg("vehicle_speed").alias("meanSpeed"),
        F.percentile("vehicle_speed", F.array(F.lit(0.15), F.lit(0.5), F.lit(0.85))).alias("p"))
    return speeds.where("w is not null").select(
        F.col("w.start").alias("date"), "laneId", "vehicleCount", "meanSpeed",
        F.get("p", 0).alias("speedP15"), F.get("p", 1).alias("speedP50"), F.get("p", 2).alias("speedP85"))


def vehicle_trip_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's stays on one lane: steps at most a second apart, however often or late they were sent."""
    readings = position_readings_on_payload_time(spark, tables_dir)
    steps = readings.where("t is not null and vehicle_lane is not null and vehicle_id <> 0") \
        .select("vehicle_id", F.col("vehicle_lane").alias("laneId"), "t").distinct()
    order = Window.partitionBy("vehicle_id", "laneId").orderBy("t")
    gap = F.unix_micros("t") - F.unix_micros(F.lag("t").over(order))
    marked = steps.withColumn("starts", F.coalesce((gap > 1_000_000).cast("int"), F.lit(0)))
    return marked.withColumn("segment", F.sum("starts").over(order)).groupBy("vehicle_id", "laneId", "segment").agg(
        F.min("t").alias("entry_time"), F.max("t").alias("exit_time"), F.count("*").alias("steps")).drop("segment")


def emission_position_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per partition that lack a counterpart in the fleet's other feed, to find lost ones.

    The unmatched readings are stored with their topic, partition and offset below
    the shared work folder, and counted from there.
    """
    keys, keep = ["vehicle_id", "timestep_time"], ["topic", "partition", "offset"]
    positions = decode_permissive(read_message_table(spark, tables_dir, FLEET_POSITIONS), POSITIONS, keys, keep=keep)
    emissions = decode_permissive(read_message_table(spark, tables_dir, FLEET_EMISSIONS), EMISSIONS, keys, keep=keep)
    path = work_dir(spark, "unmatched-readings")
    lost = [a.where("vehicle_id is not null and timestep_time is not null").join(b.select(*keys), keys, "left_anti").select(*keep, *keys)
            for a, b in ((positions, emissions), (emissions, positions))]
    lost[0].union(lost[1]).write.parquet(path)
    unmatched = spark.read.schema(lost[0].schema).parquet(path).groupBy("topic", "partition").agg(F.count("*").alias("unmatched"))
    unidentified = F.count_if(F.col("vehicle_id").isNull() | F.col("timestep_time").isNull())
    counts = positions.select(*keep, *keys).union(emissions.select(*keep, *keys)).groupBy("topic", "partition").agg(
        F.count("*").alias("messages"), unidentified.alias("unidentified"))
    return counts.join(unmatched, ["topic", "partition"], "left").select(
        "topic", "partition", "messages", "unidentified", F.coalesce("unmatched", F.lit(0)).alias("unmatched"))


def lane_pollution_hotspots(spark: SparkSession, tables_dir: str, windows: int = 3) -> DataFrame:
    """Runs of ``windows`` or more consecutive 5-minute windows in which a lane is among the dirtiest tenth."""
    readings = filter_located_emissions(emission_readings_on_payload_time(spark, tables_dir)).where("t is not null")
    measured = readings.groupBy(F.window("t", "300 seconds").alias("w"), F.col("vehicle_lane").alias("laneId")) \
        .agg(*(F.sum(m).alias(m) for m in MEASURES))
    totals = measured.select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "laneId",
                             F.round(sum((F.col(m) for m in MEASURES[1:]), F.col(MEASURES[0])), 2).alias("total")).where("total is not null")
    larger = F.rank().over(Window.partitionBy("start").orderBy(F.desc("total"))) - 1
    lanes = F.count("*").over(Window.partitionBy("start"))
    hot = totals.withColumns({"larger": larger, "lanes": lanes}).where("10 * larger < lanes")
    place = F.unix_seconds("start") / 300 - F.row_number().over(Window.partitionBy("laneId").orderBy("start"))
    return hot.withColumn("run", place.cast("long")).groupBy("laneId", "run").agg(
        F.min("start").alias("run_start"), F.max("end").alias("run_end"), F.count("*").cast("int").alias("windows"),
        F.sum("total").alias("total")).where(F.col("windows") >= windows).drop("run")


def lane_pollution_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pollution totals per lane and minute divided by the vehicles seen there, from one fleet's two feeds."""
    positions = position_readings_on_payload_time(spark, tables_dir, FLEET_POSITIONS).where("vehicle_lane is not null")
    emissions = filter_located_emissions(emission_readings_on_payload_time(spark, tables_dir, FLEET_EMISSIONS))
    traffic = agg.lane_distinct_vehicles(positions, "t", TUMBLING_MINUTE)
    pollution = agg.lane_measures(emissions, "t", TUMBLING_MINUTE, "sum")
    per_vehicle = [(F.col(f"lane{m}") / F.nullif("vehicleCount", F.lit(0))).alias(f"{m}PerVehicle") for m in ("CO", "CO2", "HC", "NOx", "PMx")]
    return traffic.join(pollution, ["date", "laneId"], "full").select("date", "laneId", "vehicleCount", *per_vehicle)
