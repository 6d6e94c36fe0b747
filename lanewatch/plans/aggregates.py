"""Windowed lane aggregates over the message tables, as batch queries.

Each function takes ``(spark, tables_dir)``, reads the message table it
needs from ``tables_dir`` and returns a lazy DataFrame. The tumbling profile
decodes permissively and windows on the payload's simulated time; the
sliding profile decodes strictly and windows on the message send time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.functions.decode import decode_permissive, decode_strict, event_time
from lanewatch.functions.windows import SLIDING_TWO_MINUTES, TUMBLING_MINUTE, WindowSpec, assign_windows
from lanewatch.operators import aggregates as agg
from lanewatch.operators.filters import filter_identified_positions, filter_located_emissions
from lanewatch.schemas import EMISSIONS, MEASURES, POSITIONS
from lanewatch.sources.messages import read_message_table

EMISSION_TABLE = "emission_messages"
POSITION_TABLE = "fcd_messages"


def emission_readings_on_payload_time(spark: SparkSession, tables_dir: str, table: str = EMISSION_TABLE) -> DataFrame:
    """Permissively decoded emission readings with ``t`` from ``timestep_time``."""
    msgs = read_message_table(spark, tables_dir, table)
    rows = decode_permissive(msgs, EMISSIONS, ["timestep_time", "vehicle_lane", *MEASURES], keep=[])
    return rows.withColumn("t", event_time("timestep_time"))


def position_readings_on_payload_time(spark: SparkSession, tables_dir: str, table: str = POSITION_TABLE) -> DataFrame:
    """Permissively decoded position readings with ``t`` from ``timestep_time``."""
    msgs = read_message_table(spark, tables_dir, table)
    rows = decode_permissive(msgs, POSITIONS, ["timestep_time", "vehicle_id", "vehicle_lane"], keep=[])
    return rows.withColumn("t", event_time("timestep_time"))


def emission_readings_on_send_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly decoded, lane-located emission readings with ``t`` the send time."""
    msgs = read_message_table(spark, tables_dir, EMISSION_TABLE)
    rows = decode_strict(msgs, EMISSIONS, ["vehicle_lane", *MEASURES], keep=["timestamp"])
    return filter_located_emissions(rows).withColumnRenamed("timestamp", "t")


def position_readings_on_send_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly decoded, identified position readings with ``t`` the send time."""
    msgs = read_message_table(spark, tables_dir, POSITION_TABLE)
    rows = decode_strict(msgs, POSITIONS, ["vehicle_id", "vehicle_lane"], keep=["timestamp"])
    return filter_identified_positions(rows).withColumnRenamed("timestamp", "t")


def _measures(readings: DataFrame, spec: WindowSpec, how: str) -> DataFrame:
    return agg.lane_measures(readings, "t", spec, how)


def lane_pollution_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the six measures per lane and 60 s tumbling payload-time window; a null lane is a group."""
    return _measures(emission_readings_on_payload_time(spark, tables_dir), TUMBLING_MINUTE, "mean")


def lane_pollution_mean_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the six measures per lane over 2 min windows sliding 30 s on payload time."""
    return _measures(emission_readings_on_payload_time(spark, tables_dir), SLIDING_TWO_MINUTES, "mean")


def lane_pollution_total_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the six measures per located lane and 60 s tumbling payload-time window."""
    readings = filter_located_emissions(emission_readings_on_payload_time(spark, tables_dir))
    return _measures(readings, TUMBLING_MINUTE, "sum")


def lane_pollution_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the six measures per located lane over 2 min windows sliding 30 s on send time."""
    return _measures(emission_readings_on_send_time(spark, tables_dir), SLIDING_TWO_MINUTES, "sum")


def lane_distinct_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct vehicle ids per lane and 60 s tumbling payload-time window."""
    return agg.lane_distinct_vehicles(position_readings_on_payload_time(spark, tables_dir), "t", TUMBLING_MINUTE)


def lane_distinct_vehicles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched distinct vehicle ids (5% relative standard deviation) per lane and 60 s window."""
    readings = position_readings_on_payload_time(spark, tables_dir)
    return agg.lane_distinct_vehicles(readings, "t", TUMBLING_MINUTE, exact=False)


def lane_distinct_vehicles_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct vehicle ids per lane over 2 min windows sliding 30 s on payload time."""
    readings = position_readings_on_payload_time(spark, tables_dir)
    return agg.lane_distinct_vehicles(readings, "t", SLIDING_TWO_MINUTES)


def lane_reading_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identified position readings per lane over 2 min windows sliding 30 s on send time."""
    return agg.lane_reading_count(position_readings_on_send_time(spark, tables_dir), "t", SLIDING_TWO_MINUTES)


def lane_reading_count_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identified position readings per lane and 60 s tumbling payload-time window."""
    readings = filter_identified_positions(position_readings_on_payload_time(spark, tables_dir))
    return agg.lane_reading_count(readings, "t", TUMBLING_MINUTE)


def tumbling_lane_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each position message with a payload time, in its 60 s tumbling window and lane."""
    msgs = read_message_table(spark, tables_dir, POSITION_TABLE)
    rows = decode_permissive(msgs, POSITIONS, ["timestep_time", "vehicle_lane"], keep=["partition", "offset"])
    placed = assign_windows(rows.withColumn("t", event_time("timestep_time")), "t", TUMBLING_MINUTE)
    return placed.select("partition", "offset", "laneId", "window_start", "window_end")


def sliding_lane_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each position message in its four 2 min windows sliding 30 s on send time."""
    msgs = read_message_table(spark, tables_dir, POSITION_TABLE)
    rows = decode_permissive(msgs, POSITIONS, ["vehicle_lane"], keep=["partition", "offset", "timestamp"])
    placed = assign_windows(rows, "timestamp", SLIDING_TWO_MINUTES)
    return placed.select("partition", "offset", "laneId", "window_start", "window_end")
