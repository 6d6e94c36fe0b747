"""Per-message queries: decoded readings, event time, and the row filters.

Each function takes ``(spark, tables_dir)`` and returns one row per message
(or per kept message), keyed by partition and offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.functions.decode import decode_permissive, decode_strict_flagged, event_time
from lanewatch.operators import filters
from lanewatch.plans.aggregates import EMISSION_TABLE, POSITION_TABLE
from lanewatch.schemas import EMISSIONS, POSITIONS, Feed
from lanewatch.session import work_dir
from lanewatch.sinks.quarantine import split_to_table
from lanewatch.sources.messages import read_message_table


def _decoded(spark: SparkSession, tables_dir: str, table: str, feed: Feed) -> DataFrame:
    msgs = read_message_table(spark, tables_dir, table)
    rows = decode_permissive(msgs, feed, keep=["partition", "offset", "timestamp"])
    return rows.select(*feed.names, "partition", "offset", "timestamp")


def decode_fcd_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position messages decoded permissively: the ten typed fields plus partition, offset, timestamp."""
    return _decoded(spark, tables_dir, POSITION_TABLE, POSITIONS)


def decode_emission_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emission messages decoded permissively: the twenty typed fields plus partition, offset, timestamp."""
    return _decoded(spark, tables_dir, EMISSION_TABLE, EMISSIONS)


def decode_strict_to_quarantine(messages: DataFrame, feed: Feed, out_dir: str) -> DataFrame:
    """Strictly decode ``messages`` once into ``out_dir``; return the accepted rows.

    Rejected messages stay in ``out_dir/status=rejected`` with topic,
    partition, offset, reason and the raw value.
    """
    flagged = decode_strict_flagged(messages, feed, keep=["topic", "partition", "offset", "value"])
    flagged = flagged.withColumn("value", F.when(F.col("reject").isNotNull(), F.col("value")))
    accepted = split_to_table(flagged, out_dir)
    return accepted.select(*feed.names, "partition", "offset")


def decode_fcd_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position messages decoded with the strict rules; rejected ones quarantined with partition and offset."""
    msgs = read_message_table(spark, tables_dir, POSITION_TABLE)
    return decode_strict_to_quarantine(msgs, POSITIONS, work_dir(spark, "decode_fcd_strict"))


def decode_emission_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emission messages decoded with the strict rules (id kept as text); rejected ones quarantined."""
    msgs = read_message_table(spark, tables_dir, EMISSION_TABLE)
    return decode_strict_to_quarantine(msgs, EMISSIONS, work_dir(spark, "decode_emission_strict"))


def with_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each position message with ``event_time`` from its simulated time step (fractions kept)."""
    msgs = read_message_table(spark, tables_dir, POSITION_TABLE)
    rows = decode_permissive(msgs, POSITIONS, ["timestep_time"], keep=["partition", "offset"])
    return rows.select("partition", "offset", "timestep_time", event_time("timestep_time").alias("event_time"))


def with_record_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each position message with ``record_time`` taken from its send timestamp, not its payload."""
    msgs = read_message_table(spark, tables_dir, POSITION_TABLE)
    rows = decode_permissive(msgs, POSITIONS, ["timestep_time", "vehicle_lane"], keep=["partition", "offset", "timestamp"])
    return rows.select("partition", "offset", "vehicle_lane", "timestep_time", F.col("timestamp").alias("record_time"))


_FILTER_COLUMNS = ["partition", "offset", "vehicle_lane", "vehicle_id", "timestep_time"]


def filter_located_emissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emission readings whose lane is not null (blank lanes and vehicle 0 pass)."""
    msgs = read_message_table(spark, tables_dir, EMISSION_TABLE)
    rows = decode_permissive(msgs, EMISSIONS, ["timestep_time", "vehicle_id", "vehicle_lane"], keep=["partition", "offset"])
    return filters.filter_located_emissions(rows).select(*_FILTER_COLUMNS)


def filter_identified_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position readings with a non-null lane and a vehicle id other than 0 or null."""
    msgs = read_message_table(spark, tables_dir, POSITION_TABLE)
    rows = decode_permissive(msgs, POSITIONS, ["timestep_time", "vehicle_id", "vehicle_lane"], keep=["partition", "offset"])
    return filters.filter_identified_positions(rows).select(*_FILTER_COLUMNS)

