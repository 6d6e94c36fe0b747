"""Reports and result views: message quality, read positions, top-n, watermark closing and lateness.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.functions.decode import decode_permissive, decode_strict, event_time
from lanewatch.functions.windows import SLIDING_TWO_MINUTES
from lanewatch.operators import aggregates as agg
from lanewatch.operators import lateness, offsets, ordering, quality
from lanewatch.operators.filters import filter_identified_positions
from lanewatch.plans import aggregates as lane
from lanewatch.plans.aggregates import EMISSION_TABLE, POSITION_TABLE
from lanewatch.schemas import EMISSIONS, LANE_MEASURES, MEASURES, POSITIONS
from lanewatch.session import shared_root
from lanewatch.sources.messages import read_message_table, table_path

log = logging.getLogger(__name__)

TOP_N = 20
PREVIEW_ROWS = 50
WATERMARK_DELAY_SECONDS = 20


def _all_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_message_table(spark, tables_dir, POSITION_TABLE).unionByName(
        read_message_table(spark, tables_dir, EMISSION_TABLE)
    )


def message_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and partition: messages, and counts of each payload defect and of redelivered copies."""
    return quality.message_quality(_all_messages(spark, tables_dir))


def _commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "offset_commits"))


def committed_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current committed position of each consumer group on each partition, and the messages still ahead of it."""
    positions = offsets.current_positions(_commits(spark, tables_dir))
    return offsets.backlog(positions, _all_messages(spark, tables_dir))


def resume_traffic_from_committed(spark: SparkSession, tables_dir: str, group_id: str = "lane-traffic-sliding") -> DataFrame:
    """Sliding reading counts over the position messages ``group_id`` has not consumed yet."""
    positions = offsets.current_positions(_commits(spark, tables_dir))
    pending = offsets.unconsumed(read_message_table(spark, tables_dir, POSITION_TABLE), positions, group_id)
    rows = decode_strict(pending, POSITIONS, ["vehicle_id", "vehicle_lane"], keep=["timestamp"])
    readings = filter_identified_positions(rows).withColumnRenamed("timestamp", "t")
    return agg.lane_reading_count(readings, "t", SLIDING_TWO_MINUTES)


def order_by_pollutants(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Top n lane-windows of mean pollution by CO, CO2, HC, NOx, PMx and noise, each descending."""
    return ordering.order_by_pollutants(lane.lane_pollution_mean(spark, tables_dir), n)


def order_by_total_pollution(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Top n lane-windows by the sum of their six mean measures."""
    return ordering.order_by_total_pollution(lane.lane_pollution_mean(spark, tables_dir), n)


def preview_pollution(spark: SparkSession, tables_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n rows of mean pollution by window and lane, printed for a quick look."""
    first = lane.lane_pollution_mean(spark, tables_dir).orderBy("date", F.col("laneId").asc_nulls_first()).limit(n)
    first.show(n, truncate=False)
    return first


def close_on_watermark(aggregated: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Keep windows whose end is at or before the final watermark: the largest reading time minus the delay.

    ``aggregated`` carries ``_end`` (window end) and ``_max_t`` (largest
    reading time of the group). The aggregate -- one row per window and lane,
    far smaller than the readings -- is checkpointed to the shared folder
    first, so the readings are decoded once and the final watermark is a
    scalar over the stored groups.
    """
    shared_root(aggregated.sparkSession)
    stored = aggregated.checkpoint(eager=True)
    final_wm = stored.select(F.max("_max_t") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")).scalar()
    return stored.where(F.col("_end") <= final_wm).drop("_end", "_max_t")


def _with_close_info(readings: DataFrame, values: list) -> DataFrame:
    w = SLIDING_TWO_MINUTES.column("t")
    grouped = readings.groupBy(w.alias("_w"), F.col("vehicle_lane").alias("laneId")).agg(
        *values, F.max("t").alias("_max_t")
    )
    names = [v for v in grouped.columns if v not in ("_w", "laneId", "_max_t")]
    return grouped.select(F.col("_w.start").alias("date"), "laneId", *names, F.col("_w.end").alias("_end"), "_max_t")


def finalize_traffic_on_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding reading counts on send time, only windows a 20 s watermark has closed by the end of input."""
    readings = lane.position_readings_on_send_time(spark, tables_dir)
    counted = _with_close_info(readings, [F.count(F.lit(1)).cast("int").alias("vehicleCount")])
    return close_on_watermark(counted)


def finalize_pollution_on_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding pollution totals on send time, only windows a 20 s watermark has closed by the end of input."""
    readings = lane.emission_readings_on_send_time(spark, tables_dir)
    sums = [F.sum(m).alias(out) for m, out in zip(MEASURES, LANE_MEASURES)]
    return close_on_watermark(_with_close_info(readings, sums))


def result_rows_output_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed sliding traffic windows stamped with the wall-clock time of output as ``date``."""
    closed = finalize_traffic_on_watermark(spark, tables_dir)
    return closed.select(
        F.current_timestamp().alias("date"), "laneId", "vehicleCount",
        F.col("date").alias("window_start"),
    )


def _arrivals(spark: SparkSession, tables_dir: str, table: str, feed, fields: list[str]) -> DataFrame:
    msgs = read_message_table(spark, tables_dir, table)
    rows = decode_permissive(msgs, feed, ["timestep_time", "vehicle_lane", *fields], keep=["partition", "offset", "timestamp"])
    rows = rows.withColumn("t", event_time("timestep_time"))
    return rows.where(F.col("t").isNotNull() & F.col("vehicle_lane").isNotNull())


def drop_late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding pollution totals on payload time behind a 20 s per-arrival watermark; late readings miss closed windows."""
    marked = lateness.arrival_watermarks(_arrivals(spark, tables_dir, EMISSION_TABLE, EMISSIONS, MEASURES))
    dropped = lateness.late_readings(marked).where(F.col("closed_windows") > 0).count()
    log.warning("readings dropped as late: %d", dropped)
    pairs = lateness.counted_window_rows(marked, SLIDING_TWO_MINUTES.column("t"))
    sums = [F.sum(m).alias(out) for m, out in zip(MEASURES, LANE_MEASURES)]
    grouped = pairs.groupBy("_w", F.col("vehicle_lane").alias("laneId")).agg(*sums, F.max("t").alias("_max_t"))
    shaped = grouped.select(F.col("_w.start").alias("date"), "laneId", *LANE_MEASURES,
                            F.col("_w.end").alias("_end"), "_max_t")
    return close_on_watermark(shaped)


def late_readings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every position reading that arrives behind a 20 s event-time watermark, with its lateness."""
    marked = lateness.arrival_watermarks(_arrivals(spark, tables_dir, POSITION_TABLE, POSITIONS, []))
    return lateness.late_readings(marked).select(
        "partition", "offset", F.col("vehicle_lane").alias("laneId"), F.col("t").alias("event_time"),
        "watermark", "lateness_s", "closed_windows",
    )
