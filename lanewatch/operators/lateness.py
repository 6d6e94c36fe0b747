"""Per-reading watermarks in arrival order, and what they drop.

A streaming engine that sets its watermark at the source lets each reading
see ``max(t of all earlier arrivals) - delay``. Over a table that is a prefix
maximum along the arrival order (timestamp, partition, offset), computed here
as a parallel scan in three steps:

1. range-partition the readings on the arrival order into slices of even
   size (a hot send second is split across slices like any other range) and
   checkpoint them to the shared folder, fixing the slices;
2. take each slice's largest ``t`` -- one row per slice -- and the running
   maximum over the slices before it;
3. inside each slice, a window gives the running maximum of the earlier rows;
   the watermark before a reading is the larger of the two.

No step holds more than one slice in a task, and the only data that is
broadcast is one row per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.session import shared_root

ARRIVAL_ORDER = ["timestamp", "partition", "offset"]
# Input bytes per range slice: slices grow in number, not in size, with the data.
SLICE_INPUT_BYTES = 256 * 1024 * 1024
# Sliding windows: 30 s apart, 2 min long, in microseconds.
SLIDE_US = 30_000_000
LENGTH_US = 120_000_000


def slice_count(df: DataFrame, minimum: int) -> int:
    """Number of range slices for ``df``: its estimated input size over the slice size, at least ``minimum``."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return max(minimum, -(-size // SLICE_INPUT_BYTES))


def arrival_watermarks(readings: DataFrame, t_col: str = "t", delay_seconds: int = 20,
                       slices: int | None = None) -> DataFrame:
    """``readings`` with ``watermark``: the largest earlier-arrived ``t`` minus the delay (null for the first)."""
    spark = readings.sparkSession
    shared_root(spark)
    n = slices or slice_count(readings, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = [F.col(c) for c in ARRIVAL_ORDER]
    ranged = readings.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)

    per_slice = ranged.groupBy("_slice").agg(F.max(t_col).alias("_slice_max"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_slice.select("_slice", F.max("_slice_max").over(before).alias("_prefix_max"))

    within = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("_within_max", F.max(t_col).over(within))
    joined = scanned.join(F.broadcast(prefix), "_slice")
    earlier_max = F.greatest("_prefix_max", "_within_max")
    return joined.withColumn(
        "watermark", earlier_max - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    ).drop("_slice", "_prefix_max", "_within_max")


def _window_ends_us(t: Column) -> list[Column]:
    us = F.unix_micros(t)
    first_start = us - F.pmod(us, F.lit(SLIDE_US))
    return [first_start - k * SLIDE_US + LENGTH_US for k in range(LENGTH_US // SLIDE_US)]


def late_readings(marked: DataFrame, t_col: str = "t") -> DataFrame:
    """Readings behind their watermark, with lateness in seconds and how many of their windows had closed."""
    wm_us = F.unix_micros("watermark")
    closed = sum((end <= wm_us).cast("int") for end in _window_ends_us(F.col(t_col)))
    late = marked.where(F.col("watermark").isNotNull() & (F.col(t_col) < F.col("watermark")))
    return late.select(
        "*",
        ((wm_us - F.unix_micros(t_col)) / F.lit(1_000_000.0)).alias("lateness_s"),
        closed.cast("int").alias("closed_windows"),
    )


def counted_window_rows(marked: DataFrame, window_col: Column, t_col: str = "t") -> DataFrame:
    """(reading, window) pairs that count: a late reading leaves out its windows already closed."""
    pairs = marked.withColumn("_w", window_col)
    closed = F.col("watermark").isNotNull() & (F.col(t_col) < F.col("watermark")) & (
        F.col("_w.end") <= F.col("watermark")
    )
    return pairs.where(~closed)
