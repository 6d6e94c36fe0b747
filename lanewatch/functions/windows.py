"""Event-time windows keyed by lane.

Windows are epoch-aligned: a tumbling window of length L covers
``[floor(t/L)*L, +L)``; sliding windows of length L start at every multiple of
the slide S, so a reading at ``t`` lies in L/S of them. Both are Spark's own
``window`` expression, which the streaming engine understands for watermarks
and state eviction, and which the batch planner turns into a plain projection
(tumbling) or an ``Expand`` ahead of the partial aggregate (sliding).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class WindowSpec:
    """Length and slide of a lane window; ``slide=None`` means tumbling."""

    length: str
    slide: str | None = None

    def column(self, time_col: str | Column) -> Column:
        t = F.col(time_col) if isinstance(time_col, str) else time_col
        if self.slide is None or self.slide == self.length:
            return F.window(t, self.length)
        return F.window(t, self.length, self.slide)


TUMBLING_MINUTE = WindowSpec("60 seconds")
SLIDING_TWO_MINUTES = WindowSpec("2 minutes", "30 seconds")


def assign_windows(readings: DataFrame, time_col: str, spec: WindowSpec, lane_col: str = "vehicle_lane") -> DataFrame:
    """Put each reading in its window(s) for its lane.

    Adds ``laneId``, ``window_start`` and ``window_end``; a sliding spec gives
    one row per (reading, window). Readings with a null time are dropped.
    """
    return (
        readings.where(F.col(time_col).isNotNull())
        .withColumn("_w", spec.column(time_col))
        .withColumn("laneId", F.col(lane_col))
        .withColumn("window_start", F.col("_w.start"))
        .withColumn("window_end", F.col("_w.end"))
        .drop("_w")
    )
