"""Per-lane windowed aggregates.

All are hash aggregates keyed by (window, lane): a partial aggregate on the
map side, one exchange on the key, and a final merge, so a busy lane costs a
handful of partial rows per task rather than a hot shuffle partition. A
window with no readings yields no row. ``date`` is the window start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.windows import WindowSpec
from lanewatch.schemas import LANE_MEASURES, MEASURES

# Default relative standard deviation of the distinct-vehicle sketch.
SKETCH_RSD = 0.05


def _grouped(readings: DataFrame, time_col: str, spec: WindowSpec, lane_col: str):
    return readings.groupBy(spec.column(time_col).alias("_w"), F.col(lane_col).alias("laneId"))


def _finish(agg: DataFrame, values: list[str]) -> DataFrame:
    return agg.select(F.col("_w.start").alias("date"), "laneId", *values)


def lane_measures(
    readings: DataFrame, time_col: str, spec: WindowSpec, how: str = "mean", lane_col: str = "vehicle_lane"
) -> DataFrame:
    """Mean (``how='mean'``) or total (``how='sum'``) of the six measures per window and lane.

    Nulls are skipped; a group whose values of a measure are all null gets
    null. Output: ``date, laneId, laneCO, laneCO2, laneHC, laneNOx, lanePMx, laneNoise``.
    """
    fn = {"mean": F.avg, "sum": F.sum}[how]
    aggs = [fn(m).alias(out) for m, out in zip(MEASURES, LANE_MEASURES)]
    return _finish(_grouped(readings, time_col, spec, lane_col).agg(*aggs), LANE_MEASURES)


def lane_distinct_vehicles(
    readings: DataFrame,
    time_col: str,
    spec: WindowSpec,
    exact: bool = True,
    rsd: float = SKETCH_RSD,
    lane_col: str = "vehicle_lane",
) -> DataFrame:
    """Distinct non-null vehicle ids per window and lane as ``vehicleCount`` (int).

    ``exact=False`` uses the HyperLogLog++ sketch, whose state per group is a
    fixed few hundred bytes however many vehicles pass. Streams support only the
    sketch; :func:`lanewatch.streaming.jobs.exact_traffic_job` counts exactly.
    """
    vid = F.col("vehicle_id")
    count = F.count_distinct(vid) if exact else F.approx_count_distinct(vid, rsd)
    agg = _grouped(readings, time_col, spec, lane_col).agg(count.cast("int").alias("vehicleCount"))
    return _finish(agg, ["vehicleCount"])


def lane_reading_count(
    readings: DataFrame, time_col: str, spec: WindowSpec, lane_col: str = "vehicle_lane"
) -> DataFrame:
    """Number of readings per window and lane as ``vehicleCount`` (int); a vehicle seen ten times counts ten."""
    agg = _grouped(readings, time_col, spec, lane_col).agg(F.count(F.lit(1)).cast("int").alias("vehicleCount"))
    return _finish(agg, ["vehicleCount"])
