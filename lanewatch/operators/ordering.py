"""Top-n orderings of the pollution result.

``limit(n)`` after ``orderBy`` plans as a top-k: each task keeps its n best
rows and only those are merged, so no full sort of the result is needed.
Ranks are numbered over the n survivors only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.schemas import LANE_MEASURES


def tie_break() -> list[Column]:
    """Window start ascending, then lane ascending by code point with null first."""
    return [F.col("date").asc(), F.col("laneId").asc_nulls_first()]


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def order_by_pollutants(pollution: DataFrame, n: int = 20) -> DataFrame:
    """The n lane-windows with most CO, then CO2, HC, NOx, PMx and noise (each descending, nulls last)."""
    order = [F.col(m).desc_nulls_last() for m in LANE_MEASURES] + tie_break()
    return _ranked(pollution, order, n)


def total_pollution() -> Column:
    """Row-wise sum of the six lane measures; null if any is null."""
    total = F.col(LANE_MEASURES[0])
    for m in LANE_MEASURES[1:]:
        total = total + F.col(m)
    return total


def order_by_total_pollution(pollution: DataFrame, n: int = 20) -> DataFrame:
    """The n lane-windows with the largest total of their six measures (nulls last); the total is not returned."""
    with_total = pollution.withColumn("_total", total_pollution())
    order = [F.col("_total").desc_nulls_last()] + tie_break()
    return _ranked(with_total, order, n).drop("_total")
