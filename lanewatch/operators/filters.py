"""Row filters of the sliding profile.

Both are plain column predicates, so the optimizer pushes them below the
window expansion and the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_located_emissions(readings: DataFrame) -> DataFrame:
    """Keep readings whose lane is not null; a blank lane and any vehicle id pass."""
    return readings.where(F.col("vehicle_lane").isNotNull())


def filter_identified_positions(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null lane and a vehicle id that is neither 0 nor null.

    Id 0 stands for "no id" in the sender's encoding, so a genuine vehicle 0
    is dropped as well.
    """
    return readings.where(
        F.col("vehicle_lane").isNotNull() & F.col("vehicle_id").isNotNull() & (F.col("vehicle_id") != 0)
    )
