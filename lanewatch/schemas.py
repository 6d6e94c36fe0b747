"""Schemas of the two reading feeds, the message records and the result tables.

Each schema is declared once here and used by decoding, typing, encoding and
the result writers alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Position readings (floating-car data), fields in wire order.
POSITION_FIELDS: list[tuple[str, str]] = [
    ("timestep_time", "double"),
    ("vehicle_angle", "double"),
    ("vehicle_id", "int"),
    ("vehicle_lane", "string"),
    ("vehicle_pos", "double"),
    ("vehicle_slope", "double"),
    ("vehicle_speed", "double"),
    ("vehicle_type", "string"),
    ("vehicle_x", "double"),
    ("vehicle_y", "double"),
]

# Emission readings, fields in wire order.
EMISSION_FIELDS: list[tuple[str, str]] = [
    ("timestep_time", "double"),
    ("vehicle_CO", "double"),
    ("vehicle_CO2", "double"),
    ("vehicle_HC", "double"),
    ("vehicle_NOx", "double"),
    ("vehicle_PMx", "double"),
    ("vehicle_angle", "double"),
    ("vehicle_eclass", "string"),
    ("vehicle_electricity", "double"),
    ("vehicle_id", "int"),
    ("vehicle_lane", "string"),
    ("vehicle_fuel", "double"),
    ("vehicle_noise", "double"),
    ("vehicle_pos", "double"),
    ("vehicle_route", "string"),
    ("vehicle_speed", "double"),
    ("vehicle_type", "string"),
    ("vehicle_waiting", "double"),
    ("vehicle_x", "double"),
    ("vehicle_y", "double"),
]

# The six pollution measures and the result columns they feed, in order.
MEASURES = ["vehicle_CO", "vehicle_CO2", "vehicle_HC", "vehicle_NOx", "vehicle_PMx", "vehicle_noise"]
LANE_MEASURES = ["laneCO", "laneCO2", "laneHC", "laneNOx", "lanePMx", "laneNoise"]

_SPARK_TYPES = {"double": T.DoubleType(), "int": T.IntegerType(), "string": T.StringType(), "variant": T.VariantType()}


@dataclass(frozen=True)
class Feed:
    """One reading feed: its name, default topic and typed fields.

    ``strict_id_as_text``: under the strict rules the feed's ``vehicle_id`` is
    kept as the id's JSON text instead of being read as an integer.
    """

    name: str
    topic: str
    fields: tuple[tuple[str, str], ...]
    strict_id_as_text: bool = False

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.fields]

    def field_type(self, name: str) -> str:
        return dict(self.fields)[name]

    def struct(self, names: list[str] | None = None, override: dict[str, str] | None = None) -> T.StructType:
        """Spark struct for ``names`` (all fields by default), types optionally overridden."""
        override = override or {}
        wanted = names if names is not None else self.names
        return T.StructType(
            [T.StructField(n, _SPARK_TYPES[override.get(n, self.field_type(n))]) for n in wanted]
        )


POSITIONS = Feed("fcd", "fcd-readings", tuple(POSITION_FIELDS))
EMISSIONS = Feed("emission", "emission-readings", tuple(EMISSION_FIELDS), strict_id_as_text=True)
FEEDS = {POSITIONS.name: POSITIONS, EMISSIONS.name: EMISSIONS}

# Message records, as a Kafka source returns them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]
# Message records whose senders number them.
NUMBERED_MESSAGE_SCHEMA = T.StructType(
    [*MESSAGE_SCHEMA.fields, T.StructField("producer_id", T.LongType()), T.StructField("sequence", T.LongType())]
)

# Committed read positions of consumer groups.
OFFSET_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

# Result tables.
POLLUTION_SCHEMA = T.StructType(
    [T.StructField("date", T.TimestampType()), T.StructField("laneId", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in LANE_MEASURES]
)
TRAFFIC_SCHEMA = T.StructType(
    [
        T.StructField("date", T.TimestampType()),
        T.StructField("laneId", T.StringType()),
        T.StructField("vehicleCount", T.IntegerType()),
    ]
)
RESULT_KEY = ["date", "laneId"]


def trace_schema(feed: Feed) -> T.StructType:
    """CSV export lines as raw text cells, plus the file each line came from."""
    return T.StructType(
        [T.StructField(n, T.StringType()) for n in feed.names] + [T.StructField("source_file", T.StringType())]
    )
