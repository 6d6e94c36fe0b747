"""Message quality counts per topic partition.

Each payload is parsed once with its three key fields typed as ``variant``,
so every field's JSON type stays visible (a quoted number is a STRING, 7.0 a
DECIMAL, 7 a BIGINT) and the corrupt-record column marks payloads that are
not a JSON object. Redelivery is found by grouping on a SHA-256 digest of
the payload bytes within (topic, partition): the shuffle carries 32-byte
digests, not whole payloads, and the second aggregation is per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.decode import JSON_OPTIONS, payload_text

CORRUPT = "_corrupt_record"
_SCHEMA = f"timestep_time variant, vehicle_id variant, vehicle_lane variant, {CORRUPT} string"
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL).*"
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def message_defects(messages: DataFrame) -> DataFrame:
    """Per message: topic, partition, payload digest and 0/1 defect flags."""
    text = payload_text()
    parsed = F.from_json(text, _SCHEMA, {**JSON_OPTIONS, "columnNameOfCorruptRecord": CORRUPT})
    rows = messages.select("topic", "partition", "value", F.inline(F.array(parsed)))
    empty = F.col("value").isNull() | (F.length("value") == 0)
    valid = ~empty & F.col(CORRUPT).isNull() & text.rlike(r"^\s*\{")
    t_type, id_type, lane_type = (_json_type(F.col(c)) for c in ("timestep_time", "vehicle_id", "vehicle_lane"))
    time_ok = F.coalesce(t_type.rlike(_NUMERIC), F.lit(False))
    id_ok = F.coalesce(id_type.isin(*_INTEGRAL), F.lit(False)) & F.try_variant_get("vehicle_id", "$", "int").isNotNull()
    lane_is_text = F.coalesce(lane_type == "STRING", F.lit(False))
    blank = lane_is_text & (F.variant_get("vehicle_lane", "$", "string") == "")

    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False)).cast("long")

    return rows.select(
        "topic",
        "partition",
        F.when(F.col("value").isNotNull(), F.unhex(F.sha2(F.col("value"), 256))).alias("digest"),
        flag(empty).alias("null_payload"),
        flag(~empty & ~valid).alias("bad_json"),
        flag(valid & ~time_ok).alias("missing_time"),
        flag(valid & ~id_ok).alias("bad_id"),
        flag(valid & blank).alias("blank_lane"),
        flag(valid & ~lane_is_text).alias("no_lane"),
    )


FLAGS = ["null_payload", "bad_json", "missing_time", "bad_id", "blank_lane", "no_lane"]


def message_quality(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition): messages, each defect count and redelivered copies."""
    per_payload = message_defects(messages).groupBy("topic", "partition", "digest").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f) for f in FLAGS]
    )
    copies = F.when(F.col("digest").isNotNull(), F.col("n") - 1).otherwise(F.lit(0))
    return per_payload.groupBy("topic", "partition").agg(
        F.sum("n").cast("long").alias("messages"),
        *[F.sum(f).cast("long").alias(f) for f in FLAGS],
        F.sum(copies).cast("long").alias("redelivered"),
    )
