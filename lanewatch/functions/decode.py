"""Decoding JSON message payloads into typed readings.

Two rule sets exist, because the two consuming jobs decode differently:

* **permissive** -- UTF-8 JSON with case-sensitive names; unknown fields are
  ignored; a missing, null or mistyped field (a quoted number, a fractional
  or text id) is null; an empty, null or broken payload gives all nulls.
* **strict** -- quoted numbers are read as numbers, a number given for a text
  field becomes its text, a missing position id becomes 0 and an id written
  ``7.0`` is 7. A payload that is not a JSON object, or a fractional or
  textual position id, rejects the message; a numeric field holding
  non-numeric text is null. Empty and null payloads are skipped. Rejected messages are kept aside with their
  partition and offset instead of failing the job.

Both parse each payload exactly once: the parsed struct is expanded with
``inline(array(...))``, because expanding it with ``struct.*`` lets the
optimizer copy the parse into every pushed-down filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewatch.schemas import Feed

CORRUPT = "_corrupt_record"
INT_MAX = 2147483647

# Standard JSON only: Spark would otherwise also accept single-quoted strings
# and NaN / Infinity number tokens, which a JSON sender never writes.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# A number outside of strings, with everything since the number before it.
NUMBER = r'\G((?:[^"\d-]|"(?:[^"\\]|\\.)*+")*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=[\s,}\]])'
# What the parser makes of numbers that it may have spelled anew: fractions, exponents, a negative zero.
RESPELLED = r"^-?(0|[0-9]+\.[0-9]+.*|[0-9]+[eE].*|Infinity)$"


def as_sent(text: Column, name: str, parsed: Column) -> Column:
    """The text of field ``name`` as it stands in the payload, given what the parser made of it.

    The parser turns a number into text by its value, so 7.50 becomes 7.5. In the
    few payloads where that can have happened, all numbers are put in quotes and the payload is parsed again.
    """
    quoted = F.regexp_replace(text, NUMBER, '$1"$2"')
    again = F.from_json(quoted, T.StructType([T.StructField(name, T.StringType())]), JSON_OPTIONS)
    return F.when(parsed.rlike(RESPELLED), again[name]).otherwise(parsed)


def payload_text(value: str | Column = "value") -> Column:
    """The message value as UTF-8 text; text with more than one JSON value becomes an open brace, which is broken JSON.

    Spark's parser would stop after the first object. Payloads are flat, so only
    those with something after a closing brace need the exact test.
    """
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(~text.rlike(r"\}\s*\S") | alone, text).when(text.isNotNull(), F.lit("{"))


def _keep_columns(df: DataFrame, keep: list[str] | None) -> list[str]:
    default = [c for c in ("partition", "offset", "timestamp") if c in df.columns]
    return default if keep is None else keep


def decode_permissive(
    messages: DataFrame, feed: Feed, fields: list[str] | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Decode ``value`` permissively into typed ``fields`` (all of the feed's by default).

    One row per message, message columns ``keep`` first (partition, offset and
    timestamp by default). Ask only for the fields a query needs: the parser
    then skips the rest. Text fields are read as variants so that a value of
    another JSON type (a number, say) is null rather than its text.
    """
    wanted = fields if fields is not None else feed.names
    text_fields = [n for n in wanted if feed.field_type(n) == "string"]
    schema = feed.struct(wanted, override={n: "variant" for n in text_fields})
    parsed = F.from_json(payload_text(), schema, JSON_OPTIONS)
    rows = messages.select(*_keep_columns(messages, keep), F.inline(F.array(parsed)))
    if not text_fields:
        return rows
    as_text = {
        n: F.when(F.schema_of_variant(F.col(n)) == "STRING", F.variant_get(F.col(n), "$", "string")).alias(n)
        for n in text_fields
    }
    return rows.select(*[as_text.get(c, F.col(c)) for c in rows.columns])


def _strict_struct(feed: Feed, fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in fields] + [T.StructField(CORRUPT, T.StringType())])


def decode_strict_flagged(
    messages: DataFrame, feed: Feed, fields: list[str] | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Decode with the strict rules, flagging instead of dropping.

    Returns every non-empty message with its typed fields and a ``reject``
    column: null for accepted messages, otherwise the reason (``bad_json`` or
    ``bad_id``). Null and empty payloads give no row. The position feed's
    ``vehicle_id`` is an int (missing gives 0); the emission feed's is the
    id's JSON text, as sent.
    """
    wanted = fields if fields is not None else feed.names
    checks_id = "vehicle_id" in feed.names and not feed.strict_id_as_text
    parsed_names = list(wanted) + (["vehicle_id"] if checks_id and "vehicle_id" not in wanted else [])
    text = payload_text()
    raw = F.from_json(text, _strict_struct(feed, parsed_names), {**JSON_OPTIONS, "columnNameOfCorruptRecord": CORRUPT})
    keep_cols = _keep_columns(messages, keep)
    nonempty = messages.where(F.col("value").isNotNull() & (F.length(F.trim(text)) > 0))
    text_id = feed.strict_id_as_text and "vehicle_id" in wanted
    rows = nonempty.select(*keep_cols, *([text.alias("_payload")] * text_id), F.inline(F.array(raw)))

    id_ok = F.lit(True)
    if checks_id:
        raw_id = F.col("vehicle_id")
        id_number = raw_id.try_cast("double")
        id_ok = raw_id.isNull() | (
            id_number.isNotNull() & (id_number == F.floor(id_number)) & (F.abs(id_number) <= F.lit(INT_MAX))
        )
    typed: list[Column] = []
    for name in wanted:
        c = F.col(name)
        if name == "vehicle_id" and checks_id:
            typed.append(F.when(id_ok, F.coalesce(c.try_cast("double").cast("int"), F.lit(0))).alias(name))
        elif name == "vehicle_id":
            typed.append(as_sent(F.col("_payload"), name, c).alias(name))
        elif feed.field_type(name) == "double":
            typed.append(c.try_cast("double").alias(name))
        else:
            typed.append(c.alias(name))

    reject = F.when(F.col(CORRUPT).isNotNull(), F.lit("bad_json")).when(~id_ok, F.lit("bad_id"))
    return rows.select(*keep_cols, *typed, reject.alias("reject"))


def decode_strict(
    messages: DataFrame, feed: Feed, fields: list[str] | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Accepted messages only, decoded with the strict rules."""
    flagged = decode_strict_flagged(messages, feed, fields, keep)
    return flagged.where(F.col("reject").isNull()).drop("reject")


def rejected_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Messages the strict rules reject, with topic, partition, offset, reason and raw value.

    Only the fields that can reject a message are parsed.
    """
    fields = [] if feed.strict_id_as_text or "vehicle_id" not in feed.names else ["vehicle_id"]
    flagged = decode_strict_flagged(messages, feed, fields, keep=["topic", "partition", "offset", "timestamp", "value"])
    return flagged.where(F.col("reject").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", F.col("reject").alias("reason"), "value"
    )


# Seconds of 0001-01-01 00:00:00 and of 9999-12-31 23:59:59 UTC: the range of times a reading can carry.
FIRST_SECOND = -62135596800
LAST_SECOND = 253402300799


def event_time(seconds: str | Column = "timestep_time") -> Column:
    """Timestamp of ``seconds`` after 1970-01-01 00:00 UTC, fractions kept.

    A time outside years 1 to 9999 (or NaN) is no usable time and gives null,
    so the reading is left out like one without a time.
    """
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    usable = (col >= F.lit(FIRST_SECOND)) & (col <= F.lit(LAST_SECOND))
    return F.when(usable, F.timestamp_seconds(col))
