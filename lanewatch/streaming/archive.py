"""Archives of a topic's readings in which a redelivered reading counts once.

Deliveries of one reading are recognised by their payload's bytes or by the
sender's number. They may lie any time apart and in any partition, so the
job keeps no state for them: every delivery is written to a keyed table that
resolves to the first one by send time, whatever the order of writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lanewatch.functions.decode import decode_strict_flagged
from lanewatch.schemas import Feed
from lanewatch.sinks.keyed_table import KeyedTable
from lanewatch.streaming.jobs import Trigger

# Why a delivery gives no reading; such deliveries are stored where they could be the first one.
REJECT = "reject"


def _table(path: str, feed: Feed, key: dict[str, T.DataType], rest: dict[str, T.DataType], **how) -> KeyedTable:
    fields = feed.struct(override={"vehicle_id": "string"} if feed.strict_id_as_text else None).fields
    own = lambda types: [T.StructField(name, kind) for name, kind in types.items()]
    schema = T.StructType([*own(key), *fields, T.StructField("sent_at", T.TimestampType()), *own(rest)])
    return KeyedTable(path, schema, key=list(key), drop_null_keys=False, **how)


def payload_archive(path: str, feed: Feed) -> KeyedTable:
    """One row per different payload, with the earliest time it was sent."""
    return _table(path, feed, {"digest": T.BinaryType()}, {}, least=("sent_at",))


def numbered_archive(path: str, feed: Feed) -> KeyedTable:
    """One row per message number of a sender, from its first delivery, with the number of deliveries."""
    return _table(path, feed, {"producer_id": T.LongType(), "sequence": T.LongType()},
                  {"deliveries": T.LongType(), "partition": T.IntegerType(), "offset": T.LongType(), REJECT: T.StringType()},
                  least=("sent_at", "partition", "offset"), totals=("deliveries",))


def archived(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """The readings of an archive, without its inner columns."""
    rows = table.read(spark)
    if REJECT in rows.columns:
        rows = rows.where(F.col(REJECT).isNull())
    return rows.drop("digest", "partition", "offset", REJECT)


def start_archive(messages: DataFrame, feed: Feed, table: KeyedTable, quarantine: str, checkpoint: str,
                  trigger: Trigger | None = None) -> StreamingQuery:
    """Archive the readings of ``messages`` in ``table``; rejected ones go to ``quarantine`` with their partition and offset."""
    first = table.first_batch(messages.sparkSession, checkpoint)
    keep = [c for c in messages.columns if c not in ("key", "timestamp_type")]

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_strict_flagged(batch, feed, keep=keep).persist()
        try:
            decoded.where(F.col(REJECT).isNotNull()).select("topic", "partition", "offset", "timestamp", REJECT, "value") \
                .write.mode("overwrite").parquet(f"{quarantine}/batch-{first + batch_id:018d}")
            rows = decoded
            if REJECT in table.columns:  # a first delivery without a payload counts too
                empty = F.col("value").isNull() | (F.length(F.trim(F.col("value").cast("string"))) == 0)
                rows = rows.unionByName(batch.where(empty).select(*keep, F.lit("empty").alias(REJECT)), allowMissingColumns=True)
            else:
                rows = rows.where(F.col(REJECT).isNull())
            table.write_batch(rows.withColumnRenamed("timestamp", "sent_at").withColumns(
                {"digest": F.unhex(F.sha2("value", 256)), "deliveries": F.lit(1).cast("long")}), first + batch_id)
        finally:
            decoded.unpersist()

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (trigger or Trigger()).apply(writer).start()
