"""Sliding-profile jobs on topics whose partitions are read at uneven speed.

Spark's own watermark follows the newest message of the whole stream. When one
partition is read ahead of the others, it closes windows for which they still
hold readings, and these are lost. Here each partition has a watermark of its
own, and a window closes when the smallest of them passes its end.

Each micro-batch reads what the one before it left -- the watermarks and the
totals of the open windows -- and stores the same for the next one, under its own
number. A batch that runs again therefore starts from the same state and ends in the same one. The
state holds one row per partition and one per lane and open window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanewatch import files
from lanewatch.functions.decode import decode_strict_flagged
from lanewatch.functions.windows import SLIDING_TWO_MINUTES, WindowSpec
from lanewatch.sinks.keyed_table import KeyedTable
from lanewatch.sources.messages import first_ends
from lanewatch.streaming.jobs import SLIDING_WATERMARK, JobPaths, SlidingProfileJob, Trigger

PLACE = ["topic", "partition"]
MARKS = "topic string, partition int, next long, latest timestamp"


class PartitionWatermarks:
    """Counts the readings of each micro-batch and writes the windows that close to ``table``.

    ``ends`` (topic, partition, start: its next free offset) lists what the topic
    held when the job first started. A partition with messages that were not read
    yet holds all windows open. One that was read to its end without a valid reading does not.
    """

    def __init__(self, job: SlidingProfileJob, ends: DataFrame, table: KeyedTable, paths: JobPaths,
                 window: WindowSpec = SLIDING_TWO_MINUTES, delay: str = SLIDING_WATERMARK) -> None:
        self.job, self.ends, self.table, self.window, self.delay = job, ends, table, window, delay
        self.state = f"{paths.checkpoint}-windows"
        self.decoded = paths.decoded or f"{paths.checkpoint}-decoded"
        self.first = table.first_batch(ends.sparkSession, paths.checkpoint)
        self.made: list[str] = []

    def _stored(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        path = f"{self.state}/{name}-{batch_id:012d}"
        rows.write.mode("overwrite").parquet(path)
        self.made.append(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def _before(self, spark: SparkSession, name: str, batch_id: int, schema) -> DataFrame:
        """What the batch before stored; nothing before the first."""
        path = f"{self.state}/{name}-{batch_id - 1:012d}"
        return spark.read.schema(schema).parquet(path) if batch_id else spark.createDataFrame([], schema)

    def _accepted(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Decode the batch once; rejected messages stay below the decoded folder, with their payload."""
        flagged = decode_strict_flagged(batch, self.job.feed, list(self.job.fields), keep=[*PLACE, "offset", "timestamp", "value"])
        good = F.col("reject").isNull()
        rows = flagged.withColumn("value", F.when(~good, F.col("value"))).withColumn(
            "status", F.when(good, "accepted").otherwise("rejected"))
        path = f"{self.decoded}/batch-{batch_id:012d}"
        rows.write.mode("overwrite").partitionBy("status").parquet(path)
        return batch.sparkSession.read.schema(rows.schema).parquet(path).where("status = 'accepted'")

    def _closed_until(self, marks: DataFrame) -> int | None:
        """The smallest watermark in microseconds, or None while a partition holds it back."""
        known = marks.join(self.ends, PLACE, "full")
        unread = F.col("latest").isNull() & (F.coalesce("next", F.lit(0)) < F.col("start"))
        return known.agg(F.when(F.count(F.when(unread, 1)) == 0, F.unix_micros(F.min("latest") - F.expr(f"interval {self.delay}")))).first()[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        accepted = self._accepted(batch, batch_id)
        read = batch.groupBy(*PLACE).agg((F.max("offset") + 1).alias("next")).withColumn("latest", F.lit(None).cast("timestamp"))
        seen = accepted.groupBy(*PLACE).agg(F.lit(None).cast("long").alias("next"), F.max("timestamp").alias("latest"))
        before = self._before(spark, "marks", batch_id, MARKS)
        marks = self._stored(before.union(read).union(seen).groupBy(*PLACE).agg(
            F.max("next").alias("next"), F.max("latest").alias("latest")), "marks", batch_id)

        columns = self.table.columns
        values = [c for c in columns if c not in self.table.key]
        new = self.job.aggregate(accepted, spec=self.window, decoded=True).select(*columns)
        end = F.unix_micros(F.col("date") + F.expr(f"interval {self.window.length}"))
        was, until = self._closed_until(before), self._closed_until(marks)
        if was is not None:  # only a partition that the topic did not have at first can still send such readings
            new = new.where(end > was)
        open_before = self._before(spark, "open", batch_id, self.table.schema)
        totals = open_before.union(new).groupBy(*self.table.key).agg(
            *[F.sum(v).cast(self.table.schema[v].dataType).alias(v) for v in values])
        all_open = self._stored(totals.withColumn("closed", F.lit(False) if until is None else end <= until), "totals", batch_id)
        self.table.write_batch(all_open.where("closed"), self.first + batch_id)
        self._stored(all_open.where("not closed").drop("closed"), "open", batch_id)
        # The next batch needs only what this one stored; a repeat of this one, what the last one did.
        for path in [p for p in self.made if int(p[-12:]) < batch_id - 1]:
            files.remove(spark, path)
            self.made.remove(path)


def sliding_job_by_partition(job: SlidingProfileJob, messages: DataFrame, present: DataFrame, table: KeyedTable, paths: JobPaths,
                             trigger: Trigger | None = None, window: WindowSpec = SLIDING_TWO_MINUTES) -> list[StreamingQuery]:
    """Write each window of ``job`` once, when every partition has passed its end, with all its readings.

    ``messages`` is the topic as a stream, ``present`` the same topic as a table. The result does not
    depend on the order in which partitions are read, on the micro-batches or on restarts.
    """
    ends = first_ends(present.sparkSession, present, f"{paths.checkpoint}-ends")
    close = PartitionWatermarks(job, ends, table, paths, window)
    writer = messages.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(close)
    return [(trigger or Trigger()).apply(writer).start()]
