"""Streaming jobs of the two profiles.

* **tumbling profile** -- permissive decoding, event time from the payload's
  ``timestep_time``, 60 s tumbling windows, no watermark, ``update`` output:
  every micro-batch upserts the groups it changed, and a late reading
  revises its old window (state is kept for all windows unless a watermark
  is given). Pollution is the mean of the six measures; traffic the
  sketched number of distinct vehicles.
* **sliding profile** -- strict decoding, event time = send time, 2 min
  windows sliding 30 s, a 20 s watermark and ``append`` output: each window
  is written once, when the watermark passes its end, and its state is then
  dropped. Pollution is the total of the six measures over located readings;
  traffic the number of identified readings. With a decoded folder the job
  runs in two hops: a decode stream parses each message once into that
  folder (``status=rejected`` is the quarantine, with the raw payload) and
  the watermarked aggregate streams from the accepted rows, so the payloads
  are parsed once, not once per consumer.

Every job reads a topic through :func:`lanewatch.sources.messages.subscribe`,
keeps its own checkpoint folder, and writes a keyed table through
``foreachBatch``, so a restart from the checkpoint resumes where it stopped
and a replayed batch rewrites the same rows.
"""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from threading import Event
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from lanewatch.files import make_folder
from lanewatch.functions.decode import decode_permissive, decode_strict_flagged, event_time
from lanewatch.functions.windows import SLIDING_TWO_MINUTES, TUMBLING_MINUTE, WindowSpec
from lanewatch.operators import aggregates as agg
from lanewatch.operators.filters import filter_identified_positions, filter_located_emissions
from lanewatch.schemas import EMISSIONS, MEASURES, MESSAGE_SCHEMA, POSITIONS, Feed
from lanewatch.sinks.keyed_table import KeyedTable, SnapshotTable

log = logging.getLogger(__name__)

SLIDING_WATERMARK = "20 seconds"


@dataclass
class Trigger:
    """When micro-batches run: ``available_now`` drains the input and stops; else every ``interval``."""

    available_now: bool = True
    interval: str = "10 seconds"

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


@dataclass
class JobPaths:
    """Where a job keeps its checkpoint and, for strict decoding, its decoded rows.

    ``decoded`` holds one row per non-empty message, partitioned by
    ``status``: the accepted rows feed the aggregate, the rejected ones are
    the quarantine.
    """

    checkpoint: str
    decoded: str | None = None


# ---------------------------------------------------------------- aggregates


def tumbling_pollution(messages: DataFrame, spec: WindowSpec = TUMBLING_MINUTE, watermark: str | None = None) -> DataFrame:
    """Mean of the six measures per lane and payload-time window (null lane is a group)."""
    rows = decode_permissive(messages, EMISSIONS, ["timestep_time", "vehicle_lane", *MEASURES], keep=[])
    rows = rows.withColumn("t", event_time("timestep_time")).where(F.col("t").isNotNull())
    if watermark:
        rows = rows.withWatermark("t", watermark)
    return agg.lane_measures(rows, "t", spec, "mean")


def _positions_in_time(messages: DataFrame) -> DataFrame:
    rows = decode_permissive(messages, POSITIONS, ["timestep_time", "vehicle_id", "vehicle_lane"], keep=[])
    return rows.withColumn("t", event_time("timestep_time")).where(F.col("t").isNotNull())


def tumbling_traffic(messages: DataFrame, spec: WindowSpec = TUMBLING_MINUTE, watermark: str | None = None) -> DataFrame:
    """Sketched number of distinct vehicles per lane and payload-time window."""
    rows = _positions_in_time(messages)
    if watermark:
        rows = rows.withWatermark("t", watermark)
    return agg.lane_distinct_vehicles(rows, "t", spec, exact=False)


POLLUTION_FIELDS = ("vehicle_lane", *MEASURES)
TRAFFIC_FIELDS = ("vehicle_id", "vehicle_lane")


def _accepted(messages: DataFrame, feed: Feed, fields: tuple[str, ...], decoded: bool) -> DataFrame:
    if decoded:
        return messages
    flagged = decode_strict_flagged(messages, feed, list(fields), keep=["timestamp"])
    return flagged.where(F.col("reject").isNull())


def sliding_pollution(messages: DataFrame, spec: WindowSpec = SLIDING_TWO_MINUTES,
                      watermark: str = SLIDING_WATERMARK, decoded: bool = False) -> DataFrame:
    """Total of the six measures per located lane and send-time window, closed by the watermark.

    ``messages`` are raw message records, or (``decoded``) accepted rows of a decode stream.
    """
    rows = filter_located_emissions(_accepted(messages, EMISSIONS, POLLUTION_FIELDS, decoded))
    rows = rows.select(F.col("timestamp").alias("t"), *POLLUTION_FIELDS).withWatermark("t", watermark)
    return agg.lane_measures(rows, "t", spec, "sum")


def sliding_traffic(messages: DataFrame, spec: WindowSpec = SLIDING_TWO_MINUTES,
                    watermark: str = SLIDING_WATERMARK, decoded: bool = False) -> DataFrame:
    """Identified readings per lane and send-time window, closed by the watermark.

    ``messages`` are raw message records, or (``decoded``) accepted rows of a decode stream.
    """
    rows = filter_identified_positions(_accepted(messages, POSITIONS, TRAFFIC_FIELDS, decoded))
    rows = rows.select(F.col("timestamp").alias("t"), *TRAFFIC_FIELDS).withWatermark("t", watermark)
    return agg.lane_reading_count(rows, "t", spec)


# ---------------------------------------------------------------- starting


def start_upserts(aggregate: DataFrame, table: KeyedTable, checkpoint: str, output_mode: str,
                  trigger: Trigger | None = None, name: str | None = None,
                  prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> StreamingQuery:
    """Run ``aggregate`` and upsert each micro-batch's rows, after ``prepare``, into ``table``."""
    late_rows(aggregate.sparkSession)
    upsert = table.foreach_batch(aggregate.sparkSession, checkpoint)
    writer = aggregate.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: upsert(prepare(batch), batch_id))
    if name:
        writer = writer.queryName(name)
    return (trigger or Trigger()).apply(writer).start()


def start_snapshots(aggregate: DataFrame, table: SnapshotTable, checkpoint: str,
                    trigger: Trigger | None = None) -> StreamingQuery:
    """Run ``aggregate`` in complete mode, writing the whole result on every trigger."""
    writer = aggregate.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return (trigger or Trigger()).apply(writer.foreachBatch(table.foreach_batch(aggregate.sparkSession, checkpoint))).start()


def start_decode(messages: DataFrame, feed: Feed, fields: list[str], folder: str, checkpoint: str,
                 trigger: Trigger | None = None) -> StreamingQuery:
    """Decode each message once, strictly, into ``folder`` (file sink: exactly once across restarts).

    Rows are partitioned by ``status``; rejected rows keep topic, partition,
    offset, reason and the raw payload.
    """
    flagged = decode_strict_flagged(messages, feed, fields, keep=["topic", "partition", "offset", "timestamp", "value"])
    rows = flagged.select(
        *[c for c in flagged.columns if c != "value"],
        F.when(F.col("reject").isNotNull(), F.col("value")).alias("value"),
        F.when(F.col("reject").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
    )
    writer = (
        rows.writeStream.format("parquet").partitionBy("status")
        .option("path", folder).option("checkpointLocation", checkpoint).outputMode("append")
    )
    return (trigger or Trigger()).apply(writer).start()


def decoded_readings(spark: SparkSession, feed: Feed, fields: list[str], folder: str) -> DataFrame:
    """The accepted rows of a decode folder as a stream, in the order the decode stream wrote them."""
    empty = spark.createDataFrame([], MESSAGE_SCHEMA)
    schema = decode_strict_flagged(empty, feed, fields, keep=["topic", "partition", "offset", "timestamp", "value"]).schema
    schema = T.StructType(schema.fields + [T.StructField("status", T.StringType())])
    rows = spark.readStream.schema(schema).parquet(folder)
    return rows.where(F.col("status") == "accepted").drop("status", "reject", "value")


@dataclass(frozen=True)
class SlidingProfileJob:
    """One sliding-profile job: which feed, which fields it decodes, and how it aggregates them."""

    feed: Feed
    fields: tuple[str, ...]
    aggregate: Callable[[DataFrame], DataFrame]

    def direct(self, messages: DataFrame) -> DataFrame:
        return self.aggregate(messages, decoded=False)

    def from_decoded(self, spark: SparkSession, folder: str) -> DataFrame:
        return self.aggregate(decoded_readings(spark, self.feed, list(self.fields), folder), decoded=True)


def run_sliding_jobs(runs: list[tuple[SlidingProfileJob, DataFrame, KeyedTable, JobPaths]],
                     trigger: Trigger | None = None) -> list[StreamingQuery]:
    """Start sliding-profile jobs side by side.

    Jobs with a decoded folder run in two hops: every decode stream starts
    first; when the trigger drains the input and stops, the aggregates start
    once the decode streams are done, so they see everything decoded.
    """
    trigger = trigger or Trigger()
    decoders, aggregates = [], []
    for job, messages, table, paths in runs:
        if paths.decoded:
            make_folder(messages.sparkSession, paths.decoded)
            decoders.append(start_decode(messages, job.feed, list(job.fields), paths.decoded,
                                         paths.checkpoint + "-decode", trigger))
    if trigger.available_now:
        await_all(decoders)
    for job, messages, table, paths in runs:
        if paths.decoded:
            aggregate = job.from_decoded(messages.sparkSession, paths.decoded)
        else:
            aggregate = job.direct(messages)
        aggregates.append(start_upserts(aggregate, table, paths.checkpoint, "append", trigger))
    return decoders + aggregates


def tumbling_pollution_job(messages: DataFrame, table: KeyedTable, paths: JobPaths,
                           trigger: Trigger | None = None, watermark: str | None = None,
                           window: WindowSpec = TUMBLING_MINUTE) -> list[StreamingQuery]:
    """Emission topic -> mean pollution per lane and window (a minute by default), upserted on every micro-batch.

    Without ``watermark`` every window's state is kept, so any late reading
    revises its window; with one, windows older than it are finalized and
    their state dropped.
    """
    aggregate = tumbling_pollution(messages, window, watermark=watermark)
    return [start_upserts(aggregate, table, paths.checkpoint, "update", trigger)]


def tumbling_traffic_job(messages: DataFrame, table: KeyedTable, paths: JobPaths,
                         trigger: Trigger | None = None, watermark: str | None = None,
                         window: WindowSpec = TUMBLING_MINUTE) -> list[StreamingQuery]:
    """Position topic -> sketched distinct vehicles per lane and window (a minute by default), upserted per micro-batch."""
    aggregate = tumbling_traffic(messages, window, watermark=watermark)
    return [start_upserts(aggregate, table, paths.checkpoint, "update", trigger)]


def exact_traffic_job(messages: DataFrame, table: KeyedTable, paths: JobPaths,
                      trigger: Trigger | None = None, window: WindowSpec = TUMBLING_MINUTE) -> list[StreamingQuery]:
    """Position topic -> exact number of distinct vehicles per lane and window.

    The state holds one small row per vehicle, lane and window, so no row grows
    with the number of vehicles and a busy lane spreads over all tasks. Each
    micro-batch adds the vehicles it saw first to ``table``, which must add up its counts.
    """
    seen = _positions_in_time(messages).select(
        window.column("t")["start"].alias("date"), F.col("vehicle_lane").alias("laneId"), "vehicle_id").dropDuplicates()

    def count(batch: DataFrame) -> DataFrame:
        return batch.groupBy("date", "laneId").agg(F.count("vehicle_id").cast("int").alias("vehicleCount"))

    return [start_upserts(seen, table, paths.checkpoint, "append", trigger, prepare=count)]


SLIDING_POLLUTION = SlidingProfileJob(EMISSIONS, POLLUTION_FIELDS, sliding_pollution)
SLIDING_TRAFFIC = SlidingProfileJob(POSITIONS, TRAFFIC_FIELDS, sliding_traffic)


def sliding_pollution_job(messages: DataFrame, table: KeyedTable, paths: JobPaths,
                          trigger: Trigger | None = None) -> list[StreamingQuery]:
    """Emission topic -> pollution totals per closed sliding window, each written once.

    With ``paths.decoded`` the messages are parsed once into that folder,
    rejected ones kept there as the quarantine; without it they are parsed
    in the aggregate and rejected ones left out.
    """
    return run_sliding_jobs([(SLIDING_POLLUTION, messages, table, paths)], trigger)


def sliding_traffic_job(messages: DataFrame, table: KeyedTable, paths: JobPaths,
                        trigger: Trigger | None = None) -> list[StreamingQuery]:
    """Position topic -> reading counts per closed sliding window, each written once.

    ``paths.decoded`` works as for :func:`sliding_pollution_job`.
    """
    return run_sliding_jobs([(SLIDING_TRAFFIC, messages, table, paths)], trigger)


class LateRows(StreamingQueryListener):
    """Adds up what all progress reports say of rows that came too late.

    A query itself remembers only its last reports. Rows are counted where the state takes them in:
    one per window that was closed already, after the readings of one task were added up.
    """

    def __init__(self) -> None:
        self.dropped: Counter[str] = Counter()
        self.ended: defaultdict[str, Event] = defaultdict(Event)

    def onQueryStarted(self, event) -> None:
        self.ended[str(event.runId)].clear()

    def onQueryProgress(self, event) -> None:
        self.dropped[str(event.progress.id)] += sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()


_LISTENERS: WeakKeyDictionary[SparkSession, LateRows] = WeakKeyDictionary()


def late_rows(spark: SparkSession) -> LateRows:
    """The session's count of late rows, listening from the first call on: a listener hears only its own session's queries."""
    if spark not in _LISTENERS:
        _LISTENERS[spark] = LateRows()
        spark.streams.addListener(_LISTENERS[spark])
    return _LISTENERS[spark]


def rows_dropped_by_watermark(spark: SparkSession, query: StreamingQuery) -> int:
    """Rows that the query left out as late since its session started, restarts included."""
    counted = late_rows(spark)
    if not query.isActive:
        counted.ended[str(query.runId)].wait(10)  # reports arrive a little after the query has ended
    return counted.dropped[str(query.id)]


def supervise(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Block while ``queries`` run side by side; if one fails, stop the others and raise its error.

    Unlike waiting on each query in turn, this wakes on whichever query ends
    first, so a failing second job is noticed while the first keeps running.
    """
    while True:
        active = [q for q in queries if q.isActive]
        failed = [q.exception() for q in queries if not q.isActive and q.exception() is not None]
        if failed:
            for q in active:
                q.stop()
            raise failed[0]
        if not active:
            break
        try:
            spark.streams.awaitAnyTermination()
        except Exception:
            pass  # a query failed; above, only a failure among ``queries`` counts
        spark.streams.resetTerminated()
    for q in queries:
        _report_late_rows(spark, q)


def _report_late_rows(spark: SparkSession, query: StreamingQuery) -> None:
    dropped = rows_dropped_by_watermark(spark, query)
    if dropped:
        log.warning("query %s left out %d late rows", query.name or query.id, dropped)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query has stopped; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
