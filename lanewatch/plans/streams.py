"""Streaming queries over the message tables.

Each function takes ``(spark, tables_dir)``, reads a message table of
``tables_dir`` as an unbounded stream from its earliest message, runs the
job until the input is drained (``availableNow``), and returns the job's
final result table. Checkpoints and tables live in fresh folders below the
shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewatch.plans.aggregates import EMISSION_TABLE, POSITION_TABLE
from lanewatch.plans.trace import backfill_pollution_from_trace
from lanewatch.schemas import LANE_MEASURES, MESSAGE_COLUMNS, MESSAGE_SCHEMA, NUMBERED_MESSAGE_SCHEMA, POLLUTION_SCHEMA, POSITIONS
from lanewatch.session import work_dir
from lanewatch.sinks.keyed_table import SnapshotTable, pollution_table, register_result_tables, reset_result_tables, traffic_table
from lanewatch.sources.messages import read_message_table, subscribe
from lanewatch.streaming import jobs
from lanewatch.streaming.archive import archived, numbered_archive, payload_archive, start_archive
from lanewatch.streaming.jobs import JobPaths, Trigger
from lanewatch.streaming.partition_watermarks import sliding_job_by_partition


def topic_stream(spark: SparkSession, tables_dir: str, table: str, schema: T.StructType = MESSAGE_SCHEMA) -> DataFrame:
    """The message table ``table`` of ``tables_dir`` as a stream from its earliest message."""
    return subscribe(spark, tables_dir, file_glob=f"{table}.parquet", schema=schema)


def subscribe_fcd_from_earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every position message read as a stream from the earliest offset, all message columns unchanged."""
    out = work_dir(spark, "subscribe-fcd")
    stream = topic_stream(spark, tables_dir, POSITION_TABLE).select(*MESSAGE_COLUMNS[:-1])
    writer = stream.writeStream.format("parquet").option("path", out + "/data").option(
        "checkpointLocation", out + "/checkpoint"
    )
    jobs.await_all([Trigger().apply(writer).start()])
    return spark.read.schema(stream.schema).parquet(out + "/data").select(*MESSAGE_COLUMNS[:-1])


def running_updates_pollution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean pollution per lane and minute in update mode without watermark; the last version of each group."""
    root = work_dir(spark, "running-pollution")
    table = pollution_table(root + "/updates", drop_null_keys=False)
    aggregate = jobs.tumbling_pollution(topic_stream(spark, tables_dir, EMISSION_TABLE))
    jobs.await_all([jobs.start_upserts(aggregate, table, root + "/checkpoint", "update")])
    return table.read(spark)


def running_updates_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct vehicles per lane and minute in update mode; the last version of each group."""
    root = work_dir(spark, "running-traffic")
    table = traffic_table(root + "/updates", drop_null_keys=False, additions=True)
    jobs.await_all(jobs.exact_traffic_job(topic_stream(spark, tables_dir, POSITION_TABLE), table, JobPaths(root + "/checkpoint")))
    return table.read(spark)


def upsert_micro_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each micro-batch of updated mean-pollution groups upserted into a keyed table (null lanes not written)."""
    root = work_dir(spark, "upserts")
    table = pollution_table(root + "/pollution")
    aggregate = jobs.tumbling_pollution(topic_stream(spark, tables_dir, EMISSION_TABLE))
    jobs.await_all([jobs.start_upserts(aggregate, table, root + "/checkpoint", "update")])
    return table.read(spark)


def complete_snapshot_pollution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean pollution re-emitted whole on every trigger; the last snapshot."""
    root = work_dir(spark, "snapshot")
    table = SnapshotTable(root + "/pollution", POLLUTION_SCHEMA)
    aggregate = jobs.tumbling_pollution(topic_stream(spark, tables_dir, EMISSION_TABLE))
    jobs.await_all([jobs.start_snapshots(aggregate, table, root + "/checkpoint")])
    return table.read(spark)


def _profile(spark: SparkSession, tables_dir: str, profile: str, which: tuple[str, ...]):
    """Start the jobs of one profile in its own namespace, side by side; return (tables, queries)."""
    root = work_dir(spark, profile)
    tables = register_result_tables(spark, f"lanes_{profile}", root + "/tables", names=which)
    sources = {"pollution": EMISSION_TABLE, "traffic": POSITION_TABLE}
    if profile == "tumbling":
        starters = {"pollution": jobs.tumbling_pollution_job, "traffic": jobs.tumbling_traffic_job}
        queries = []
        for name in which:
            stream = topic_stream(spark, tables_dir, sources[name])
            queries += starters[name](stream, tables[name], JobPaths(f"{root}/checkpoint-{name}"))
        return tables, queries
    sliding = {"pollution": jobs.SLIDING_POLLUTION, "traffic": jobs.SLIDING_TRAFFIC}
    runs = [
        (sliding[name], topic_stream(spark, tables_dir, sources[name]), tables[name],
         JobPaths(f"{root}/checkpoint-{name}", f"{root}/decoded-{name}"))
        for name in which
    ]
    return tables, jobs.run_sliding_jobs(runs)


def _single(spark: SparkSession, tables_dir: str, profile: str, which: str) -> DataFrame:
    tables, queries = _profile(spark, tables_dir, profile, (which,))
    jobs.supervise(spark, queries)
    return tables[which].read(spark)


def tumbling_pollution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming job: emission topic to mean pollution per lane and minute, upserted into the pollution table."""
    return _single(spark, tables_dir, "tumbling", "pollution")


def reset_and_refill_pollution_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty a filled pollution table at its place and fill it afresh from the emission topic, as a new deployment does.

    The table first holds the means of the CSV export. Nothing of them is left afterwards.
    """
    root = work_dir(spark, "refill")
    names = ("pollution",)
    table = register_result_tables(spark, "lanes_refill", root, names=names)["pollution"]
    table.write_batch(backfill_pollution_from_trace(spark, tables_dir), 0)
    table = reset_result_tables(spark, "lanes_refill", root, names=names)["pollution"]
    stream = topic_stream(spark, tables_dir, EMISSION_TABLE)
    jobs.supervise(spark, jobs.tumbling_pollution_job(stream, table, JobPaths(table.progress(spark, "pollution"))))
    return table.read(spark)


def tumbling_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming job: position topic to sketched distinct vehicles per lane and minute, upserted into the traffic table."""
    return _single(spark, tables_dir, "tumbling", "traffic")


def sliding_pollution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming job: emission topic to pollution totals per closed 2 min / 30 s send-time window."""
    return _single(spark, tables_dir, "sliding", "pollution")


def sliding_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming job: position topic to reading counts per closed 2 min / 30 s send-time window."""
    return _single(spark, tables_dir, "sliding", "traffic")


def sliding_traffic_partition_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming job: reading counts per sliding send-time window, closed once every topic partition has passed its end."""
    root = work_dir(spark, "partition-watermarks")
    table = traffic_table(root + "/traffic")
    queries = sliding_job_by_partition(jobs.SLIDING_TRAFFIC, topic_stream(spark, tables_dir, POSITION_TABLE),
                                       read_message_table(spark, tables_dir, POSITION_TABLE), table, JobPaths(root + "/checkpoint"))
    jobs.supervise(spark, queries)
    return table.read(spark)


def write_final_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each closed sliding traffic window appended once to the keyed traffic table."""
    return _single(spark, tables_dir, "sliding", "traffic")


def archive_position_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming job: the history of the position topic, each reading once however often it was delivered."""
    root = work_dir(spark, "archive")
    table = payload_archive(root + "/readings", POSITIONS)
    jobs.supervise(spark, [start_archive(topic_stream(spark, tables_dir, POSITION_TABLE), POSITIONS, table, root + "/rejected", root + "/checkpoint")])
    return archived(spark, table)


def store_numbered_readings_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming job: position readings by their sender's number, the first delivery of each with the count of all."""
    root = work_dir(spark, "numbered")
    table = numbered_archive(root + "/readings", POSITIONS)
    stream = topic_stream(spark, tables_dir, "numbered_fcd_messages", NUMBERED_MESSAGE_SCHEMA)
    jobs.supervise(spark, [start_archive(stream, POSITIONS, table, root + "/rejected", root + "/checkpoint")])
    return archived(spark, table)


def stacked_tables(pollution: DataFrame, traffic: DataFrame) -> DataFrame:
    """Both result tables in one frame, told apart by ``table_name``."""
    measures = [F.col(m) for m in LANE_MEASURES]
    p = pollution.select(F.lit("pollution").alias("table_name"), "date", "laneId",
                         F.lit(None).cast("int").alias("vehicleCount"), *measures)
    t = traffic.select(F.lit("traffic").alias("table_name"), "date", "laneId", "vehicleCount",
                       *[F.lit(None).cast("double").alias(m) for m in LANE_MEASURES])
    return p.unionByName(t)


def _both(spark: SparkSession, tables_dir: str, profile: str) -> DataFrame:
    tables, queries = _profile(spark, tables_dir, profile, ("pollution", "traffic"))
    jobs.supervise(spark, queries)
    return stacked_tables(tables["pollution"].read(spark), tables["traffic"].read(spark))


def run_tumbling_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both tumbling jobs run side by side; both final tables stacked."""
    return _both(spark, tables_dir, "tumbling")


def run_sliding_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sliding jobs run side by side; both final tables stacked."""
    return _both(spark, tables_dir, "sliding")
