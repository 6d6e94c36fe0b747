"""Message topics: reading, subscribing and publishing.

A topic is either a Kafka topic (``kafka_servers`` given; needs the Kafka
connector on the classpath) or a *topic folder*: parquet files holding the
Kafka record columns ``key, value, topic, partition, offset, timestamp,
timestamp_type``. Each publication is a sub-folder that appears in one step once
all its messages are written, so readers never see half of one, and a streaming
subscription picks up each file exactly once, tracked by the query's
checkpoint -- the same contract a Kafka source gives.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewatch import files
from lanewatch.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_messages(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Batch read of a message table or topic folder, optionally one topic only."""
    df = spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(path).select(*MESSAGE_COLUMNS)
    return df.where(F.col("topic") == topic) if topic else df


def read_message_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Batch read of the message table ``table`` in ``tables_dir``."""
    return read_messages(spark, table_path(tables_dir, table))


def subscribe(
    spark: SparkSession,
    source: str,
    topic: str | None = None,
    starting: str = "earliest",
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    kafka_servers: str | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    start_file: str | None = None,
    schema: T.StructType = MESSAGE_SCHEMA,
) -> DataFrame:
    """Unbounded read of one topic, all message columns kept; keys are carried, not interpreted.

    With ``kafka_servers`` this is the Kafka source (``starting`` is passed as
    ``startingOffsets``; ``min_partitions`` splits busy topic partitions over
    more tasks, as one constant message key puts a whole feed in one). Otherwise ``source`` is a topic folder (or a folder
    of tables narrowed with ``file_glob``) read from its earliest file.
    ``starting='latest'`` skips the messages that are there when the job starts for
    the first time. Kafka's source keeps that position in the job's checkpoint; for
    a folder, ``start_file`` names where to keep it, best beside the checkpoint. ``schema``
    lists the columns of a folder whose messages carry more than the usual ones.
    """
    if kafka_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topic or source)
            .option("startingOffsets", starting)
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        if min_partitions:
            reader = reader.option("minPartitions", min_partitions)
        df = reader.load()
        return df.select(*MESSAGE_COLUMNS[:-1], F.col("timestampType").alias("timestamp_type"))
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Publications are sub-folders of a topic folder; a folder of tables is read without its sub-folders.
    reader = reader.option("pathGlobFilter", file_glob) if file_glob else reader.option("recursiveFileLookup", "true")
    df = reader.parquet(source)
    if topic:
        df = df.where(F.col("topic") == topic)
    if starting == "latest":
        if not start_file:
            raise ValueError("starting at the latest messages of a folder needs a start_file")
        present = spark.read.schema(MESSAGE_SCHEMA)
        present = present.option("pathGlobFilter", file_glob) if file_glob else present.option("recursiveFileLookup", "true")
        df = df.where(~_before_start(spark, present.parquet(source), start_file))
    return df


def first_ends(spark: SparkSession, present: DataFrame, path: str) -> DataFrame:
    """The next free offset (``start``) of each topic partition, as of the first call with this ``path``.

    It is stored there once and read again at every later call.
    """
    if not files.exists(spark, path):
        ends = present.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("start"))
        files.write_once(ends.coalesce(1), path)
    return spark.read.schema("topic string, partition int, start long").parquet(path)


def _before_start(spark: SparkSession, present: DataFrame, start_file: str) -> Column:
    """Whether a message was there already at the first start.

    Messages sent while the job is down are not skipped, and partitions that
    were empty then are read from their first message. As a plain condition, it
    lets the scan skip files that hold only older messages.
    """
    old = F.lit(False)
    for row in first_ends(spark, present, start_file).collect():  # one per topic partition
        old = old | ((F.col("topic") == row.topic) & (F.col("partition") == row.partition) & (F.col("offset") < row.start))
    return old


def next_offset(spark: SparkSession, topic_dir: str) -> int:
    """First offset free in a topic folder: one past its largest offset (0 for a new folder).

    Each publication carries the offset after it in its name, so no message is read.
    """
    ends = [n.rpartition("-")[2] for n in files.names(spark, topic_dir) if not n.startswith("_")]
    return max((int(n) for n in ends if n.isdigit()), default=0)


def publish(messages: DataFrame, topic_dir: str | None = None, kafka_servers: str | None = None, name: str | None = None) -> None:
    """Publish ``key, value, topic`` rows (plus any record columns present).

    To Kafka when ``kafka_servers`` is given, else to ``topic_dir``, where they
    appear all at once. A topic folder needs partition, offset and timestamp; use
    :func:`lanewatch.operators.encode.assign_offsets` to give them. Publishing under
    a ``name`` that is in the folder already changes nothing, so a repeated step
    sends no message twice. Only one job at a time may publish to a folder.
    """
    if kafka_servers:
        cols = [c for c in ("key", "value", "topic", "partition") if c in messages.columns]
        messages.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save()
        return
    spark = messages.sparkSession
    name = name or uuid.uuid4().hex
    if not any(n.startswith(f"{name}-") for n in files.names(spark, topic_dir)):
        staged = files.stage(messages.select(*MESSAGE_COLUMNS), topic_dir)
        last = spark.read.schema(MESSAGE_SCHEMA).parquet(staged).agg(F.max("offset")).first()[0]
        files.reveal(spark, staged, f"{topic_dir}/{name}-{0 if last is None else last + 1:018d}")
