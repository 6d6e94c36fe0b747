"""Streaming replay: CSV export files arriving in a folder become topic messages.

Each micro-batch types its lines, quarantines the invalid ones and publishes
the valid ones. Both outputs appear as a whole, under a name made of the job's
run and the batch; a batch that runs again finds its name taken and sends nothing. The
checkpoint records which files each batch took -- so after a stop and restart no
line is published twice or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanewatch.files import run_number, write_once
from lanewatch.functions.normalize import flag_lines
from lanewatch.operators.encode import DEFAULT_KEY, assign_offsets, to_messages
from lanewatch.schemas import Feed
from lanewatch.sources.messages import next_offset, publish
from lanewatch.sources.trace import stream_trace_csv
from lanewatch.streaming.jobs import Trigger


def publish_batch(batch: DataFrame, name: str, feed: Feed, topic_dir: str, quarantine_dir: str,
                  topic: str | None, key, partitions: int) -> None:
    """Publish one micro-batch of flagged lines as ``name``: valid ones as messages, invalid ones to quarantine."""
    spark, batch = batch.sparkSession, batch.persist()
    try:
        invalid = batch.where(F.col("reject").isNotNull()).select("source_file", "reject", "raw")
        write_once(invalid, f"{quarantine_dir}/{name}")
        messages = to_messages(batch.where(F.col("reject").isNull()), feed, topic, key)
        publish(assign_offsets(messages, partitions, next_offset(spark, topic_dir)), topic_dir, name=name)
    finally:
        batch.unpersist()


def stream_trace_to_topic(spark: SparkSession, csv_dir: str, feed: Feed, topic_dir: str, quarantine_dir: str,
                          checkpoint: str, topic: str | None = None, key=DEFAULT_KEY, partitions: int = 4,
                          files_per_batch: int = 1, trigger: Trigger | None = None) -> StreamingQuery:
    """Start replaying CSV files that arrive in ``csv_dir`` (oldest first) to the topic folder ``topic_dir``."""
    flagged = flag_lines(stream_trace_csv(spark, csv_dir, feed, files_per_batch), feed)

    run = run_number(spark, checkpoint, f"{topic_dir}/_runs")

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, f"run-{run:06d}-batch-{batch_id:012d}", feed, topic_dir, quarantine_dir, topic, key, partitions)

    writer = flagged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (trigger or Trigger()).apply(writer).start()
