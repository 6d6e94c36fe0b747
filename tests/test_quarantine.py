"""Rejected messages and invalid lines are set aside, with where they came from, and nothing is lost."""

from __future__ import annotations

from pyspark.sql import functions as F

from lanewatch.functions.decode import rejected_messages
from lanewatch.schemas import POSITIONS
from lanewatch.sources.messages import read_message_table


def test_two_hop_sliding_job_parses_once_and_quarantines_rejects(spark, sf001, scratch_dir):
    from lanewatch.plans.reports import finalize_traffic_on_watermark
    from lanewatch.plans.streams import topic_stream
    from lanewatch.sinks.keyed_table import traffic_table
    from lanewatch.streaming import jobs
    from tests.helpers import rows_of, same_multiset

    table = traffic_table(f"{scratch_dir}/traffic")
    stream = topic_stream(spark, sf001, "fcd_messages")
    paths = jobs.JobPaths(f"{scratch_dir}/cp", f"{scratch_dir}/decoded")
    decode, aggregate = jobs.sliding_traffic_job(stream, table, paths)
    jobs.await_all([decode, aggregate])
    aggregate_plan = aggregate._jsq.explainInternal(True)
    assert "HashAggregate" in aggregate_plan and "from_json" not in aggregate_plan
    assert same_multiset(rows_of(table.read(spark)), rows_of(finalize_traffic_on_watermark(spark, sf001)))
    rejected = spark.read.parquet(f"{scratch_dir}/decoded").where(F.col("status") == "rejected")
    msgs = read_message_table(spark, sf001, "fcd_messages")
    expected = rejected_messages(msgs, POSITIONS).select("partition", "offset")
    got = rejected.select("partition", "offset")
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0
    assert rejected.where(F.col("value").isNull()).count() == 0
