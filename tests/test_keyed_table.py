"""Keyed tables outlive checkpoints and can be emptied."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewatch.plans import aggregates, streams
from lanewatch.schemas import TRAFFIC_SCHEMA
from lanewatch.sinks.keyed_table import KeyedTable, register_result_tables, reset_result_tables, traffic_table
from lanewatch.streaming import jobs
from tests.helpers import rows_of, same_multiset


def counts(spark, **lanes):
    rows = [(lane, n) for lane, n in lanes.items()]
    return spark.createDataFrame(rows, "laneId string, vehicleCount int").select(
        F.timestamp_seconds(F.lit(0)).alias("date"), "laneId", "vehicleCount")


def held(spark, table):
    return {r.laneId: r.vehicleCount for r in table.read(spark).collect()}


def test_a_new_checkpoint_wins_and_loses_no_other_row(spark, scratch_dir):
    table = traffic_table(f"{scratch_dir}/traffic")
    first = table.foreach_batch(spark, f"{scratch_dir}/first")
    first(counts(spark, a=1), 0)
    first(counts(spark, b=1), 1)
    second = table.foreach_batch(spark, f"{scratch_dir}/second")
    second(counts(spark, b=9), 0)
    assert held(spark, table) == {"a": 1, "b": 9}
    table.foreach_batch(spark, f"{scratch_dir}/second")(counts(spark, b=7), 0)  # retried after a restart
    assert held(spark, table) == {"a": 1, "b": 7}


def test_reset_empties_table_and_view_alike(spark, sf0001, scratch_dir):
    root = f"{scratch_dir}/tables"
    table = register_result_tables(spark, "lanes_refill_test", root)["traffic"]
    old_progress = f"{scratch_dir}/old"
    table.foreach_batch(spark, old_progress)(counts(spark, gone=1), 0)
    kept = register_result_tables(spark, "lanes_refill_test", root)["traffic"]
    assert held(spark, kept) == {"gone": 1} and spark.table("lanes_refill_test.traffic").count() == 1

    table = reset_result_tables(spark, "lanes_refill_test", root)["traffic"]
    assert held(spark, table) == {} and spark.table("lanes_refill_test.traffic").count() == 0
    with pytest.raises(ValueError, match="before the table was emptied"):
        table.foreach_batch(spark, old_progress)
    for _ in range(2):
        stream = streams.topic_stream(spark, sf0001, "fcd_messages")
        jobs.await_all(jobs.tumbling_traffic_job(stream, table, jobs.JobPaths(table.progress(spark, "traffic"))))
        expected = rows_of(aggregates.lane_distinct_vehicles_approx(spark, sf0001).where("laneId is not null"))
        assert same_multiset(rows_of(table.read(spark)), expected)
        assert same_multiset(rows_of(spark.table("lanes_refill_test.traffic")), expected)


def test_least_row_stays_and_totals_add_up(spark, scratch_dir):
    table = KeyedTable(f"{scratch_dir}/least", T.StructType([*TRAFFIC_SCHEMA, T.StructField("seen", T.LongType())]), key=["laneId"], least=("date",), totals=("seen",), compact_every=2)
    rows = lambda second, n: spark.range(1).select(
        F.timestamp_seconds(F.lit(second)).alias("date"), F.lit("a").alias("laneId"), F.lit(second).alias("vehicleCount"), F.lit(n).cast("long").alias("seen"))
    for batch, (second, n) in enumerate([(5, 2), (3, 1), (4, 1)]):
        table.write_batch(rows(second, n), batch)
        table.write_batch(rows(second, n), batch)
    assert [(r.vehicleCount, r.seen) for r in table.read(spark).collect()] == [(3, 4)]
