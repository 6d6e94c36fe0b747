"""Streaming results do not depend on how the input is split into micro-batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from lanewatch.cli import available_queries
from lanewatch.plans import aggregates, streams
from lanewatch.schemas import MESSAGE_COLUMNS, POLLUTION_SCHEMA
from lanewatch.sinks.keyed_table import SnapshotTable, pollution_table, register_result_tables
from lanewatch.sources.messages import publish, read_message_table, subscribe
from lanewatch.streaming import jobs
from tests.helpers import rows_of, same_multiset


def _topic_in_files(spark, tables_dir, table, topic_dir, files=5):
    msgs = read_message_table(spark, tables_dir, table)
    publish(msgs.repartition(files).select(*MESSAGE_COLUMNS), topic_dir)


def test_update_mode_final_versions_equal_batch(spark, sf0001, scratch_dir):
    topic = f"{scratch_dir}/topic"
    _topic_in_files(spark, sf0001, "emission_messages", topic)
    table = pollution_table(f"{scratch_dir}/updates", drop_null_keys=False)
    aggregate = jobs.tumbling_pollution(subscribe(spark, topic, max_files_per_trigger=1))
    jobs.await_all([jobs.start_upserts(aggregate, table, f"{scratch_dir}/cp", "update")])
    assert len(list((__import__("pathlib").Path(table.path)).glob("*/batch_id=*"))) >= 5
    assert same_multiset(rows_of(table.read(spark)), rows_of(aggregates.lane_pollution_mean(spark, sf0001)))


def test_complete_mode_last_snapshot_equals_batch(spark, sf0001, scratch_dir):
    topic = f"{scratch_dir}/topic"
    _topic_in_files(spark, sf0001, "emission_messages", topic)
    table = SnapshotTable(f"{scratch_dir}/snap", POLLUTION_SCHEMA)
    aggregate = jobs.tumbling_pollution(subscribe(spark, topic, max_files_per_trigger=2))
    jobs.await_all([jobs.start_snapshots(aggregate, table, f"{scratch_dir}/cp")])
    assert same_multiset(rows_of(table.read(spark)), rows_of(aggregates.lane_pollution_mean(spark, sf0001)))


def test_exact_distinct_in_update_mode_equals_batch(spark, sf0001, scratch_dir):
    topic = f"{scratch_dir}/topic"
    _topic_in_files(spark, sf0001, "fcd_messages", topic)
    from lanewatch.sinks.keyed_table import traffic_table

    table = traffic_table(f"{scratch_dir}/updates", drop_null_keys=False, additions=True)
    jobs.await_all(jobs.exact_traffic_job(subscribe(spark, topic, max_files_per_trigger=1), table, jobs.JobPaths(f"{scratch_dir}/cp")))
    assert same_multiset(rows_of(table.read(spark)), rows_of(aggregates.lane_distinct_vehicles(spark, sf0001)))


def test_reset_starts_empty_tables(spark, sf0001, scratch_dir):
    first = register_result_tables(spark, "lanes_reset_test", f"{scratch_dir}/one")
    first["pollution"].write_batch(aggregates.lane_pollution_mean(spark, sf0001), 0)
    second = register_result_tables(spark, "lanes_reset_test", f"{scratch_dir}/two")
    assert second["pollution"].read(spark).count() == 0
    assert spark.table("lanes_reset_test.pollution").count() == 0
    totals = aggregates.lane_pollution_total_tumbling(spark, sf0001)
    second["pollution"].write_batch(totals, 0)
    second["pollution"].write_batch(totals.limit(5).withColumn("laneCO", F.lit(-1.0)), 1)
    in_catalog = spark.table("lanes_reset_test.pollution")
    assert same_multiset(rows_of(in_catalog), rows_of(second["pollution"].read(spark)))
    assert in_catalog.count() == totals.count() and in_catalog.where("laneCO = -1").count() == 5


def test_stacked_profile_tables_keep_both(spark, sf0001):
    stacked = streams.run_sliding_profile(spark, sf0001)
    names = {r["table_name"] for r in stacked.select("table_name").distinct().collect()}
    assert names == {"pollution", "traffic"}


def test_cli_lists_every_plan_query():
    names = available_queries()
    assert {"lane_pollution_mean", "run_sliding_profile", "late_readings_report"} <= set(names)


def test_replaying_the_same_input_leaves_the_table_unchanged(spark, sf0001, scratch_dir):
    from lanewatch.sinks.keyed_table import traffic_table

    table = traffic_table(f"{scratch_dir}/traffic")
    for run in ("first", "again"):
        stream = streams.topic_stream(spark, sf0001, "fcd_messages")
        jobs.await_all(jobs.sliding_traffic_job(stream, table, jobs.JobPaths(f"{scratch_dir}/cp-{run}")))
        if run == "first":
            before = rows_of(table.read(spark))
    after = rows_of(table.read(spark))
    assert len(before) > 0 and same_multiset(before, after)


def test_tumbling_window_length_is_a_parameter(spark, sf0001, scratch_dir):
    from lanewatch.functions.windows import WindowSpec
    from lanewatch.operators import aggregates as agg

    table = pollution_table(f"{scratch_dir}/pollution")
    stream = streams.topic_stream(spark, sf0001, "emission_messages")
    jobs.await_all(jobs.tumbling_pollution_job(stream, table, jobs.JobPaths(f"{scratch_dir}/cp"),
                                               window=WindowSpec("5 minutes")))
    readings = aggregates.emission_readings_on_payload_time(spark, sf0001)
    expected = agg.lane_measures(readings, "t", WindowSpec("5 minutes"), "mean").where(F.col("laneId").isNotNull())
    assert same_multiset(rows_of(table.read(spark)), rows_of(expected))
    assert all(r["date"].minute % 5 == 0 for r in table.read(spark).select("date").collect())


def test_two_hop_jobs_with_a_continuous_trigger(spark, sf0001, scratch_dir):
    from lanewatch.plans.reports import finalize_traffic_on_watermark
    from lanewatch.sinks.keyed_table import traffic_table

    table = traffic_table(f"{scratch_dir}/traffic")
    stream = streams.topic_stream(spark, sf0001, "fcd_messages")
    paths = jobs.JobPaths(f"{scratch_dir}/cp", f"{scratch_dir}/decoded")
    queries = jobs.sliding_traffic_job(stream, table, paths, jobs.Trigger(available_now=False, interval="1 second"))
    try:
        for q in queries:
            q.processAllAvailable()
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    assert same_multiset(rows_of(table.read(spark)), rows_of(finalize_traffic_on_watermark(spark, sf0001)))


def test_cli_runs_a_query_into_a_folder(spark, sf0001, scratch_dir):
    from lanewatch.cli import main

    out = f"{scratch_dir}/out"
    main(["run", "lane_reading_count", "--tables", sf0001, "--out", out])
    assert same_multiset(rows_of(spark.read.parquet(out)), rows_of(aggregates.lane_reading_count(spark, sf0001)))


def test_supervise_stops_the_others_when_one_fails(spark, sf0001, scratch_dir):
    import pytest
    from lanewatch.sinks.keyed_table import KeyedTable, traffic_table

    class Broken(KeyedTable):
        def write_batch(self, rows, batch_id):
            raise RuntimeError("sink unavailable")  # made-up failure for the test

    good = traffic_table(f"{scratch_dir}/good")
    bad = Broken(f"{scratch_dir}/bad", good.schema)
    slow = jobs.Trigger(available_now=False, interval="1 second")
    queries = jobs.sliding_traffic_job(streams.topic_stream(spark, sf0001, "fcd_messages"), good,
                                       jobs.JobPaths(f"{scratch_dir}/cp-good"), slow)
    queries += jobs.tumbling_pollution_job(streams.topic_stream(spark, sf0001, "emission_messages"), bad,
                                           jobs.JobPaths(f"{scratch_dir}/cp-bad"), slow)
    with pytest.raises(Exception, match="sink unavailable"):
        jobs.supervise(spark, queries)
    assert not any(q.isActive for q in queries)


def test_supervise_returns_when_drained_jobs_finish(spark, sf0001, scratch_dir):
    from lanewatch.sinks.keyed_table import pollution_table as pollution, traffic_table

    traffic, means = traffic_table(f"{scratch_dir}/traffic"), pollution(f"{scratch_dir}/pollution")
    queries = jobs.sliding_traffic_job(streams.topic_stream(spark, sf0001, "fcd_messages"), traffic,
                                       jobs.JobPaths(f"{scratch_dir}/cp-t", f"{scratch_dir}/decoded-t"))
    queries += jobs.tumbling_pollution_job(streams.topic_stream(spark, sf0001, "emission_messages"), means,
                                           jobs.JobPaths(f"{scratch_dir}/cp-p"))
    jobs.supervise(spark, queries)
    assert traffic.read(spark).count() > 0 and means.read(spark).count() > 0
