"""Physical plans of the lane aggregates: one exchange, one parse, no Python, pruned scans."""

from __future__ import annotations

import pytest

from lanewatch.plans import aggregates


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "lane_pollution_mean", "lane_distinct_vehicles", "lane_pollution_total", "lane_reading_count",
    "lane_distinct_vehicles_approx", "lane_pollution_total_tumbling",
])
def test_one_exchange_one_parse_no_python(spark, sf0001, name):
    df = getattr(aggregates, name)(spark, sf0001)
    text = plan_text(df)
    # Exact distinct first dedupes (window, lane, id) across all tasks, so a hot
    # lane's ids spread over every reducer; only one count per group is shuffled after.
    exchanges = 2 if name == "lane_distinct_vehicles" else 1
    assert text.count("Exchange hashpartitioning") == exchanges, text
    assert text.count("from_json") == 1, text
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(aggregates.lane_reading_count(spark, sf0001))
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in text
