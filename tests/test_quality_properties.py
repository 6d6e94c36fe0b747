"""The message quality counts against a plain-Python statement of each defect, on generated messages."""

from __future__ import annotations

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lanewatch.operators.quality import message_quality
from tests.test_decode_properties import payloads

FIELDS = ["messages", "null_payload", "bad_json", "missing_time", "bad_id", "blank_lane", "no_lane", "redelivered"]


def _number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _object(raw: bytes):
    try:
        obj = json.loads(raw.decode(), parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def expected(messages):
    out = {}
    seen = set()
    for partition, offset, raw in sorted(messages, key=lambda m: (m[0], m[1])):
        c = out.setdefault(partition, Counter({f: 0 for f in FIELDS}))
        c["messages"] += 1
        if raw is not None:
            if (partition, raw) in seen:
                c["redelivered"] += 1
            seen.add((partition, raw))
        if raw is None or len(raw) == 0:
            c["null_payload"] += 1
            continue
        obj = _object(raw)
        if obj is None:
            c["bad_json"] += 1
            continue
        t, i, lane = obj.get("timestep_time"), obj.get("vehicle_id"), obj.get("vehicle_lane")
        c["missing_time"] += not _number(t)
        c["bad_id"] += not (isinstance(i, int) and not isinstance(i, bool) and -2**31 <= i < 2**31)
        c["blank_lane"] += lane == ""
        c["no_lane"] += not isinstance(lane, str)
    return {p: tuple(c[f] for f in FIELDS) for p, c in out.items()}


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 2), payloads), min_size=1, max_size=40), st.data())
def test_quality_counts_follow_their_rules(spark, generated, data):
    # Made-up messages for the test; some payloads are repeated to act as redeliveries.
    repeats = data.draw(st.lists(st.sampled_from(generated), max_size=5))
    rows = [(p, n, None if t is None else t.encode()) for n, (p, t) in enumerate(generated + repeats)]
    df = spark.createDataFrame([("t", p, o, v) for p, o, v in rows], "topic string, partition int, offset long, value binary")
    got = {r["partition"]: tuple(r[f] for f in FIELDS) for r in message_quality(df).collect()}
    assert got == expected(rows)
