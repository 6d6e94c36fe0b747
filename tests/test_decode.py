"""Permissive and strict decoding of dirty payloads (made-up messages)."""

from __future__ import annotations

import pytest

from lanewatch.functions.decode import decode_permissive, decode_strict_flagged
from lanewatch.schemas import Feed

PROBE = Feed("probe", "probe", (("vehicle_id", "int"), ("vehicle_lane", "string"), ("vehicle_CO", "double")))
TEXT_ID = Feed("probe", "probe", PROBE.fields, strict_id_as_text=True)

CASES = [
    ('{"vehicle_id":7,"vehicle_lane":"a","vehicle_CO":1.5}', (7, "a", 1.5), (7, "a", 1.5)),
    ('{"vehicle_lane":"a"}', (None, "a", None), (0, "a", None)),
    ('{"vehicle_id":"7","vehicle_lane":"a","vehicle_CO":"1.5"}', (None, "a", None), (7, "a", 1.5)),
    ('{"vehicle_id":7.0,"vehicle_lane":5}', (None, None, None), (7, "5", None)),
    ('{"vehicle_id":7.5,"vehicle_lane":"a"}', (None, "a", None), "bad_id"),
    ('{"vehicle_id":"veh1","vehicle_lane":"a","vehicle_CO":2}', (None, "a", 2.0), "bad_id"),
    ('{"vehicle_id":7,"vehicle_co":1.5,"z":1}', (7, None, None), (7, None, None)),
    ("not json", (None, None, None), "bad_json"),
    ('{"vehicle_id":7,"vehicle_lane":"a","vehi', (None, None, None), "bad_json"),
    ("{'vehicle_id':7,'vehicle_lane':'a'}", (None, None, None), "bad_json"),
    ('{"vehicle_id":7,"vehicle_lane":"a","vehicle_CO":NaN}', (None, None, None), "bad_json"),
]


@pytest.fixture
def messages(spark):
    rows = [(i, v.encode()) for i, (v, _, _) in enumerate(CASES)]
    rows += [(len(CASES), b""), (len(CASES) + 1, None)]
    return spark.createDataFrame(rows, "offset long, value binary")


def test_permissive(messages):
    got = {r["offset"]: (r["vehicle_id"], r["vehicle_lane"], r["vehicle_CO"])
           for r in decode_permissive(messages, PROBE, keep=["offset"]).collect()}
    for i, (_, expected, _) in enumerate(CASES):
        assert got[i] == expected, CASES[i][0]
    assert got[len(CASES)] == (None, None, None) and got[len(CASES) + 1] == (None, None, None)


def test_strict(messages):
    got = {r["offset"]: r for r in decode_strict_flagged(messages, PROBE, keep=["offset"]).collect()}
    for i, (_, _, expected) in enumerate(CASES):
        if isinstance(expected, str):
            assert got[i]["reject"] == expected, CASES[i][0]
        else:
            assert got[i]["reject"] is None
            assert (got[i]["vehicle_id"], got[i]["vehicle_lane"], got[i]["vehicle_CO"]) == expected, CASES[i][0]
    assert len(CASES) not in got and len(CASES) + 1 not in got


def test_strict_text_id_keeps_the_json_text(messages):
    got = {r["offset"]: r["vehicle_id"] for r in decode_strict_flagged(messages, TEXT_ID, keep=["offset"]).collect()
           if r["reject"] is None}
    assert got[0] == "7" and got[4] == "7.5" and got[5] == "veh1" and got[1] is None


SENT_IDS = [
    ('{"vehicle_id":7.50}', "7.50"), ('{"vehicle_id" : 1e2 ,"vehicle_CO":2}', "1e2"), ('{"vehicle_id":-0}', "-0"), ('{"vehicle_id":"7.50"}', "7.50"),
    ('{"vehicle\\u005fid":12.10}', "12.10"), ('{"x":{"vehicle_id":1.50,"y":[2.0]},"vehicle_id":3.70}', "3.70"),
    ('{"x":"\\"vehicle_id\\":1.50,","vehicle_id":2.50}', "2.50"), ('{"vehicle_id":100000000000000000000.0}', "100000000000000000000.0"),
    ('{"vehicle_id":7}', "7"), ('{"vehicle_id":null}', None), ('{"vehicle_id":07.50}', "bad_json"), ('{"vehicle_id":7.5.0}', "bad_json"),
]


def test_text_ids_keep_the_numbers_own_characters(spark):
    sent = spark.createDataFrame([(i, v.encode()) for i, (v, _) in enumerate(SENT_IDS)], "offset long, value binary")
    got = {r.offset: r.reject or r.vehicle_id for r in decode_strict_flagged(sent, TEXT_ID, keep=["offset"]).collect()}
    assert got == {i: expected for i, (_, expected) in enumerate(SENT_IDS)}


def test_unusable_times_are_null(spark):
    from lanewatch.functions.decode import event_time

    df = spark.createDataFrame([(12.5,), (1e20,), (-1e20,), (float("nan"),), (None,)], "t double")
    got = [r[0] for r in df.select(event_time("t")).collect()]
    assert str(got[0]) == "1970-01-01 00:00:12.500000" and got[1:] == [None, None, None, None]
