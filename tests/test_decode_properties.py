"""Both decoders against a plain-Python statement of their rules, on generated payloads."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lanewatch.functions.decode import decode_permissive, decode_strict_flagged
from lanewatch.schemas import Feed

FEED = Feed("probe", "probe", (("timestep_time", "double"), ("vehicle_id", "int"), ("vehicle_lane", "string")))
INT_MAX = 2**31 - 1

numbers = st.one_of(st.integers(-10**12, 10**12), st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False))
field_values = st.one_of(
    st.none(), numbers, numbers.map(repr),                        # JSON number, or the number quoted
    st.sampled_from(["veh7", "", "7.5", "n/a", "-"]), st.text(max_size=6),
)
objects = st.dictionaries(st.sampled_from(["timestep_time", "vehicle_id", "vehicle_lane", "Vehicle_Lane", "extra"]),
                          field_values, max_size=5)
payloads = st.one_of(
    objects.map(json.dumps),
    objects.map(lambda o: json.dumps(o)[:-3]),                    # cut short
    st.sampled_from(["", "   ", "not json", "[1, 2]", "42"]),
    st.none(),
)


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _parse(text):
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def permissive(text):
    obj = _parse(text) if text else None
    if obj is None:
        return (None, None, None)
    t, i, lane = obj.get("timestep_time"), obj.get("vehicle_id"), obj.get("vehicle_lane")
    return (
        float(t) if _is_number(t) else None,
        i if isinstance(i, int) and not isinstance(i, bool) and -INT_MAX - 1 <= i <= INT_MAX else None,
        lane if isinstance(lane, str) else None,
    )


def _as_double(v):
    if v is None:
        return None
    try:
        return float(v)
    except ValueError:
        return None


def strict(text):
    """None for a skipped payload, 'reject' for a rejected one, else the decoded triple."""
    if text is None or not text.strip():
        return None
    obj = _parse(text)
    if obj is None:
        return "reject"
    t, i, lane = obj.get("timestep_time"), obj.get("vehicle_id"), obj.get("vehicle_lane")
    if i is None:
        vid = 0
    else:
        d = _as_double(i)
        if d is None or d != int(d) or abs(d) > INT_MAX:
            return "reject"
        vid = int(d)
    return (_as_double(t), vid, lane)


def _same_strict(got, expected) -> bool:
    """A number in a text field becomes its text; the spelling of a float's text may differ."""
    if got is None or expected is None or got == "reject" or expected == "reject":
        return got == expected
    lane = expected[2]
    if _is_number(lane):
        return got[:2] == expected[:2] and got[2] is not None and float(got[2]) == float(lane)
    return got == expected


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payloads, min_size=1, max_size=40))
def test_decoders_follow_their_rules(spark, texts):
    # Made-up payloads for the test, some deliberately broken.
    rows = [(n, None if t is None else t.encode()) for n, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "offset long, value binary")
    got_p = {r["offset"]: (r["timestep_time"], r["vehicle_id"], r["vehicle_lane"])
             for r in decode_permissive(df, FEED, keep=["offset"]).collect()}
    got_s = {r["offset"]: ("reject" if r["reject"] else (r["timestep_time"], r["vehicle_id"], r["vehicle_lane"]))
             for r in decode_strict_flagged(df, FEED, keep=["offset"]).collect()}
    for n, text in enumerate(texts):
        assert got_p[n] == permissive(text), text
        assert _same_strict(got_s.get(n), strict(text)), (text, got_s.get(n))
